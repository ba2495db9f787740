"""Streaming versions of the monthly count and of the case ingest.

Both read Parquet files as they land, keep progress in a checkpoint under
the shared folder and run with ``availableNow`` (everything present, then
stop); scheduled again, they continue from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.operators import etl
from docketlens.session import is_folder, table_root
from docketlens.sources.store import CaseStore
from docketlens.sources.tables import read_table


def _stream_of(spark: SparkSession, tables_dir: str, name: str, schema, batch_bytes: int = 8 << 30) -> DataFrame:
    """New files of one table as a stream, whether the table is a single file
    or a folder of part files; batches are cut by size."""
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    path = f"{tables_dir}/{name}.parquet"
    if is_folder(spark, path):
        return stream.parquet(path)
    # A stream's path must be a folder, so a single file is picked out of its own.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def monthly_filings_stream(cases: DataFrame) -> DataFrame:
    """Running ``(court_slug, month, filings)``. No watermark: a case filed
    decades ago still counts. State is one row per court and month."""
    return (cases.where(F.col("filing_date").isNotNull())
            .groupBy("court_slug", F.trunc("filing_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("filings")))


def stream_monthly_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the case table as a stream and return the running counts."""
    root = table_root(spark, tables_dir, "stream_monthly_filings")
    out = f"{root}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole result; overwriting makes a
        # replayed batch write the same table again.
        batch.write.mode("overwrite").parquet(out)

    cases = _stream_of(spark, tables_dir, "cases", schemas.CASES)
    query = (monthly_filings_stream(cases).writeStream.outputMode("complete")
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(publish).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


MONTHLY_FILINGS_SQL = """
SELECT court_slug, CAST(date_trunc('month', filing_date) AS DATE) AS month, COUNT(*) AS filings
FROM cases WHERE filing_date IS NOT NULL GROUP BY 1, 2
"""


def stream_ingest_dockets(spark: SparkSession, tables_dir: str, batch_bytes: int = 8 << 30) -> DataFrame:
    """Ingest landed docket lines batch by batch into a case store.

    Each micro-batch is transformed and loaded against the store as it
    stands; the batch id names the load, so a batch replayed after a crash
    replaces its own partial output instead of adding to it. A new case is
    stored from its first valid version, whatever came before it. A file with
    a broken line stores nothing, also if that line comes batches later.
    """
    root = table_root(spark, tables_dir, "stream_case_store")
    store = CaseStore(spark, read_table(spark, tables_dir, "cases"), root)

    def load(batch: DataFrame, batch_id: int) -> None:
        store.load_arrived(etl.transform_dockets(batch), etl.failed_files(batch), f"batch-{batch_id:08d}")

    lines = _stream_of(spark, tables_dir, "docket_lines", schemas.DOCKET_LINES, batch_bytes)
    query = (lines.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(load).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.current().select(*schemas.TIDY_COLUMNS)
