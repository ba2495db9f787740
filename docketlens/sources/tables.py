"""Reading the stored docket tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens import schemas
from docketlens.sources.versions import newest_version, source_of, version_path

TABLES = ("cases", "filings", "parties", "outcomes", "docket_lines", "api_pages",
          "court_directory", "court_lookup", "nos_lookup", "district_shapes")


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a table lies: its newest stored version if ``tables_dir`` holds any,
    else its file there, or in the folder that the stored tables came from."""
    if number := newest_version(spark, tables_dir, name):
        return version_path(tables_dir, name, number)
    return f"{(source_of(spark, tables_dir) or tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; ``cases`` is conformed to the case schema."""
    df = spark.read.parquet(table_path(spark, tables_dir, name))
    if name == "cases":
        return conform(df, schemas.CASES)
    return df


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, casting; absent ones become NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
