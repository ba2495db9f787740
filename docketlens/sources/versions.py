"""Stored tables that are replaced as a whole, version by version.

A new version is written beside the old ones and becomes current once its write has
committed, so readers never see half a table and a stopped job leaves none behind.
Nothing is deleted; old versions can be removed once no job reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlens.session import hadoop_path, path_exists, table_root

_SOURCE = "source"


def newest_version(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Number of the newest committed version of a table, 0 if there is none."""
    fs, folder = hadoop_path(spark, _versions(tables_dir, name))
    if not fs.exists(folder):
        return 0
    found = [entry.getPath().getName() for entry in fs.listStatus(folder)]
    numbers = sorted((int(name.partition("=")[2]) for name in found if name.startswith("version=")), reverse=True)
    return next((n for n in numbers if path_exists(spark, f"{version_path(tables_dir, name, n)}/_SUCCESS")), 0)


def _versions(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.versions"


def version_path(tables_dir: str, name: str, number: int) -> str:
    return f"{_versions(tables_dir, name)}/version={number:06d}"


def publish(table: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Write ``table`` as the new current version and read it back. One job at a time
    may publish a table; a version left by a stopped write is passed over."""
    spark, number = table.sparkSession, newest_version(table.sparkSession, tables_dir, name) + 1
    while path_exists(spark, path := version_path(tables_dir, name, number)):
        number += 1
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stored_tables(spark: SparkSession, tables_dir: str, name: str = "stored") -> str:
    """The folder of what jobs have stored for the tables in ``tables_dir``.

    It can be given to any job in place of ``tables_dir``: tables stored there are read
    in their newest version, all others from where they came. Given such a folder, it is
    returned as it is, so a job run on its own result carries on with it.
    """
    if source_of(spark, tables_dir):
        return tables_dir
    folder = table_root(spark, tables_dir, name)
    fs, path = hadoop_path(spark, f"{folder}/{_SOURCE}")
    if not fs.exists(path):
        out = fs.create(path)
        out.write(bytearray(tables_dir.rstrip("/").encode()))
        out.close()
    return folder


def source_of(spark: SparkSession, tables_dir: str) -> str | None:
    """The folder that a folder of stored tables was made from, or None for any other."""
    fs, path = hadoop_path(spark, f"{tables_dir}/{_SOURCE}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
