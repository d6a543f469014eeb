"""Loading the telemetry tables from a folder of Parquet tables.

A table ``name`` lives at ``<tables_dir>/<name>.parquet``, either one file or
a folder of part files. Batch reads go through ``spark.read.parquet`` so
filters and column pruning reach the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from telemetra.schema import TABLE_SCHEMAS


def _local_path(path: str) -> str:
    """The file-system path of a local path or ``file:`` URI."""
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Streaming read of one table with its fixed schema.

    Micro-batches take at most ``max_files_per_trigger`` files, so draining a
    large backlog proceeds in bounded batches.

    A file source needs a folder: a folder table is read directly, and a
    single-file table through its parent folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(_local_path(path)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
