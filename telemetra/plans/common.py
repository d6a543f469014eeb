"""Helpers shared by the named jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telemetra.operators import ingest
from telemetra.sources import workspace
from telemetra.sources.tables import read_table


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages table with the parse rule applied to every row."""
    return ingest.parse_readings(read_table(spark, tables_dir, "messages"))


def accepted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_messages(spark, tables_dir).filter(F.col("reject_reason").isNull())


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "append") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


DATABASE = "telemetry"


def write_and_read(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table under the shared folder, register it
    in the catalog as ``telemetry.<job>_<run>`` and read it back.

    Each run is a new table version in its own folder. Reading the written
    table cuts the lineage, so a lost executor never forces the source to be
    recomputed.
    """
    path = write_parquet(df, workspace.run_dir(spark, job), partition_by)
    name = f"{DATABASE}.{workspace.catalog_name(job)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name).select(*df.columns)


def write_split(
    df: DataFrame,
    path: str,
    ok: Column,
    accepted_cols: list[str],
    rejected_cols: list[str],
    partition_by: tuple[str, ...] = (),
    mode: str = "append",
) -> tuple[str, str]:
    """Write accepted and rejected rows to two folders in one pass.

    The rows are written once, partitioned by ``kind`` (``readings`` or
    ``rejects``) and then ``partition_by``, so the input is read and
    transformed once however it splits. Columns a kind does not use are null
    (Parquet stores them as nothing but null counts). Returns the two folders.
    """
    def value(c: str) -> Column:
        if c in accepted_cols and c in rejected_cols:
            return F.col(c)
        return F.when(ok, F.col(c)) if c in accepted_cols else F.when(~ok, F.col(c))

    cols = list(dict.fromkeys([*accepted_cols, *rejected_cols, *partition_by]))
    kind = F.when(ok, F.lit("readings")).otherwise(F.lit("rejects"))
    out = df.select(kind.alias("kind"), *[value(c).alias(c) for c in cols])
    out.write.mode(mode).partitionBy("kind", *partition_by).parquet(path)
    return f"{path}/kind=readings", f"{path}/kind=rejects"


def read_readings(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The accepted rows that ``write_split`` wrote to ``path``; none if it
    accepted none."""
    kind = StructField("kind", StringType())
    rows = spark.read.schema(StructType([*schema.fields, kind])).parquet(path)
    return rows.filter(F.col("kind") == "readings").select(*schema.names)
