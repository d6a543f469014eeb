"""Several outputs from one stream, each micro-batch landing exactly once.

One ``foreachBatch`` query reads and prepares each micro-batch once (kept
with ``persist`` while its outputs are written) and writes every output into
the partition or folder of that query and batch id: a catalog table partitioned
by ``ingest_query`` and ``ingest_batch``, or a plain folder. A query keeps its id across restarts and
has a new one with a new checkpoint, so a batch replayed after a failure
replaces exactly its own rows, and several streams can fill one table. The
source is read once however many outputs there are.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "ingest_batch"
QUERY_COLUMN = "ingest_query"

Output = tuple[str, str, Callable[[DataFrame, int], DataFrame]]


def table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE EXTENDED {table}")
    return details.filter("col_name = 'Location'").first()["data_type"]


def write_batch(df: DataFrame, kind: str, target: str, batch_id: int, query: str | None = None) -> None:
    """Replace the rows that batch ``batch_id`` of ``query``, the running
    streaming query unless named, has in a ``table``, in a folder (``path``) or
    in the folders that a ``days`` folder has for each ``day`` of its rows."""
    spark = df.sparkSession
    query = query or spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    folder = f"{QUERY_COLUMN}={query}/{BATCH_COLUMN}={int(batch_id)}"
    if kind == "path":
        df.write.mode("overwrite").parquet(f"{target}/{folder}")
    elif kind == "days":
        # A batch run again has the same days.
        rows = df.withColumns({QUERY_COLUMN: F.lit(query), BATCH_COLUMN: F.lit(int(batch_id))})
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day", QUERY_COLUMN, BATCH_COLUMN).parquet(target)
    elif kind == "table":
        # Written as a folder, since inserts into one table at the same time
        # share a temporary folder and can lose each other's files.
        location = table_location(spark, target)
        columns = [F.col(f.name).cast(f.dataType) for f in spark.table(target).schema if f.name not in (QUERY_COLUMN, BATCH_COLUMN)]
        df.select(columns).write.mode("overwrite").parquet(f"{location}/{folder}")
        partition = f"{QUERY_COLUMN} = '{query}', {BATCH_COLUMN} = {int(batch_id)}"
        spark.sql(f"ALTER TABLE {target} ADD IF NOT EXISTS PARTITION ({partition})")
        spark.catalog.refreshTable(target)
    else:
        raise ValueError(f"unknown output kind {kind!r}")


def per_batch(
    source: DataFrame,
    outputs: list[Output],
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start one query writing every ``(kind, target, make)`` output per batch.

    ``prepare`` runs once per batch (parse, calibrate) and its result is kept
    for all outputs; ``make(prepared, batch_id)`` builds each output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        prepared = (prepare(batch) if prepare else batch).persist()
        try:
            for kind, target, make in outputs:
                write_batch(make(prepared, batch_id), kind, target, batch_id)
        finally:
            prepared.unpersist()

    return (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
