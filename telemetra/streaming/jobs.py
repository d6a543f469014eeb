"""Streaming ingestion and monitoring jobs.

Every job takes a streaming source frame, its output locations and a
checkpoint folder, starts its query and returns it. Ingestion reads and
parses each micro-batch once and writes readings and rejects into the
partition of that query and batch (see ``telemetra.streaming.batches``),
so a restart neither repeats nor loses rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from telemetra.operators import ingest
from telemetra.schema import MESSAGES, READING_COLUMNS, READING_COMMENTS, READINGS, REJECTS
from telemetra.sources.connectors import ensure_table
from telemetra.sources.workspace import make_folder
from telemetra.streaming.batches import BATCH_COLUMN, QUERY_COLUMN, per_batch
from telemetra.streaming.horizon import release, waiting_rows
from telemetra.streaming.state import arrival_spans

AVAILABLE_NOW = {"availableNow": True}


def ensure_readings_tables(
    spark: SparkSession,
    readings_table: str,
    rejects_table: str | None,
    location: str,
    rejects_schema: StructType = REJECTS,
) -> None:
    """Create the readings and rejects tables (with column comments) if missing.

    Both are Parquet tables partitioned by the streaming query and micro-batch
    that wrote the rows (lineage, and the unit a replay overwrites). Tables
    created over the files of an earlier session find their partitions again.
    """
    landed = [StructField(QUERY_COLUMN, StringType()), StructField(BATCH_COLUMN, LongType())]
    note = {QUERY_COLUMN: "Streaming query that landed the row", BATCH_COLUMN: "Its micro-batch"}
    ensure_table(
        spark, readings_table, f"{location}/readings", StructType(READINGS.fields + landed),
        comments={**READING_COMMENTS, **note}, partition_by=(QUERY_COLUMN, BATCH_COLUMN),
    )
    if rejects_table:
        ensure_table(
            spark, rejects_table, f"{location}/rejects", StructType(rejects_schema.fields + landed),
            comments={"reject_reason": "First parse check the message failed", "payload": "Bytes as received", **note},
            partition_by=(QUERY_COLUMN, BATCH_COLUMN),
        )
    for table, folder in ((readings_table, "readings"), (rejects_table, "rejects")):
        if not table:
            continue
        make_folder(spark, f"{location}/{folder}")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def ingest_stream(
    source: DataFrame,
    readings_table: str,
    rejects_table: str | None,
    checkpoint: str,
    trigger: dict | None = None,
    on_error: str = "quarantine",
) -> list[StreamingQuery]:
    """Decode, parse and append accepted readings; set rejects aside.

    One query; each micro-batch is parsed once. ``on_error="fail"`` stops
    the query at the first malformed payload and commits nothing of that
    micro-batch.
    """
    if on_error == "fail":
        def readings(b, _):
            return ingest.conform_readings(ingest.fail_on_reject(b))
    elif on_error == "quarantine":
        def readings(b, _):
            return ingest.conform_readings(b)
    else:
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    outputs = [("table", readings_table, readings)]
    if rejects_table and on_error != "fail":
        outputs.append(("table", rejects_table, lambda b, _: ingest.rejects_of(b)))
    return [per_batch(source, outputs, checkpoint, prepare=ingest.parse_readings, trigger=trigger or AVAILABLE_NOW)]


def ingest_without_repeats(
    source: DataFrame, readings_table: str, rejects_table: str | None, root: str, within_s: float = 3600.0, lateness_s: float = 0.0
) -> None:
    """Ingest what has arrived, dropping repeated readings (same four values)
    received within ``within_s`` seconds of the last kept copy.

    Files may come in any order if their arrivals are no more than
    ``lateness_s`` behind the newest one of a run; that much waits for the next
    run. Later ones lie under ``<root>/late``. ``root`` also keeps the position
    in the source, and one run at a time may use it.
    """
    spark = source.sparkSession
    outputs = [
        (kind, target, lambda b, i, make=make: make(ingest.conform_readings(b, keep=("received_at",)), i))
        for kind, target, make in waiting_rows(spark, root, "received_at")
    ]
    if rejects_table:
        outputs.append(("table", rejects_table, lambda b, _: ingest.rejects_of(b)))
    await_all([per_batch(source, outputs, f"{root}/checkpoint", prepare=ingest.parse_readings)])
    waiting = StructType([*READINGS.fields, MESSAGES["received_at"]])
    release(spark, root, waiting, READING_COLUMNS, "received_at", within_s, "table", readings_table, lateness_s)


def pass_ids_once(source: DataFrame, root: str, within_s: float = 3600.0, lateness_s: float = 0.0) -> str:
    """Copy messages to a folder that ingestion can read, which is returned,
    without those whose ``msg_id`` was received within ``within_s`` seconds
    before. Order and lateness are as in ``ingest_without_repeats``."""
    spark = source.sparkSession
    await_all([per_batch(source, waiting_rows(spark, root, "received_at"), f"{root}/checkpoint")])
    make_folder(spark, f"{root}/messages")
    release(spark, root, source.schema, ["msg_id"], "received_at", within_s, "path", f"{root}/messages", lateness_s)
    return f"{root}/messages"


def drain_backlog(
    spark: SparkSession,
    source_path: str,
    readings_table: str,
    rejects_table: str,
    checkpoint: str,
    location: str | None = None,
    options: dict | None = None,
) -> None:
    """Ingest whatever arrived since the previous run on ``checkpoint``, then stop.

    Runs ``ingest_stream`` with ``availableNow``: files already committed by
    an earlier run are never read again, and a run with nothing new adds no
    rows. ``location`` creates the tables there if they are missing. Batches
    take at most 1,000 files unless ``options`` says otherwise.
    """
    if location:
        ensure_readings_tables(spark, readings_table, rejects_table, location)
    from telemetra.sources.connectors import read_messages

    source = read_messages(spark, source_path, options=options or {"maxFilesPerTrigger": 1000})
    await_all(ingest_stream(source, readings_table, rejects_table, checkpoint, AVAILABLE_NOW))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; the first failure is raised after all have ended."""
    error = None
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as ex:
            error = error or ex
    if error is not None:
        for q in queries:
            if q.isActive:
                q.stop()
        raise error


def write_snapshots(df: DataFrame, path: str, checkpoint: str, output_mode: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's result into ``path/batch=<id>``.

    A replayed batch rewrites only its own folder, so the output stays exact
    after a restart; readers take the newest version of each key.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def latest_versions(spark: SparkSession, path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The newest written version of each key from ``write_snapshots`` output."""
    from pyspark.sql import Window

    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*columns)


def arrival_window_counts(source: DataFrame, minutes: int = 10) -> DataFrame:
    """Messages, accepted and rejected per tumbling arrival window (UTC-aligned).

    No row is ever late: the state is one small row per window, so all windows
    stay open and the order of arrival files does not matter.
    """
    parsed = ingest.parse_readings(source)
    rejected = F.col("reject_reason").isNotNull()
    agg = parsed.groupBy(F.window("received_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum((~rejected).cast("long")).alias("accepted"),
        F.sum(rejected.cast("long")).alias("rejected"),
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages", "accepted", "rejected")


def device_last_seen(source: DataFrame) -> DataFrame:
    """Per device: last arrival, what it last reported, and its accepted rows.

    A struct maximum ranks by arrival, then device time, temperature and
    humidity (NaN highest), and aggregates partially per task.
    """
    acc = ingest.conform_readings(ingest.parse_readings(source), keep=("received_at",))
    agg = acc.groupBy("pi_id").agg(
        F.max(F.struct("received_at", "datetime_fetched", "temperature", "humidity")).alias("_l"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select(
        "pi_id",
        F.col("_l.received_at").alias("last_received_at"),
        F.col("_l.datetime_fetched").alias("last_datetime_fetched"),
        F.col("_l.temperature").alias("last_temperature"),
        F.col("_l.humidity").alias("last_humidity"),
        "messages",
    )


def silent_devices(source: DataFrame, out_path: str, checkpoint: str, silence_s: float = 600.0, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps what ``silences`` needs under ``out_path``
    to tell when a device sent no accepted message for ``silence_s``."""
    acc = ingest.conform_readings(ingest.parse_readings(source), keep=("received_at",))
    return write_snapshots(arrival_spans(acc, silence_s), out_path, checkpoint, "update", trigger)
