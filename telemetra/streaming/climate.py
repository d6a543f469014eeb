"""Hourly climate and temperature alerts from messages, on true time.

Board clocks drift or were never set, so a reading counts at the moment the
broker first took it, and once however often it was delivered. A late copy may
have been taken earlier than those seen so far, which moves the reading.

Copies of a reading carry the same board time. So each micro-batch keeps its
readings in folders by board day, and only the days it touches are summed up
again; the hourly table adds up the newest sums of all days. Every folder is
named by its micro-batch: one that is run again replaces its own files.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from telemetra.functions.timecols import utc_hour, wall_date
from telemetra.operators import ingest, quality
from telemetra.schema import READING_COLUMNS, READINGS
from telemetra.sources.workspace import make_folder

_FOLDERS = [StructField("batch", LongType()), StructField("board_day", DateType())]
_READINGS = StructType([*READINGS.fields, StructField("published_at", TimestampType()), *_FOLDERS])
_SUMS = StructType(
    [
        StructField("pi_id", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("readings", LongType()),
        *[StructField(name, DoubleType()) for name in ("min_f", "max_f", "sum_f", "sum_rh")],
        *_FOLDERS,
    ]
)


def _once(readings: DataFrame) -> DataFrame:
    """Each distinct reading with the earliest time it was published."""
    return readings.groupBy(*READING_COLUMNS).agg(F.min("published_at").alias("published_at"))


def published_readings(messages: DataFrame) -> DataFrame:
    """Distinct plausible readings of messages, with their first publish time."""
    accepted = ingest.conform_readings(ingest.parse_readings(messages), keep=("publish_time",))
    return _once(quality.plausible(accepted.withColumnRenamed("publish_time", "published_at")))


def _write_days(df: DataFrame, folder: str, batch_id: int) -> None:
    by_day = df.hint("rebalance", "board_day").write.partitionBy("board_day")
    by_day.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def keep_climate(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps readings and hourly sums under ``folder``."""
    spark = messages.sparkSession
    for name in ("readings", "hours"):
        make_folder(spark, f"{folder}/{name}")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = published_readings(batch).withColumn("board_day", wall_date(F.col("datetime_fetched")))
        _write_days(new, f"{folder}/readings", batch_id)
        stored = batch.sparkSession.read.schema(_READINGS).parquet(f"{folder}/readings")
        # At most one row per calendar day; as values they limit the folders read.
        days = [row.board_day for row in stored.filter(F.col("batch") == batch_id).select("board_day").distinct().collect()]
        touched = stored.filter(F.col("board_day").isin(days))
        once = touched.groupBy("board_day", *READING_COLUMNS).agg(F.min("published_at").alias("published_at"))
        sums = once.groupBy("board_day", "pi_id", utc_hour(F.col("published_at")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_f"),
            F.max("temperature").alias("max_f"),
            F.sum("temperature").alias("sum_f"),
            F.sum("humidity").alias("sum_rh"),
        )
        _write_days(sums, f"{folder}/hours", batch_id)

    return (
        messages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(update)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def hourly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table per device as of the last micro-batch."""
    sums = spark.read.schema(_SUMS).parquet(f"{folder}/hours")
    newest = sums.groupBy("board_day").agg(F.max("batch").alias("batch"))
    return sums.join(newest, ["board_day", "batch"]).groupBy("pi_id", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.min("min_f").alias("min_f"),
        F.max("max_f").alias("max_f"),
        (F.sum("sum_f") / F.sum("readings")).alias("mean_f"),
        (F.sum("sum_rh") / F.sum("readings")).alias("mean_rh"),
    )


def kept_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All readings kept so far, each once, with its first publish time."""
    return _once(spark.read.schema(_READINGS).parquet(f"{folder}/readings"))


def temperature_alerts(readings: DataFrame, low_f: float, high_f: float) -> DataFrame:
    """Runs of consecutive readings of a device below ``low_f`` or above
    ``high_f``; ``ended_at`` is null while an alert is open.

    Runs are first found within each minute. Only the first and the last run of
    a minute can go on in another, so no more than two rows a minute are put in
    order per device, however many boards share its id.
    """
    t = F.col("temperature")
    kind = F.when(t < low_f, "low").when(t > high_f, "high").otherwise("in range")
    minute = F.floor(F.unix_micros("published_at") / F.lit(60_000_000))
    within = Window.partitionBy("pi_id", "minute")
    order = within.orderBy("published_at", "temperature")
    rows = readings.select("pi_id", "published_at", "temperature", kind.alias("kind"), minute.alias("minute"))
    changed = F.coalesce(F.col("kind") != F.lag("kind").over(order), F.lit(False))
    rows = rows.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order))
    runs = rows.groupBy("pi_id", "minute", "run", "kind").agg(
        F.min("published_at").alias("started_at"),
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    runs = runs.withColumn("ended_at", F.lead("started_at").over(within.orderBy("run")))
    at_edge = (F.col("run") == 0) | F.col("ended_at").isNull()

    device = Window.partitionBy("pi_id").orderBy("minute", "run")
    goes_on = (F.col("run") == 0) & (F.col("kind") == F.lag("kind").over(device))
    edges = runs.filter(at_edge).select(
        "*",
        F.coalesce("ended_at", F.lead("started_at").over(device)).alias("next_at"),
        (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("begins"),
    )
    joined = edges.withColumn("alert", F.sum("begins").over(device)).groupBy("pi_id", "alert", "kind").agg(
        F.min("started_at").alias("started_at"),
        F.max_by("next_at", "minute").alias("ended_at"),
        F.sum("readings").alias("readings"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    alerts = joined.drop("alert").unionByName(runs.filter(~at_edge).drop("minute", "run"))
    extreme = F.when(F.col("kind") == "low", F.col("lowest")).otherwise(F.col("highest"))
    return alerts.filter("kind != 'in range'").select(
        "pi_id", "kind", "started_at", "ended_at", "readings", extreme.alias("extreme_f")
    )
