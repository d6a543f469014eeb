"""Fleet summaries over the readings table: per device, per day, per hour.

Every summary is a grouped aggregate with a map-side partial step, so a hot
device id is pre-aggregated in each task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions import psychrometry as ps
from telemetra.functions.timecols import MICROS_PER_SECOND, wall_date, wall_floor, wall_hour


def device_daily_summary(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy("pi_id", wall_date(F.col("datetime_fetched")).alias("reading_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temperature").alias("min_f"),
            F.max("temperature").alias("max_f"),
            F.avg("temperature").alias("mean_f"),
            F.min("humidity").alias("min_rh"),
            F.max("humidity").alias("max_rh"),
            F.avg("humidity").alias("mean_rh"),
            F.min("datetime_fetched").alias("first_at"),
            F.max("datetime_fetched").alias("last_at"),
        )
    )


def hourly_device_averages(clean: DataFrame) -> DataFrame:
    """Hourly tumbling-window means per device of Celsius, humidity and dew point."""
    c = ps.celsius(F.col("temperature"))
    dew = ps.dew_point(c, F.col("humidity"))
    return (
        clean.withColumn("_c", c)
        .withColumn("_dew", dew)
        .groupBy("pi_id", wall_hour(F.col("datetime_fetched")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("_c").alias("mean_c"),
            F.avg("humidity").alias("mean_rh"),
            F.avg("_dew").alias("mean_dew_point_c"),
        )
    )


def latest_reading_per_device(readings: DataFrame) -> DataFrame:
    """The latest reading of each device by device time.

    Ties at that time go to the highest temperature, then humidity: a struct
    maximum orders nulls lowest and NaN above every number, which is exactly
    the tie rule, and it aggregates partially per task.
    """
    rows = readings.filter(F.col("pi_id").isNotNull() & F.col("datetime_fetched").isNotNull())
    agg = rows.groupBy("pi_id").agg(
        F.max(F.struct("datetime_fetched", "temperature", "humidity")).alias("_last"),
        F.count(F.lit(1)).alias("readings"),
    )
    return agg.select(
        "pi_id",
        F.col("_last.datetime_fetched").alias("datetime_fetched"),
        F.col("_last.temperature").alias("temperature"),
        F.col("_last.humidity").alias("humidity"),
        "readings",
    )


def fleet_daily_active_devices(readings: DataFrame) -> DataFrame:
    """Exact devices, rows and distinct rows per day of device time."""
    day = wall_date(F.col("datetime_fetched"))
    per_row = (
        readings.filter(F.col("datetime_fetched").isNotNull())
        .groupBy(day.alias("reading_date"), "datetime_fetched", "temperature", "humidity", "pi_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_row.groupBy("reading_date").agg(
        F.count_distinct("pi_id").alias("devices"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def approx_distinct_by_day(df: DataFrame, day, source: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct ``pi_id`` per day plus an all-days row (day null).

    One HLL sketch per day is built in a single pass; the all-days figure
    unions those sketches instead of rescanning. With 2^14 buckets the
    relative standard error is under 1 %, and small counts stay in the
    sketch's exact list mode. The sketch skips empty strings, so ids are
    prefixed with one character to count the empty id too.
    """
    daily = df.filter(F.col("pi_id").isNotNull()).groupBy(day.alias("day")).agg(
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("pi_id")), lg_k).alias("_sk")
    )
    # Rows without a day count only in the all-days figure; the null day is
    # reserved for that row.
    total = daily.agg(F.hll_union_agg("_sk").alias("_sk")).select(F.lit(None).cast("date").alias("day"), "_sk")
    both = daily.filter(F.col("day").isNotNull()).unionByName(total)
    return both.select(
        F.lit(source).alias("source"), "day", F.hll_sketch_estimate("_sk").cast("bigint").alias("approx_devices")
    )


def top_devices_by_mean_temperature(clean: DataFrame, k: int = 10, start=None, end=None) -> DataFrame:
    """The k devices with the highest mean temperature over a date range.

    Ties go to more readings, then to the id in binary order. ``start`` and
    ``end`` are inclusive dates of device time. The final sort is a top-k
    (per-task heaps merged on one node), never a full sort.
    """
    rows = clean
    t = F.col("datetime_fetched")
    # A half-open range on the raw column reaches the Parquet scan as a pushed
    # filter (and prunes day partitions); a predicate on to_date(t) would not.
    if start is not None:
        rows = rows.filter(t >= F.to_timestamp_ntz(F.lit(str(start))))
    if end is not None:
        rows = rows.filter(t < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz"))
    per = rows.groupBy("pi_id").agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_f"))
    order = [F.col("mean_f").desc(), F.col("readings").desc(), F.col("pi_id").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pi_id", "readings", "mean_f")


def device_daily_completeness(readings: DataFrame, interval_s: int = 30) -> DataFrame:
    """Per device and day of device time: how many of the day's slots of
    ``interval_s`` seconds, one for each report of a board, have a reading.

    ``coverage`` is their share. Several reports in one slot count once, so
    they do not make up for a missing one. Rows without an id or time are left out.
    """
    t = F.col("datetime_fetched")
    rows = readings.filter(F.col("pi_id").isNotNull() & t.isNotNull())
    per = rows.groupBy("pi_id", wall_date(t).alias("reading_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(wall_floor(t, interval_s * MICROS_PER_SECOND)).alias("slots"),
        F.min(t).alias("first_at"),
        F.max(t).alias("last_at"),
    )
    expected = 86400 // interval_s
    return per.select(
        "pi_id", "reading_date", "rows", "slots", F.lit(expected).cast("bigint").alias("expected"),
        (F.col("slots") / F.lit(float(expected))).alias("coverage"), "first_at", "last_at",
    )
