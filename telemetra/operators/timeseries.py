"""Per-device time series: outages, sessions, jumps and a regular minute grid.

All of these need each reading's neighbour in device time. One shared id can
carry a third of all rows, so no window spans a device's readings: windows run
over an hour or a day of a device, or over one row for each of its spans.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_SECOND, wall_floor, wall_micros, wall_minute

HOUR_MICROS = 3_600 * MICROS_PER_SECOND
DAY_MICROS = 24 * HOUR_MICROS


def device_times(readings: DataFrame) -> DataFrame:
    """Distinct (pi_id, datetime_fetched) pairs with both set."""
    return (
        readings.select("pi_id", "datetime_fetched")
        .filter(F.col("pi_id").isNotNull() & F.col("datetime_fetched").isNotNull())
        .distinct()
    )


def _diff_micros(later, earlier):
    return wall_micros(later) - wall_micros(earlier)


def _active_spans(times: DataFrame, gap_s: int) -> DataFrame:
    """First and last time per device and span of ``gap_s`` seconds, the number
    of rows, and the last time before the span (``before``).

    Times inside one span are never more than ``gap_s`` apart, so every gap lies
    between two spans.
    """
    t = F.col("datetime_fetched")
    span = F.floor(wall_micros(t) / F.lit(gap_s * MICROS_PER_SECOND)).alias("span")
    spans = times.groupBy("pi_id", span).agg(
        F.min(t).alias("first"), F.max(t).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    return spans.withColumn("before", F.lag("last").over(Window.partitionBy("pi_id").orderBy("span")))


def _seconds(micros):
    return F.floor(micros / F.lit(MICROS_PER_SECOND)).cast("bigint")


def reporting_gaps(readings: DataFrame, gap_s: int = 300) -> DataFrame:
    """Consecutive reading times of a device more than ``gap_s`` seconds apart
    (one second or more)."""
    times = readings.filter(F.col("pi_id").isNotNull() & F.col("datetime_fetched").isNotNull())
    length = _diff_micros(F.col("first"), F.col("before"))
    return _active_spans(times, gap_s).filter(length > F.lit(gap_s * MICROS_PER_SECOND)).select(
        "pi_id", F.col("before").alias("gap_start"), F.col("first").alias("gap_end"), _seconds(length).alias("gap_s")
    )


def device_uptime_sessions(readings: DataFrame, gap_s: int = 300) -> DataFrame:
    """Each device's history split into sessions at gaps over ``gap_s`` seconds
    (one second or more), with the number of distinct reading times."""
    spans = _active_spans(device_times(readings), gap_s)
    opens = _diff_micros(F.col("first"), F.col("before")) > F.lit(gap_s * MICROS_PER_SECOND)
    number = F.sum(F.coalesce(opens, F.lit(True)).cast("int")).over(Window.partitionBy("pi_id").orderBy("span"))
    sessions = spans.withColumn("session", number).groupBy("pi_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("rows").alias("readings")
    )
    length = _diff_micros(F.col("session_end"), F.col("session_start"))
    return sessions.select("pi_id", "session_start", "session_end", "readings", _seconds(length).alias("duration_s"))


def temperature_jumps(clean: DataFrame, max_jump_f: float = 18.0, within_s: int = 600) -> DataFrame:
    """Readings whose temperature differs by more than ``max_jump_f`` from the
    device's previous reading at most ``within_s`` seconds earlier.

    Readings are compared by device and hour. Those of the last ``within_s``
    seconds of an hour are copied to the next one, where they may be the
    previous reading of its first ones.
    """
    at, within = wall_micros(F.col("datetime_fetched")), within_s * MICROS_PER_SECOND
    width = F.lit(max(HOUR_MICROS, within))
    own, last = F.floor(at / width), F.floor((at + F.lit(within)) / width)
    order = ["datetime_fetched", "temperature", "humidity"]
    spread = clean.select("pi_id", *order, own.alias("own"), F.explode(F.sequence(own, last)).alias("hour"))
    prev = F.lag(F.struct("datetime_fetched", "temperature")).over(Window.partitionBy("pi_id", "hour").orderBy(*order))
    prev_t, prev_f = F.col("prev.datetime_fetched"), F.col("prev.temperature")
    near = _diff_micros(F.col("datetime_fetched"), prev_t) <= F.lit(within)
    jump = F.col("temperature") - prev_f
    found = spread.withColumn("prev", prev).filter((F.col("hour") == F.col("own")) & near & (F.abs(jump) > F.lit(max_jump_f)))
    return found.select(
        "pi_id", prev_t.alias("prev_at"), "datetime_fetched", prev_f.alias("prev_f"), "temperature", jump.alias("jump_f")
    )


def resample_minute_grid(clean: DataFrame, max_fill_min: int = 10, chunk_minutes: int = 1440) -> DataFrame:
    """Every minute from each device's first to last reading minute.

    Observed minutes carry their means (``filled`` false). Missing runs of at
    most ``max_fill_min`` minutes are interpolated linearly in time
    (``filled`` true); longer runs give null values and null ``filled``. Long
    runs are cut into chunks of ``chunk_minutes`` and spread over tasks
    before they are expanded, so a device with a years-long hole does not
    expand in one task. The minute that follows is looked up within each day;
    the last one of a day is followed by the first of the device's next day.
    """
    minute_us = 60 * MICROS_PER_SECOND
    obs = clean.groupBy("pi_id", wall_minute(F.col("datetime_fetched")).alias("minute")).agg(
        F.avg("temperature").alias("mean_f"), F.avg("humidity").alias("mean_rh")
    )
    m = F.col("minute")
    observed = obs.withColumn("filled", F.lit(False))

    row = F.struct("minute", "mean_f", "mean_rh")
    placed = obs.select("pi_id", wall_floor(m, DAY_MICROS).alias("day"), row.alias("row"))
    within = F.lead("row").over(Window.partitionBy("pi_id", "day").orderBy("row.minute"))
    days = placed.groupBy("pi_id", "day").agg(F.min("row").alias("first"), F.max("row").alias("row"))
    across = F.lead("first").over(Window.partitionBy("pi_id").orderBy("day"))
    steps = placed.select("pi_id", "row", within.alias("next")).union(days.select("pi_id", "row", across.alias("next")))

    missing = (F.floor((wall_micros(F.col("next.minute")) - wall_micros(F.col("row.minute"))) / F.lit(minute_us)) - 1).cast("bigint")
    holes = steps.select(
        "pi_id", "row.*", F.col("next.mean_f").alias("nf"), F.col("next.mean_rh").alias("nrh"), missing.alias("missing")
    ).filter(F.col("missing") > 0)

    short = holes.filter(F.col("missing") <= max_fill_min)
    k = F.col("k")
    frac = k / (F.col("missing") + 1)
    fills = short.select(
        "pi_id", "minute", "mean_f", "mean_rh", "nf", "nrh", "missing",
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("missing"))).alias("k"),
    ).select(
        "pi_id",
        F.timestamp_add("MINUTE", k, m).alias("minute"),
        (F.col("mean_f") + (F.col("nf") - F.col("mean_f")) * frac).alias("mean_f"),
        (F.col("mean_rh") + (F.col("nrh") - F.col("mean_rh")) * frac).alias("mean_rh"),
        F.lit(True).alias("filled"),
    )

    long_ = holes.filter(F.col("missing") > max_fill_min)
    n_chunks = F.floor((F.col("missing") - 1) / F.lit(chunk_minutes)).cast("bigint")
    chunks = long_.select(
        "pi_id", "minute", "missing", F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks)).alias("c")
    ).repartition("pi_id", "minute", "c")
    lo = F.timestamp_add("MINUTE", F.col("c") * chunk_minutes + 1, m)
    hi = F.timestamp_add("MINUTE", F.least(F.col("missing"), (F.col("c") + 1) * chunk_minutes), m)
    empty = chunks.select(
        "pi_id",
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MINUTE"))).alias("minute"),
        F.lit(None).cast("double").alias("mean_f"),
        F.lit(None).cast("double").alias("mean_rh"),
        F.lit(None).cast("boolean").alias("filled"),
    )
    return observed.unionByName(fills).unionByName(empty)
