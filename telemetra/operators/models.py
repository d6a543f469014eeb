"""Per-device models learned from history: hourly forecasts and fault flags.

Both are built from grouped aggregates over device-hours and device-days,
so their inputs shrink to one row per device-hour before any modelling and
a device with many boards behind one id costs no more than its hours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import psychrometry as ps
from telemetra.functions.timecols import wall_date
from telemetra.operators import quality
from telemetra.schema import READING_COLUMNS


def hourly_means(clean: DataFrame) -> DataFrame:
    """Mean temperature per device, date and hour of day."""
    t = F.col("datetime_fetched")
    return clean.groupBy("pi_id", wall_date(t).alias("day"), F.hour(t).alias("hod")).agg(
        F.avg("temperature").alias("mean_f"), F.count(F.lit(1)).alias("n")
    )


def forecast_next_day(
    clean: DataFrame,
    decay: float = 0.8,
    train_until=None,
) -> DataFrame:
    """Hourly mean temperature forecast for the day after each device's last day.

    The model is a level plus an hour-of-day profile, both weighted towards
    recent days (weight ``decay ** age_days``): level = weighted mean of daily means; profile[h] = weighted mean of
    (hourly mean - that day's mean) at hour h. Hours without a profile use
    the level. ``train_until`` (a date) cuts the history, for held-out checks.
    """
    h = hourly_means(clean)
    if train_until is not None:
        h = h.filter(F.col("day") <= F.lit(train_until).cast("date"))
    last = h.groupBy("pi_id").agg(F.max("day").alias("last_day"))
    h = h.join(last, "pi_id").withColumn("age", F.datediff("last_day", "day"))
    h = h.withColumn("w", F.pow(F.lit(decay), F.col("age")))
    daily = h.groupBy("pi_id", "day", "age", "w").agg(F.avg("mean_f").alias("day_f"))
    level = daily.groupBy("pi_id").agg(
        (F.sum(F.col("w") * F.col("day_f")) / F.sum("w")).alias("level_f"),
        F.count(F.lit(1)).alias("train_days"),
    )
    dev = h.join(daily.select("pi_id", "day", "day_f"), ["pi_id", "day"])
    profile = dev.groupBy("pi_id", "hod").agg(
        (F.sum(F.col("w") * (F.col("mean_f") - F.col("day_f"))) / F.sum("w")).alias("offset_f")
    )
    hours = level.join(last, "pi_id").select(
        "pi_id", "level_f", "train_days", F.date_add("last_day", 1).alias("day"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"),
    )
    out = hours.join(profile, ["pi_id", "hod"], "left")
    forecast_f = F.col("level_f") + F.coalesce(F.col("offset_f"), F.lit(0.0))
    return out.select(
        "pi_id",
        F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hod"), F.lit(0), F.lit(0)).alias(
            "hour_start"
        ),
        forecast_f.alias("forecast_f"),
        ps.celsius(forecast_f).alias("forecast_c"),
        "train_days",
    )


FAULT_KINDS = ("crc_errors", "implausible_values", "stuck_sensor", "temperature_outlier", "humidity_outlier")


def _robust(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Median and median absolute deviation of ``value`` per key."""
    med = df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, 1000).alias(f"{prefix}_med"))
    dev = df.join(med, keys).withColumn("_ad", F.abs(F.col(value) - F.col(f"{prefix}_med")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_ad", 0.5, 1000).alias(f"{prefix}_mad"))
    return med.join(mad, keys)


def detect_faults(
    readings: DataFrame,
    frames: DataFrame,
    z_limit: float = 6.0,
    crc_share_limit: float = 0.2,
    implausible_share_limit: float = 0.2,
) -> DataFrame:
    """Device-days whose data look faulty, with the kind of fault and a score.

    Normal behaviour is learned per device from its own days: the median and
    median absolute deviation of daily mean temperature and humidity. A day
    is flagged as ``temperature_outlier``/``humidity_outlier`` when its robust
    z-score exceeds ``z_limit``; ``stuck_sensor`` when all of several distinct
    clean readings of a day show one temperature and one humidity;
    ``implausible_values`` when the share of distinct readings no sensor could
    produce exceeds ``implausible_share_limit``; ``crc_errors`` when the share
    of corrupt frames exceeds ``crc_share_limit``. ``samples`` tells on how many
    readings or frames of the day a fault rests, from ``started_at`` to
    ``ended_at``; few are weak evidence.
    """
    t = F.col("datetime_fetched")
    r = quality.implausible_reason(readings.select(*READING_COLUMNS).distinct()).filter(F.col("pi_id").isNotNull() & t.isNotNull())
    day = wall_date(t)
    bad = F.col("reason").isNotNull() & (F.col("reason") != "null_value")
    clean_t = F.when(F.col("reason").isNull(), F.col("temperature"))
    clean_rh = F.when(F.col("reason").isNull(), F.col("humidity"))
    per_day = r.groupBy("pi_id", day.alias("day")).agg(
        F.min(t).alias("started_at"),
        F.max(t).alias("ended_at"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(bad.cast("int")).alias("implausible"),
        F.avg(clean_t).alias("mean_f"),
        F.avg(clean_rh).alias("mean_rh"),
        F.sum(F.col("reason").isNull().cast("int")).alias("clean_rows"),
        F.min(clean_t).alias("min_temperature"),
        F.max(clean_t).alias("max_temperature"),
        F.min(clean_rh).alias("min_humidity"),
        F.max(clean_rh).alias("max_humidity"),
    )
    base_t = _robust(per_day.filter(F.col("mean_f").isNotNull()), ["pi_id"], "mean_f", "t")
    base_h = _robust(per_day.filter(F.col("mean_rh").isNotNull()), ["pi_id"], "mean_rh", "h")
    feat = per_day.join(base_t, "pi_id", "left").join(base_h, "pi_id", "left")
    # 1.4826 scales the MAD to a standard deviation for normal data; a floor keeps flat series sane.
    zt = F.abs(F.col("mean_f") - F.col("t_med")) / (F.greatest(F.col("t_mad"), F.lit(0.05)) * 1.4826)
    zh = F.abs(F.col("mean_rh") - F.col("h_med")) / (F.greatest(F.col("h_mad"), F.lit(0.05)) * 1.4826)
    clean_rows = F.col("clean_rows").alias("samples")
    imp_share = F.col("implausible") / F.col("rows")
    flags = feat.select(
        "pi_id",
        "day",
        "started_at",
        "ended_at",
        F.array(
            F.when(
                imp_share > implausible_share_limit,
                F.struct(F.lit("implausible_values").alias("kind"), imp_share.alias("score"), F.col("rows").alias("samples")),
            ),
            F.when(
                (F.col("clean_rows") > 1) & (F.col("min_temperature") == F.col("max_temperature"))
                & (F.col("min_humidity") == F.col("max_humidity")),
                F.struct(F.lit("stuck_sensor").alias("kind"), F.col("clean_rows").cast("double").alias("score"), clean_rows),
            ),
            F.when(zt > z_limit, F.struct(F.lit("temperature_outlier").alias("kind"), zt.alias("score"), clean_rows)),
            F.when(zh > z_limit, F.struct(F.lit("humidity_outlier").alias("kind"), zh.alias("score"), clean_rows)),
        ).alias("_f"),
    )
    reading_flags = flags.select("pi_id", "day", "started_at", "ended_at", F.explode("_f").alias("f")).filter(F.col("f").isNotNull())

    fr = frames.dropDuplicates(["sample_id"])
    from telemetra.operators import measurements as m
    from telemetra.operators import wire

    fr = m.validate_frames(wire.stamp_samples(fr)).filter(F.col("sampled_at").isNotNull())
    corrupt = ~(F.coalesce(F.col("temp_ok"), F.lit(False)) & F.coalesce(F.col("rh_ok"), F.lit(False)))
    crc = fr.groupBy("pi_id", F.to_date("sampled_at").alias("day")).agg(
        F.min("sampled_at").alias("started_at"),
        F.max("sampled_at").alias("ended_at"),
        F.avg(corrupt.cast("double")).alias("share"),
        F.count(F.lit(1)).alias("samples"),
    )
    crc_flags = crc.filter(F.col("share") > crc_share_limit).select(
        "pi_id", "day", "started_at", "ended_at", F.struct(F.lit("crc_errors").alias("kind"), F.col("share").alias("score"), "samples").alias("f")
    )
    out = reading_flags.unionByName(crc_flags)
    return out.select("pi_id", "day", "f.kind", "started_at", "ended_at", "f.samples", "f.score")


