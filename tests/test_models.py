"""Forecasts checked on a held-out day; fault flags checked on injected faults."""

import datetime as dt

from pyspark.sql import functions as F

from telemetra.operators import models, quality
from telemetra.schema import READINGS, SENSOR_FRAMES
from telemetra.sources.tables import read_table


def test_forecast_beats_flat_baseline_on_held_out_day(spark, mid_dir):
    clean = quality.clean_readings(read_table(spark, mid_dir, "readings"))
    hourly = models.hourly_means(clean)
    last_day = hourly.agg(F.max("day")).first()[0]
    model_err, flat_err, n = 0.0, 0.0, 0
    for back in range(1, 25):
        cut = last_day - dt.timedelta(days=back)
        target = cut + dt.timedelta(days=1)
        fc = models.forecast_next_day(clean, train_until=cut)
        fc = fc.withColumn("day", F.to_date("hour_start")).withColumn("hod", F.hour("hour_start"))
        fc = fc.filter(F.col("day") == F.lit(target))
        actual = hourly.filter(F.col("day") == F.lit(target)).select("pi_id", "hod", F.col("mean_f").alias("actual"))
        recent = (F.col("day") <= F.lit(cut)) & (F.col("day") > F.lit(cut - dt.timedelta(days=14)))
        flat = hourly.filter(recent).groupBy("pi_id").agg(F.avg("mean_f").alias("flat"))
        r = fc.join(actual, ["pi_id", "hod"]).join(flat, "pi_id").agg(
            F.sum(F.abs(F.col("forecast_f") - F.col("actual"))).alias("model"),
            F.sum(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
            F.count(F.lit(1)).alias("n"),
        ).first()
        if r.n:
            model_err, flat_err, n = model_err + r.model, flat_err + r.flat, n + r.n
    assert n >= 100
    assert model_err / n < flat_err / n


def test_forecast_shape(spark, small_dir):
    clean = quality.clean_readings(read_table(spark, small_dir, "readings"))
    fc = models.forecast_next_day(clean)
    per = fc.groupBy("pi_id").agg(F.count(F.lit(1)).alias("h"), F.count_distinct("hour_start").alias("d")).collect()
    assert per and all(r.h == 24 and r.d == 24 for r in per)
    assert fc.filter(F.col("forecast_f").isNull()).count() == 0


def test_faults_flag_injected_problems(spark):
    base = dt.datetime(2026, 8, 1)
    rows = []
    # Made-up history: ten normal days for two devices, then injected faults.
    for d in range(10):
        for k in range(30):
            t = base + dt.timedelta(days=d, minutes=10 * k)
            rows.append((t, 70.0 + (k % 5) * 0.3 + d * 0.05, 45.0 + (k % 3) * 0.5, "dev-a"))
            rows.append((t, 60.0 + (k % 4) * 0.2, 50.0 + (k % 2) * 0.5, "dev-b"))
    stuck_day = base + dt.timedelta(days=10)
    rows += [(stuck_day + dt.timedelta(minutes=5 * k), 71.0, 44.0, "dev-a") for k in range(30)]
    hot_day = base + dt.timedelta(days=11)
    rows += [(hot_day + dt.timedelta(minutes=5 * k), 120.0 + k * 0.1, 50.0, "dev-b") for k in range(30)]
    junk_day = base + dt.timedelta(days=12)
    rows += [(junk_day + dt.timedelta(minutes=5 * k), 999.0, 999.0, "dev-b") for k in range(10)]
    readings = spark.createDataFrame(rows, READINGS)
    frames = []
    for k in range(20):
        good = bytes.fromhex("683A7C")
        bad = bytes.fromhex("683A7D")
        frames.append((k, "dev-a", [2026, 10, 1, 4, 1, k, 0, 0], 0, bad if k % 2 else good, good, 20.0))
    frames = spark.createDataFrame(frames, SENSOR_FRAMES)
    got = {(r.pi_id, str(r.day), r.kind) for r in models.detect_faults(readings, frames).collect()}
    assert ("dev-a", "2026-08-11", "stuck_sensor") in got
    assert ("dev-b", "2026-08-12", "temperature_outlier") in got
    assert ("dev-b", "2026-08-13", "implausible_values") in got
    assert ("dev-a", "2026-10-01", "crc_errors") in got
    normal = {x for x in got if x[1] < "2026-08-11"}
    assert not normal
