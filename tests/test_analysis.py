"""Analysis jobs checked against brute-force Python versions."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from telemetra.operators import quality, timeseries, transport
from telemetra.plans import analytics
from telemetra.plans import transport as transport_plans
from telemetra.plans.common import accepted_messages
from telemetra.sources.tables import read_table
from telemetra.streaming.horizon import drop_repeats
from tests.oracle import duck, same_rows


def _clean_pdf(spark, tables):
    return quality.clean_readings(read_table(spark, tables, "readings")).toPandas()


def test_resample_matches_brute_force(spark, odd_dir):
    clean = _clean_pdf(spark, odd_dir)
    got = timeseries.resample_minute_grid(quality.clean_readings(read_table(spark, odd_dir, "readings"))).toPandas()
    want = []
    clean["minute"] = clean["datetime_fetched"].dt.floor("min")
    for pid, g in clean.groupby("pi_id"):
        obs = g.groupby("minute").agg(f=("temperature", "mean"), h=("humidity", "mean")).sort_index()
        mins = list(obs.index)
        for i, m in enumerate(mins):
            want.append((pid, m, obs.f.iloc[i], obs.h.iloc[i], False))
            if i + 1 < len(mins):
                nm = mins[i + 1]
                missing = int((nm - m) / pd.Timedelta(minutes=1)) - 1
                for k in range(1, missing + 1):
                    t = m + pd.Timedelta(minutes=k)
                    if missing <= 10:
                        fr = k / (missing + 1)
                        want.append((pid, t, obs.f.iloc[i] + (obs.f.iloc[i + 1] - obs.f.iloc[i]) * fr,
                                     obs.h.iloc[i] + (obs.h.iloc[i + 1] - obs.h.iloc[i]) * fr, True))
                    else:
                        want.append((pid, t, None, None, None))
    assert len(got) == len(want)
    g = {(r.pi_id, r.minute): r for r in got.itertuples()}
    for pid, m, f, h, filled in want:
        r = g[(pid, m)]
        if filled is None:
            assert pd.isna(r.mean_f) and pd.isna(r.filled)
        else:
            assert bool(r.filled) == filled
            assert r.mean_f == pytest.approx(f, rel=1e-12) and r.mean_rh == pytest.approx(h, rel=1e-12)


def test_exact_lower_median_with_ties_and_a_hot_key(spark):
    rng = np.random.default_rng(3)
    hot = np.round(rng.normal(0, 5, 30001), 1)  # many ties, one hot key
    rows = [("hot", float(v)) for v in hot] + [("small", float(v)) for v in [5.0, 1.0, 3.0, 2.0]] + [("one", 7.0)]
    rows += [("equal", 2.5)] * 60_000
    df = spark.createDataFrame(rows, "k string, v double")
    got = {
        r.k: (r.n, r.value_at_rank)
        for r in transport.exact_rank_value(df, ["k"], "v", F.ceil(F.col("n") / 2)).collect()
    }
    for key, vals in (("hot", sorted(hot)), ("small", [1.0, 2.0, 3.0, 5.0]), ("one", [7.0]), ("equal", [2.5] * 60_000)):
        n = len(vals)
        assert got[key] == (n, float(vals[math.ceil(n / 2) - 1]))


def test_clock_skew_median_matches_pandas(spark, odd_dir):
    acc = accepted_messages(spark, odd_dir)
    got = {r.pi_id: r for r in transport.device_clock_skew(acc).collect()}
    pdf = acc.select(
        "msg_id", F.unix_micros("received_at").alias("r"), F.unix_micros("publish_time").alias("p"),
        F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), "datetime_fetched").alias("d"),
        "pi_id",
    ).toPandas()
    pdf = pdf.sort_values(["msg_id", "r", "p"]).groupby("msg_id").head(1)
    pdf["skew"] = (pdf.d - pdf.p) / 1e6
    assert set(got) == set(pdf.pi_id.dropna().unique())
    for pid, g in pdf.groupby("pi_id"):
        v = sorted(g["skew"])
        r = got[pid]
        assert r.messages == len(v)
        assert r.median_skew_s == pytest.approx(v[math.ceil(len(v) / 2) - 1], abs=1e-6)
        assert r.min_skew_s == pytest.approx(v[0], abs=1e-6) and r.max_skew_s == pytest.approx(v[-1], abs=1e-6)


def _rank_ok(values, q, got, slack=0.01):
    v = sorted(values)
    n = len(v)
    target = math.ceil(q * n)
    lo, hi = target - slack * n, target + slack * n
    ranks = [i + 1 for i, x in enumerate(v) if x == got]
    return any(lo <= r <= hi for r in ranks)


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = analytics.approx_temperature_quantiles(spark, odd_dir).collect()
    clean = _clean_pdf(spark, odd_dir)
    for r in got:
        g = clean[clean.pi_id == r.pi_id]
        assert r.readings == len(g)
        for q, t, h in ((0.05, r.p05_f, r.p05_rh), (0.5, r.p50_f, r.p50_rh), (0.95, r.p95_f, r.p95_rh)):
            assert _rank_ok(g.temperature, q, t) and _rank_ok(g.humidity, q, h)


def test_latency_quantiles_within_rank_error(spark, odd_dir):
    got = {r.publish_date: r for r in transport_plans.delivery_latency_quantiles(spark, odd_dir).collect()}
    m = read_table(spark, odd_dir, "messages").groupBy("msg_id").agg(
        F.min("publish_time").alias("p"), F.min("received_at").alias("r")
    ).select(
        F.to_date(F.from_utc_timestamp(F.col("p"), "UTC")).alias("d0"),
        ((F.unix_micros("r") - F.unix_micros("p")) / 1e6).alias("lat"),
        F.unix_micros("p").alias("pu"),
    ).toPandas()
    m["d"] = pd.to_datetime(m.pu, unit="us").dt.date
    for d, g in m.groupby("d"):
        r = got[d]
        assert r.messages == len(g) and r.max_s == pytest.approx(g.lat.max())
        for q, val in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert _rank_ok(g.lat, q, val)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_devices_close_to_exact(spark, data_root, which):
    mid_dir = f"{data_root}/{which}"
    rows = analytics.approx_active_devices(spark, mid_dir).collect()
    got = {(r.source, r.day): r.approx_devices for r in rows}
    assert len(got) == len(rows)
    readings = read_table(spark, mid_dir, "readings").filter("pi_id is not null")
    per_day = readings.filter("datetime_fetched is not null").groupBy(F.to_date("datetime_fetched").alias("d"))
    exact = {("readings", r.d): r.n for r in per_day.agg(F.count_distinct("pi_id").alias("n")).collect()}
    exact[("readings", None)] = readings.select("pi_id").distinct().count()
    acc = accepted_messages(spark, mid_dir).filter("pi_id is not null")
    day = F.date_from_unix_date((F.unix_micros("received_at") / 86400000000).cast("long").cast("int"))
    exact.update({("messages", r.d): r.n for r in acc.groupBy(day.alias("d")).agg(F.count_distinct("pi_id").alias("n")).collect()})
    exact[("messages", None)] = acc.select("pi_id").distinct().count()
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_horizon_dedup_matches_greedy(spark):
    base = dt.datetime(2026, 10, 1)
    # Arrival times in seconds per key, made up to cover repeats at, inside and beyond the horizon.
    times = {"a": [0, 10, 3600, 3601, 7300, 7300], "b": [5], "c": [0, 0, 0], "d": [100, 3700, 3701, 9000]}
    rows = [(k, float("nan") if k == "c" else 1.0, base + dt.timedelta(seconds=s)) for k, ts in times.items() for s in ts]
    df = spark.createDataFrame(rows, "k string, v double, received_at timestamp")
    got = defaultdict(list)
    for r in drop_repeats(df, ["k", "v"], "received_at", 3600).collect():
        got[r.k].append(int((r.received_at - base).total_seconds()))
    want = {}
    for k, ts in times.items():
        kept, last = [], None
        for s in sorted(ts):
            if last is None or s - last > 3600:
                kept.append(s)
                last = s
        want[k] = kept
    assert {k: sorted(v) for k, v in got.items()} == want


def test_drop_redeliveries_counts(spark, odd_dir):
    out = transport_plans.drop_redeliveries(spark, odd_dir)
    acc = accepted_messages(spark, odd_dir)
    assert out.agg(F.sum("copies")).first()[0] == acc.count()
    assert out.count() == acc.select("datetime_fetched", "temperature", "humidity", "pi_id").distinct().count()


def test_repost_rate_identities(spark, odd_dir):
    acc = accepted_messages(spark, odd_dir).toPandas()
    got = {r.pi_id: r for r in transport_plans.repost_rate_by_device(spark, odd_dir).collect()}
    for pid, g in acc.groupby("pi_id"):
        r = got[pid]
        assert r.rows == len(g) and r.msg_ids == g.msg_id.nunique()
        assert r.payloads == g.payload.map(bytes).nunique()
        assert r.repeat_share == pytest.approx((r.rows - r.payloads) / r.rows)


def test_reject_summary_shares_sum_to_one(spark, odd_dir):
    s = transport_plans.reject_reason_summary(spark, odd_dir)
    for r in s.groupBy("received_date").agg(F.sum("share").alias("t"), F.sum("messages").alias("m")).collect():
        assert r.t == pytest.approx(1.0)
    assert s.agg(F.sum("messages")).first()[0] == read_table(spark, odd_dir, "messages").count()


def test_id_variants_brute_force(spark, odd_dir):
    pdf = read_table(spark, odd_dir, "readings").select("pi_id").toPandas().dropna()
    counts = pdf.pi_id.value_counts()
    norm = defaultdict(set)
    for pid in counts.index:
        norm[pid.strip().lower()].add(pid)
    want = {(n, p, int(counts[p]), len(s)) for n, s in norm.items() if len(s) >= 2 for p in s}
    got = {tuple(r) for r in quality.device_id_variants(read_table(spark, odd_dir, "readings")).collect()}
    assert got == want


def test_top_devices_order(spark, odd_dir):
    got = analytics.top_devices_by_mean_temperature(spark, odd_dir, k=5).collect()
    clean = _clean_pdf(spark, odd_dir)
    agg = clean.groupby("pi_id").agg(readings=("temperature", "size"), mean_f=("temperature", "mean")).reset_index()
    agg["key"] = agg.pi_id.map(lambda s: s.encode())
    agg = agg.sort_values(["mean_f", "readings", "key"], ascending=[False, False, True]).head(5)
    assert [r.pi_id for r in got] == list(agg.pi_id) and [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_latest_reading_matches_sql(spark, odd_dir):
    df = analytics.latest_reading_per_device(spark, odd_dir)
    cols, want = duck(odd_dir, analytics.LATEST_READING_PER_DEVICE_SQL)
    assert df.columns == cols
    ok, why = same_rows([tuple(r) for r in df.collect()], want)
    assert ok, why


def test_neighbours_across_hours_and_days_with_a_hot_device(spark):
    rng = random.Random(11)
    start = dt.datetime(2026, 8, 1)
    # Made-up readings: one device reports for days, often right at the change of an hour; others rarely.
    seconds = [rng.randrange(400_000) for _ in range(4000)] + [3600 * i + d for i in range(100) for d in (-600, -1, 0, 1, 599)]
    rows = [("hot", s) for s in seconds if s >= 0] + [(k, rng.randrange(400_000)) for k in "abc" for _ in range(4)]
    rows = [(k, start + dt.timedelta(seconds=s), rng.uniform(0, 90), 50.0) for k, s in dict.fromkeys(rows)]
    df = spark.createDataFrame(rows, "pi_id string, datetime_fetched timestamp_ntz, temperature double, humidity double")
    for within_s in (600, 5000):
        want = []
        for key in ("hot", "a", "b", "c"):
            own = sorted(r[1:] for r in rows if r[0] == key)
            for (t0, f0, _), (t1, f1, _) in zip(own, own[1:]):
                if (t1 - t0).total_seconds() <= within_s and abs(f1 - f0) > 18:
                    want.append((key, t0, t1, f0, f1, f1 - f0))
        assert sorted(map(tuple, timeseries.temperature_jumps(df, within_s=within_s).collect())) == sorted(want)
    minutes = {(k, t.replace(second=0)) for k, t, _, _ in rows}
    for r in timeseries.resample_minute_grid(df).groupBy("pi_id").agg(
        F.count("*").alias("n"), F.count_distinct("minute").alias("minutes"), F.sum(F.expr("int(NOT filled)")).alias("seen")
    ).collect():
        own = [t for k, t in minutes if k == r.pi_id]
        assert r.n == r.minutes == (max(own) - min(own)).total_seconds() // 60 + 1 and r.seen == len(own)


def test_reconcile_counts_multiset_differences(spark):
    t = dt.datetime(2026, 7, 1, 10, 0, 0)
    # Made-up readings: one landed once of two copies, one never landed, one landed without a message.
    a, b, c = (t, 70.0, 40.0, "x"), (t, float("nan"), 41.0, "x"), (t, 71.0, 42.0, None)
    expected = spark.createDataFrame([a, a, b], "datetime_fetched timestamp_ntz, temperature double, humidity double, pi_id string")
    landed = spark.createDataFrame([a, c], expected.schema)
    got = {(r.pi_id,): (r.expected_rows, r.landed_rows, r.missing_rows, r.unexpected_rows) for r in quality.reconcile(expected, landed).collect()}
    assert got == {("x",): (3, 1, 2, 0), (None,): (0, 1, 0, 1)}


def test_top_devices_date_range(spark, mid_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    got = analytics.top_devices_by_mean_temperature(spark, mid_dir, k=5, start="2026-08-01", end="2026-08-31")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(datetime_fetched" in plan
    c = _clean_pdf(spark, mid_dir)
    c = c[(c.datetime_fetched >= "2026-08-01") & (c.datetime_fetched < "2026-09-01")]
    agg = c.groupby("pi_id").agg(readings=("temperature", "size"), mean_f=("temperature", "mean")).reset_index()
    agg["key"] = agg.pi_id.map(lambda s: s.encode())
    agg = agg.sort_values(["mean_f", "readings", "key"], ascending=[False, False, True]).head(5)
    assert [r.pi_id for r in got.collect()] == list(agg.pi_id)


def test_plausible_filter_agrees_with_reasons(spark, odd_dir):
    r = read_table(spark, odd_dir, "readings")
    a = quality.plausible(r)
    b = quality.implausible_reason(r).filter("reason is null").drop("reason")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = quality.clean_readings(r)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(temperature" in plan


def test_completeness_is_zone_free(spark):
    from telemetra.operators import fleet

    # Made-up readings in the hour a daylight-saving zone skips, and the hour after it.
    rows = [(dt.datetime(2026, 3, 8, 2, 30, 0), 70.0, 40.0, "x"), (dt.datetime(2026, 3, 8, 3, 30, 0), 70.0, 40.0, "x")]
    # A second report in a slot does not count.
    rows.append((dt.datetime(2026, 3, 8, 3, 30, 29), 70.0, 40.0, "x"))
    df = spark.createDataFrame(rows, "datetime_fetched timestamp_ntz, temperature double, humidity double, pi_id string")
    r = fleet.device_daily_completeness(df).collect()[0]
    assert (r.rows, r.slots, r.expected) == (3, 2, 2880)


def test_gaps_across_a_skipped_hour_use_wall_clock_seconds(spark):
    # Made-up device times around the hour a daylight-saving zone skips (the session zone has one).
    rows = [(dt.datetime(2026, 3, 8, 1, 59, 0), 70.0, 40.0, "x"), (dt.datetime(2026, 3, 8, 2, 30, 0), 70.0, 40.0, "x"),
            (dt.datetime(2026, 3, 8, 3, 10, 0), 70.0, 40.0, "x")]
    df = spark.createDataFrame(rows, "datetime_fetched timestamp_ntz, temperature double, humidity double, pi_id string")
    got = sorted(r.gap_s for r in timeseries.reporting_gaps(df, 300).collect())
    assert got == [1860, 2400]
