"""Readings tables filled from several sources, and readings brought back."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from telemetra.operators import ingest as rules
from telemetra.operators import wire as boards
from telemetra.plans import ingest, landing, recovery
from telemetra.schema import MESSAGES, PUBLISH_REQUESTS, READING_COLUMNS
from telemetra.sources.tables import read_table, table_path

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _counts(df):
    return Counter(map(str, df.select(*READING_COLUMNS).collect()))


def _copy(spark, source, target, *names):
    for name in names:
        read_table(spark, source, name).coalesce(1).write.parquet(table_path(target, name))


def test_recovered_readings_share_a_table(spark, scratch, odd_dir):
    _copy(spark, odd_dir, scratch, "messages", "publish_requests")
    jobs = (recovery.ingest_request_log, recovery.recover_lost_posts, recovery.salvage_rejects)
    found = [_counts(job(spark, scratch)) for job in jobs]
    assert all(found)
    _, table, _ = landing.lasting_tables(spark, "recovered", scratch)
    assert _counts(spark.table(table)) == sum(found, Counter())
    assert [_counts(job(spark, scratch)) for job in jobs] == found
    assert _counts(spark.table(table)) == sum(found, Counter())
    # A request made up for the test.
    payload = spark.createDataFrame([(b"2024-05-01 10:00:00,70.5,40.0,pi-new",)], "payload binary")
    row = [(-1, T0, 1, 200, boards.pack_envelopes(payload).first().body)]
    spark.createDataFrame(row, PUBLISH_REQUESTS).write.mode("append").parquet(table_path(scratch, "publish_requests"))
    new = _counts(recovery.ingest_request_log(spark, scratch)) - found[0]
    assert sum(new.values()) == 1 and "pi-new" in str(new)
    assert _counts(spark.table(table)) == sum(found, new)


def test_posted_bodies_hold_the_readings(spark, scratch, odd_dir):
    _copy(spark, odd_dir, scratch, "readings", "sensor_frames")
    frames = landing.publish_device_frames(spark, scratch)
    made = boards.frames_to_messages(read_table(spark, scratch, "sensor_frames"))
    ids = Counter(row.sample_id for row in frames.collect())
    assert ids == Counter(row.sample_id for row in made.collect()) and ids
    for bodies, want in (
        (frames, made),
        (landing.replay_readings_to_topic(spark, scratch), read_table(spark, scratch, "readings").dropna("any", subset=["pi_id", "datetime_fetched"])),
    ):
        unpacked = boards.unpack_envelopes(bodies, keep=())
        parsed = rules.parse_readings(unpacked)
        assert parsed.filter("reason IS NOT NULL OR reject_reason IS NOT NULL OR position != 0").isEmpty()
        for name in READING_COLUMNS:
            want = want.filter(F.col(name).isNotNull())
        assert _counts(parsed) == _counts(want.filter(~F.contains("pi_id", F.lit(","))))


def test_posted_bodies_are_ingested(spark, scratch, odd_dir):
    _copy(spark, odd_dir, scratch, "readings", "sensor_frames")
    readings = read_table(spark, scratch, "readings")
    want = _counts(boards.frames_to_messages(read_table(spark, scratch, "sensor_frames")))
    for name in READING_COLUMNS:
        readings = readings.filter(F.col(name).isNotNull())
    want += _counts(readings.filter(~F.contains("pi_id", F.lit(","))))
    assert _counts(landing.publish_and_ingest_samples(spark, scratch)) == want
    assert _counts(landing.publish_and_ingest_samples(spark, scratch)) == want


def test_salvaged_messages(spark):
    # Damaged messages made up for the test, with what can be read from them.
    day = "2024-05-01 10:00:00"
    time = dt.datetime(2024, 5, 1, 10)
    cases = [
        (f"{day},70.5F,40 %,a", (time, 70.5, 40.0, "a")),
        (f"{day}Z,70.5 f ,40,a", (time, 70.5, 40.0, "a")),
        (f"{day}.5-05:00,,40,a", (time.replace(microsecond=500000), None, 40.0, "a")),
        (f"{day}, ,\u00a0,a", (time, None, None, "a")),
        (f"{day},70.5FF,40,a", None),
        (f"{day},70.5%,40,a", None),
        (f"{day},1_0,40,a", None),
        (f"{day} Z,70.5,40,a", None),
        ("2024-02-30 10:00:00Z,70.5,40,a", None),
        (f"{day},70.5F,40", None),
        (None, None),
    ]
    rows = [(i, T0, T0, text and text.encode()) for i, (text, _) in enumerate(cases)]
    rejects = rules.rejects_of(rules.parse_readings(spark.createDataFrame(rows, MESSAGES)))
    got = {r.msg_id: r for r in rules.salvage(rejects).collect()}
    assert len(got) == len(cases)
    for i, (_, want) in enumerate(cases):
        assert got[i].salvaged == (want is not None), i
        assert want is None or tuple(got[i][c] for c in READING_COLUMNS) == want, i


def test_salvage_job_keeps_only_rejected_messages(spark, odd_dir):
    salvaged = recovery.salvage_rejects(spark, odd_dir)
    assert salvaged.filter("reject_reason IS NULL").count() == 0
    ids = ingest.quarantine_rejects(spark, odd_dir).select("msg_id", "reject_reason")
    assert salvaged.select("msg_id", "reject_reason").exceptAll(ids).count() == 0


def test_lost_posts(spark, scratch):
    # Posts made up for the test: delivered at last, refused twice, lost, and not to be read.
    def body(*texts):
        rows = spark.createDataFrame([(t.encode(),) for t in texts], "payload binary")
        data = [r.body[len('{"messages":['):-2] for r in boards.pack_envelopes(rows).collect()]
        return '{"messages":[' + ",".join(data) + "]}"

    a, b, c = (f"2024-05-01 10:00:0{i},70.5,40.0,pi-{i}" for i in range(3))
    requests = [(body(a), 500), (body(a), 200), (body(b, "x", b), 403), (body(b, "x", b), 500), (body(c), None), ("{", 500)]
    rows = [(i, T0 + dt.timedelta(seconds=i), 1, status, text) for i, (text, status) in enumerate(requests)]
    spark.createDataFrame(rows, PUBLISH_REQUESTS).write.parquet(table_path(scratch, "publish_requests"))
    got = recovery.recover_lost_posts(spark, scratch).select("outcome", "position", "pi_id").collect()
    assert sorted(map(tuple, got)) == [("failed", 0, "pi-2"), ("refused", 0, "pi-1"), ("refused", 2, "pi-1")]
