"""Climate kept by a stream, and compaction of the table it lands in."""

import datetime as dt
import uuid
from collections import Counter

import pytest

from telemetra.schema import MESSAGES, READING_COLUMNS
from telemetra.streaming import climate, compaction, jobs

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _rows(df):
    return Counter(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


def test_alerts_by_hand(spark):
    # Temperatures made up for the test, by seconds after the start.
    series = [(0, 20.0), (10, 32.0), (20, 31.0), (30, 99.0), (30, 30.0), (50, 10.0), (70, 31.0), (500, 5.0), (501, 95.0),
              (502, 96.0), (900, 97.0)]
    rows = [(T0, t, 40.0, "a", T0 + dt.timedelta(seconds=s)) for s, t in series]
    schema = "datetime_fetched timestamp_ntz, temperature double, humidity double, pi_id string, published_at timestamp"
    got = climate.temperature_alerts(spark.createDataFrame(rows, schema), 32.0, 95.0).collect()

    def at(seconds):
        return seconds if seconds is None else T0 + dt.timedelta(seconds=seconds)

    want = [("low", 0, 10, 1, 20.0), ("low", 20, 30, 2, 30.0), ("high", 30, 50, 1, 99.0), ("low", 50, 501, 3, 5.0),
            ("high", 502, None, 2, 97.0)]
    assert sorted(map(str, map(tuple, got))) == sorted(str(("a", k, at(s), at(e), n, x)) for k, s, e, n, x in want)


def test_compaction(spark, scratch, monkeypatch):
    suffix = uuid.uuid4().hex[:8]
    readings, rejects = f"telemetry_test.c_{suffix}", f"telemetry_test.cr_{suffix}"

    def land(first, checkpoint="ck"):
        # Messages made up for the test, one to a file.
        for i in range(first, first + 3):
            row = (i, T0, T0, b"2024-05-01 10:00:00,70.5,40.0,pi-%d" % i)
            spark.createDataFrame([row], MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        drain(checkpoint)

    def drain(checkpoint="ck"):
        jobs.drain_backlog(spark, f"{scratch}/src", readings, rejects, f"{scratch}/{checkpoint}", scratch, {"maxFilesPerTrigger": 1})

    def rows(table=f"{readings}_compact"):
        return sorted(r.pi_id for r in spark.table(table).select(*READING_COLUMNS).collect())

    def compact(**how):
        return compaction.compact(spark, readings, **how)

    land(0)
    # The newest batch waits while its stream may write it again.
    assert compact() == (3, 2) and rows() == ["pi-0", "pi-1", "pi-2"]
    assert compact() == (2, 2)
    land(3)
    assert rows() == [f"pi-{i}" for i in range(6)]

    # Broken off after the merged files were written: nothing changes, and the next run completes it.
    def break_off(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(compaction, "show_compact", break_off)
        with pytest.raises(RuntimeError):
            compact(running=False)
    assert rows() == [f"pi-{i}" for i in range(6)]
    assert compact(running=False) == (2, 2) and rows() == [f"pi-{i}" for i in range(6)]

    # A second stream over the same messages: its files are merged apart from those of the first.
    drain("other")
    assert compact(running=False) == (8, 3) and rows() == sorted(2 * [f"pi-{i}" for i in range(6)])
    assert rows(readings) == rows()

    # Tables made anew over the files, as in a later session, find the same rows.
    columns = spark.sql(f"DESCRIBE {readings}_compact").collect()
    assert columns == spark.sql(f"DESCRIBE {readings}").collect()[: len(columns)]
    for name in (readings, f"{readings}_merged"):
        spark.sql(f"DROP TABLE {name}")
    drain()
    assert compact(running=False) == (12, 2) and rows() == rows(readings) == sorted(2 * [f"pi-{i}" for i in range(6)])
