"""Streaming jobs: restarts on one checkpoint, failure policy, dedup horizon, monitors."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from telemetra.schema import MESSAGES, READING_COLUMNS
from telemetra.streaming import jobs

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)

# Messages made up for the test: three distinct readings and one from an unset clock.
A = b"2024-05-01 10:00:00,70.5,40.0,pi-a"
B = b"2024-05-01 10:00:30,71.5,41.0,pi-b"
C = b"2024-05-01 10:01:00,72.5,42.0,pi-c"
LATE = b"2021-01-01 00:00:05,60.0,30.0,pi-a"
BAD = b"2024-05-01 10:00:00,70.5"


def _drop_file(spark, folder, payloads, start_s):
    rows = [(i + start_s, T0, T0 + dt.timedelta(seconds=start_s + i), p) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _tables(spark, root):
    suffix = uuid.uuid4().hex[:8]
    readings, rejects = f"telemetry_test.readings_{suffix}", f"telemetry_test.rejects_{suffix}"
    jobs.ensure_readings_tables(spark, readings, rejects, root)
    return readings, rejects


def test_drain_backlog_runs_pick_up_only_new_files(spark, scratch):
    src = f"{scratch}/src"
    suffix = uuid.uuid4().hex[:8]
    readings, rejects = f"telemetry_test.dr_{suffix}", f"telemetry_test.dj_{suffix}"
    _drop_file(spark, src, [A, B, BAD], 0)
    jobs.drain_backlog(spark, src, readings, rejects, f"{scratch}/ck", location=f"{scratch}/tables")
    assert (spark.table(readings).count(), spark.table(rejects).count()) == (2, 1)
    jobs.drain_backlog(spark, src, readings, rejects, f"{scratch}/ck")
    assert (spark.table(readings).count(), spark.table(rejects).count()) == (2, 1)
    _drop_file(spark, src, [C, LATE], 50)
    jobs.drain_backlog(spark, src, readings, rejects, f"{scratch}/ck")
    assert (spark.table(readings).count(), spark.table(rejects).count()) == (4, 1)


def _rows(df):
    return Counter(map(str, df.select(*READING_COLUMNS).collect()))
