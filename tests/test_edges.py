"""Edges of the wire formats: ends of text, seconds, bodies, and empty outputs."""

import base64
import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators import ingest, wire
from telemetra.plans.ingest import backfill_readings_by_day
from telemetra.schema import MESSAGES

ENDS = ["\n", "\r\n", "\u0085", "\u2028"]


@pytest.mark.parametrize("end", ENDS)
def test_no_line_end_passes_after_a_datetime(spark, end):
    # A message made up for the test.
    rows = [(f"2026-10-01 00:00:00{end},72,40,1".encode(),)]
    got = ingest.parse_readings(spark.createDataFrame(rows, "payload binary")).first()
    assert got.reject_reason == "bad_datetime"


def test_request_bodies(spark):
    data = base64.b64encode(b"x,1,2,3").decode()
    good = '{"a":1,"a":2,"messages":[{"data":"%s"}]}' % data
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = [good, good + " x", good + ",{}", "[]", "null", None, *(good.replace(data, data + end) for end in ENDS[2:])]
    got = wire.unpack_envelopes(spark.createDataFrame(list(enumerate(bodies)), "request_id int, body string")).orderBy("request_id")
    assert [row.reason for row in got.collect()] == [None, *["bad_envelope"] * 5, "bad_base64", "bad_base64"]


def test_second_sixty_is_no_time(spark):
    clocks = [([2026, 10, 1, 3, 23, 59, second, 0],) for second in (59, 60)]
    got = wire.stamp_samples(spark.createDataFrame(clocks, "clock array<int>")).select(F.col("sampled_at").cast("string")).collect()
    assert [row[0] for row in got] == ["2026-10-01 23:59:59", None]


def test_backfill_without_accepted_rows_is_empty(spark, scratch):
    at = dt.datetime(2026, 10, 1)
    spark.createDataFrame([(1, at, at, b"no reading")], MESSAGES).write.parquet(f"{scratch}/messages.parquet")
    assert backfill_readings_by_day(spark, scratch).count() == 0
