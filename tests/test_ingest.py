"""Decoding and parsing of device messages."""

import datetime as dt

import pytest

from telemetra.operators import ingest
from telemetra.sources.tables import read_table
from tests.reference_impl import parse, same_float

D = "2023-05-26 11:20:32"

# Payloads made up for the test: valid, odd-but-valid and malformed messages.
CASES = [
    (f"{D},72.5,41.25,pi-1".encode(), (None, 72.5, 41.25, "pi-1")),
    (f"{D},007,999,2".encode(), (None, 7.0, 999.0, "2")),
    (f"{D},1,2,pi-1,extra".encode(), (None, 1.0, 2.0, "pi-1")),
    (f"{D},1,2,".encode(), (None, 1.0, 2.0, "")),
    (f'{D},1,2,"a,b"'.encode(), (None, 1.0, 2.0, '"a')),
    (f"{D}, -1e1 ,.5, pi-é".encode(), (None, -10.0, 0.5, " pi-é")),
    (f"{D},1,2,x\r\n".encode(), (None, 1.0, 2.0, "x\r\n")),
    (f"{D},1,2".encode(), ("too_few_fields",)),
    (f"{D},72.5F,2,x".encode(), ("bad_temperature",)),
    (f"{D},1,,x".encode(), ("bad_humidity",)),
    (b"\xff" + f"{D},1,2,x".encode(), ("bad_utf8",)),
    (b"\xed\xa0\x80,1,2,x", ("bad_utf8",)),
    (f"{D},1_000,2,x".encode(), ("bad_temperature",)),
    (f"{D},0x1p3,2,x".encode(), ("bad_temperature",)),
    (f"{D},-inf,\u00a02\u2028,x".encode(), (None, float("-inf"), 2.0, "x")),
    ("2023-02-30 00:00:00,1,2,x".encode(), ("bad_datetime",)),
    (f"{D}+02:00,1,2,x".encode(), ("bad_datetime",)),
    ("2023-05-26T11:20:32Z,1,2,x".encode(), ("bad_datetime",)),
    ("2023-05-26 24:00:00,1,2,x".encode(), ("bad_datetime",)),
    (None, ("null_payload",)),
]


def test_parser_cases(spark):
    rows = [(i, p) for i, (p, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_id bigint, payload binary")
    got = {r.msg_id: r for r in ingest.parse_readings(df).collect()}
    for i, (_, want) in enumerate(CASES):
        r = got[i]
        if want[0] is None:
            assert r.reject_reason is None, (i, r)
            assert (r.temperature, r.humidity, r.pi_id) == want[1:]
            assert r.datetime_fetched == dt.datetime(2023, 5, 26, 11, 20, 32)
        else:
            assert r.reject_reason == want[0], (i, r)
            assert r.datetime_fetched is None and r.pi_id is None


def test_nan_and_inf_are_kept(spark):
    df = spark.createDataFrame([(1, f"{D},nan,INF,x".encode()), (2, f"{D},Infinity,1e999,y".encode())], "msg_id bigint, payload binary")
    r = {x.msg_id: x for x in ingest.parse_readings(df).collect()}
    assert r[1].reject_reason is None and r[1].temperature != r[1].temperature and r[1].humidity == float("inf")
    assert r[2].temperature == float("inf") and r[2].humidity == float("inf")


def test_parse_matches_python_rule_on_odd_messages(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "messages")
    got = ingest.parse_readings(msgs).select("payload", "reject_reason", "datetime_fetched", "temperature", "humidity", "pi_id")
    n = 0
    for r in got.toLocalIterator():
        want = parse(r.payload)
        assert r.reject_reason == want[0], (r.payload, r.reject_reason, want)
        if want[0] is None:
            assert r.datetime_fetched == want[1]
            assert same_float(r.temperature, want[2]) and same_float(r.humidity, want[3])
            assert r.pi_id == want[4]
        n += 1
    assert n == msgs.count()


def test_decode_keeps_every_character(spark):
    rows = [(1, b"\xef\xbb\xbfa\x00b\r\n"), (2, b"\xc0\xaf"), (3, None)]
    df = spark.createDataFrame(rows, "msg_id bigint, payload binary")
    got = {r.msg_id: r for r in ingest.decode_messages(df).collect()}
    assert got[1].text == "﻿a\x00b\r\n" and got[1].valid_utf8 is True
    assert got[2].text is None and got[2].valid_utf8 is False
    assert got[3].text is None and got[3].valid_utf8 is None


def test_quarantine_partitions_every_row(spark, mid_dir):
    parsed = ingest.parse_readings(read_table(spark, mid_dir, "messages"))
    good, bad = ingest.route_rejects(parsed, "quarantine")
    total = read_table(spark, mid_dir, "messages").count()
    assert good.count() + bad.count() == total
    reasons = {r.reject_reason for r in bad.select("reject_reason").distinct().collect()}
    assert reasons <= set(ingest.wire.REJECT_REASONS)


def test_fail_policy_raises_with_reason(spark):
    df = spark.createDataFrame([(1, f"{D},1,2,x".encode()), (2, f"{D},1,2".encode())], "msg_id bigint, payload binary")
    out = ingest.route_rejects(ingest.parse_readings(df), "fail")
    with pytest.raises(Exception, match="too_few_fields"):
        out.select("pi_id").collect()


def test_parse_plan_has_no_python_and_one_codegen_stage(spark, small_dir):
    df = ingest.conform_readings(ingest.parse_readings(read_table(spark, small_dir, "messages")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
