"""Wire payloads and request envelopes: encoding, packing, unpacking, round trips."""

import base64
import json

from pyspark.sql import functions as F

from telemetra.operators import ingest, wire
from telemetra.plans.wire import request_log_parsed, request_log_split
from telemetra.schema import READING_COLUMNS
from telemetra.sources.tables import read_table
from tests.reference_impl import same_float


def test_pack_example_and_long_payload(spark):
    long_id = "x" * 300
    rows = [(1, b"2023-05-26 11:20:32,72.5,41.25,pi-1"), (2, f"2023-05-26 11:20:32,1,2,{long_id}".encode()), (3, None), (4, b"\xff\x00")]
    got = {r.msg_id: r.body for r in wire.pack_envelopes(spark.createDataFrame(rows, "msg_id bigint, payload binary")).collect()}
    assert got[1] == '{"messages":[{"data":"MjAyMy0wNS0yNiAxMToyMDozMiw3Mi41LDQxLjI1LHBpLTE="}]}'
    assert "\n" not in got[2] and base64.b64decode(json.loads(got[2])["messages"][0]["data"]).endswith(long_id.encode())
    assert got[3] is None
    assert base64.b64decode(json.loads(got[4])["messages"][0]["data"]) == b"\xff\x00"


# Request bodies made up for the test, including malformed ones.
BODIES = [
    (1, '{"messages":[{"data":"QQ=="},{"data":"Qg=="}]}', [(0, b"A", None), (1, b"B", None)]),
    (2, '{"messages":[{"data":"Q!Q=="}]}', [(0, None, "bad_base64")]),
    (3, "{bad", [(None, None, "bad_envelope")]),
    (4, '{"messages":[]}', [(None, None, "bad_envelope")]),
    (5, None, [(None, None, "bad_envelope")]),
    (6, "[1,2]", [(None, None, "bad_envelope")]),
    (7, '{"messages":"QQ=="}', [(None, None, "bad_envelope")]),
    (8, '{"messages":[{"data":"QQ"},{"data":"QQ==\\n"},{"data":"Q Q=="},{"data":1234},{"x":1},{"data":null}]}',
     [(0, b"A", None), (1, b"A", None), (2, None, "bad_base64"), (3, None, "bad_base64"), (4, None, "bad_base64"), (5, None, "bad_base64")]),
    (9, '{\n  "messages" : [ {"data": "QUJD", "k": 1} ],\n  "extra": true\n}', [(0, b"ABC", None)]),
    (10, ' {"messages":[{"data":"QQ=="}]}\n', [(0, b"A", None)]),
]
BODIES += [
    (20 + i, '{"messages":[{"data":"QQ=="}]}' + text, [(None, None, "bad_envelope")])
    for i, text in enumerate(["] x", "} x", ", x", "]", "}", ",{}", "],[", ' "', "x", '],"a":[1', ',"a":1', "}]", "]}"])
]


def test_unpack_cases(spark):
    df = spark.createDataFrame([(i, b) for i, b, _ in BODIES], "request_id bigint, body string")
    got = {}
    for r in wire.unpack_envelopes(df).collect():
        got.setdefault(r.request_id, []).append((r.position, None if r.payload is None else bytes(r.payload), r.reason))
    for i, _, want in BODIES:
        assert sorted(got[i], key=lambda x: -1 if x[0] is None else x[0]) == want, i


def test_encode_parse_round_trip_on_odd_readings(spark, odd_dir):
    readings = read_table(spark, odd_dir, "readings")
    enc = wire.encode_messages(readings).select(*[F.col(c).alias("o_" + c) for c in READING_COLUMNS], "payload")
    parsed = ingest.parse_readings(enc.withColumn("p", F.col("payload")))
    n_payload = 0
    for r in parsed.toLocalIterator():
        eligible = all(getattr(r, "o_" + c) is not None for c in READING_COLUMNS) and "," not in r.o_pi_id
        assert (r.p is not None) == eligible
        if r.p is None:
            continue
        n_payload += 1
        assert r.reject_reason is None, (r.p, r.reject_reason)
        assert r.datetime_fetched == r.o_datetime_fetched and r.pi_id == r.o_pi_id
        assert same_float(r.temperature, r.o_temperature) and same_float(r.humidity, r.o_humidity)
    assert n_payload > 0


def test_request_log_recovers_packed_messages(spark, small_dir):
    msgs = read_table(spark, small_dir, "messages")
    parsed = ingest.parse_readings(msgs).filter("reject_reason is null")
    bodies = wire.pack_envelopes(parsed).select(
        F.col("msg_id").alias("request_id"), F.lit(200).alias("status"), "body"
    )
    readings, rejects = request_log_split(request_log_parsed(bodies))
    assert rejects.count() == 0
    a = readings.select(*READING_COLUMNS).exceptAll(parsed.select(*READING_COLUMNS)).count()
    b = parsed.select(*READING_COLUMNS).exceptAll(readings.select(*READING_COLUMNS)).count()
    assert a == 0 and b == 0


def test_frames_to_messages_law(spark, odd_dir):
    frames = read_table(spark, odd_dir, "sensor_frames")
    out = wire.frames_to_messages(frames)
    back = ingest.parse_readings(out.select("sample_id", *[F.col(c).alias("o_" + c) for c in READING_COLUMNS], "payload"))
    bad = back.filter(
        F.col("reject_reason").isNotNull()
        | (F.col("datetime_fetched") != F.col("o_datetime_fetched"))
        | (F.col("temperature") != F.col("o_temperature"))
        | (F.col("humidity") != F.col("o_humidity"))
        | (F.col("pi_id") != F.col("o_pi_id"))
    )
    assert bad.count() == 0
    assert out.count() > 0


def test_generated_messages_do_not_depend_on_partitioning(spark):
    a = wire.generate_messages(spark, 500, seed=7)
    b = wire.generate_messages(spark, 500, seed=7).repartition(7)
    assert a.exceptAll(b).count() == 0
    parsed = ingest.parse_readings(a)
    assert parsed.filter("reject_reason is not null").count() == 0
    assert {r.pi_id for r in parsed.select("pi_id").distinct().collect()} <= {"1", "2"}
