"""Round-trip laws over generated inputs: parsing undoes encoding, unpacking undoes packing."""

import base64
import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from telemetra.operators import ingest, wire
from telemetra.schema import READINGS

times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31))
numbers = st.one_of(
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.just(float("inf")),
    st.sampled_from([0.0, -0.0, 1e-300, 5e-324, 1.7976931348623157e308, 1e21, 1e-7, 72.5]),
)
ids = st.text(st.characters(blacklist_categories=("Cs",), blacklist_characters=","), max_size=40)
rows = st.lists(st.tuples(times, numbers, numbers, ids), min_size=1, max_size=60)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or (a == b and math.copysign(1, a) == math.copysign(1, b)) or a == b
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_parse_undoes_encode(spark, data):
    df = spark.createDataFrame(data, READINGS)
    enc = wire.encode_messages(df).select(*[F.col(c).alias("o_" + c) for c in READINGS.fieldNames()], "payload")
    out = ingest.parse_readings(enc).collect()
    assert len(out) == len(data)
    for r in out:
        assert r.payload is not None
        assert r.reject_reason is None, (bytes(r.payload), r.reject_reason)
        assert r.datetime_fetched == r.o_datetime_fetched and r.pi_id == r.o_pi_id
        assert _same(r.temperature, r.o_temperature) and _same(r.humidity, r.o_humidity)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=300), min_size=1, max_size=40))
def test_unpack_undoes_pack(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id bigint, payload binary")
    packed = wire.pack_envelopes(df).select("request_id", "body")
    got = {r.request_id: (r.position, bytes(r.payload), r.reason) for r in wire.unpack_envelopes(packed).collect()}
    assert got == {i: (0, p, None) for i, p in enumerate(payloads)}


# Fragments for made-up payloads that probe the edges of the number and time grammar.
_num_chars = st.sampled_from(list("0123456789.+-eE ") + ["\t", "\x0b", "\xa0", "١", "_", "F", "d", "x"])
_num_words = st.sampled_from(["inf", "INF", "Infinity", "nan", "NaN", "-inf", "+nan", "infinit", "1e", ".e5", "1.e5", "+.5", "-0", "0x1p3"])
_number = st.one_of(st.text(_num_chars, max_size=8), _num_words, numbers.map(str))
_date = st.one_of(
    times.map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    times.map(lambda t: t.isoformat()),
    times.map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    times.map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S+02:00")),
    st.sampled_from(["2023-02-30 00:00:00", "2023-13-01 00:00:00", "2023-01-01 24:00:00", "2023-01-01 00:60:00",
                     "0000-01-01 00:00:00", "2023-01-01 00:00:00.1234567", "2023-1-1 00:00:00", "2023"]),
)
_payload = st.one_of(
    st.tuples(_date, _number, _number, ids, st.sampled_from(["", ",x", ",\r\n"])).map(
        lambda p: f"{p[0]},{p[1]},{p[2]},{p[3]}{p[4]}".encode()
    ),
    st.binary(max_size=40),
    st.none(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_payload, min_size=1, max_size=80))
def test_parse_matches_the_rule_on_generated_payloads(spark, payloads):
    from tests.reference_impl import parse, same_float

    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_id bigint, payload binary")
    for r in ingest.parse_readings(df).collect():
        want = parse(payloads[r.msg_id])
        assert r.reject_reason == want[0], (payloads[r.msg_id], r.reject_reason, want[0])
        if want[0] is None:
            assert r.datetime_fetched == want[1] and r.pi_id == want[4]
            assert same_float(r.temperature, want[2]) and same_float(r.humidity, want[3])


# Made-up base64-ish strings: valid data, broken padding, line breaks, spaces and stray characters.
_b64_chars = st.sampled_from(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdef0123456789+/=") + ["\n", "\r", " ", "!", "-", "_"])
_b64_text = st.one_of(
    st.text(_b64_chars, max_size=24),
    st.binary(max_size=30).map(lambda b: base64.b64encode(b).decode()),
    st.binary(max_size=30).map(lambda b: base64.b64encode(b).decode().rstrip("=")),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(_b64_text, st.none()), min_size=1, max_size=60))
def test_strict_base64_matches_the_rule(spark, texts):
    from telemetra.functions.base64 import with_unbase64
    from tests.reference_impl import unbase64_rule

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, data string")
    for r in with_unbase64(df, "data", "payload").collect():
        want = unbase64_rule(texts[r.i])
        assert (None if r.payload is None else bytes(r.payload)) == want, repr(texts[r.i])
