"""CRC-8, calibration and psychrometry."""

import pytest
from pyspark.sql import functions as F

from telemetra.functions import crc
from telemetra.operators import measurements as m
from telemetra.operators import wire
from tests.reference_impl import crc8


def test_crc_parity_form_equals_long_division_for_every_word(spark):
    words = spark.range(65536).select(F.col("id").cast("int").alias("w"))
    got = dict(words.select("w", crc.crc8_of_word(F.col("w")).alias("c")).collect())
    for w in range(65536):
        assert got[w] == crc8(bytes([w >> 8, w & 0xFF])), w


FRAMES = [
    ("000000", 0, -46.85, 0.0),
    ("4E856B", 0, 7.043616, 32.330078),
    ("683A7C", 0, 24.691764, 44.888062),
    ("683A7C", 1, 24.686401, 44.78125),
    ("683A7C", 2, 24.686401, 44.842285),
    ("683A7C", 3, 24.664951, 44.872803),
    ("800023", 0, 41.01, 56.5),
    ("FFFF2D", 0, 128.864637, 100.0),
    ("683A7D", 0, None, None),
    ("683A7C", 4, None, None),
    ("683A7C", None, None, None),
    ("683A", 0, None, None),
]


def test_calibration_vectors(spark):
    rows = [(i, bytes.fromhex(h), bytes.fromhex(h), r) for i, (h, r, _, _) in enumerate(FRAMES)]
    df = spark.createDataFrame(rows, "sample_id bigint, temp_frame binary, rh_frame binary, resolution int")
    out = m.calibrate_humidity(m.calibrate_temperature(m.validate_frames(df)))
    got = {r.sample_id: r for r in out.collect()}
    for i, (_, _, c, rh) in enumerate(FRAMES):
        r = got[i]
        if c is None:
            assert r.temp_c is None and r.rh is None
        else:
            assert r.temp_c == pytest.approx(c, abs=1e-6)
            assert r.rh == pytest.approx(rh, abs=1e-6)


def test_unchecked_calibration_ignores_crc_only(spark):
    df = spark.createDataFrame(
        [(1, bytes.fromhex("683A7D"), 0), (2, bytes.fromhex("683A"), 0), (3, None, 0)],
        "sample_id bigint, temp_frame binary, resolution int",
    )
    got = {r.sample_id: r.temp_c for r in m.calibrate_temperature(df, check_crc=False).collect()}
    assert got[1] == pytest.approx(24.691764, abs=1e-6) and got[2] is None and got[3] is None


def test_validate_flags(spark):
    df = spark.createDataFrame(
        [(1, bytes.fromhex("683A7C"), bytes.fromhex("683A7D")), (2, bytes.fromhex("683A7C00"), None)],
        "sample_id bigint, temp_frame binary, rh_frame binary",
    )
    got = {r.sample_id: (r.temp_ok, r.rh_ok) for r in m.validate_frames(df).collect()}
    assert got == {1: (True, False), 2: (False, None)}


DEW = [
    (25.0, 50.0, 20.0, 13.851719, 67.737171),
    (25.0, 50.0, 25.0, 13.851719, 50.0),
    (20.0, 100.0, 25.0, 20.0, 73.814716),
    (-10.0, 80.0, 0.0, -12.796851, 37.569146),
    (30.0, 90.0, 10.0, 28.177594, 100.0),
    (25.0, 0.0, 20.0, None, None),
    (25.0, None, 20.0, None, None),
    (25.0, 50.0, None, 13.851719, None),
]


def test_dew_point_and_ambient_humidity(spark):
    df = spark.createDataFrame([(i, *d[:3]) for i, d in enumerate(DEW)], "i int, temp_c double, rh double, a double")
    got = {r.i: r for r in m.with_ambient_humidity(df, "a").collect()}
    for i, (_, _, _, dew, amb) in enumerate(DEW):
        r = got[i]
        assert (r.dew_point_c is None) == (dew is None)
        if dew is not None:
            assert r.dew_point_c == pytest.approx(dew, abs=1e-6)
        assert (r.rh_ambient is None) == (amb is None)
        if amb is not None:
            assert r.rh_ambient == pytest.approx(amb, abs=1e-6)


def test_conversion_law_and_non_finite(spark):
    vals = [72.5, -40.0, 1e300, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in vals], "temperature double")
    out = m.convert_temperature(df, "C").withColumn("back", F.col("temperature_c") * 9 / 5 + 32).collect()
    for r in out:
        t = r.temperature
        if t is None:
            assert r.temperature_c is None
        elif t != t:
            assert r.temperature_c != r.temperature_c
        elif abs(t) == float("inf"):
            assert r.temperature_c == t
        else:
            assert r.back == pytest.approx(t, rel=1e-12)


def test_stamp_samples(spark):
    clocks = [[2023, 5, 6, 5, 1, 2, 3, 0], [2023, 2, 30, 0, 1, 2, 3, 0], [2023, 13, 1, 0, 0, 0, 0, 0],
              [2023, 1, 1, 0, 24, 0, 0, 0], [2023, 5, 6], [2023, None, 6, 5, 1, 2, 3, 0], [2021, 1, 1, 4, 0, 0, 5]]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(clocks)], "i int, clock array<int>")
    got = {r.i: r.sampled_at for r in wire.stamp_samples(df).collect()}
    assert str(got[0]) == "2023-05-06 01:02:03"
    assert [got[i] for i in range(1, 6)] == [None] * 5
    assert str(got[6]) == "2021-01-01 00:00:05"
