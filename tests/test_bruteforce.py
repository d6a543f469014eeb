"""Jobs without reference SQL, checked row by row against plain Python versions
on the odd tables (nulls, repeats, repeated keys)."""

import base64
import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from telemetra.plans import analytics, measurements, wire
from telemetra.sources.tables import read_table
from tests.reference_impl import crc8, same_float, unbase64_rule


def _stamp(clock):
    if clock is None or len(clock) < 7 or any(clock[i] is None for i in (0, 1, 2, 4, 5, 6)):
        return None
    try:
        return dt.datetime(clock[0], clock[1], clock[2], clock[4], clock[5], clock[6])
    except (ValueError, OverflowError):
        return None


def _frame_ok(frame):
    if frame is None:
        return None
    return len(frame) == 3 and crc8(bytes(frame)) == 0


def test_stamp_samples(spark, odd_dir):
    frames = {r.sample_id: r.clock for r in read_table(spark, odd_dir, "sensor_frames").collect()}
    for r in measurements.stamp_samples(spark, odd_dir).collect():
        assert r.sampled_at == _stamp(frames[r.sample_id]), (frames[r.sample_id], r.sampled_at)


def _m(t):
    return 17.62 * t / (243.12 + t)


def _dew(c, rh):
    if c is None or rh is None or not math.isfinite(c) or not math.isfinite(rh) or rh <= 0:
        return None
    g = (math.log10(rh) - 2) / 0.4343 + _m(c)
    return 243.12 * g / (17.62 - g)


def _at(d, a):
    if d is None or a is None:
        return None
    return max(0.0, min(100.0, 10 ** ((_m(d) - _m(a)) * 0.4343 + 2)))


def test_dew_point_and_reference_humidity(spark, odd_dir):
    out = measurements.readings_humidity_at_reference(spark, odd_dir).collect()
    assert out
    for r in out:
        c = None if r.temperature is None else (r.temperature - 32) * 5 / 9
        d = _dew(c, r.humidity)
        assert same_float(r.dew_point_c, d, 1e-9), (r, d)
        assert same_float(r.rh_at_reference, _at(d, 20.0), 1e-9)


def test_frames_ambient_humidity(spark, odd_dir):
    rows = read_table(spark, odd_dir, "sensor_frames").collect()
    got = defaultdict(list)
    for r in measurements.frames_ambient_humidity(spark, odd_dir).collect():
        got[r.sample_id].append(r)
    masks_t, masks_h = (0xFFFE, 0xFFF8, 0xFFFC, 0xFFF0), (0xFFF8, 0xFF80, 0xFFE0, 0xFFF0)
    for f in rows:
        res = f.resolution
        ok_res = res is not None and 0 <= res <= 3
        c = rh = None
        if ok_res and _frame_ok(f.temp_frame):
            w = f.temp_frame[0] << 8 | f.temp_frame[1]
            c = 175.72 * (w & masks_t[res]) / 65536 - 46.85
        if ok_res and _frame_ok(f.rh_frame):
            w = f.rh_frame[0] << 8 | f.rh_frame[1]
            rh = max(0.0, min(100.0, 125 * (w & masks_h[res]) / 65536 - 6))
        d = _dew(c, rh)
        assert any(same_float(g.dew_point_c, d, 1e-9) and same_float(g.rh_ambient, _at(d, f.ambient_c), 1e-9)
                   for g in got[f.sample_id]), f


def test_frame_crc_error_rate(spark, odd_dir):
    first = {}
    for f in read_table(spark, odd_dir, "sensor_frames").collect():
        first.setdefault(f.sample_id, f)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for f in first.values():
        s = _stamp(f.clock)
        key = (f.pi_id, None if s is None else s.date())
        tb, hb = not _frame_ok(f.temp_frame), not _frame_ok(f.rh_frame)
        w = want[key]
        w[0] += 1
        w[1] += tb
        w[2] += hb
        w[3] += tb or hb
    got = {(r.pi_id, r.sample_date): r for r in measurements.frame_crc_error_rate(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, (n, tb, hb, bad) in want.items():
        r = got[k]
        assert (r.samples, r.temp_bad, r.rh_bad) == (n, tb, hb) and r.bad_share == pytest.approx(bad / n)


def test_hourly_device_averages(spark, odd_dir):
    from telemetra.operators import quality

    clean = quality.clean_readings(read_table(spark, odd_dir, "readings")).collect()
    acc = defaultdict(list)
    for r in clean:
        acc[(r.pi_id, r.datetime_fetched.replace(minute=0, second=0, microsecond=0))].append(r)
    got = {(r.pi_id, r.hour_start): r for r in analytics.hourly_device_averages(spark, odd_dir).collect()}
    assert set(got) == set(acc)
    for k, rows in acc.items():
        r = got[k]
        cs = [(x.temperature - 32) * 5 / 9 for x in rows]
        dews = [d for d in (_dew(c, x.humidity) for c, x in zip(cs, rows)) if d is not None]
        assert r.readings == len(rows)
        assert r.mean_c == pytest.approx(sum(cs) / len(cs), rel=1e-9)
        assert r.mean_rh == pytest.approx(sum(x.humidity for x in rows) / len(rows), rel=1e-9)
        assert same_float(r.mean_dew_point_c, sum(dews) / len(dews) if dews else None, 1e-9)


def test_pack_envelopes(spark, odd_dir):
    payloads = {}
    for r in read_table(spark, odd_dir, "messages").select("msg_id", "payload").collect():
        payloads.setdefault(r.msg_id, set()).add(None if r.payload is None else bytes(r.payload))
    for r in wire.pack_envelopes(spark, odd_dir).collect():
        if r.body is None:
            assert None in payloads[r.msg_id]
            continue
        assert "\n" not in r.body and " " not in r.body
        d = json.loads(r.body)
        assert list(d) == ["messages"] and len(d["messages"]) == 1
        assert base64.b64decode(d["messages"][0]["data"], validate=True) in payloads[r.msg_id]


def _unpack(body):
    try:
        d = json.loads(body) if body is not None else None
    except ValueError:
        d = None
    if not isinstance(d, dict) or not isinstance(d.get("messages"), list) or not d["messages"]:
        return [(None, None, "bad_envelope")]
    out = []
    for i, el in enumerate(d["messages"]):
        data = el.get("data") if isinstance(el, dict) else None
        p = unbase64_rule(data)
        out.append((i, p, None if p is not None else "bad_base64"))
    return out


def test_unpack_envelopes(spark, odd_dir):
    bodies = {r.request_id: r.body for r in read_table(spark, odd_dir, "publish_requests").collect()}
    got = defaultdict(list)
    for r in wire.unpack_envelopes(spark, odd_dir).collect():
        got[r.request_id].append((r.position, None if r.payload is None else bytes(r.payload), r.reason))
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        assert sorted(got[rid], key=lambda x: -1 if x[0] is None else x[0]) == _unpack(body), body


def _greedy(rows, within_us):
    kept, last = [], {}
    for key, t, row in sorted(rows, key=lambda x: x[1]):
        if key not in last or t - last[key] > within_us:
            kept.append(row)
            last[key] = t
    return kept


def _nan_key(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else v
