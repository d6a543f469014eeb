"""Plain-Python statements of the rules, used as brute-force checks."""

import base64
import binascii
import datetime as dt
import math
import re

_WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_NUM = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))")
_DT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?")


def number(text):
    s = text.strip(_WS)
    if not _NUM.fullmatch(s):
        return None
    return float(s)


def device_time(text):
    if not _DT.fullmatch(text) or text.startswith("0000"):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def parse(payload):
    """(reject_reason, datetime_fetched, temperature, humidity, pi_id)."""
    if payload is None:
        return ("null_payload", None, None, None, None)
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8", None, None, None, None)
    f = text.split(",")
    if len(f) < 4:
        return ("too_few_fields", None, None, None, None)
    t = number(f[1])
    if t is None:
        return ("bad_temperature", None, None, None, None)
    h = number(f[2])
    if h is None:
        return ("bad_humidity", None, None, None, None)
    d = device_time(f[0])
    if d is None:
        return ("bad_datetime", None, None, None, None)
    return (None, d, t, h, f[3])


def crc8(data: bytes) -> int:
    """CRC-8, polynomial 0x31, initial value 0, by long division."""
    crc = 0
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = ((crc << 1) ^ 0x31) & 0xFF if crc & 0x80 else (crc << 1) & 0xFF
    return crc


def same_float(a, b, tol=0.0):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


_B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")


def unbase64_rule(s):
    """Standard base64 with line breaks ignored, missing padding accepted and
    no padding beyond what the length calls for; None when invalid."""
    if not isinstance(s, str):
        return None
    s = s.replace("\r", "").replace("\n", "")
    if not _B64.fullmatch(s):
        return None
    core = s.rstrip("=")
    if len(core) % 4 == 1 or len(s) - len(core) > (-len(core)) % 4:
        return None
    try:
        return base64.b64decode(core + "=" * ((-len(core)) % 4), validate=True)
    except binascii.Error:
        return None
