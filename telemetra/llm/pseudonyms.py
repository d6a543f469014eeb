"""Pseudonyms for personal numbers and dates that keep their format.

Each value is permuted within the set of valid values of its kind by a keyed
Feistel network. The same value always gets the same pseudonym under one key,
so documents that share a value stay linked, and the holder of the key can
reverse it.
"""

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import document_columns, document_rows, document_schema, slices, utf8
from telemetra.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.telemetra.pseudonym.key"
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"


def permute(value: int, size: int, key: bytes, reverse: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    The number is split into two halves of equal range, which take turns in
    being shifted by a keyed hash of the other. Results outside the range are
    permuted again until one falls inside, which keeps it a permutation.
    """
    half = 1
    while half * half < size:
        half += 1 if half < 64 else half // 8
    while True:
        left, right = divmod(value, half)
        for turn in reversed(range(ROUNDS)) if reverse else range(ROUNDS):
            if reverse:
                left, right = (right - _shift(left, turn, size, key)) % half, left
            else:
                left, right = right, (left + _shift(right, turn, size, key)) % half
        value = left * half + right
        if value < size:
            return value


def _shift(half: int, turn: int, size: int, key: bytes) -> int:
    text = f"{turn}:{size}:{half}".encode()
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16).digest())


def _check_digit(digits: bytes) -> int:
    """The last digit that makes a card number valid."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        digit -= 48
        total += digit if i % 2 else digit * 2 - 9 * (digit > 4)
    return -total % 10


def _refill(pattern: bytes, digits: str) -> bytes:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits.encode())
    return bytes(next(rest) if 48 <= byte <= 57 else byte for byte in pattern)


def _card(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    digits = bytes(byte for byte in value if 48 <= byte <= 57)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1 or _check_digit(digits[:-1]) != digits[-1] - 48:
        return None
    body = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key + b'card', reverse):0{len(digits) - 1}}"
    return _refill(value, body + str(_check_digit(body.encode())))


def _iban_remainder(value: bytes) -> int:
    """An account number as a number, its first four characters last, modulo 97."""
    return int("".join(str(int(chr(byte), 36)) for byte in value[4:] + value[:4])) % 97


def _iban(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    """The country and all letters stay; the check digits are made anew."""
    text = value.replace(b" ", b"")
    if not 2 <= int(text[2:4]) <= 98 or _iban_remainder(text) != 1:
        return None
    digits = bytes(byte for byte in text[4:] if 48 <= byte <= 57)
    body = _refill(text[4:], f"{permute(int(digits), 10 ** len(digits), key + b'iban', reverse):0{len(digits)}}") if digits else text[4:]
    new = iter(text[:2] + b"%02d" % (98 - _iban_remainder(text[:2] + b"00" + body)) + body)
    return bytes(byte if byte == 32 else next(new) for byte in value)


def _phone(value: bytes, key: bytes, reverse: bool) -> bytes:
    """The country code stays, or the zero that starts a national number."""
    start = 1 if value[:1] == b"0" else 0
    if value[:1] == b"+":
        start = 2 if value[1:2] in (b"1", b"7") else 3 if value[1:3] in _TWO_DIGIT_CODES else 4
    digits = bytes(byte for byte in value[start:] if 48 <= byte <= 57)
    return value[:start] + _refill(value[start:], f"{permute(int(digits), 10 ** len(digits), key + b'phone', reverse):0{len(digits)}}")


def _address(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    parts = [int(part) for part in value.split(b".")]
    if max(parts) > 255 or len(parts) != 4:
        return None
    number = permute(int.from_bytes(parts), 2**32, key + b"address", reverse)
    return b".".join(b"%d" % part for part in number.to_bytes(4))


def _date(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    """Days stay within their format: the order of the parts, their widths, and
    whether the day is above 12, which tells it from a month."""
    sign = re.search(rb"\D", value)[0]
    parts = value.split(sign)
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 0, 1) if int(parts[1]) > 12 else (2, 1, 0)
    try:
        day = date(*(int(parts[at]) for at in order))
    except ValueError:
        return None
    if not _FIRST_DAY <= day.toordinal() <= _LAST_DAY:
        return None
    late, moved = day.day > 12, day
    while True:
        moved = date.fromordinal(_FIRST_DAY + permute(moved.toordinal() - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key + b"date", reverse))
        new = dict(zip(order, (moved.year, moved.month, moved.day), strict=True))
        texts = [b"%0*d" % (len(part), new[at]) for at, part in enumerate(parts)]
        if order[0] == 0 or (moved.day > 12) == late and list(map(len, texts)) == list(map(len, parts)):
            return sign.join(texts)


def _letters(value: bytes, alphabet: bytes, key: bytes, reverse: bool) -> bytes:
    number = 0
    for byte in value:
        number = number * len(alphabet) + alphabet.index(byte)
    number = permute(number, len(alphabet) ** len(value), key + b"%d" % len(value), reverse)
    moved = bytearray()
    for _ in value:
        number, at = divmod(number, len(alphabet))
        moved.append(alphabet[at])
    return bytes(reversed(moved))


def _mail(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    """Letters and digits before the ``@`` change, each within its kind."""
    name, at, host = value.partition(b"@")
    lower = name.lower()
    letters = bytes(byte for byte in lower if byte in _LETTERS)
    digits = bytes(byte for byte in lower if 48 <= byte <= 57)
    new = iter(_letters(letters, _LETTERS, key + b"mail", reverse)), iter(_letters(digits, b"0123456789", key + b"mail", reverse))
    moved = bytes(next(new[0]) if byte in _LETTERS else next(new[1]) if 48 <= byte <= 57 else byte for byte in lower)
    return bytes(b - 32 if 65 <= a <= 90 else b for a, b in zip(name, moved, strict=True)) + at + host


def _secret(value: bytes, key: bytes, reverse: bool) -> bytes | None:
    moved = _letters(value.lower(), b"0123456789abcdef", key + b"secret", reverse)
    return moved.upper() if value.upper() == value else moved


#: What may stand between the name of a secret and its value.
_GIVEN = (b' = "', b'="', b': "', b'": "', b'":"', b" = '", b"='", b": '", b"': '")
_PHONES = (
    rb"\+1 ?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]?\d{4}(?!\d)",
    rb"(?<![\w+])\+(?=[2-9](?:[ ()./-]{0,2}\d){7,14}(?!\d))\d+(?:[ ()./-]{1,2}\d+)*",
    rb"(?<![\w+])\(\d{2,5}\) ?\d{3,4}[ -]?\d{3,4}(?![ .-]?\d|\w)",
    rb"(?<![\w.+/-])(?<!\d )[1-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![ .-]?\d|\w)",
    rb"(?<![\w.+/-])(?<!\d )0(?=(?:[ /-]?\d){8,11}(?![ ./-]?\d|\w))\d{1,4}[ /-]\d+(?:[ -]\d+)*",
)
_DATES = (
    rb"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])",
    rb"(?<![\d./-])(?:\d{4}/\d{2}/\d{2}|\d{4}\.\d{2}\.\d{2})(?![./-]?\d)",
    rb"(?<![\d./-])\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4}(?![./-]?\d)",
)
_TWO_DIGIT_CODES = {b"%d" % code for code in (20, 27, *range(30, 35), 36, 39, 40, 41, *range(43, 50), *range(51, 59), *range(60, 67), 81, 82, 84, 86, *range(90, 96), 98)}

KINDS: dict[str, tuple[bytes, Callable[[bytes, bytes, bool], bytes | None]]] = {
    "mail": (rb"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "secret": (
        rb"(?=[0-9A-Fa-f])(?<=[\"'])(?i:%s)[0-9A-Fa-f]{16,128}(?=[\"'])" % b"|".join(b"(?<=%s%s)" % (name, sign) for name in (b"token", b"secret", b"key", b"password") for sign in _GIVEN),
        _secret,
    ),
    "date": (rb"(?=\d)(?:%s)" % b"|".join(_DATES), _date),
    "iban": (rb"(?=[A-Z])(?<![A-Za-z\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![A-Za-z\d])", _iban),
    "phone": (rb"(?=[\d+(])(?:%s)" % b"|".join(_PHONES), _phone),
    "address": (rb"(?=\d)(?<![\d.vV])(?<![Vv]ersion )\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    "card": (rb"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d])", _card),
}
_ANY = re.compile(b"|".join(b"(?P<%s>%s)" % (kind.encode(), pattern) for kind, (pattern, _) in KINDS.items()))


@lru_cache(100_000)
def pseudonym(kind: str, value: bytes, key: bytes, reverse: bool = False) -> bytes | None:
    """The pseudonym of a value, or None if the value is not valid for its kind."""
    return KINDS[kind][1](value, key, reverse)


def pseudonymise(text: bytes, key: bytes, reverse: bool = False) -> tuple[bytes, int]:
    """The text with its personal values replaced, and how many there were."""
    count = 0

    def replaced(match: re.Match) -> bytes:
        nonlocal count
        new = pseudonym(match.lastgroup, match[0], key, reverse)
        count += new is not None
        return match[0] if new is None else new

    return _ANY.sub(replaced, text), count


def replace_personal_values(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with pseudonyms in the text, and ``n_replaced``
    (which replaces an input column of that name).

    Card and account numbers must pass their checksum, network addresses and dates must
    exist; numbers that fail, such as order numbers, stay as they are. Mail
    names, phone numbers and quoted hexadecimal secrets are replaced too. Phone
    numbers are international or national ones, dates have a year of four
    digits first or last and no names of months, and four numbers after the word
    version are no address. A null text stays null. Nothing is shuffled, and
    equal values need no lookup table to stay linked.
    """

    def hidden(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            pairs = [pseudonymise(text, key) for text in utf8(batch.column("text"))]
            texts = pa.array([text for text, _ in pairs], pa.binary(), mask=batch.column("text").is_null().to_numpy(zero_copy_only=False))
            counts = pa.array([count for _, count in pairs], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("document"), texts.cast(pa.string()), counts], ["document", "text", "n_replaced"])

    rows = document_rows(docs, text_column)
    result = rows.mapInArrow(hidden, document_schema(rows, text="string", n_replaced="long"))
    result = result.withColumn("document", F.col("document").withField(f"`{text_column}`", F.col("text")))
    return result.select(*document_columns(docs, "n_replaced"), "n_replaced")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold personal values, and how do their texts read with
    pseudonyms in place?

    The session's setting KEY_SETTING holds the secret key. Without it each run
    takes a new one, which nobody keeps: values stay linked within the result
    but cannot be brought back.
    """
    key = spark.conf.get(KEY_SETTING, None)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    secret = hashlib.blake2b(key.encode()).digest()[:32] if key else secrets.token_bytes(32)
    return replace_personal_values(documents, secret).select("doc_id", "n_replaced", "text")
