"""The wire grammar of a device message.

A message is the UTF-8 text ``datetime,temperature,humidity,device`` with no
quoting and no line end. These expressions decode, split and type the fields,
and serialise readings back into that form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with an optional point (or a point and digits)
# and an optional exponent, or inf, infinity or nan in any case.
NUMBER = r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity|nan))"

# White space as Unicode defines it, such as the no-break space.
SPACES = r"\p{IsWhite_Space}*"

# The datetime field: date, a space or T, time, and up to six fraction digits.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# Reject reasons of the parse rule, in the order they are checked.
REJECT_REASONS = (
    "null_payload",
    "bad_utf8",
    "too_few_fields",
    "bad_temperature",
    "bad_humidity",
    "bad_datetime",
)


def utf8_text(payload: Column) -> Column:
    """Payload bytes as text under strict UTF-8; null when null or invalid.

    Every character is kept (line ends, control characters, a byte-order
    mark). Invalid sequences, surrogates and overlong forms give null rather
    than replacement characters.
    """
    return F.try_validate_utf8(payload.cast("string"))


def split_fields(text: Column) -> Column:
    """All comma-separated fields of the text; quotes mean nothing."""
    return F.split(text, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The zero-based field, or null when the message is shorter."""
    return F.get(fields, index)


def to_number(text: Column, unit: str = "") -> Column:
    """The field as a double when it is a number between white space, else
    null. ``unit`` is a pattern of what may follow the number."""
    token = F.regexp_extract(text, f"^{SPACES}({NUMBER}){SPACES}{unit}{SPACES}\\z", 1)
    # Casts know no nan with a sign.
    number = F.when(F.lower(token).endswith("nan"), F.lit(float("nan"))).otherwise(token.try_cast("double"))
    return F.when(token != F.lit(""), number)


def is_blank(text: Column) -> Column:
    """True when the field holds nothing but white space."""
    return text.rlike(f"^{SPACES}\\z")


def to_device_time(text: Column) -> Column:
    """The datetime field as a zoneless timestamp, or null.

    The grammar guard refuses what Spark's cast would otherwise accept (a bare
    year, a zone offset, a trailing ``Z``); the cast then refuses impossible
    calendar times such as February 30 or hour 24. Year 0 is refused too, as no
    board clock can name it.
    """
    ts = text.try_cast("timestamp_ntz")
    return F.when(
        text.rlike(DATETIME_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000")), ts
    )


def number_text(x: Column) -> Column:
    """Decimal text of a double that parses back to the same value.

    Finite values use Spark's shortest round-trip form (``72.5``, ``1.0E7``);
    non-finite values are written ``nan``, ``inf`` and ``-inf``.
    """
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(x.cast("string"))
    )


def device_time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` of a zoneless time, with a fraction only if nonzero.

    Casting a TIMESTAMP_NTZ to string applies no time zone, unlike
    ``date_format``.
    """
    return ts.cast("timestamp_ntz").cast("string")


def wire_payload(ts: Column, temperature: Column, humidity: Column, pi_id: Column) -> Column:
    """UTF-8 payload bytes of one reading in the devices' field order.

    Null when any value is null or the device id holds a comma, since such an
    id would be cut at the comma on parsing.
    """
    text = F.concat(
        device_time_text(ts),
        F.lit(","),
        number_text(temperature),
        F.lit(","),
        number_text(humidity),
        F.lit(","),
        pi_id,
    )
    return F.when(~F.contains(pi_id, F.lit(",")), F.encode(text, "UTF-8"))
