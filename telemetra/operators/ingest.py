"""Decoding, parsing and conforming device messages.

The parse rule turns a payload into a reading or names the first reason it
cannot: ``null_payload``, ``bad_utf8``, ``too_few_fields``,
``bad_temperature``, ``bad_humidity``, ``bad_datetime``. The transforms never
raise; ``route_rejects`` applies the failure policy.

Each step adds columns in its own projection, so the decode and the split are
evaluated once per row (Catalyst does not inline a non-trivial expression into
several consumers).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions import payload as wire
from telemetra.schema import READING_COLUMNS

def decode_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``text`` (strict UTF-8, null when null or invalid) and ``valid_utf8``
    (null for a null payload)."""
    p = F.col(payload)
    text = wire.utf8_text(p)
    return df.withColumn("text", text).withColumn(
        "valid_utf8", F.when(p.isNotNull(), F.col("text").isNotNull())
    )


def parse_readings(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``reject_reason`` and the four reading columns to each message row.

    The reading columns are null when the row is rejected. Fields after the
    fourth are ignored; the device id is kept verbatim.
    """
    p = F.col(payload)
    staged = (
        df.withColumn("_text", wire.utf8_text(p))
        .withColumn("_fields", wire.split_fields(F.col("_text")))
        .withColumn("_dt", wire.to_device_time(wire.field(F.col("_fields"), 0)))
        .withColumn("_t", wire.to_number(wire.field(F.col("_fields"), 1)))
        .withColumn("_h", wire.to_number(wire.field(F.col("_fields"), 2)))
    )
    reason = (
        F.when(p.isNull(), F.lit("null_payload"))
        .when(F.col("_text").isNull(), F.lit("bad_utf8"))
        .when(F.size("_fields") < 4, F.lit("too_few_fields"))
        .when(F.col("_t").isNull(), F.lit("bad_temperature"))
        .when(F.col("_h").isNull(), F.lit("bad_humidity"))
        .when(F.col("_dt").isNull(), F.lit("bad_datetime"))
    )
    ok = reason.isNull()
    result = F.struct(
        reason.alias("reject_reason"),
        F.when(ok, F.col("_dt")).alias("datetime_fetched"),
        F.when(ok, F.col("_t")).alias("temperature"),
        F.when(ok, F.col("_h")).alias("humidity"),
        F.when(ok, wire.field(F.col("_fields"), 3)).alias("pi_id"),
    )
    # A one-row generator: filters on the result stay above it instead of
    # being pushed below and re-running the decode, split and casts.
    carried = [c for c in df.columns if c not in ("reject_reason", *READING_COLUMNS)]
    return staged.select(*carried, F.inline(F.array(result)))


def conform_readings(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows fitted to the readings schema, in table column order.

    ``keep`` names extra columns (such as ``msg_id``) to carry in front.
    """
    return parsed.filter(F.col("reject_reason").isNull()).select(*keep, *READING_COLUMNS)


def rejects_of(parsed: DataFrame, keep: tuple[str, ...] = ("msg_id", "received_at", "payload")) -> DataFrame:
    """Rows that fail the parse rule, with their first reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(*keep, "reject_reason")


def salvage(rejects: DataFrame) -> DataFrame:
    """Add the reading columns and ``salvaged`` to rejected messages.

    A unit after a number (F, %) and a zone after the time are dropped, as the
    table holds Fahrenheit, percent and board time. A blank number becomes null.
    Messages with any other damage are not salvaged.
    """
    fields = wire.split_fields(wire.utf8_text(F.col("payload")))
    time, temperature, humidity, device = (wire.field(F.col("_fields"), i) for i in range(4))
    values = rejects.withColumn("_fields", fields).select(
        *rejects.columns,
        wire.to_device_time(F.regexp_replace(time, r"(Z|[+-]\d{2}:\d{2})\z", "")).alias("datetime_fetched"),
        wire.to_number(temperature, "[Ff]?").alias("temperature"),
        wire.to_number(humidity, "%?").alias("humidity"),
        device.alias("pi_id"),
        wire.is_blank(temperature).alias("_no_temperature"),
        wire.is_blank(humidity).alias("_no_humidity"),
    )
    readable = (
        F.col("datetime_fetched").isNotNull()
        & (F.col("temperature").isNotNull() | F.col("_no_temperature"))
        & (F.col("humidity").isNotNull() | F.col("_no_humidity"))
        & F.col("pi_id").isNotNull()
    )
    salvaged = F.coalesce(readable, F.lit(False)).alias("salvaged")
    return values.select(*rejects.columns, *READING_COLUMNS, salvaged)


def fail_on_reject(parsed: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Fail the query at the first malformed row, naming its reject reason.

    A filter is never pruned away, so the check runs however the result is
    projected later.
    """
    msg = F.concat(
        F.lit("malformed message "),
        F.coalesce(F.col(id_col).cast("string"), F.lit("?")),
        F.lit(": "),
        F.col("reject_reason"),
    )
    return parsed.filter(F.when(F.col("reject_reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))


def route_rejects(parsed: DataFrame, on_error: str = "fail", keep: tuple[str, ...] = ()):
    """Apply the failure policy to parsed rows.

    ``"fail"`` (the strict policy) returns accepted rows and makes
    the query fail on a malformed payload. ``"quarantine"`` returns a pair
    ``(accepted, rejects)``.
    """
    if on_error == "fail":
        return conform_readings(fail_on_reject(parsed), keep)
    if on_error == "quarantine":
        return conform_readings(parsed, keep), rejects_of(parsed)
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
