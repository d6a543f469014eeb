"""The producer side: sample stamping, message encoding and request envelopes.

Boards stamp each sample with their clock, calibrate the frames, convert to
Fahrenheit, serialise ``datetime,temperature,humidity,device`` and post it as
base64 inside a one-message JSON body. These transforms do the same over a
fleet's data, and unpack logged bodies back into payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions import payload as wire
from telemetra.functions import psychrometry as ps
from telemetra.functions.base64 import with_unbase64
from telemetra.operators import measurements as m
from telemetra.operators.settle import settle

# Positions in the board clock tuple: year, month, day, (weekday), hour, minute, second.
CLOCK_FIELDS = (0, 1, 2, 4, 5, 6)


def stamp_samples(df: DataFrame, clock: str = "clock", target: str = "sampled_at") -> DataFrame:
    """Add the zoneless sample time built from a board clock tuple.

    Null when the tuple has fewer than seven elements, a used element is null,
    or the fields name no real calendar time.
    """
    c = F.col(clock)
    parts = [F.get(c, i) for i in CLOCK_FIELDS]
    ts = F.try_make_timestamp_ntz(*parts)
    # Second 60 would be taken as the start of the next minute.
    return df.withColumn(target, F.when((F.size(c) >= 7) & parts[-1].between(0, 59), ts))


def encode_messages(df: DataFrame, target: str = "payload") -> DataFrame:
    """Add the UTF-8 wire payload of each reading row (null when it cannot be
    written faithfully: a null value or a comma in the id)."""
    return df.withColumn(
        target,
        wire.wire_payload(F.col("datetime_fetched"), F.col("temperature"), F.col("humidity"), F.col("pi_id")),
    )


def envelope(payload_col: Column) -> Column:
    """``{"messages":[{"data":"<base64>"}]}`` for a payload; null for null.

    ``to_json`` writes binary as one unbroken line of padded standard base64,
    whereas ``base64()`` would wrap long payloads.
    """
    body = F.to_json(F.struct(F.array(F.struct(payload_col.alias("data"))).alias("messages")))
    return F.when(payload_col.isNotNull(), body)


def pack_envelopes(df: DataFrame, payload: str = "payload", target: str = "body") -> DataFrame:
    """Add the one-message JSON request body of each payload."""
    return df.withColumn(target, envelope(F.col(payload)))


def posts(bodies: DataFrame, source: str | None = None) -> DataFrame:
    """Request bodies as they lie in a topic: each with an id of its own
    (``post_id``), the time it was posted (``posted_at``) and what it was made from."""
    return bodies.select(
        F.uuid().alias("post_id"), F.current_timestamp().alias("posted_at"), F.lit(source).cast("string").alias("source"), *bodies.columns
    )


def unpack_envelopes(df: DataFrame, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per message in each request body: ``position``, ``payload`` and
    ``reason``.

    A body that is null, not a JSON object, or whose ``messages`` is not a
    non-empty array gives one row with ``reason = 'bad_envelope'``. An element
    whose ``data`` is missing, not a string or not valid base64 gives
    ``bad_base64``. Extra keys, also repeated ones, and layout white space are
    ignored; text after the object makes a body invalid.
    """
    # Text behind the object shows in one of two places: as the only element of
    # an array, or as the value of a key. Only a closing bracket of the same kind
    # would hide it.
    listed = F.concat(F.lit("["), F.col(body), F.lit("]"))
    keyed = F.concat(F.lit('{"body":'), F.col(body), F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    staged = df.select(
        *keep,
        F.from_json(listed, "array<struct<messages: array<variant>>>", strict).alias("_json"),
        F.from_json(keyed, "body struct<_: int>", strict)["body"].isNotNull().alias("_alone"),
    )
    messages = F.when(F.col("_alone") & (F.size("_json") == 1), F.get("_json", F.lit(0))["messages"])
    staged = staged.select(*keep, messages.alias("_arr"))
    staged = staged.select(*keep, F.when(F.size("_arr") > 0, F.col("_arr")).alias("_arr"))
    exploded = staged.select(*keep, F.posexplode_outer("_arr").alias("_pos", "_el"))
    exploded = exploded.withColumn("_dv", F.try_variant_get(F.col("_el"), "$.data", "variant"))
    data = F.when(F.schema_of_variant(F.col("_dv")) == F.lit("STRING"), F.col("_dv").cast("string"))
    exploded = exploded.withColumn("_data", data)
    decoded = with_unbase64(exploded, "_data", "_payload")
    return decoded.select(
        *keep,
        F.col("_pos").cast("int").alias("position"),
        F.col("_payload").alias("payload"),
        F.when(F.col("_pos").isNull(), F.lit("bad_envelope"))
        .when(F.col("_payload").isNull(), F.lit("bad_base64"))
        .alias("reason"),
    )


def calibrate_frames(df: DataFrame) -> DataFrame:
    """Stamp, check and calibrate raw samples: adds ``sampled_at``, ``temp_ok``,
    ``rh_ok``, ``temp_c``, ``temp_f`` and ``rh``."""
    out = stamp_samples(df)
    out = m.validate_frames(out)
    out = m.calibrate_temperature(out)
    out = m.calibrate_humidity(out)
    return out.withColumn("temp_f", ps.fahrenheit(F.col("temp_c")))


def frame_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reject_reason``: why a calibrated sample cannot become a reading,
    the first of ``bad_clock``, ``bad_resolution``, ``bad_temp_frame``,
    ``bad_rh_frame``, ``comma_in_id``; null when it can."""
    r = F.col("resolution")
    reason = (
        F.when(F.col("sampled_at").isNull(), F.lit("bad_clock"))
        .when(r.isNull() | ~r.between(0, 3), F.lit("bad_resolution"))
        .when(~F.coalesce(F.col("temp_ok"), F.lit(False)), F.lit("bad_temp_frame"))
        .when(~F.coalesce(F.col("rh_ok"), F.lit(False)), F.lit("bad_rh_frame"))
        .when(F.contains(F.col("pi_id"), F.lit(",")) | F.col("pi_id").isNull(), F.lit("comma_in_id"))
    )
    return df.withColumn("reject_reason", reason)


def frames_to_messages(df: DataFrame, keep: tuple[str, ...] = ("sample_id",)) -> DataFrame:
    """Producer logic over raw samples: one reading and wire payload per sample
    whose time, temperature and humidity are all known and whose id has no
    comma; other samples give nothing."""
    cal = settle(calibrate_frames(df))
    ok = (
        F.col("sampled_at").isNotNull()
        & F.col("temp_c").isNotNull()
        & F.col("rh").isNotNull()
        & ~F.contains(F.col("pi_id"), F.lit(","))
    )
    out = cal.filter(ok).select(
        *keep,
        F.col("sampled_at").alias("datetime_fetched"),
        F.col("temp_f").alias("temperature"),
        F.col("rh").alias("humidity"),
        "pi_id",
    )
    return encode_messages(out)


def generate_messages(
    spark, num: int, devices=("1", "2"), start: str = "2026-10-01 00:00:00", step_s: int = 5, seed: int = 0
) -> DataFrame:
    """Load-test messages like the test publisher's: a timestamp, two random
    three-digit numbers and a device drawn from ``devices``.

    Values come from hashing the row id with the seed, so the output is the
    same under any partitioning.
    """
    ids = spark.range(num)
    n = len(devices)

    def rnd(field: int, mod: int):
        return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(field)), F.lit(mod))

    dev = F.element_at(F.array(*[F.lit(d) for d in devices]), (rnd(3, n) + 1).cast("int"))
    ts = F.timestamp_add("SECOND", F.col("id") * F.lit(step_s), F.expr(f"TIMESTAMP_NTZ'{start}'"))
    text = F.concat_ws(
        ",",
        wire.device_time_text(ts),
        F.lpad(rnd(1, 1000).cast("string"), 3, "0"),
        F.lpad(rnd(2, 1000).cast("string"), 3, "0"),
        dev,
    )
    return ids.select(F.col("id").alias("msg_id"), F.encode(text, "UTF-8").alias("payload"))
