"""Jobs on the wire format: encoding, request envelopes, replay and the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators import ingest, wire
from telemetra.schema import READING_COLUMNS
from telemetra.sources.tables import read_table


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire payload of every stored reading (null when it cannot be written)."""
    return wire.encode_messages(read_table(spark, tables_dir, "readings"))


def pack_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-message JSON request body for every message payload."""
    msgs = read_table(spark, tables_dir, "messages")
    return wire.pack_envelopes(msgs).select("msg_id", "body")


def unpack_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message payloads contained in every logged request body."""
    return wire.unpack_envelopes(read_table(spark, tables_dir, "publish_requests"))


def frames_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and wire payloads made from raw samples, as the boards do."""
    return wire.frames_to_messages(read_table(spark, tables_dir, "sensor_frames"))


def request_log_parsed(requests: DataFrame) -> DataFrame:
    """``parsed_bodies`` of accepted (status 200) requests."""
    return parsed_bodies(requests.filter(F.col("status") == 200), ("request_id",))


def parsed_bodies(bodies: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Every message of the request bodies with the first reason it cannot
    become a reading: ``bad_envelope``, ``bad_base64`` or a parse reason; null
    when it parses."""
    unpacked = wire.unpack_envelopes(bodies, keep=keep)
    parsed = ingest.parse_readings(unpacked.withColumnRenamed("reason", "unpack_reason"))
    reason = F.coalesce(F.col("unpack_reason"), F.col("reject_reason"))
    return parsed.withColumn("reject_reason", reason)


def request_log_split(parsed: DataFrame):
    """``(readings, rejects)`` of ``request_log_parsed`` output."""
    ok = F.col("reject_reason").isNull()
    readings = parsed.filter(ok).select("request_id", "position", *READING_COLUMNS)
    rejects = parsed.filter(~ok).select("request_id", "position", "reject_reason")
    return readings, rejects


def frame_bodies(frames: DataFrame) -> DataFrame:
    """The request body of every sample that makes a reading."""
    return wire.pack_envelopes(wire.frames_to_messages(frames)).select("sample_id", "body")


def reading_bodies(readings: DataFrame) -> DataFrame:
    """The request body of every reading that can be written as a message."""
    encoded = wire.encode_messages(readings).filter(F.col("payload").isNotNull())
    return wire.pack_envelopes(encoded).select("body")
