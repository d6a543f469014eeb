"""Schemas of the telemetry tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# The landed readings table: what a board reported, typed.
READINGS = StructType(
    [
        StructField("datetime_fetched", TimestampNTZType(), True),
        StructField("temperature", DoubleType(), True),
        StructField("humidity", DoubleType(), True),
        StructField("pi_id", StringType(), True),
    ]
)

READING_COLUMNS = [f.name for f in READINGS.fields]

# Column descriptions written into the catalog when the table is created.
READING_COMMENTS = {
    "datetime_fetched": "Board clock at sampling, no time zone",
    "temperature": "Temperature in degrees Fahrenheit",
    "humidity": "Relative humidity in percent",
    "pi_id": "Device id as sent by the board",
}

# Raw messages as delivered by the broker.
MESSAGES = StructType(
    [
        StructField("msg_id", LongType(), True),
        StructField("publish_time", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", BinaryType(), True),
    ]
)

# Raw sensor samples logged by boards.
SENSOR_FRAMES = StructType(
    [
        StructField("sample_id", LongType(), True),
        StructField("pi_id", StringType(), True),
        StructField("clock", ArrayType(IntegerType(), True), True),
        StructField("resolution", IntegerType(), True),
        StructField("temp_frame", BinaryType(), True),
        StructField("rh_frame", BinaryType(), True),
        StructField("ambient_c", DoubleType(), True),
    ]
)

# HTTP publish requests logged at the broker's edge.
PUBLISH_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), True),
        StructField("posted_at", TimestampType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("status", IntegerType(), True),
        StructField("body", StringType(), True),
    ]
)

# Quarantined messages: the payload as received and why it was refused.
REJECTS = StructType(
    [
        StructField("msg_id", LongType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("payload", BinaryType(), True),
        StructField("reject_reason", StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "messages": MESSAGES,
    "readings": READINGS,
    "sensor_frames": SENSOR_FRAMES,
    "publish_requests": PUBLISH_REQUESTS,
}
