"""One readings table filled from every kind of source.

Each source is a stream of its own with its own checkpoint, and its rows are
brought to one form: ``source_id``, ``reject_reason`` and the reading columns.
Accepted rows are appended to the readings table; the others go to one table of
rejects with the name of their source.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from telemetra.operators import ingest, wire
from telemetra.operators.settle import settle
from telemetra.plans.wire import parsed_bodies, request_log_parsed
from telemetra.schema import READING_COLUMNS
from telemetra.streaming.batches import per_batch

SOURCE_REJECTS = StructType([StructField(name, StringType()) for name in ("source", "source_id", "reject_reason")])

# Request bodies as they lie in a topic.
POSTS = StructType(
    [
        StructField("post_id", StringType()),
        StructField("posted_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def _rows(parsed: DataFrame, source_id: str) -> DataFrame:
    return parsed.select(F.col(source_id).alias("source_id"), "reject_reason", *READING_COLUMNS)


def from_messages(messages: DataFrame) -> DataFrame:
    return _rows(ingest.parse_readings(messages), "msg_id")


def from_frames(frames: DataFrame) -> DataFrame:
    samples = settle(wire.frame_reject_reason(wire.calibrate_frames(frames)))
    names = {"sampled_at": "datetime_fetched", "temp_f": "temperature", "rh": "humidity"}
    return _rows(samples.withColumnsRenamed(names), "sample_id")


def from_requests(requests: DataFrame) -> DataFrame:
    return _rows(request_log_parsed(requests), "request_id")


def from_posts(posts: DataFrame) -> DataFrame:
    """Each message of a posted body counts on its own."""
    parsed = parsed_bodies(posts, ("post_id",))
    return _rows(parsed.withColumn("message_id", F.concat_ws("/", "post_id", "position")), "message_id")


def from_readings(readings: DataFrame) -> DataFrame:
    """Stored readings land as they are."""
    return readings.select(F.lit(None).alias("source_id"), F.lit(None).alias("reject_reason"), *READING_COLUMNS)


def land(
    source: DataFrame,
    name: str,
    rows: Callable[[DataFrame], DataFrame],
    readings_table: str,
    rejects_table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream that appends what ``rows`` makes of ``source``."""
    outputs = [
        ("table", readings_table, lambda b, _: b.filter("reject_reason IS NULL")),
        ("table", rejects_table, lambda b, _: b.filter("reject_reason IS NOT NULL").withColumn("source", F.lit(name))),
    ]
    return per_batch(source, outputs, checkpoint, prepare=rows, trigger=trigger)
