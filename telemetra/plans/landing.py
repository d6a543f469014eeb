"""Jobs that fill a lasting readings table from several sources.

Tables and checkpoints stay in the shared work folder, one set for each folder
of input tables, so that a further run adds only what is new.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from telemetra.operators import wire
from telemetra.plans.common import DATABASE
from telemetra.plans.wire import frame_bodies, reading_bodies
from telemetra.schema import READING_COLUMNS
from telemetra.sources import workspace
from telemetra.sources.connectors import publish_messages
from telemetra.sources.tables import read_table, stream_table
from telemetra.streaming import jobs, landing
from telemetra.streaming.batches import per_batch
from telemetra.streaming.compaction import compact


def lasting_tables(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str, str]:
    """The job's folder for this input, its readings table and its rejects table."""
    name = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    root = f"{workspace.work_root(spark)}/telemetra/{job}/{name}"
    # Tables of another work folder are others.
    name = hashlib.sha256(root.encode()).hexdigest()[:16]
    readings, rejects = f"{DATABASE}.{job}_{name}", f"{DATABASE}.{job}_rejects_{name}"
    jobs.ensure_readings_tables(spark, readings, rejects, root, landing.SOURCE_REJECTS)
    return root, readings, rejects


def land_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append stored readings, messages, sensor frames and logged requests to
    one readings table."""
    root, readings, rejects = lasting_tables(spark, "landing", tables_dir)
    sources = {
        "readings": landing.from_readings,
        "messages": landing.from_messages,
        "sensor_frames": landing.from_frames,
        "publish_requests": landing.from_requests,
    }
    jobs.await_all([
        landing.land(stream_table(spark, tables_dir, name), name, rows, readings, rejects, f"{root}/checkpoints/{name}")
        for name, rows in sources.items()
    ])
    return spark.read.table(readings).select(*READING_COLUMNS)


def _posted(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Post what is new in a table to the topic that ingestion reads, and return
    all that was posted from it."""
    root, _, _ = lasting_tables(spark, "posted", tables_dir)
    make = {"sensor_frames": frame_bodies, "readings": reading_bodies}[name]
    posts = [("path", f"{root}/topic", lambda b, _: wire.posts(b, name))]
    workspace.make_folder(spark, f"{root}/topic")
    jobs.await_all([per_batch(stream_table(spark, tables_dir, name), posts, f"{root}/checkpoints/{name}", prepare=make)])
    schema = StructType([*landing.POSTS.fields, StructField("source", StringType()), StructField("sample_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/topic").filter(F.col("source") == name).select(*columns)


def publish_device_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn raw samples into request bodies and post them to the topic that
    ``publish_and_ingest_samples`` ingests."""
    return _posted(spark, tables_dir, "sensor_frames", "sample_id", "body")


def replay_readings_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post stored readings as request bodies to the topic that
    ``publish_and_ingest_samples`` ingests."""
    return _posted(spark, tables_dir, "readings", "body")


def publish_and_ingest_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post sensor frames and stored readings to a topic, as boards do, and
    ingest what was posted."""
    publish_device_frames(spark, tables_dir)
    replay_readings_to_topic(spark, tables_dir)
    root, readings, rejects = lasting_tables(spark, "posted", tables_dir)
    posts = spark.readStream.schema(landing.POSTS).option("maxFilesPerTrigger", 1000).parquet(f"{root}/topic")
    jobs.await_all([landing.land(posts, "topic", landing.from_posts, readings, rejects, f"{root}/checkpoints/topic")])
    return spark.read.table(readings).select(*READING_COLUMNS)


def compact_readings_table(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Land messages in several runs on one checkpoint, merge the small files of
    the readings table after each, and read the table through the merged ones."""
    root = workspace.run_dir(spark, "compacted")
    name = workspace.catalog_name("compacted")
    readings, rejects = f"{DATABASE}.{name}", f"{DATABASE}.{name}_rejects"
    messages = read_table(spark, tables_dir, "messages")
    run = F.pmod(F.xxhash64("msg_id"), F.lit(runs))
    for i in range(runs):
        publish_messages(messages.filter(run == i), f"{root}/topic")
        jobs.drain_backlog(spark, f"{root}/topic", readings, rejects, f"{root}/checkpoint", root)
        compact(spark, readings, running=False)
    return spark.read.table(f"{readings}_compact").select(*READING_COLUMNS)
