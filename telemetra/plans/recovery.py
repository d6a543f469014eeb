"""Jobs that bring back readings which ingestion did not get.

They all append to one lasting readings table for each folder of input tables.
What each job has landed stays beside it, with where it came from, so a further
run adds only what is new. Other rows are kept there under their reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from telemetra.operators import boards, ingest, transport
from telemetra.plans.boards import accepted_board_messages
from telemetra.plans.common import read_readings, write_split
from telemetra.plans.landing import lasting_tables
from telemetra.plans.wire import parsed_bodies, request_log_parsed
from telemetra.schema import READING_COLUMNS
from telemetra.sources.tables import read_table, stream_table
from telemetra.sources.workspace import make_folder
from telemetra.streaming import jobs
from telemetra.streaming.batches import per_batch, write_batch


def _land_new(
    spark: SparkSession, tables_dir: str, job: str, rows: DataFrame, key: str, ok: Column, columns: list[str], rejected: list[str]
) -> DataFrame:
    """Land the ``rows`` whose ``key`` no earlier run had: those that are ``ok``
    in the readings table, the others under their reason. Returns ``columns`` of
    all that were landed, earlier ones included.

    A run that breaks off has no entry among the finished runs; the next one
    takes its number and replaces its rows.
    """
    root, readings, _ = lasting_tables(spark, "recovered", tables_dir)
    folder = f"{root}/{job}"
    make_folder(spark, f"{folder}/finished")
    number = spark.read.schema("run INT").parquet(f"{folder}/finished").agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    if number:
        seen = spark.read.schema(StructType([rows.schema[key], StructField("run", IntegerType())])).parquet(f"{folder}/rows")
        rows = rows.join(seen.filter(F.col("run") <= number).select(key).distinct(), key, "left_anti")
    number += 1
    path = f"{folder}/rows/run={number}"
    kept = rows.select(columns).schema
    write_split(rows, path, ok, list(dict.fromkeys([key, *columns])), list(dict.fromkeys([key, *rejected])), mode="overwrite")
    write_batch(read_readings(spark, path, kept), "table", readings, number, job)
    spark.createDataFrame([(number,)], "run INT").coalesce(1).write.mode("append").parquet(f"{folder}/finished")
    return read_readings(spark, f"{folder}/rows", kept)


def ingest_request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover readings from the bodies of accepted requests."""
    parsed = request_log_parsed(read_table(spark, tables_dir, "publish_requests"))
    ok = F.col("reject_reason").isNull()
    rejected = ["request_id", "position", "reject_reason"]
    return _land_new(spark, tables_dir, "request_log", parsed, "request_id", ok, ["request_id", "position", *READING_COLUMNS], rejected)


def recover_lost_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the readings of posts that the broker refused or never got, as
    boards do not send them again."""
    posts = transport.publish_retry_audit(read_table(spark, tables_dir, "publish_requests")).filter("outcome != 'delivered'")
    posts = posts.withColumn("post", F.sha2("body", 256))
    parsed = parsed_bodies(posts, ("first_posted_at", "outcome", "body", "post"))
    columns = ["first_posted_at", "outcome", "position", *READING_COLUMNS]
    ok = F.col("reject_reason").isNull()
    return _land_new(spark, tables_dir, "lost_posts", parsed, "post", ok, columns, ["body", "position", "reject_reason"])


def salvage_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land rejected messages whose values can be read without doubt; the
    others stay in quarantine under their reason."""
    root, readings, _ = lasting_tables(spark, "recovered", tables_dir)
    folder = f"{root}/salvage"
    columns = ["msg_id", "reject_reason", *READING_COLUMNS]
    outputs = [
        ("table", readings, lambda b, _: b.filter("salvaged")),
        ("path", f"{folder}/salvaged", lambda b, _: b.filter("salvaged").select(columns)),
        ("path", f"{folder}/quarantine", lambda b, _: b.filter("NOT salvaged").select("msg_id", "received_at", "payload", "reject_reason")),
    ]

    def repaired(messages: DataFrame) -> DataFrame:
        return ingest.salvage(ingest.rejects_of(ingest.parse_readings(messages)))

    source = stream_table(spark, tables_dir, "messages")
    jobs.await_all([per_batch(source, outputs, f"{folder}/checkpoint", prepare=repaired)])
    schema = repaired(read_table(spark, tables_dir, "messages")).select(columns).schema
    return spark.read.schema(schema).parquet(f"{folder}/salvaged").select(columns)


def land_unsent_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the samples in the boards' logs that no readable message brought."""
    unsent = boards.undelivered_samples(accepted_board_messages(spark, tables_dir), read_table(spark, tables_dir, "board_log"))
    return _land_new(spark, tables_dir, "unsent_samples", unsent, "log_id", F.lit(True), ["log_id", *READING_COLUMNS], ["log_id"])
