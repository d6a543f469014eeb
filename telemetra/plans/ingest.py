"""Batch jobs of message ingestion: decode, parse, conform, quarantine, backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from telemetra.functions.timecols import wall_date
from telemetra.operators import ingest
from telemetra.plans.common import parsed_messages, read_readings, write_and_read, write_split
from telemetra.schema import READING_COLUMNS, READINGS
from telemetra.sources import workspace
from telemetra.sources.tables import read_table


# The parse rule in DuckDB SQL, over the messages view: every message row with
# its reject reason and typed fields.
PARSED_MESSAGES_SQL = r"""
WITH t AS (SELECT msg_id, publish_time, received_at, payload, try(decode(payload)) AS text FROM messages),
f AS (SELECT *, string_split(text, ',') AS fields FROM t),
v AS (SELECT *,
        regexp_extract(fields[2], '^[\t-\r\x{85}\p{Z}]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan)))[\t-\r\x{85}\p{Z}]*$', 1) AS t_tok,
        regexp_extract(fields[3], '^[\t-\r\x{85}\p{Z}]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity|nan)))[\t-\r\x{85}\p{Z}]*$', 1) AS h_tok,
        fields[1] AS d_txt
      FROM f),
r AS (SELECT *,
        CASE WHEN payload IS NULL THEN 'null_payload'
             WHEN text IS NULL THEN 'bad_utf8'
             WHEN len(fields) < 4 THEN 'too_few_fields'
             WHEN t_tok = '' THEN 'bad_temperature'
             WHEN h_tok = '' THEN 'bad_humidity'
             WHEN NOT regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
               OR substr(d_txt, 1, 4) = '0000'
               OR try_cast(substr(d_txt, 12, 2) AS INTEGER) > 23
               OR try_cast(d_txt AS TIMESTAMP) IS NULL THEN 'bad_datetime'
        END AS reject_reason
      FROM v)
SELECT msg_id, publish_time, received_at, payload, reject_reason,
       CASE WHEN reject_reason IS NULL THEN CAST(d_txt AS TIMESTAMP) END AS datetime_fetched,
       CASE WHEN reject_reason IS NULL THEN CAST(regexp_replace(t_tok, '(?i)[+-]nan', 'nan') AS DOUBLE) END AS temperature,
       CASE WHEN reject_reason IS NULL THEN CAST(regexp_replace(h_tok, '(?i)[+-]nan', 'nan') AS DOUBLE) END AS humidity,
       CASE WHEN reject_reason IS NULL THEN fields[4] END AS pi_id
FROM r
"""

ACCEPTED_MESSAGES_SQL = f"SELECT * FROM ({PARSED_MESSAGES_SQL}) WHERE reject_reason IS NULL"

DECODE_MESSAGES_SQL = """
SELECT msg_id, try(decode(payload)) AS text,
       CASE WHEN payload IS NULL THEN NULL ELSE try(decode(payload)) IS NOT NULL END AS valid_utf8
FROM messages
"""

PARSE_READINGS_SQL = f"""
SELECT msg_id, reject_reason, datetime_fetched, temperature, humidity, pi_id FROM ({PARSED_MESSAGES_SQL})
"""

CONFORM_READINGS_SQL = f"""
SELECT msg_id, datetime_fetched, temperature, humidity, pi_id FROM ({ACCEPTED_MESSAGES_SQL})
"""

QUARANTINE_REJECTS_SQL = f"""
SELECT msg_id, received_at, payload, reject_reason FROM ({PARSED_MESSAGES_SQL}) WHERE reject_reason IS NOT NULL
"""

INGESTED_READINGS_SQL = f"""
SELECT datetime_fetched, temperature, humidity, pi_id FROM ({ACCEPTED_MESSAGES_SQL})
"""

BACKFILL_READINGS_BY_DAY_SQL = f"""
SELECT datetime_fetched, temperature, humidity, pi_id, CAST(datetime_fetched AS DATE) AS fetch_date
FROM ({ACCEPTED_MESSAGES_SQL})
"""


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload bytes as strict UTF-8 text, one row per message row."""
    msgs = read_table(spark, tables_dir, "messages")
    return ingest.decode_messages(msgs).select("msg_id", "text", "valid_utf8")


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's four typed fields, or the first reason it cannot be parsed."""
    return parsed_messages(spark, tables_dir).select("msg_id", "reject_reason", *READING_COLUMNS)


def conform_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages in the readings table's column order, with msg_id."""
    return ingest.conform_readings(parsed_messages(spark, tables_dir), keep=("msg_id",))


def quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become readings, appended to their own rejects table."""
    rejects = ingest.rejects_of(parsed_messages(spark, tables_dir))
    return write_and_read(spark, rejects, "rejects")


def backfill_readings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the whole messages table and write readings in one folder per
    device date; rejects go to their own folder.

    One read, one parse and one write: rows are split by kind into
    ``readings/fetch_date=…`` and ``rejects/`` folders, so each message row
    lands in exactly one of them. The writer sorts each task's rows by
    partition, so a task writes one file per date it holds.
    """
    parsed = parsed_messages(spark, tables_dir).withColumn("fetch_date", wall_date(F.col("datetime_fetched")))
    ok = F.col("reject_reason").isNull()
    path = workspace.run_dir(spark, "backfill")
    write_split(
        parsed,
        path,
        ok,
        [*READING_COLUMNS, "fetch_date"],
        ["msg_id", "received_at", "payload", "reject_reason"],
        partition_by=("fetch_date",),
    )
    schema = StructType(READINGS.fields + [StructField("fetch_date", DateType())])
    return read_readings(spark, path, schema)
