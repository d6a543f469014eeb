"""Jobs on the boards' own logs: senders of messages, clocks, faults, survival."""

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import boards, ingest
from telemetra.plans.ingest import ACCEPTED_MESSAGES_SQL
from telemetra.sources.tables import read_table

BOARD_READINGS_SQL = f"""
WITH messages AS (SELECT *, publish_time AS received_at FROM board_messages)
SELECT msg_id, any_value(publish_time) AS publish_time, any_value(pi_id) AS pi_id,
       any_value(temperature) AS temperature, any_value(humidity) AS humidity
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY msg_id
"""

FITS_SQL = """isfinite(m.temperature) AND isfinite(m.humidity) AND isfinite(l.temperature) AND isfinite(l.humidity)
   AND abs(m.temperature - l.temperature) <= 0.01 AND abs(m.humidity - l.humidity) <= 0.01
   AND epoch_us(m.publish_time) - epoch_us(l.logged_at) BETWEEN 0 AND 60000000"""

ATTRIBUTE_BOARD_MESSAGES_SQL = f"""
SELECT m.msg_id, any_value(m.pi_id) AS pi_id,
       CASE WHEN count(DISTINCT l.board_serial) = 1 THEN min(l.board_serial) END AS board_serial,
       CASE WHEN count(DISTINCT l.board_serial) = 1 THEN max(l.logged_at) END AS sampled_at,
       any_value(m.temperature) AS temperature, any_value(m.humidity) AS humidity
FROM ({BOARD_READINGS_SQL}) m LEFT JOIN board_log l ON {FITS_SQL}
GROUP BY m.msg_id
"""

LAND_UNSENT_SAMPLES_SQL = f"""
SELECT log_id, logged_at AS datetime_fetched, temperature, humidity, pi_id
FROM board_log l
WHERE temperature BETWEEN -52.33 AND 263.96 AND humidity BETWEEN 0 AND 100 AND pi_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({BOARD_READINGS_SQL}) m WHERE {FITS_SQL})
"""


def accepted_board_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = ingest.parse_readings(read_table(spark, tables_dir, "board_messages"))
    return ingest.conform_readings(messages, keep=("msg_id", "publish_time"))


def _attributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boards.attribute_messages(accepted_board_messages(spark, tables_dir), read_table(spark, tables_dir, "board_log"))


def attribute_board_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which board sent each message, and when was the sample really taken?"""
    return _attributed(spark, tables_dir).drop("datetime_fetched")


def board_clock_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast does each board's clock run, and when was it reset?"""
    return boards.clock_drift(_attributed(spark, tables_dir))


def board_survival(spark: SparkSession, tables_dir: str, silent_days: float = 2) -> DataFrame:
    """How long do boards last, and how long do sensors go without a fault?"""
    log = read_table(spark, tables_dir, "board_log")
    return boards.survival(log, boards.board_faults(log), silent_days)
