"""Jobs on delivery and posting: repeats, latency, clock skew and the request log."""

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import dedup, transport
from telemetra.plans.common import accepted_messages, parsed_messages
from telemetra.plans.ingest import ACCEPTED_MESSAGES_SQL, PARSED_MESSAGES_SQL
from telemetra.sources.tables import read_table


def drop_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading from the messages once, with its first receipt and copies."""
    return dedup.drop_redeliveries(accepted_messages(spark, tables_dir))


DROP_REDELIVERIES_SQL = f"""
SELECT datetime_fetched, temperature, humidity, pi_id, min(received_at) AS first_received_at, count(*) AS copies
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY ALL
"""


def repost_rate_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries and re-posts per device."""
    return transport.repost_rate_by_device(accepted_messages(spark, tables_dir))


REPOST_RATE_BY_DEVICE_SQL = f"""
SELECT pi_id, rows, msg_ids, payloads, rows - msg_ids AS redeliveries, msg_ids - payloads AS reposts,
       (rows - payloads) / rows AS repeat_share
FROM (SELECT pi_id, count(*) AS rows, count(DISTINCT msg_id) AS msg_ids, count(DISTINCT payload) AS payloads
      FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY pi_id)
"""


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approximate percentiles of broker-to-subscriber latency."""
    return transport.delivery_latency_quantiles(read_table(spark, tables_dir, "messages"))


def device_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board clock offset from the broker's clock, per device."""
    return transport.device_clock_skew(accepted_messages(spark, tables_dir))


DEVICE_CLOCK_SKEW_SQL = f"""
SELECT pi_id, count(*) AS messages, quantile_disc(skew_s, 0.5) AS median_skew_s,
       min(skew_s) AS min_skew_s, max(skew_s) AS max_skew_s,
       avg(CASE WHEN skew_s < -31536000 THEN 1.0 ELSE 0.0 END) AS unset_share
FROM (SELECT pi_id, (epoch_us(datetime_fetched) - epoch_us(publish_time)) / 1e6 AS skew_s
      FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at, publish_time, datetime_fetched, pi_id) AS rn
            FROM ({ACCEPTED_MESSAGES_SQL}))
      WHERE rn = 1)
GROUP BY pi_id
"""


def publish_retry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device post reconstructed from the request log."""
    return transport.publish_retry_audit(read_table(spark, tables_dir, "publish_requests"))


PUBLISH_RETRY_AUDIT_SQL = """
SELECT body, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at, count(*) AS attempts,
       arg_max_null(status, (posted_at, attempt)) AS last_status,
       CASE WHEN bool_or(status = 200) THEN 'delivered'
            WHEN bool_or(status IN (401, 403)) THEN 'refused' ELSE 'failed' END AS outcome
FROM publish_requests WHERE body IS NOT NULL GROUP BY body
"""


def publish_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts delivered, refused and lost after retries."""
    audit = transport.publish_retry_audit(read_table(spark, tables_dir, "publish_requests"))
    return transport.publish_outcomes_by_day(audit)


PUBLISH_OUTCOMES_BY_DAY_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(first_posted_at) / 86400000000) AS INTEGER) AS post_date,
       count(*) AS posts,
       count(*) FILTER (WHERE outcome = 'delivered') AS delivered,
       count(*) FILTER (WHERE outcome = 'refused') AS refused,
       count(*) FILTER (WHERE outcome = 'failed') AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried,
       (count(*) FILTER (WHERE outcome = 'refused') + count(*) FILTER (WHERE outcome = 'failed')) / count(*) AS lost_share
FROM ({PUBLISH_RETRY_AUDIT_SQL}) GROUP BY 1
"""


def request_status_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly publish requests by returned status."""
    return transport.request_status_hourly(read_table(spark, tables_dir, "publish_requests"))


REQUEST_STATUS_HOURLY_SQL = """
SELECT make_timestamptz(CAST(floor(epoch_us(posted_at) / 3600000000) * 3600000000 AS BIGINT)) AS hour_start,
       status, count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries
FROM publish_requests GROUP BY ALL
"""


REJECT_REASON_SUMMARY_SQL = f"""
SELECT received_date, outcome, messages, messages / sum(messages) OVER (PARTITION BY received_date) AS share
FROM (SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS received_date,
             coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages
      FROM ({PARSED_MESSAGES_SQL}) GROUP BY ALL)
"""


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals by outcome: accepted or a reject reason, with shares."""
    return transport.reject_reason_summary(parsed_messages(spark, tables_dir))

