"""Transport analysis: broker delivery, device posts and data quality of arrivals.

Messages can arrive more than once (a board re-posts after an error, the
broker redelivers an unacknowledged message) and late (after a subscriber
outage). Posts are logged at the broker's edge with their HTTP status.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import utc_date, utc_hour, wall_micros

#: Values that a sketch for quantiles keeps.
SKETCH = 4096


def repost_rate_by_device(accepted: DataFrame) -> DataFrame:
    """Redeliveries (rows beyond distinct msg_id) and re-posts (msg_ids beyond
    distinct payloads) per device.

    The distinct counts are planned as a two-level aggregate keyed by
    (device, value), so a hot id spreads over many tasks.
    """
    agg = accepted.groupBy("pi_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("msg_id").alias("msg_ids"),
        F.count_distinct("payload").alias("payloads"),
    )
    return agg.select(
        "pi_id",
        "rows",
        "msg_ids",
        "payloads",
        (F.col("rows") - F.col("msg_ids")).alias("redeliveries"),
        (F.col("msg_ids") - F.col("payloads")).alias("reposts"),
        ((F.col("rows") - F.col("payloads")) / F.col("rows")).alias("repeat_share"),
    )


def first_delivery(messages: DataFrame) -> DataFrame:
    """One row per msg_id: earliest publish_time and earliest received_at."""
    return messages.groupBy("msg_id").agg(
        F.min("publish_time").alias("publish_time"), F.min("received_at").alias("received_at")
    )


def delivery_latency_quantiles(messages: DataFrame) -> DataFrame:
    """Daily approximate latency percentiles from broker acceptance to first receipt."""
    first = first_delivery(messages)
    lat = first.select(
        utc_date(F.col("publish_time")).alias("publish_date"),
        ((F.unix_micros("received_at") - F.unix_micros("publish_time")) / F.lit(1e6)).alias("latency_s"),
    )
    names = {"latency_s": ["p50_s", "p90_s", "p99_s"]}
    return quantiles(lat, "publish_date", names, [0.5, 0.9, 0.99], "messages", max_s=F.max("latency_s"))


def exact_rank_value(df: DataFrame, keys: list[str], value: str, rank, extra_aggs: tuple = ()) -> DataFrame:
    """The value at a 1-based ``rank`` (a column expression of ``n``) per key, exactly.

    Values are counted per key and whole number, which tells between which two
    whole numbers the rank lies; the distinct values there are counted in turn.
    Only counts are ordered, so a hot key's rows never meet in one task.
    Returns ``keys``, ``n``, the ``extra_aggs`` and ``value_at_rank``.
    """
    totals = df.groupBy(*keys).agg(F.count(value).alias("n"), *extra_aggs)
    cells = df.filter(F.col(value).isNotNull()).withColumn("_cell", F.floor(value))

    def at_rank(counts: DataFrame, order: str) -> DataFrame:
        """The row of each key in whose count the rank ``_k`` falls, and the rank in it."""
        upto = F.sum("_c").over(Window.partitionBy(*keys).orderBy(order))
        placed = counts.withColumn("_upto", upto).filter((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
        return placed.withColumn("_k", F.col("_k") - F.col("_upto") + F.col("_c")).drop("_upto", "_c")

    ranks = totals.select(*keys, rank.cast("long").alias("_k"))
    cell = at_rank(cells.groupBy(*keys, "_cell").agg(F.count("*").alias("_c")).join(ranks, keys), "_cell")
    values = cells.join(cell, [*keys, "_cell"]).groupBy(*keys, "_k", value).agg(F.count("*").alias("_c"))
    found = at_rank(values, value).select(*keys, F.col(value).alias("value_at_rank"))
    return totals.join(found, keys)


def quantiles(df: DataFrame, key: str, names: dict[str, list[str]], probs: list[float], count: str, **more: Column) -> DataFrame:
    """Approximate quantiles per ``key``: the value at rank ceil(q * n).

    ``names`` maps each column to the names of its quantiles at ``probs``. Also
    returned are the number of rows as ``count`` and the aggregates ``more``.

    One pass over mergeable sketches. A sketch keeps up to SKETCH values as they
    are, so small groups are exact; in others the rank is off by about 0.1 % of
    n. A column without any value in a group has null quantiles.
    """
    sketches = [F.kll_sketch_agg_double(value, F.lit(SKETCH)).alias(f"{value}_sketch") for value in names]
    counts = [F.count(value).alias(f"{value}_count") for value in names]
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias(count), *sketches, *counts, *[own.alias(name) for name, own in more.items()])
    ranks = F.array(*[F.lit(q) for q in probs])
    for value in names:
        at_ranks = F.kll_sketch_get_quantile_double(f"{value}_sketch", ranks)
        found = found.withColumn(value, F.when(F.col(f"{value}_count") > 0, at_ranks))
    picked = [F.col(value)[i].alias(name) for value, own in names.items() for i, name in enumerate(own)]
    return found.select(key, count, *picked, *more)


def device_clock_skew(accepted: DataFrame, unset_below_s: float = -31536000.0) -> DataFrame:
    """How far each device's clock is from the broker's.

    Each msg_id counts once, through its first row by received_at. skew_s is
    the device time read as UTC minus the publish time.
    """
    first = accepted.groupBy("msg_id").agg(
        F.min(F.struct("received_at", "publish_time", "datetime_fetched", "pi_id")).alias("_r")
    )
    skew = first.select(
        F.col("_r.pi_id").alias("pi_id"),
        ((wall_micros(F.col("_r.datetime_fetched")) - F.unix_micros("_r.publish_time")) / F.lit(1e6)).alias("skew_s"),
    )
    s_ = F.col("skew_s")
    med = exact_rank_value(
        skew,
        ["pi_id"],
        "skew_s",
        F.ceil(F.col("n") / F.lit(2)),
        extra_aggs=(
            F.min(s_).alias("min_skew_s"),
            F.max(s_).alias("max_skew_s"),
            F.avg(F.when(s_ < F.lit(unset_below_s), 1.0).otherwise(0.0)).alias("unset_share"),
        ),
    )
    return med.select(
        "pi_id",
        F.col("n").alias("messages"),
        F.col("value_at_rank").alias("median_skew_s"),
        "min_skew_s",
        "max_skew_s",
        "unset_share",
    )


def publish_retry_audit(requests: DataFrame) -> DataFrame:
    """One row per distinct request body: its attempts and outcome.

    The latest request is found with a struct maximum over (posted_at,
    attempt), a partial aggregate, rather than a sort of each body's requests.
    """
    s = F.col("status")
    agg = (
        requests.filter(F.col("body").isNotNull())
        .groupBy("body")
        .agg(
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.struct("posted_at", "attempt", "status")).alias("_last"),
            F.max(F.when(s == 200, 1).otherwise(0)).alias("_ok"),
            F.max(F.when(s.isin(401, 403), 1).otherwise(0)).alias("_refused"),
        )
    )
    outcome = (
        F.when(F.col("_ok") == 1, F.lit("delivered"))
        .when(F.col("_refused") == 1, F.lit("refused"))
        .otherwise(F.lit("failed"))
    )
    return agg.select(
        "body",
        "first_posted_at",
        "last_posted_at",
        "attempts",
        F.col("_last.status").alias("last_status"),
        outcome.alias("outcome"),
    )


def publish_outcomes_by_day(audit: DataFrame) -> DataFrame:
    o = F.col("outcome")
    agg = audit.groupBy(utc_date(F.col("first_posted_at")).alias("post_date")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.when(o == "delivered", 1).otherwise(0)).cast("bigint").alias("delivered"),
        F.sum(F.when(o == "refused", 1).otherwise(0)).cast("bigint").alias("refused"),
        F.sum(F.when(o == "failed", 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(F.col("attempts") > 1, 1).otherwise(0)).cast("bigint").alias("retried"),
    )
    return agg.withColumn("lost_share", (F.col("refused") + F.col("failed")) / F.col("posts"))


def request_status_hourly(requests: DataFrame) -> DataFrame:
    return requests.groupBy(utc_hour(F.col("posted_at")).alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("attempt") > 1, 1).otherwise(0)).cast("bigint").alias("retries"),
    )


def reject_reason_summary(parsed: DataFrame) -> DataFrame:
    """Messages per UTC arrival date and outcome (accepted or a reject reason),
    with each outcome's share of the date."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    per = parsed.groupBy(utc_date(F.col("received_at")).alias("received_date"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("received_date")
    return per.withColumn("share", F.col("messages") / F.sum("messages").over(w))
