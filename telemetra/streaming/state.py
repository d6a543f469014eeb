"""Silence alerts over a stream, exact however its rows are batched.

Time is cut in spans as long as the silence to report. Arrivals inside one span
are never that far apart, so the first and last arrival of each device and span
are all it takes to find every silence. They are plain minima and maxima, which
do not depend on the order in which messages come in.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def arrival_spans(accepted: DataFrame, silence_s: float, time_col: str = "received_at") -> DataFrame:
    """First and last arrival per device and span, for batch and stream."""
    span = F.floor(F.unix_micros(time_col) / F.lit(int(silence_s * 1_000_000)))
    rows = accepted.filter(F.col("pi_id").isNotNull()).groupBy("pi_id", span.alias("span"))
    return rows.agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))


def silences(spans: DataFrame, silence_s: float) -> DataFrame:
    """Pairs of consecutive arrivals of a device more than ``silence_s`` apart."""
    until = F.lead("first").over(Window.partitionBy("pi_id").orderBy("span"))
    length = (F.unix_micros("silent_until") - F.unix_micros("silent_from")) / F.lit(1e6)
    pairs = spans.select("pi_id", F.col("last").alias("silent_from"), until.alias("silent_until"))
    return pairs.withColumn("silence_s", length).filter(F.col("silence_s") > silence_s)
