"""Repeat removal within an arrival-time horizon, for batch and stream.

A row is dropped when the last kept row of its key was received at most
``within`` earlier; otherwise it is kept and opens a new horizon. Of rows
with the same key and time one is kept. Keys compare nulls as equal and NaN
as equal to NaN.

Everything runs in the JVM. Each key's arrival times are folded in order with
``aggregate`` over the sorted times; keys are high-cardinality, so the
grouping shuffle spreads evenly.

Files of a stream need not come in order of arrival. Its rows therefore wait in
folders by day of arrival, and each run ends with a release: all that arrived up
to a boundary goes through the horizon in order. The boundary stays behind the
newest arrival by the lateness that is allowed for. What comes in behind it
later, and so out of order, goes to a folder of its own.

A release notes its boundary last. One that breaks off is run again under the
same number and replaces its own output.
"""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from telemetra.functions.timecols import utc_date
from telemetra.sources.workspace import make_folder
from telemetra.streaming.batches import Output, write_batch

_T = "_t_us"
_LAST = "_last_us"


def _fold(times_col, start_col, within_us: int):
    """Kept times of one key: fold sorted times from the previous kept time."""
    init = F.struct(start_col.alias("last"), F.array().cast("array<bigint>").alias("kept"))

    def merge(acc, x):
        keep = acc["last"].isNull() | (x - acc["last"] > F.lit(within_us))
        return F.when(keep, F.struct(x.alias("last"), F.array_append(acc["kept"], x).alias("kept"))).otherwise(acc)

    return F.aggregate(times_col, init, merge)


def keep_first_within(rows: DataFrame, keys: list[str], time_col: str, within_s: float, state: DataFrame | None = None):
    """Kept rows of a batch, and the new per-key last kept times.

    ``state`` holds ``keys`` and ``_last_us`` from earlier batches. Returns
    ``(kept, last)`` where ``last`` has one row per key seen so far.
    """
    within_us = int(within_s * 1_000_000)
    staged = rows.withColumn(_T, F.unix_micros(F.col(time_col)))
    times = staged.groupBy(*keys).agg(F.array_sort(F.collect_set(_T)).alias("_ts"))
    if state is not None:
        cond = [times[k].eqNullSafe(state[k]) for k in keys]
        times = times.join(state, cond, "left").select(*[times[k] for k in keys], "_ts", state[_LAST])
    else:
        times = times.withColumn(_LAST, F.lit(None).cast("bigint"))
    folded = times.select(*keys, _fold(F.col("_ts"), F.col(_LAST), within_us).alias("_f"))
    kept_times = folded.select(*keys, F.explode("_f.kept").alias(_T))
    cond = [staged[k].eqNullSafe(kept_times[k]) for k in keys] + [staged[_T] == kept_times[_T]]
    kept = staged.join(kept_times, cond, "left_semi").dropDuplicates([*keys, _T]).drop(_T)
    last = folded.select(*keys, F.col("_f.last").alias(_LAST))
    return kept, last


def drop_repeats(rows: DataFrame, keys: list[str], time_col: str, within_s: float) -> DataFrame:
    """Batch form over a whole table."""
    return keep_first_within(rows, keys, time_col, within_s)[0]


def _releases(spark: SparkSession, root: str) -> tuple[int, int]:
    """The number of the last release, and the time in microseconds up to which
    arrivals are released."""
    make_folder(spark, f"{root}/releases")
    done = spark.read.schema("release INT, until BIGINT").parquet(f"{root}/releases")
    last = done.agg(F.max(F.struct("release", "until")).alias("last")).select("last.*").first()
    return (last.release, last.until) if last.release else (0, -(2**62))


def waiting_rows(spark: SparkSession, root: str, time_col: str) -> list[Output]:
    """Outputs of a stream that let its rows wait under ``root``, for the next
    ``release``, or set them aside as late."""
    _, until = _releases(spark, root)
    late = F.unix_micros(time_col) <= until
    return [
        ("days", f"{root}/waiting", lambda rows, _: rows.filter(~late).withColumn("day", utc_date(F.col(time_col)))),
        ("path", f"{root}/late", lambda rows, _: rows.filter(late)),
    ]


def release(
    spark: SparkSession,
    root: str,
    schema: StructType,
    keys: list[str],
    time_col: str,
    within_s: float,
    kind: str,
    target: str,
    lateness_s: float = 0,
) -> None:
    """Append the waiting rows (of ``schema``) that are no repeats to ``target``,
    up to ``lateness_s`` before the newest arrival.

    What is remembered of earlier releases are the keys kept within the horizon
    before their boundary. Run it after the stream has ended, not beside it.
    """
    number, since = _releases(spark, root)
    make_folder(spark, f"{root}/waiting")
    by_day = StructType([*schema.fields, StructField("day", DateType())])
    waiting = spark.read.schema(by_day).parquet(f"{root}/waiting").filter(F.unix_micros(time_col) > since)
    if number:
        waiting = waiting.filter(F.col("day") >= utc_date(F.timestamp_micros(F.lit(since))))
    newest = waiting.agg(F.max(F.unix_micros(time_col))).first()[0]
    if newest is None or newest - lateness_s * 1e6 <= since:
        return
    until = math.floor(newest - lateness_s * 1e6)
    before = spark.read.parquet(f"{root}/keys/release={number}") if number else None
    rows = waiting.filter(F.unix_micros(time_col) <= until)
    kept, last = keep_first_within(rows, keys, time_col, within_s, before)
    number += 1
    write_batch(kept.select(*schema.names), kind, target, number, f"release-{hashlib.sha256(root.encode()).hexdigest()[:16]}")
    if before is not None:
        last = last.unionByName(before).groupBy(*keys).agg(F.max(_LAST).alias(_LAST))
    last.filter(F.col(_LAST) >= until - int(within_s * 1e6)).write.mode("overwrite").parquet(f"{root}/keys/release={number}")
    done = spark.createDataFrame([(number, until)], "release INT, until BIGINT")
    done.coalesce(1).write.mode("append").parquet(f"{root}/releases")
