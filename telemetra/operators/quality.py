"""Data quality over the landed readings table.

The table is append-only and keeps whatever the boards sent: repeats from
re-posts and redelivery, test-publisher values, non-finite numbers and ids
that differ only by case or spaces. These transforms find and remove that.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.schema import READING_COLUMNS

# The sensor's measurable span in Fahrenheit: -46.85 C and 128.86 C.
TEMPERATURE_SPAN_F = (-52.33, 263.96)
HUMIDITY_SPAN = (0.0, 100.0)

IMPLAUSIBLE_REASONS = (
    "null_value",
    "temperature_not_finite",
    "temperature_out_of_range",
    "humidity_not_finite",
    "humidity_out_of_range",
)


def _not_finite(c):
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def implausible_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a reading fails, null when it passes."""
    t, h = F.col("temperature"), F.col("humidity")
    any_null = F.lit(False)
    for c in READING_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null_value"))
        .when(_not_finite(t), F.lit("temperature_not_finite"))
        .when(~t.between(*TEMPERATURE_SPAN_F), F.lit("temperature_out_of_range"))
        .when(_not_finite(h), F.lit("humidity_not_finite"))
        .when(~h.between(*HUMIDITY_SPAN), F.lit("humidity_out_of_range"))
    )
    return df.withColumn("reason", reason)


def implausible_readings(readings: DataFrame) -> DataFrame:
    """Readings no sensor could have produced, with the reason; repeats kept."""
    return implausible_reason(readings).filter(F.col("reason").isNotNull()).select(*READING_COLUMNS, "reason")


def count_copies(df: DataFrame, cols=tuple(READING_COLUMNS)) -> DataFrame:
    """One row per distinct combination of ``cols`` with ``copies``.

    Grouping treats nulls as equal and NaN as equal to NaN; the map-side
    partial count keeps a hot combination from reaching one reducer whole.
    """
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def plausible(df: DataFrame) -> DataFrame:
    """Rows that pass every plausibility check (no null, finite, in range).

    Written as plain predicates on the raw columns so they reach the Parquet
    scan: NaN compares above every number and infinities lie outside both
    ranges, so the two range tests also refuse non-finite values.
    """
    t, h = F.col("temperature"), F.col("humidity")
    ok = t.between(*TEMPERATURE_SPAN_F) & h.between(*HUMIDITY_SPAN)
    for c in READING_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok)


def clean_readings(readings: DataFrame) -> DataFrame:
    """Distinct readings that pass every plausibility check.

    The checks are per row, so they run (pushed into the scan) before the
    distinct and shrink the shuffle.
    """
    return plausible(readings.select(*READING_COLUMNS)).distinct()


def device_id_variants(readings: DataFrame) -> DataFrame:
    """Raw ids whose trimmed, lower-cased form has two or more spellings.

    Rows are counted per raw id first (a partial aggregate), so the variant
    search runs over distinct ids only.
    """
    per_id = readings.filter(F.col("pi_id").isNotNull()).groupBy("pi_id").agg(F.count(F.lit(1)).alias("rows"))
    norm = F.lower(F.regexp_replace(F.col("pi_id"), r"(?U)^\s+|\s+$", ""))
    per_id = per_id.withColumn("norm_id", norm)
    w = Window.partitionBy("norm_id")
    out = per_id.withColumn("spellings", F.count(F.lit(1)).over(w))
    return out.filter(F.col("spellings") >= 2).select("norm_id", "pi_id", "rows", "spellings")


def reconcile(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Compare two multisets of readings per device and day of device time.

    ``expected`` holds the readings that should have landed (such as the
    accepted messages) and ``landed`` the table's rows. Both are counted in one
    grouping by whole readings, which a hot device id does not skew. Rows with
    a null device id or time are kept under null keys.
    """
    e, l_ = F.col("e"), F.col("l")
    rows = expected.select(*READING_COLUMNS, F.lit(1).alias("e"), F.lit(0).alias("l")).unionByName(
        landed.select(*READING_COLUMNS, F.lit(0).alias("e"), F.lit(1).alias("l"))
    )
    j = rows.groupBy(*READING_COLUMNS).agg(F.sum(e).alias("e"), F.sum(l_).alias("l"))
    j = j.withColumn("reading_date", F.to_date("datetime_fetched"))
    return j.groupBy("pi_id", "reading_date").agg(
        F.sum("e").alias("expected_rows"),
        F.sum("l").alias("landed_rows"),
        F.sum(F.greatest(F.col("e") - F.col("l"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("l") - F.col("e"), F.lit(0))).alias("unexpected_rows"),
    )
