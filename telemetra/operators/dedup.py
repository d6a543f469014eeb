"""Removing repeats caused by board re-posts and broker redelivery.

A re-post is byte-identical, so repeats are rows with equal reading columns
(nulls equal, NaN equal to NaN). Two policies:

* ``within_s=None``: keep each distinct reading once, with the earliest
  arrival and the number of copies (a grouped aggregate).
* ``within_s``: keep a reading again once more than ``within_s`` seconds of
  arrival have passed since its last kept copy (for streams see
  ``telemetra.streaming.jobs``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.schema import READING_COLUMNS
from telemetra.streaming.horizon import drop_repeats


def drop_redeliveries(
    df: DataFrame,
    within_s: float | None = None,
    time_col: str = "received_at",
    keys=tuple(READING_COLUMNS),
) -> DataFrame:
    """Batch repeat removal over accepted readings carrying ``time_col``."""
    if within_s is None:
        return df.groupBy(*keys).agg(F.min(time_col).alias("first_" + time_col), F.count(F.lit(1)).alias("copies"))
    return drop_repeats(df, list(keys), time_col, within_s)
