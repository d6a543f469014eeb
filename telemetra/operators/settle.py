"""Keep derived columns from being recomputed by later filters.

Catalyst pushes a filter below the projections that computed its inputs and
substitutes their expressions into the predicate, so an expensive derived
column (a parse, a calibration) is evaluated once for the filter and again
for the output. Passing the rows through a one-row generator stops that: a
filter on generated columns stays above the generator. The generator is part
of the same whole-stage-codegen stage and adds no shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def settle(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once before any later filter."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
