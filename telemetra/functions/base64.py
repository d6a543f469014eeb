"""Strict standard base64 for request bodies.

Valid data uses only ``A-Z a-z 0-9 + /`` with ``=`` padding at the end. Line
breaks are ignored, missing padding is accepted, and padding may not exceed
what the data length calls for. Anything else is invalid. Spark's
``unbase64`` skips stray characters and ``try_to_binary`` rejects line breaks,
so validation is explicit and the decoder only ever sees canonical input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALPHABET_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def with_unbase64(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the decoded bytes of the text column ``source``, or null
    when it is null or not valid base64.

    Intermediate strings get their own projections so each is computed once
    per row.
    """
    df = df.withColumn("_b64", F.regexp_replace(F.col(source), r"[\r\n]", ""))
    df = df.withColumn("_b64core", F.regexp_replace(F.col("_b64"), r"=+\z", ""))
    core_len = F.length("_b64core")
    pads = F.length("_b64") - core_len
    needed = (F.lit(4) - core_len % 4) % 4
    valid = F.col("_b64").rlike(_ALPHABET_PATTERN) & (core_len % 4 != 1) & (pads <= needed)
    padded = F.concat(F.col("_b64core"), F.repeat(F.lit("="), needed))
    return df.withColumn(target, F.when(valid, F.unbase64(padded))).drop("_b64", "_b64core")

