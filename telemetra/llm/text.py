"""Words, hashes and shingles of texts, for code that runs inside tasks.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased; other letters keep their case. Work is on UTF-8 bytes, where
``split`` and ``lower`` follow exactly that rule.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Distinct words remembered before starting over. Python workers keep them from
#: one stage to the next, so each such memory has to be small.
CACHE_WORDS = 50_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class Remembered(dict):
    """Values of a function of one word, kept for the words seen last."""

    def __init__(self, function: Callable[[bytes], int]):
        self.function = function

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = self.function(word)
        return value


_HASHES = Remembered(xxhash.xxh3_64_intdigest)


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column as bytes; null texts are empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words, in text order. A shorter text is
    one run; an empty one has none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    runs = hashes[:count] + np.uint64(size)
    for i in range(1, size):
        runs = runs * _STEP + hashes[i : i + count]
    return mixed(runs)


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``most_bytes`` at most."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def crc_remainder(key: Column, divisor: int) -> Column:
    """The CRC-32 of a key written as text, modulo ``divisor``: a split of
    rows that never changes. A null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % divisor


def document_rows(docs: DataFrame, text_column: str) -> DataFrame:
    """``document``, holding all columns of a row, beside its ``text``: names
    that a job adds cannot clash with those of the input."""
    return docs.select(F.struct("*").alias("document"), F.col(text_column).alias("text"))


def document_schema(rows: DataFrame, **added: str) -> StructType:
    """The type of ``document`` followed by the named columns."""
    columns = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType([rows.schema["document"], *columns])


def document_columns(docs: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``docs`` out of ``document``, without those replaced."""
    return [F.col("document")[name].alias(name) for name in docs.columns if name.lower() not in replaced]
