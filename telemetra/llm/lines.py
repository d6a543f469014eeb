"""Dropping lines that many documents share, such as menus and licence notes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import document_columns, document_rows, document_schema, slices, utf8
from telemetra.sources.tables import read_table

_BLANKS = b" \t\n\r\x0b\x0c"


def _line_keys(text: bytes) -> list[int]:
    """A signed 64-bit key per line; 0 for lines that are blank."""
    keys = (line.strip(_BLANKS).lower() for line in text.split(b"\n"))
    return [xxhash.xxh3_64_intdigest(key) - 2**63 or 1 if key else 0 for key in keys]


def _document_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        keys = [set(_line_keys(text)) - {0} for text in utf8(batch.column("text"))]
        rows = np.repeat(batch.column("row").to_numpy(), [len(own) for own in keys])
        lines = np.fromiter((key for own in keys for key in own), np.int64, len(rows))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(lines)], ["row", "line"])


def _reassembled(batches: Iterator[pa.RecordBatch], keep_emptied: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts, counts, dropped = [], [], []
        for text, shared in zip(utf8(batch.column("text")), batch.column("shared").to_pylist(), strict=True):
            lines = kept = text.split(b"\n")
            if shared:
                shared = set(shared)
                kept = [line for line, key in zip(lines, _line_keys(text), strict=True) if key not in shared]
                if keep_emptied and not any(line.strip(_BLANKS) for line in kept):
                    kept = lines
            texts.append(b"\n".join(kept))
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts), pa.array(dropped)],
            ["document", "text", "n_lines", "n_dropped"],
        )


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    copies: DataFrame | None = None,
    keep_emptied: bool = False,
) -> DataFrame:
    """Remove every line whose normalised form occurs in ``min_documents`` or
    more documents.

    Lines are compared without surrounding ASCII white space and with A-Z
    lower-cased. Blank lines are never removed, and a line repeated inside one
    document counts once. The rest of a text stays as it was, in its order.

    Returns all columns of ``docs`` with the shortened text, and ``n_lines``
    (before) and ``n_dropped``; these two replace input columns of the same
    names. A null text is one empty line and comes back empty. Every row counts
    as a document of its own, also one with a null or repeated id.

    Documents whose ids are in ``copies``, a table of one column, lose shared
    lines but do not count towards ``min_documents``: with all but one of each
    group of copies in it, a text is not lost for standing in many documents.
    With ``keep_emptied``, a text of which only blank lines would be left stays
    whole.

    Only 16 bytes per line are shuffled to count lines; the texts are shuffled
    once, to meet the keys that they lose.
    """
    row = F.xxhash64(F.col("document")[id_column], F.col("text"))
    keyed = document_rows(docs, text_column).withColumn("row", row)
    lines = keyed.select("row", "text").mapInArrow(_document_lines, "row long, line long")
    counted = lines
    if copies is not None:
        own = keyed.select(F.col("document")[id_column].alias("id"), "row").join(copies.toDF("id"), "id", "left_semi")
        counted = lines.join(own, "row", "left_anti")
    shared = counted.groupBy("line").count().where(F.col("count") >= min_documents).select("line")
    losses = lines.join(shared, "line").groupBy("row").agg(F.collect_set("line").alias("shared"))
    result = keyed.drop("text").join(losses, "row", "left").select("document", F.col("document")[text_column].alias("text"), "shared")
    rebuilt = result.mapInArrow(partial(_reassembled, keep_emptied=keep_emptied), document_schema(keyed, text="string", n_lines="long", n_dropped="long"))
    rebuilt = rebuilt.withColumn("document", F.col("document").withField(f"`{text_column}`", F.col("text")))
    return rebuilt.select(*document_columns(docs, "n_lines", "n_dropped"), "n_lines", "n_dropped")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines does each document share with many others, and what is
    left of it? Lines found in 10 or more documents are dropped; the kept text
    is given by its SHA-256."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
