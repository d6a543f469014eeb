"""Finding benchmark items inside training documents.

MinHash estimates how alike two sets are, which says little when a short item
hides in a long document. So items are partitioned by size, and each
partition looks at documents in overlapping windows of about its own size. The
shortest items have too few shingles for that and are looked up by each of them.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import document_columns, document_rows, document_schema, shingles, slices, utf8, word_hashes
from telemetra.sources.tables import read_table

WORDS = 5
CONTAINMENT = 0.8
#: Hash functions of a signature. An item that is contained shares a fifth of
#: its window or more, so that all of them miss it once in a million times.
HASHES = 64
#: Items of up to so many shingles are found by single ones.
SHORT = 8
#: Text of benchmark items that is broadcast at once.
PART_BYTES = 16_000_000

_ODD = np.random.default_rng(7).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Shingle sets of benchmark items and their signatures, by item size."""

    def __init__(self, items: list[tuple[int, bytes]]):
        sets = [(item, np.unique(shingles(word_hashes(text.lower().split()), WORDS))) for item, text in items]
        self.items = [(item, own) for item, own in sets if len(own)]
        sizes, short = defaultdict(list), []
        for at, (_, own) in enumerate(self.items):
            if len(own) > SHORT:
                sizes[1 << (len(own) - 1).bit_length()].append(at)
            else:
                short += [(run, at) for run in own.tolist()]
        short.sort()
        #: All shingles of the shortest items, sorted, and whose they are.
        self.short_runs = np.array([run for run, _ in short], np.uint64)
        self.short_items = np.array([at for _, at in short], np.int64)
        #: For each upper size: for each hash function the sorted minima and their items.
        self.partitions: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for size, members in sizes.items():
            minima = np.stack([(self.items[at][1][:, None] * _ODD).min(axis=0) for at in members])
            order = np.argsort(minima, axis=0, kind="stable")
            self.partitions[size] = [(minima[order[:, j], j], np.array(members)[order[:, j]]) for j in range(HASHES)]

    def candidates(self, runs: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a document and an item that share a minimum, or any shingle of
        a short item. ``runs`` holds the shingles of many documents, which begin
        at ``starts``."""
        found: set[tuple[int, int]] = set()
        if len(self.short_runs):
            first = np.searchsorted(self.short_runs, runs)
            hits = np.flatnonzero(self.short_runs[np.minimum(first, len(self.short_runs) - 1)] == runs)
            documents = np.searchsorted(starts, hits, side="right") - 1
            for document, run in set(zip(documents.tolist(), runs[hits].tolist())):
                last = np.searchsorted(self.short_runs, np.uint64(run), side="right")
                items = self.short_items[np.searchsorted(self.short_runs, np.uint64(run)) : last]
                found.update((document, item) for item in items.tolist())
        ends = np.append(starts[1:], len(runs))
        windows = {}
        for size in self.partitions:
            blocks = -(-(ends - starts) // size)
            document = np.repeat(np.arange(len(starts)), blocks)
            within = np.arange(len(document)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            windows[size] = document, starts[document] + within * size, np.append(document[1:] == document[:-1], False)
        for j in range(HASHES):
            hashed = runs * _ODD[j]
            for size, (document, at, joined) in windows.items():
                minima = np.minimum.reduceat(hashed, at)
                following = np.append(minima[1:], minima[-1:])
                minima = np.where(joined, np.minimum(minima, following), minima)
                known, members = self.partitions[size][j]
                first = np.searchsorted(known, minima)
                for hit in np.flatnonzero(known[np.minimum(first, len(known) - 1)] == minima):
                    last = np.searchsorted(known, minima[hit], side="right")
                    found.update((int(document[hit]), int(item)) for item in members[first[hit] : last])
        return found

    def leaks(self, texts: list[bytes]) -> list[list[tuple[int, float]]]:
        """For each text the items whose shingles it contains, and their share."""
        found: list[list[tuple[int, float]]] = [[] for _ in texts]
        runs = [shingles(word_hashes(text.lower().split()), WORDS) for text in texts]
        filled = [at for at, own in enumerate(runs) if len(own)]
        if not filled or not self.items:
            return found
        lengths = [len(runs[at]) for at in filled]
        pairs = self.candidates(np.concatenate([runs[at] for at in filled]), np.cumsum([0, *lengths[:-1]]))
        for document, item in sorted(pairs):
            name, own = self.items[item]
            share = float(np.isin(own, runs[filled[document]]).mean())
            if share >= CONTAINMENT:
                found[filled[document]].append((name, share))
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``leaks``, the items of ``benchmark``
    (item_id, text) of which a document contains 80 % or more of the runs of
    five words, with that share. A column named leaks is replaced.

    Words are compared with A-Z lower-cased. Items and documents under five
    words count as one run, so a tiny item is found only as a whole tiny
    document. Null and empty texts contain nothing and are nowhere contained.

    The benchmark is the query set: it is broadcast in parts of limited size,
    each of which passes over all documents. Nothing is shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    rows = document_rows(docs, text_column)
    result = rows.withColumn("leaks", F.expr("cast(array() as array<struct<item_id: bigint, containment: double>>)"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        index = docs.sparkSession.sparkContext.broadcast([(item, text.encode()) for item, text in own])
        schema = document_schema(rows, text="string", leaks="array<struct<item_id: bigint, containment: double>>")
        result = result.mapInArrow(_finder(index), schema)
    return result.select(*document_columns(docs, "leaks"), "leaks")


def _finder(items):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value)
        for batch in slices(batches, "text"):
            earlier = batch.column("leaks").to_pylist()
            found = [
                [*before, *({"item_id": item, "containment": share} for item, share in own)]
                for before, own in zip(earlier, index.leaks(utf8(batch.column("text"))), strict=True)
            ]
            leaks = pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("text"), leaks], ["document", "text", "leaks"])

    return find


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents give away which benchmark items? One row for each pair."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
