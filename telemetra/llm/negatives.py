"""Hard negatives: vectors of another label that score nearly as high for an
anchor as one of its positives.

Scores are inner products. Vectors are kept in buckets of similar length, each
with its coordinates in sorted order. From a bucket's greatest length follows
what cosine to the anchor a vector there needs, and from that the range its
coordinates must fall in where the anchor's are largest. Only vectors within
all these ranges are scored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.vectors import matrix, whole_vector
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

#: Vectors in a bucket, and in a run of buckets, which is what a task holds.
BUCKET, RUN = 1024, 262_144
#: Coordinates of an anchor whose ranges are looked up.
FOCUS = 3
#: Widens ranges of coordinates, against rounding.
_SLACK = 1e-9
#: Whole numbers up to here are exact in doubles.
_EXACT = 2**53


def scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    if np.abs(vectors).max(initial=0) * np.abs(anchor).max(initial=0) * max(1, len(anchor)) < _EXACT:
        return (vectors @ anchor).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, anchor)) for row in vectors]
    return np.array(exact, np.int64)


class Bucket:
    """Vectors of similar length with their coordinates sorted."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)

    def within(self, unit: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Places of the vectors that can score ``least`` or more with an anchor
        of direction ``unit``. A score of 0 or less is in reach of all."""
        whole = slice(None)
        if least <= 0:
            return whole
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + _SLACK:
            return slice(0)
        spread, ranges = math.acos(min(cosine, 1.0)), []
        for axis in np.argpartition(-np.abs(unit), min(FOCUS, len(unit)) - 1)[:FOCUS]:
            angle = math.acos(min(max(unit[axis], -1.0), 1.0))
            low, high = math.cos(min(angle + spread, math.pi)) - _SLACK, math.cos(max(angle - spread, 0.0)) + _SLACK
            first, last = self.sorted[:, axis].searchsorted([low, high])
            last += np.searchsorted(self.sorted[last:, axis], high, side="right")
            ranges.append((last - first, axis, first, last, low, high))
        size, axis, first, last, _, _ = min(ranges)
        if size == len(self.ids):
            return whole
        found = self.order[first:last, axis]
        for size, other, _, _, low, high in ranges:
            if other != axis and size < len(self.ids):
                values = self.unit[found, other]
                found = found[(values >= low) & (values <= high)]
        return found


class Best:
    """The highest scores so far, smaller ids first among equal ones."""

    def __init__(self, count: int, least: float = -math.inf, most: float = math.inf):
        self.count, self.least, self.most = count, least, most
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        some = (scores >= self.least) & (scores <= self.most)
        if some.any():
            ids, scores = np.append(self.ids, ids[some]), np.append(self.scores, scores[some])
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
            new = np.append(True, (ids[1:] != ids[:-1]) | (scores[1:] != scores[:-1]))
            self.ids, self.scores = ids[new][: self.count], scores[new][: self.count]
            if len(self.ids) == self.count:
                self.least = self.scores[-1]


def _runs(rows: DataFrame) -> DataFrame:
    """``rows`` in runs of the same label and similar length. Their number grows
    with the root of the rows, and no run has far more than RUN rows."""
    count = rows.count()
    runs = 1 + max(math.isqrt(count) // 16, count // RUN)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dealt = rows.withColumn("length", length).repartitionByRange(runs, "label", F.desc("length"), "id")
    return dealt.withColumn("run", F.spark_partition_id()).checkpoint()


def _searched(runs: DataFrame, asked: DataFrame, width: int, search, schema: str) -> DataFrame:
    """What ``search(anchor row, buckets)`` yields for each row of ``asked`` in
    its ``run``; buckets come longest vectors first."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, buckets = [], None
        for batch in batches:
            own = batch.num_rows - batch.column("asks").true_count
            if own:
                members.append(batch.slice(0, own))
            if own < batch.num_rows and members:
                if buckets is None:
                    table = pa.Table.from_batches(members)
                    vectors, ids, labels = matrix(table.column("vector"), width), table.column("id").to_numpy(), table.column("label").to_numpy()
                    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
                    parts = [order[start : start + BUCKET] for start in range(0, len(order), BUCKET)]
                    buckets = [Bucket(ids[part], labels[part], vectors[part]) for part in parts]
                rest = batch.slice(own)
                anchors = zip(*(rest.column(name).to_pylist() for name in ("id", "label", "positives")), matrix(rest.column("vector"), width))
                rows = [row for anchor in anchors for row in search(*anchor, buckets)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * len(names), names
                )

    names = [column.split()[0] for column in schema.split(", ")]
    members = runs.select("run", F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives"))
    both = members.union(asked.select("run", F.lit(True), "id", "label", "vector", "positives"))
    # Members come first in each run, as the rows are sorted so.
    return both.repartition("run").sortWithinPartitions("run", "asks").groupBy("run").applyInArrow(found, schema)


def _first(rows: DataFrame, count: int, score: str, tie: str, *group: str) -> DataFrame:
    """The ``count`` different rows of each group with the highest scores, and their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), tie))
    return rows.distinct().withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """For each anchor its ``positives`` best-scoring other rows of the same
    label, and for each of them the ``negatives`` best-scoring rows of other
    labels whose score is within ``percent`` of that positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on the columns of ``vectors``. Components are
    multiplied by ``scale`` and rounded down, and scores are exact inner
    products of these, which must fit 64 bits. Of equal scores the smaller id
    comes first. Rows with a null id or label, or with a vector that is null,
    empty or not finite, take no part; shorter vectors count as filled up with
    zeros. Repeated rows count once; of different rows with an anchor's id the
    smallest is the anchor, and none is among its positives. A positive
    without such negatives gives no row, nor does one with a score below 0.

    Every anchor is sent to all runs of buckets, every other row to one.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole_vector(F.col("vector")))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")))
    runs = _runs(rows)
    width, last = runs.agg(F.coalesce(F.max(F.size("vector")), F.lit(1)), F.coalesce(F.max("run"), F.lit(0))).first()
    anchors = runs.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def alike(anchor: int, label: int, _, vector: np.ndarray, buckets: list[Bucket]) -> Iterator[tuple]:
        best, length = Best(positives), float(np.linalg.norm(vector))
        for bucket in buckets:
            some = bucket.within(vector / max(length, 1e-300), length, best.least)
            ids, labels = bucket.ids[some], bucket.labels[some]
            fit = (labels == label) & (ids != anchor)
            if fit.any():
                best.add(ids[fit], scores(bucket.vectors[some][fit], vector))
        return ((anchor, found, score) for found, score in zip(best.ids, best.scores))

    where = runs.select(F.col("label").alias("of"), "run").distinct()
    asked = anchors.join(where, F.col("label") == F.col("of")).withColumn("positives", F.lit(None))
    found = _searched(runs, asked, width, alike, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(found, positives, "positive_score", "positive_id", "anchor_id").drop("rank").checkpoint()

    def between(anchor: int, label: int, wanted: list[dict], vector: np.ndarray, buckets: list[Bucket]) -> Iterator[tuple]:
        low, high = percent
        length = float(np.linalg.norm(vector))
        best = [Best(negatives, -(-low * each["score"] // 100), high * each["score"] // 100) for each in wanted]
        for bucket in buckets:
            some = bucket.within(vector / max(length, 1e-300), length, min(each.least for each in best))
            other = bucket.labels[some] != label
            if other.any():
                ids, reached = bucket.ids[some][other], scores(bucket.vectors[some][other], vector)
                for each in best:
                    each.add(ids, reached)
        for each, positive in zip(best, wanted):
            yield from ((anchor, positive["id"], positive["score"], found, score) for found, score in zip(each.ids, each.scores))

    pairs = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    wanted = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(pairs).alias("positives"))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(last))))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _searched(runs, asked, width, between, schema)
    return _first(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are hard to tell from the positives of an anchor? Every
    fiftieth row is an anchor. One row in seven counts under the next label, so
    that each label holds unlike vectors too."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    mixed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings.withColumn("label", mixed), F.col("vec_id") % 50 == 0)
