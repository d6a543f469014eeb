"""Linking vectors that point nearly the same way, exactly.

Angles between vectors are a metric, so distances to a few pivots tell where a
vector's neighbours can be. Vectors close to a pivot form its core: all of them
are neighbours of each other, by the triangle inequality, without being
compared. The others go to the cell of their nearest pivot among a few. A
vector is also sent to those further cells that hold vectors near enough, and
each cell is then joined by itself.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.vectors import matrix, whole_vector
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

#: Vectors taken as pivots, and how many of a cell one task holds.
PIVOTS = 256
TASK_VECTORS = 65_536
#: Cosines worked out at once.
BLOCK = 4_000_000
#: Radians by which cells reach further than needed, against rounding.
_SLACK = 1e-6


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows at length 1, also very long and very short ones."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Cells:
    """Cells around pivots, numbered: first the core of each pivot, then what
    lies around the first ``around`` pivots."""

    def __init__(self, pivots: np.ndarray, around: int, cosine: float):
        self.pivots, self.around, self.reach = pivots, around, math.acos(cosine)

    def places(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cell of each vector, and pairs (vector, other cell) for all cells
        of smaller number that may hold neighbours of it."""
        near = unit @ self.pivots.T
        angles = np.arccos(np.clip(near, -1, 1))
        rows, count = np.arange(len(unit)), len(self.pivots)
        home = angles.argmin(axis=1)
        outside = angles[rows, home] > self.reach / 2 - _SLACK
        coarse = near[:, : self.around].argmax(axis=1)
        home = np.where(outside, count + coarse, home)
        # A core is no wider than half the reach.
        cores = angles <= 1.5 * self.reach + _SLACK
        # The vectors of another cell are nearer to its pivot, so they lie
        # behind the plane between the two pivots.
        gaps = np.linalg.norm(self.pivots[coarse][:, None] - self.pivots[None, : self.around], axis=2)
        behind = near[rows, coarse][:, None] - near[:, : self.around]
        cells = outside[:, None] & (behind <= (2 * math.sin(self.reach / 2) + _SLACK) * gaps)
        reached = np.concatenate([cores, cells], axis=1) & (np.arange(count + self.around) < home[:, None])
        return home, np.argwhere(reached)


class Links:
    """Counts the neighbours among vectors of one task and remembers what they
    join, in two numbers per vector instead of a row per link."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray, cosine: float, joined: bool):
        self.ids, self.unit, self.cosine = ids, unit, cosine
        self.counts = np.zeros(len(ids), np.int64)
        self.labels = np.zeros(len(ids), np.int64) if joined else np.arange(len(ids))
        self.joined = joined

    def _join(self, linked: np.ndarray) -> np.ndarray:
        """Join all vectors that have a linked row in common; returns the first
        vector linked to each row."""
        first = linked.argmax(axis=1)
        if not self.joined:
            row, at = np.nonzero(linked & (self.labels[: linked.shape[1]] != self.labels[first][:, None]))
            while len(row):
                a, b = self.labels[at], self.labels[first[row]]
                low, high = np.minimum(a, b), np.maximum(a, b)
                roots = np.arange(len(self.labels))
                np.minimum.at(roots, high, low)
                self.labels = roots[self.labels]
                apart = self.labels[at] != self.labels[first[row]]
                row, at = row[apart], at[apart]
        return first

    def among(self) -> None:
        """Compare the task's vectors with each other."""
        step = max(1, BLOCK // max(1, len(self.ids)))
        for start in range(0, len(self.ids), step):
            stop = min(start + step, len(self.ids))
            linked = self.unit[start:stop] @ self.unit[:stop].T >= self.cosine
            linked &= np.arange(stop) < np.arange(start, stop)[:, None]
            self.counts[start:stop] += linked.sum(axis=1)
            self.counts[:stop] += linked.sum(axis=0)
            # Each vector also counts as linked to itself, which joins it.
            linked[np.arange(stop - start), np.arange(start, stop)] = True
            self._join(linked)

    def visit(self, ids: np.ndarray, unit: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Compare further vectors with those of the task."""
        step = max(1, BLOCK // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            linked = unit[start : start + step] @ self.unit.T >= self.cosine
            self.counts += linked.sum(axis=0)
            counts = linked.sum(axis=1)
            some = np.flatnonzero(counts)
            if len(some):
                yield _found(ids[start + some], counts[some], self.ids[self._join(linked[some])])

    def found(self) -> pa.RecordBatch:
        some = np.flatnonzero(self.counts)
        return _found(self.ids[some], self.counts[some], self.ids[self.labels[some]])


def _found(ids: np.ndarray, links: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links.astype(np.int64)), pa.array(joined)], ["id", "links", "joined"])


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cells: int | None = None,
    task_vectors: int = TASK_VECTORS,
) -> DataFrame:
    """For each vector the number of others with a ``cosine`` to it of at least
    that (above 0), and the smallest id it reaches by such links:
    ``id, n_links, component``.

    Vectors that are null, empty, zero or not finite link with nothing; shorter
    ones count as filled up with zeros. Rows with a null id have no component.
    Rows that repeat an id are joined by it, and their links add up. Other
    columns play no part.

    Cosines are worked out in double precision within each cell, in blocks.
    The number of ``cells`` grows with the root of the rows unless given. A
    cell with more than ``task_vectors`` is split over tasks, and all that
    visit it go to each of them.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = rows.where(F.col("id").isNotNull() & whole_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    count, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    picked = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toArrow()
    pivots = _unit(matrix(picked.column("vector"), width)) if count else np.ones((1, 1))
    around = min(len(pivots), cells or 1 + math.isqrt(count) // 32)
    shared = vectors.sparkSession.sparkContext.broadcast(Cells(pivots, around, cosine))
    cores = len(pivots)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = shared.value.places(_unit(matrix(batch.column("vector"), width)))
            ends = np.searchsorted(visits[:, 0], np.arange(len(home) + 1)).astype(np.int32)
            visits = pa.ListArray.from_arrays(pa.array(ends), pa.array(visits[:, 1].astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("vector"), pa.array(home.astype(np.int32)), visits], ["id", "vector", "home", "visits"]
            )

    kind = usable.schema["vector"].dataType.simpleString()
    places = usable.mapInArrow(placed, f"id long, vector {kind}, home int, visits array<int>").checkpoint()
    sizes = places.groupBy("home").agg(F.count("*").alias("members"), F.min("id").alias("least"), F.ceil(F.count("*") / task_vectors).alias("parts"))
    own = places.join(sizes, "home").withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))
    core = own.where(F.col("home") < cores).select("id", (F.col("members") - 1).alias("links"), F.col("least").alias("joined"))

    # Vectors outside of cores also visit the parts of their cell before theirs.
    before = F.when((F.col("home") >= cores) & (F.col("part") > 0), F.sequence(F.lit(0).cast("long"), F.col("part") - 1))
    visits = places.select("id", "vector", F.explode("visits").alias("cell")).join(sizes.select(F.col("home").alias("cell"), "parts"), "cell")
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    meeting = (
        own.select(F.col("home").alias("cell"), "part", F.lit(False).alias("visits"), "id", "vector")
        .union(own.select(F.col("home").alias("cell"), F.explode(before), F.lit(True), "id", "vector"))
        .union(visits.select("cell", all_parts, F.lit(True), "id", "vector"))
    )

    def met(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, links = [], None

        def gathered() -> Links:
            table = pa.Table.from_batches(members)
            links = Links(table.column("id").to_numpy(), _unit(matrix(table.column("vector"), width)), cosine, key[0].as_py() < cores)
            if not links.joined:
                links.among()
            return links

        for batch in batches:
            own = batch.num_rows - batch.column("visits").true_count
            if own:
                members.append(batch.slice(0, own))
            if own < batch.num_rows:
                links = links or gathered()
                rest = batch.slice(own)
                yield from links.visit(rest.column("id").to_numpy(), _unit(matrix(rest.column("vector"), width)))
        yield (links or gathered()).found()

    # Members come first in each group, as the rows are sorted so.
    ordered = meeting.repartition("cell", "part").sortWithinPartitions("cell", "part", "visits")
    found = ordered.groupBy("cell", "part").applyInArrow(met, "id long, links long, joined long").union(core).checkpoint()
    joined = components(found.where("id != joined").select("id", "joined"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(joined, F.col("id") == joined["node"], "left")
        .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are nearly the same, and which one of each group
    stays? Vectors link at a cosine of 0.95; the smallest id of a group is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    component = F.col("component")
    return found.select(F.col("id").alias("vec_id"), "n_links", component.alias("component_id"), (F.col("id") == component).alias("kept"))
