"""Linking documents whose sets of word runs have a high Jaccard similarity.

Shingles are hashed into groups, and the counts of a document's shingles in
the groups make it a point. Two documents share at most the sum of the smaller
counts, group by group, which an R-tree over the points bounds for whole boxes.

Trees are built only over documents that can be similar. For that the groups
are taken as blocks of the hash range, a few shingles each: a pair within the
limit differs in so few shingles that some blocks are the same in both. Short
documents have too few for blocks. They meet by their rarest shingles, of which
a pair within the limit must share one, so stock phrases bring none together.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.text import mixed, shingles, slices, utf8, word_hashes
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

#: Blocks compared of one document. At the limit a quarter of them or more are
#: full enough and the same in both, so all differ once in 10^7 such pairs.
BLOCKS = 64
#: Documents with so few shingles meet by single ones.
SMALL = 24
#: Coordinates of a point, and points or boxes in a box of the tree.
GROUPS, LEAF = 64, 32
#: Shingles that one task compares at once.
TASK_SHINGLES = 8_000_000


def shingle_set(text: bytes, words: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text.lower().split()), words))


def block_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks of a sorted shingle set; equal blocks of documents
    of similar size have equal keys.

    The range of hashes is cut in 2^k blocks of 3 to 6 shingles each. Where
    that gives fewer than BLOCKS, it is cut again after rearranging the hashes.
    A document whose larger partners have smaller blocks gets those as well.
    """
    size, keys = len(own), [np.zeros(0, np.uint64)]
    if size > SMALL:
        for level in {(size // 3).bit_length() - 1, (size * 100 // percent // 3).bit_length() - 1}:
            for turn in range(max(1, BLOCKS >> level)):
                hashes = np.sort(mixed(own ^ np.uint64(turn))) if turn else own
                blocks = hashes >> np.uint64(64 - level)
                blocks = blocks[: np.searchsorted(blocks, BLOCKS)]
                starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1]))[: len(blocks)]
                if len(starts):
                    full = np.diff(np.append(starts, len(blocks))) >= (3 if level > 3 else 2)
                    content = np.add.reduceat(mixed(hashes[: len(blocks)] + np.uint64(1)), starts)
                    place = (blocks[starts] * np.uint64(64) + np.uint64(turn)) * np.uint64(64) + np.uint64(level)
                    keys.append(mixed(content + mixed(place))[full])
    return np.concatenate(keys).view(np.int64)


class Boxes:
    """An R-tree over points in order of size: boxes of LEAF neighbours, each
    known by its largest coordinates, and boxes of LEAF boxes above them."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, sizes, percent
        self.levels = [np.maximum.reduceat(points, np.arange(0, len(points), LEAF))]
        while len(self.levels[-1]) > LEAF:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), LEAF)))

    def near(self, at: int, first: int) -> np.ndarray:
        """The points from ``first`` to ``at`` in boxes that can hold one similar
        to the point ``at``."""
        nodes, width = np.arange(len(self.levels[-1])), LEAF ** len(self.levels)
        for level in reversed(self.levels):
            nodes = nodes[(nodes < len(level)) & (nodes * width < at) & ((nodes + 1) * width > first)]
            least = self.percent * (self.sizes[at] + self.sizes[np.maximum(nodes * width, first)]) / (100 + self.percent)
            nodes = nodes[np.minimum(level[nodes], self.points[at]).sum(axis=1) >= least]
            nodes, width = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel(), width // LEAF
        return nodes[(nodes >= first) & (nodes < at)]


def linked(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between shingle sets that join all those that are similar, found
    by an R-tree. Sets with equal ``labels`` are joined already."""
    order = np.argsort([len(own) for own in sets], kind="stable")
    sets, label = [sets[at] for at in order], np.unique(labels[order], return_inverse=True)[1]
    sizes = np.array([len(own) for own in sets])
    points = np.stack([np.bincount((own & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for own in sets]).astype(np.int32)
    boxes = Boxes(points, sizes, percent)
    links = []
    for at in range(1, len(sets)):
        first = int(np.searchsorted(sizes[:at], -(-percent * sizes[at] // 100)))
        if first == at:
            continue
        rest = boxes.near(at, first)
        rest = rest[label[rest] != label[at]]
        while len(rest):
            some, rest = rest[-LEAF:], rest[:-LEAF]
            bound = np.minimum(points[some], points[at]).sum(axis=1)
            for other in some[bound >= percent * (sizes[at] + sizes[some]) / (100 + percent)][::-1]:
                if label[other] == label[at]:
                    continue
                places = np.minimum(np.searchsorted(sets[at], sets[other]), sizes[at] - 1)
                common = int((sets[at][places] == sets[other]).sum())
                if 100 * common >= percent * (sizes[at] + sizes[other] - common):
                    links.append((int(order[at]), int(order[other])))
                    label[label == label[at]] = label[other]
                    rest = rest[label[rest] != label[at]]
    return links


def _rarest(singles: DataFrame, percent: int) -> DataFrame:
    """Of the shingles (``id, n_shingles, key``) of short documents the rarest
    ones: all but ``percent``, and one more."""
    uses = singles.groupBy("key").agg(F.count("*").alias("uses"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("uses", "key"))
    count = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    return singles.join(uses, "key").withColumn("rank", rank).where(F.col("rank") <= count).select("id", "key")


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text", task_shingles: int = TASK_SHINGLES
) -> DataFrame:
    """For each document its number of distinct runs of ``words`` words and
    the smallest id it is joined to by links: ``id, n_shingles, component``.

    Two documents link when they share ``percent`` of the shingles that either
    has. Fewer words than ``words`` count as one run; a document without words
    links with nothing. Rows with a null id have no component; rows that
    repeat an id are joined by it.

    Ids are whole numbers. Documents with equal sets count as one from the
    start. The rest meet by equal blocks or rare shingles; only what is connected that way is compared, a bounded part
    per task, and never two documents that are joined already.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingle_set(text, words) for text in utf8(batch.column("text"))]
            digests = pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary())
            keys = pa.array([block_keys(own, percent) for own in sets], pa.list_(pa.int64()))
            # A short document's partners can be a little longer.
            short = [mixed(own).view(np.int64) if len(own) * percent <= SMALL * 100 else [] for own in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(own) for own in sets], pa.int64()), digests, keys, pa.array(short, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "keys", "singles"],
            )

    sketches = rows.mapInArrow(sketched, "id long, n_shingles long, digest binary, keys array<long>, singles array<long>").checkpoint()
    usable = sketches.where("id is not null and n_shingles > 0")
    first = usable.groupBy("digest").agg(F.min("id").alias("first"))
    copies = usable.select("id", "digest").join(first, "digest").select("id", "first")
    kept = usable.join(first, "digest").where("id = first")

    singles = kept.select("id", "n_shingles", F.explode("singles").alias("key"))
    keys = kept.select("id", F.explode("keys").alias("key")).union(_rarest(singles, percent))
    least = keys.groupBy("key").agg(F.min("id").alias("least"), F.count("*").alias("members")).where("members > 1")
    meeting = components(keys.join(least, "key").where("id > least").select("id", "least"))

    members = meeting.join(kept.select("id", "n_shingles"), meeting["node"] == F.col("id")).drop("node").dropDuplicates(["id"])
    compared = rows.join(_in_parts(members, task_shingles), "id").withColumn("label", F.col("id"))

    def links_in(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group.column("id").to_numpy()
        links = linked([shingle_set(text, words) for text in utf8(group.column("text"))], group.column("label").to_numpy(), percent)
        pairs = ids[np.array(links, np.int64).reshape(-1, 2)]
        return pa.table({"id": pairs[:, 0], "other": pairs[:, 1]})

    links = compared.groupBy("component", "part").applyInArrow(links_in, "id long, other long").checkpoint()
    split = compared.where("parts > 1")
    if split.limit(1).count():
        links = links.union(_links_across(split, links, links_in, task_shingles)).checkpoint()
    joined = components(copies.select("id", "first").union(links))
    return sketches.join(joined, sketches["id"] == joined["node"], "left").select(
        sketches["id"], "n_shingles", F.coalesce("component", sketches["id"]).alias("component")
    )


def _in_parts(members: DataFrame, task_shingles: int) -> DataFrame:
    """Deal the members of each component out to as many ``parts`` as keep a
    part within ``task_shingles``."""
    parts = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / task_shingles).alias("parts"))
    return members.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))


def _links_across(compared: DataFrame, links: DataFrame, links_in, task_shingles: int) -> DataFrame:
    """Links between the parts of components that were too large for one task.

    One document of each group joined so far is compared with those of other
    groups first, which joins the parts of a large group of near copies. What
    is still apart from the component's largest group is then compared, part
    by part, with every part.
    """
    texts = compared.select("id", "text")
    places = compared.drop("text", "label")

    def labelled(found: DataFrame) -> DataFrame:
        label = components(found).select(F.col("node").alias("id"), F.col("component").alias("label"))
        return places.join(label, "id", "left").withColumn("label", F.coalesce("label", "id")).checkpoint()

    heads = _in_parts(labelled(links).where("id = label").drop("parts", "part"), task_shingles)
    found = heads.join(texts, "id").groupBy("component", "part").applyInArrow(links_in, "id long, other long").checkpoint()
    now = labelled(links.union(found))
    sizes = now.groupBy("component", "label").count()
    largest = sizes.groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("largest"))
    apart = now.join(largest, "component").where("label != largest").drop("largest")
    queries = apart.withColumn("of", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asked = apart.select("component", F.col("part").alias("of")).distinct()
    both = now.join(asked, "component").select(queries.columns).union(queries).distinct()
    return found.union(both.join(texts, "id").groupBy("component", "part", "of").applyInArrow(links_in, "id long, other long"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are nearly the same text? Documents link when they
    share 85 % of their runs of four words; each gets the smallest id of its
    group."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = similar_documents(documents, words=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
