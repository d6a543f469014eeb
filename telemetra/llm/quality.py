"""Text quality by the votes of similar labelled texts.

Texts are compared in a latent semantic space. It is spanned by the words that
the labelled sample uses most, and by word forms with their neighbours, weighted
by rarity; both are projected on the main axes of the sample. Words that the
sample does not know make a text unlike all of it.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import Remembered, crc_remainder, document_columns, document_rows, document_schema, slices, utf8
from telemetra.sources.tables import read_table

#: Hashed terms for word forms, and words that count as themselves.
TERMS, WORDS = 1024, 1000
AXES = 96
#: The length that a text's words add to that of its forms, if all are known.
WORD_WEIGHT = 1.5
#: Labelled texts kept for comparison, and how many of them vote on a text.
SAMPLE_ROWS = 4000
NEIGHBOURS = 15
HOLD_OUT = 5
#: Rows worked on at a time, so that what is computed on the way stays small.
BLOCK = 512

_CLASSES = bytes(
    ord("A") if 65 <= byte <= 90 else ord("9") if 48 <= byte <= 57 else ord("a") if 97 <= byte <= 122 or byte >= 128 else byte
    for byte in range(256)
)
_RUNS = re.compile(rb"(.)\1+", re.DOTALL)
#: The form of a word: its kinds of characters, each run as one (``Ab9,``).
_FORMS = Remembered(lambda word: xxhash.xxh32_intdigest(_RUNS.sub(rb"\1", word.translate(_CLASSES))))
_WORDS = Remembered(xxhash.xxh32_intdigest)


def term_counts(text: bytes) -> np.ndarray:
    """Counts of hashed terms: each word's form with that of the word before
    it, and whether the two words are the same."""
    words = text.split()
    counts = np.zeros(TERMS, np.float32)
    if words:
        forms = np.fromiter(map(_FORMS.__getitem__, words), np.uint64, len(words))
        same = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
        pairs = forms[1:] * np.uint64(31) + forms[:-1] * np.uint64(17) + (same[1:] == same[:-1])
        terms = np.concatenate([forms, pairs]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)
        counts += np.bincount(terms.astype(np.int64), minlength=TERMS)
    return counts


def word_shares(text: bytes, known: dict[bytes, int]) -> np.ndarray:
    """The share of each known word among all words of a text."""
    words = text.split()
    places = np.fromiter((known.get(word, WORDS) for word in words), np.int64, len(words))
    return (np.bincount(places, minlength=WORDS + 1)[:WORDS] / max(1, len(words))).astype(np.float32)


def features(texts: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    rows = [np.concatenate([term_counts(text), word_shares(text, known)]) for text in texts]
    return np.stack(rows) if rows else np.zeros((0, TERMS + WORDS), np.float32)


@dataclass
class Neighbours:
    """Labelled texts as vectors in the latent space, with what maps further
    texts there. Its size is bounded by SAMPLE_ROWS."""

    known: dict[bytes, int]
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    #: What similarity to its neighbours three in four labelled texts exceed.
    usual: float

    @classmethod
    def of(cls, known: dict[bytes, int], rows: np.ndarray, labels: np.ndarray) -> "Neighbours":
        """Learn from the features of labelled texts. These are weighted in
        place, so that the driver holds them only once."""
        rarity = np.log((1 + len(rows)) / (1 + (rows[:, :TERMS] > 0).sum(axis=0))).astype(np.float32) + 1
        for at in range(0, len(rows), BLOCK):
            rows[at : at + BLOCK] = _weighted(rows[at : at + BLOCK], rarity)
        axes = main_axes(rows.T @ rows, AXES).astype(np.float32)
        model = cls(known, rarity, axes, rows @ axes, labels.astype(np.float32), 1.0)
        if len(rows) > 1:
            # Each labelled text is its own nearest neighbour, which does not count.
            parts = [model.nearest(model.vectors[at : at + BLOCK], 1)[1].mean(axis=1) for at in range(0, len(rows), BLOCK)]
            model.usual = max(float(np.quantile(np.concatenate(parts), 0.25)), 1e-6)
        return model

    def nearest(self, vectors: np.ndarray, skipped: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The nearest labelled texts and their cosines, without the first ones."""
        near = vectors @ self.vectors.T
        count = min(NEIGHBOURS + skipped, len(self.labels))
        chosen = np.argpartition(-near, count - 1, axis=1)[:, :count]
        cosines = np.take_along_axis(near, chosen, axis=1)
        order = np.argsort(-cosines, axis=1, kind="stable")[:, skipped:]
        return np.take_along_axis(chosen, order, axis=1), np.maximum(np.take_along_axis(cosines, order, axis=1), 1e-6)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts by cosine,
        weighted by similarity, and less for a text whose words are unlike them
        all; 0.5 without any labelled text."""
        if not len(self.labels):
            return np.full(len(rows), 0.5)
        chosen, cosines = self.nearest(_weighted(rows, self.rarity) @ self.axes)
        weights = cosines.astype(np.float64) ** 4
        votes = (weights * self.labels[chosen]).sum(axis=1) / weights.sum(axis=1)
        unlike = np.minimum(1, cosines.mean(axis=1) / self.usual)
        return np.clip(votes * np.where(rows.any(axis=1), unlike, 1), 0, 1)


def main_axes(products: np.ndarray, count: int) -> np.ndarray:
    """The eigenvectors of the ``count`` largest eigenvalues of a symmetric
    matrix without negative ones, as columns.

    Twice as many directions are multiplied by the matrix until those wanted
    stay as they are. Working out all eigenvectors would take several times the
    memory of the matrix.
    """
    products = products.astype(np.float64)
    basis = np.random.default_rng(0).standard_normal((len(products), min(2 * count, len(products))))
    for _ in range(100):
        basis, _ = np.linalg.qr(basis)
        moved = products @ basis
        values, turn = np.linalg.eigh(basis.T @ moved)
        values, turn = values[-count:], turn[:, -count:]
        axes = basis @ turn
        if np.linalg.norm(moved @ turn - axes * values, axis=0).max() <= 1e-10 * values[-1]:
            break
        basis = moved
    return axes


def _weighted(rows: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Vectors of length 1 if all words are known. Unknown words lie on axes of
    their own, which no other text shares, and so only make them shorter."""
    forms = _unit(np.log1p(rows[:, :TERMS]) * rarity)
    return np.hstack([forms, WORD_WEIGHT * np.sqrt(rows[:, TERMS:])]) / np.float32((1 + WORD_WEIGHT**2) ** 0.5)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Neighbours:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs``.

    At most ``sample_rows`` labelled rows are used, picked by a hash of their
    id, so the model has a fixed largest size at any input size. Rows with a
    null id or label, and labels without a document, teach nothing.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    words = texts.select(F.explode(F.array_distinct(F.split("text", r"[\x20\x09-\x0D]+"))).alias("word")).where("word != ''")
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(WORDS).collect()
    known = {row.word.encode(): at for at, row in enumerate(common)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [zlib.compress(row.tobytes(), 1) for row in features(utf8(batch.column("text")), known)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "features"])

    rows = texts.mapInArrow(counted, "label int, features binary").collect()
    rows.sort(key=lambda row: (row.label, zlib.decompress(row.features)))
    values = np.empty((len(rows), TERMS + WORDS), np.float32)
    for at, row in enumerate(rows):
        values[at] = np.frombuffer(zlib.decompress(row.features), np.float32)
    return Neighbours.of(known, values, np.array([row.label for row in rows]))


def score_quality(docs: DataFrame, model: Neighbours, text_column: str = "text", block: int = 512) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1: the higher, the
    likelier the text is a good one. Only the text decides; null and empty
    texts score alike. An input column named score is replaced.

    The model is broadcast and every document is compared with every labelled
    text, ``block`` documents at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = utf8(batch.column("text"))
            scores = [shared.value.scores(features(texts[i : i + block], shared.value.known)) for i in range(0, len(texts), block)]
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(np.concatenate(scores), pa.float64())], ["document", "score"])

    rows = document_rows(docs, text_column)
    return rows.mapInArrow(scored, document_schema(rows, score="double")).select(*document_columns(docs, "score"), "score")


def quality_model(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """The model of ``docs`` learnt without the held-out fifth of the ids."""
    return fit_quality(docs, labels.where(crc_remainder(F.col("doc_id"), HOLD_OUT) != 0))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good is the text of each document? Learnt from the labelled
    documents outside the held-out fifth; texts scoring 0.3 or more are
    predicted to be good."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(documents, read_table(spark, tables_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        (crc_remainder(F.col("doc_id"), HOLD_OUT) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
