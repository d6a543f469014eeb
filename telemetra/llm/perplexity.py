"""Scoring texts by a hierarchical Pitman-Yor language model of the corpus.

Words are customers in a restaurant for their context, the word before. Words
that are too rare to tell what follows them share one with those of the same
ending. A table there serves one word and counts as a customer in the parent,
the restaurant of all contexts, whose own parent gives every known word and
the unknown one the same chance. Who sits where is sampled.

The model is as large as the corpus and is never in one place. Documents are
dealt out to blocks and words to shards. A block sends each shard that has any of
its words their counts; the shard seats them all and answers with what the block
needs to score its texts. So there are never more rows than words in blocks.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import Remembered, crc_remainder, slices, utf8
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

DISCOUNT, STRENGTH = 0.75, 1.0
#: Rounds of seating, of which the last ones are averaged.
ROUNDS, KEPT = 8, 5
BLOCK_BYTES = 24_000_000
SPLIT, HELD_OUT = 7, 2
#: Words used so often as this have a restaurant of their own, up to a million
#: of them. More text therefore brings more contexts.
OWN_CONTEXT = 100
#: Restaurants of the other words, by their ending.
ENDINGS = 4096
#: A key holds 44 bits of a word's hash over the number of its context.
_BITS = np.uint64(20)
_CONTEXT = np.uint64(2**20 - 1)
#: Ends every text and comes before its first word; no word has white space.
_END = b"\n"
#: Distinct words a task counts before it passes them on.
TASK_WORDS = 500_000


class Contexts:
    """Numbers of the words that have a context of their own, after the endings."""

    def __init__(self, words: list[str]):
        self.own = {word.encode(): ENDINGS + at for at, word in enumerate(words)}
        self.count = ENDINGS + len(words)
        self._tokens = None

    def token(self, word: bytes) -> int:
        """The hash of a word, with the context that it gives the next one in the
        low bits. An ending is the whole word up to three bytes, else its last two."""
        ending = word if len(word) <= 3 else b"-" + word[-2:]
        context = self.own.get(word)
        if context is None:
            context = xxhash.xxh32_intdigest(ending) % ENDINGS
        return xxhash.xxh3_64_intdigest(word) & ~int(_CONTEXT) | context

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The keys (word and context) of all tokens, and how many each text has."""
        # Remembered as long as a worker process keeps this broadcast value.
        tokens = self._tokens = self._tokens or Remembered(self.token)
        parts, end = [], np.uint64(self.token(_END))
        for text in texts:
            words = text.lower().split()
            found = np.empty(len(words) + 2, np.uint64)
            found[0] = found[-1] = end
            found[1:-1] = np.fromiter(map(tokens.__getitem__, words), np.uint64, len(words))
            parts.append(found[1:] & ~_CONTEXT | found[:-1] & _CONTEXT)
        return np.concatenate(parts), np.array([len(part) for part in parts])


def _word_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    uses = Counter()

    def rows() -> pa.RecordBatch:
        words = pa.array(uses.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(uses.values(), pa.int64())], ["word", "uses"])

    for batch in slices(batches, "text"):
        for text in utf8(batch.column("text")):
            uses.update(text.lower().split())
        if len(uses) > TASK_WORDS:
            yield rows()
            uses.clear()
    yield rows()


def frequent_words(texts: DataFrame, least: int) -> list[str]:
    """Words used ``least`` times or more, the million most used at most."""
    uses = texts.select("text").mapInArrow(_word_uses, "word string, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    most = int(_CONTEXT) - ENDINGS
    return [row.word for row in uses.where(F.col("uses") >= least).orderBy(F.desc("uses"), "word").limit(most).select("word").toLocalIterator()]


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers: their first bytes together, then the second ones, ..."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    count = int.from_bytes(data[:8])
    planes = np.frombuffer(pa.decompress(data[8:], count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).reshape(-1)


def seated(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample how many tables the customers of each word take. The next one
    opens a table with weight ``pull``, or joins one with that of those who sit
    there less the discount. Past the first sixteen they come in groups, each a
    sixteenth of those before it."""
    tables = np.minimum(customers, 1).astype(np.float64)
    here, open_ = 1, np.flatnonzero(customers > 1)
    while len(open_):
        group = np.minimum(max(1, here // 16), customers[open_] - here)
        chance = pull[open_] / (pull[open_] + here - DISCOUNT * tables[open_])
        tables[open_] += rng.random(len(open_)) < chance if here < 32 else rng.binomial(group, chance)
        here += max(1, here // 16)
        open_ = open_[customers[open_] > here]
    return tables


def seat_shard(keys: np.ndarray, counts: np.ndarray, contexts: int, shards: int, seed: int) -> dict[str, np.ndarray | float]:
    """Seat the words of one shard by rounds of Gibbs sampling: the tables of
    each context given the parent, then those of the parent.

    ``keys`` are sorted, each once. A shard is a random share of all words, so
    totals over all words are taken as ``shards`` times its own here.
    """
    rng = np.random.default_rng(seed)
    context = (keys & _CONTEXT).astype(np.int64)
    word = np.cumsum(np.append(False, keys[1:] >> _BITS != keys[:-1] >> _BITS))
    known = np.bincount(word, counts)
    words = max(1, np.count_nonzero(known))
    tables = np.minimum(counts, 1).astype(np.float64)
    parent = np.bincount(word, tables)
    upper = np.minimum(parent, 1)
    means = {"own": np.zeros(len(keys)), "parent": np.zeros(len(known)), "tables": np.zeros(contexts), "upper": 0.0, "customers": 0.0}
    for turn in range(ROUNDS):
        fresh = (STRENGTH + DISCOUNT * upper.sum() * shards) / (words * shards + 1)
        chance = (parent - DISCOUNT * upper + fresh) / (STRENGTH + parent.sum() * shards)
        pull = (STRENGTH + DISCOUNT * np.bincount(context, tables, contexts) * shards)[context] * chance[word]
        tables = seated(counts, pull, rng)
        parent = np.bincount(word, tables)
        upper = seated(parent.astype(np.int64), np.full(len(parent), fresh), rng)
        if turn >= ROUNDS - KEPT:
            means["own"] += (counts - DISCOUNT * tables) / KEPT
            means["parent"] += (parent - DISCOUNT * upper) / KEPT
            means["tables"] += np.bincount(context, tables, contexts) / KEPT
            means["upper"] += upper.sum() / KEPT
            means["customers"] += parent.sum() / KEPT
    return means | {"word": word, "known": known, "context": context}


def _counted(contexts: Broadcast, shards: int):
    def count(key: tuple, block: pa.Table) -> pa.Table:
        keys, sizes = contexts.value.keys(utf8(block.column("text")))
        learnt = np.repeat(~block.column("held_out").to_numpy(), sizes)
        keys, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place[learnt], minlength=len(keys)).astype(np.int64)
        cuts = np.searchsorted(keys >> _BITS, np.arange(shards + 1, dtype=np.uint64) * np.uint64(2**44 // shards))
        full = [shard for shard in range(shards) if cuts[shard] < cuts[shard + 1]]
        parts = [slice(cuts[shard], cuts[shard + 1]) for shard in full]
        return pa.table(
            {
                "shard": pa.array(full, pa.int64()),
                "block": pa.array([key[0].as_py()] * len(full), pa.int64()),
                "keys": pa.array([_packed(np.diff(keys[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
                "counts": pa.array([_packed(counts[part]) for part in parts], pa.binary()),
            }
        )

    return count


def _answered(contexts: int, shards: int):
    def answer(key: tuple, requests: pa.Table) -> pa.Table:
        requests = requests.sort_by("block")
        shard, blocks = key[0].as_py(), requests.column("block").to_pylist()
        asked = [np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64) for data in requests.column("keys").to_pylist()]
        counts = np.concatenate([_unpacked(data, np.int64) for data in requests.column("counts").to_pylist()])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        model = seat_shard(keys, np.bincount(place, counts).astype(np.int64), contexts, shards, shard)
        own, parent = model["own"].astype(np.float32), model["parent"].astype(np.float32)[model["word"]]
        known = model["known"].astype(np.int64)[model["word"]]
        customers = np.bincount(model["context"], np.bincount(place, counts), contexts)
        parts = np.split(place, np.cumsum([len(part) for part in asked])[:-1])
        totals = [[float(model["known"].sum()), float(np.count_nonzero(model["known"])), model["customers"], model["upper"]], customers, model["tables"]]
        nothing = [None] * len(blocks)
        return pa.table(
            {
                "block": pa.array([*blocks, None], pa.int64()),
                "shard": pa.array([shard] * (len(blocks) + 1), pa.int64()),
                "own": pa.array([*(_packed(own[part]) for part in parts), None], pa.binary()),
                "parent": pa.array([*(_packed(parent[part]) for part in parts), None], pa.binary()),
                "known": pa.array([*(_packed(known[part]) for part in parts), None], pa.binary()),
                "totals": pa.array([*nothing, np.concatenate(totals)], pa.list_(pa.float64())),
            }
        )

    return answer


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the ``totals`` of all shards in a group."""
    total = 0
    for batch in batches:
        for row in range(batch.num_rows):
            total = total + batch.column("totals")[row].values.to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([total], pa.list_(pa.float64()))], ["part", "totals"])


def _scored(contexts: Broadcast, sums: Broadcast):
    def score(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, words, parents, upper = sums.value[:4]
        customers, tables = sums.value[4:].reshape(2, -1)
        keys, sizes = contexts.value.keys(utf8(block.column("text")))
        keys, place = np.unique(keys, return_inverse=True)
        answers = answers.sort_by("shard")
        own, parent, known = (
            np.concatenate([_unpacked(data, kind) for data in answers.column(name).to_pylist()])
            for name, kind in (("own", np.float32), ("parent", np.float32), ("known", np.int64))
        )
        context = (keys & _CONTEXT).astype(np.int64)
        chance = (parent + (STRENGTH + DISCOUNT * upper) / (words + 1)) / (STRENGTH + parents)
        chance = (own + (STRENGTH + DISCOUNT * tables[context]) * chance) / (STRENGTH + customers[context])
        base = np.log10((known + 1) / (tokens + words + 1))
        starts = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "id": block.column("id"),
                "held_out": block.column("held_out"),
                "n_tokens": pa.array(sizes, pa.int64()),
                "n_known": pa.array(np.add.reduceat((known > 0).astype(np.int64)[place], starts)),
                "train_tokens": pa.array(np.full(len(sizes), int(tokens))),
                "base_score": pa.array(np.add.reduceat(base[place], starts)),
                "score": pa.array(np.add.reduceat(np.log10(chance)[place], starts)),
            }
        )

    return score


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    own_context: int = OWN_CONTEXT,
) -> DataFrame:
    """The log10 probability of each text under a model of all texts for which
    ``held_out`` is false: ``id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``.

    Tokens are words, with A-Z lower-cased, and one end per text. ``n_known``
    counts those that the model has seen; ``base_score`` is what word counts
    alone give, each raised by one. A null or empty text is its end. Rows may
    repeat ids or have none. Perplexity is 10 ** (-score / n_tokens). What
    follows a word is learnt for each word that has ``own_context`` uses.

    ``block_bytes`` of text and a like share of the word counts are the most
    that a task holds. Every text crosses the network twice.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    shards = 1 << int(blocks - 1).bit_length()
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)))

    spark = docs.sparkSession.sparkContext
    contexts = Contexts(frequent_words(rows.where("not held_out"), own_context))
    shared = spark.broadcast(contexts)
    requests = dealt.groupBy("block").applyInArrow(_counted(shared, shards), "shard long, block long, keys binary, counts binary")
    answer_columns = "block long, shard long, own binary, parent binary, known binary, totals array<double>"
    answers = requests.groupBy("shard").applyInArrow(_answered(contexts.count, shards), answer_columns).checkpoint()
    parts = answers.where("block is null").select(F.pmod("shard", F.lit(math.isqrt(shards))).alias("part"), "totals")
    sums = parts.groupBy("part").applyInArrow(_summed, parts.schema).groupBy().applyInArrow(_summed, parts.schema).toArrow()
    totals = sums.column("totals").combine_chunks().flatten().to_numpy() if len(sums) else np.zeros(4 + 2 * contexts.count)

    schema = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    replies = answers.where("block is not null").drop("totals")
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_scored(shared, spark.broadcast(totals)), schema)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable is the text of each document, given the others? A
    seventh of the ids is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(documents, crc_remainder(F.col("doc_id"), SPLIT) == HELD_OUT).withColumnRenamed("id", "doc_id")
