"""How differently the sources of a language use its words.

Every source gives each common term of its language a share of a fixed whole.
Sources are compared over all terms, as the rows of a sparse matrix: a source
scatters its terms through an index from terms to sources into one sum per
other source. Terms that a source never uses have one small share there, so
their part follows from counts instead of from rows.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.text import slices, utf8
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import ensure_checkpoint_dir

#: Distinct terms a task counts before it passes them on.
TASK_TERMS = 400_000
#: Uses of terms by sources that one task compares at once.
TASK_USES = 200_000

_LETTERS = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256))


def text_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, with A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """One more than the billionths that ``counts + 2`` make of ``total`` and 2
    for each of the ``terms``, rounded down; exact for totals up to 10^15."""
    whole = np.maximum(total + 2 * terms, 1)
    rest, share = counts + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return 1 + share


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The squared difference of two shares over their sum, rounded down."""
    return (p - q) ** 2 // (p + q)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            columns = [[lang] * len(found), [source] * len(found), pa.array(found, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), pa.array(found.values(), pa.int64()), pa.array([texts[lang, source][term] for term in found], pa.int64())],
                ["lang", "source", "term", "uses", "texts"],
            )
        counts.clear()
        texts.clear()

    held = 0
    for batch in slices(batches, "text"):
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), utf8(batch.column("text"))):
            terms, own = text_terms(text), counts[lang, source]
            held -= len(own)
            own.update(terms)
            own[b""] += 0
            held += len(own)
            texts[lang, source].update(set(terms))
            if held > TASK_TERMS:
                yield from rows()
                held = 0
    yield from rows()


def _compared(uses: pa.Table, sources: pa.Table, top: int) -> pa.Table:
    """The parts that some terms of a language have in its results: for every
    two sources their distance over these terms, and for every source the
    ``top`` terms that it uses more than the language does."""
    sources, uses = sources.sort_by("source"), uses.sort_by("term")
    names, totals = sources.column("source").combine_chunks(), sources.column("total").to_numpy()
    kept = int(sources.column("terms")[0].as_py())
    coded = uses.column("term").combine_chunks().dictionary_encode()
    term, peer = coded.indices.to_numpy(), pc.index_in(uses.column("source"), names).to_numpy()
    count = uses.column("uses").to_numpy()
    share, unused = shares(count, totals[peer], kept), shares(np.zeros_like(totals), totals, kept)
    starts = np.searchsorted(term, np.arange(len(coded.dictionary) + 1))

    by_peer = np.lexsort((share, peer))
    of_peer = np.searchsorted(peer[by_peer], np.arange(len(names) + 1))
    pairs = np.stack([peer, share])[:, by_peer]
    first = np.flatnonzero(np.append(True, (pairs[:, 1:] != pairs[:, :-1]).any(axis=0))[: len(term)])
    alike = np.diff(np.append(first, len(term)))
    (level_peer, level), of_level = pairs[:, first], np.searchsorted(pairs[0, first], np.arange(len(names) + 1))

    others, sums = [], []
    for at in range(len(names)):
        own = by_peer[of_peer[at] : of_peer[at + 1]]
        # Terms of this source alone, terms of the other alone, terms of neither.
        levels = slice(of_level[at], of_level[at + 1])
        row = (len(starts) - 1 - len(own) - np.diff(of_peer)) * apart(unused[at], unused)
        for value, times in zip(level[levels], alike[levels]):
            row += times * apart(value, unused)
        np.add.at(row, level_peer, alike * apart(unused[at], level))
        # Each use of a shared term by another source, in place of the above.
        sizes = starts[term[own] + 1] - starts[term[own]]
        use = np.arange(sizes.sum()) + np.repeat(starts[term[own]] - np.append(0, np.cumsum(sizes)[:-1])[: len(own)], sizes)
        mine, theirs, other = np.repeat(share[own], sizes), share[use], peer[use]
        np.add.at(row, other, apart(mine, theirs) - apart(mine, unused[other]) - apart(unused[at], theirs) + apart(unused[at], unused[other]))
        rest = np.delete(np.arange(len(names)), at)
        others.append(rest)
        sums.append(row[rest])

    of_term = np.zeros(len(starts) - 1, np.int64)
    np.add.at(of_term, term, count)
    usual = shares(of_term, totals.sum(), kept)[term]
    more = np.flatnonzero(share > usual)
    value = apart(share[more], usual[more])
    best = more[np.lexsort((term[more], -value, peer[more]))]
    place = np.arange(len(best)) - np.searchsorted(peer[best], peer[best])
    best = best[place < top]
    source = np.concatenate([np.repeat(np.arange(len(names)), len(names) - 1), peer[best]])
    return pa.table(
        {
            "source": names.take(pa.array(source)),
            "part": pa.array(["pair"] * (len(source) - len(best)) + ["term"] * len(best), pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(np.concatenate(others))), uses.column("term").combine_chunks().take(pa.array(best))]),
            "value": pa.array(np.concatenate([*sums, apart(share[best], usual[best])]).astype(np.int64)),
        }
    )


def source_divergence(docs: DataFrame, least_texts: int = 10, top: int = 10, task_uses: int = TASK_USES) -> DataFrame:
    """How far each source is from the others of its language, and by what
    terms it stands out: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row per other source of the language, part ``term`` the
    ``top`` terms that the source uses more than its language as a whole. Only
    terms in ``least_texts`` texts of the language or more count; without any,
    all its sources are at distance 0. Larger values come first, then items in
    the order of their UTF-8 bytes.

    Null languages, sources and texts count as empty ones; a source without
    terms is compared as well. Further columns play no part.

    Tasks count terms before anything is shuffled, and then compare all sources
    of a language over some of its terms each. A task holds one sum per source,
    never the pairs of sources that share a term.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), "text")
    counted = rows.mapInArrow(_counted, "lang string, source string, term string, uses long, texts long")
    uses = counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("texts").alias("texts"))
    # The empty term stands for the source itself.
    texts = F.sum("texts").over(Window.partitionBy("lang", "term"))
    uses = uses.withColumn("texts", texts).where((F.col("term") == "") | (F.col("texts") >= least_texts)).drop("texts").checkpoint()
    terms = uses.where("term != ''")

    sizes = uses.groupBy("lang").agg(
        (F.count_distinct("term") - 1).alias("terms"), F.ceil(F.count("*") / task_uses).alias("tasks")
    )
    sources = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")).join(sizes, "lang")
    sources = sources.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    dealt = terms.join(sizes.select("lang", "tasks"), "lang").withColumn("task", F.pmod(F.xxhash64("term"), "tasks"))

    def compared(key: tuple, uses: pa.Table, sources: pa.Table) -> pa.Table:
        found = _compared(uses.select(["term", "source", "uses"]), sources, top)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    parts = (
        dealt.toDF(*dealt.columns)
        .groupBy("lang", "task")
        .cogroup(sources.toDF(*sources.columns).groupBy("lang", "task"))
        .applyInArrow(compared, "lang string, source string, part string, item string, value long")
    )
    values = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources write unlike the others of their language, and in which
    words? To find sources of odd or machine-made text."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
