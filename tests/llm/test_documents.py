"""Corpus operators on small texts, against plain Python statements of their rules."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from telemetra.llm import benchmarks, components, fingerprints, lines, perplexity, quality, similar, text

SCHEMA = "doc_id long, text string, score string, n_lines string, document string, leaks string, row string"


def _words(rng, count):
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd cases."""
    rng = random.Random(5)
    found = [None, "", " \n\t ", "One", "one two  three", "Ünïcode ÄÖ x\ny z", "\n".join(["same line"] * 3)]
    passage = " ".join(_words(rng, 60))
    for size in (6, 20, 28, 40, 90, 200, 700):
        for _ in range(4):
            words = _words(rng, size)
            found += [" ".join(words), " ".join(words).upper(), f"{' '.join(words)}\n{passage}"]
            for changes in (1, 2, size // 30 + 1, size // 15 + 1):
                near = list(words)
                for _ in range(changes):
                    near[rng.randrange(size)] = "new"
                found.append(" ".join(near))
    return found + found[:20] + ["x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like those that jobs add must not get in the way."""
    return spark.createDataFrame([(i, text, *["kept"] * 5) for i, text in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _runs(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _groups(pairs, nodes):
    group = {node: node for node in nodes}
    for _ in nodes:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            return group
    return group


@pytest.mark.parametrize(("words", "percent", "task_shingles"), [(4, 85, 8_000_000), (5, 80, 8_000_000), (5, 80, 700)])
def test_similar_documents(docs, texts, words, percent, task_shingles):
    sets = [_runs(text, words) for text in texts]
    pairs = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]
    groups = _groups(pairs, range(len(sets)))
    found = similar.similar_documents(docs, words, percent, task_shingles=task_shingles).collect()
    assert {row.id: (row.n_shingles, row.component) for row in found} == {i: (len(own), groups[i]) for i, own in enumerate(sets)}


def test_stock_phrases_bring_no_documents_together(spark):
    """Short texts that only share stock phrases are never compared."""
    rng = random.Random(3)
    phrases = [" ".join(_words(rng, 7)) for _ in range(5)]
    texts = [" ".join([*rng.sample(phrases, 2), *_words(rng, 6)]) for _ in range(3000)]
    sets = [np.unique(similar.shingle_set(text.encode(), 4)) for text in texts]
    rows = [(i, len(own), int(key)) for i, own in enumerate(sets) for key in own.view(np.int64)]
    kept = similar._rarest(spark.createDataFrame(rows, "id long, n_shingles long, key long"), 85)
    assert kept.groupBy("key").count().agg(F.max("count")).first()[0] < 10


def test_similar_documents_with_odd_ids(spark, none):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "A b c d e f")]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((row.id or 0, row.component or 0) for row in found.collect()) == [(0, 0), (3, 3), (3, 3), (4, 3)]
    assert similar.similar_documents(none).count() == 0


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(200, 260)] + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    found = {row.node: row.component for row in components.components(spark.createDataFrame(pairs, "x long, y long")).collect()}
    nodes = {node for a, b in pairs if a != b for node in (a, b)}
    assert found == {node: group for node, group in _groups(pairs, nodes | {a for a, _ in pairs}).items() if node in nodes}


def test_shared_lines(docs, texts, none):
    def key(line):
        return line.encode().strip(b" \t\n\r\x0b\x0c").lower()

    counts = Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    found = {row.doc_id: row for row in lines.drop_shared_lines(docs, min_documents=10).collect()}
    for i, text in enumerate(texts):
        own = (text or "").split("\n")
        kept = [line for line in own if not key(line) or counts[key(line)] < 10]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(own), len(own) - len(kept))
        assert found[i].document == "kept"
    assert any(row.n_dropped for row in found.values())
    assert lines.drop_shared_lines(none).count() == 0


def test_texts_with_many_copies_keep_their_lines(spark):
    rng = random.Random(3)
    text = [" ".join(_words(rng, 12)) for _ in range(12)]
    near = [[*text[:i], text[i] + " edited", *text[i + 1 :]] for i in range(12)]
    other = [" ".join(_words(rng, 12)) for _ in range(12)]
    rows = ["\n".join(own) for own in [*[other] * 12, *near]] + [f"{' '.join(_words(rng, 20))}\nAll rights reserved" for _ in range(12)]
    rows += ["All rights reserved"]
    docs = spark.createDataFrame([(i, row, len(row)) for i, row in enumerate(rows)], "doc_id long, text string, n_chars long")
    cleaned = corpus_pipeline.drop_common_lines(spark, docs, "")
    found = {row.doc_id: row.text for row in corpus_pipeline.keep_one_of_similar(spark, cleaned, "").collect()}
    assert found == {i: rows[i].removesuffix("\nAll rights reserved") for i in (0, 12, *range(24, 37))}


def test_shortening_texts_takes_little_memory_beside_their_batch():
    texts = ["\n".join(f"line {i} of {at}" for i in range(1000)) for at in range(2000)]
    batch = pa.RecordBatch.from_pydict({"document": range(2000), "text": texts, "shared": [[1]] * 2000})
    tracemalloc.start()
    try:
        counts = [part.column("n_lines").to_pylist() for part in lines._reassembled(iter([batch]), False)]
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(counts, []) == [1000] * 2000
    assert most < batch.column("text").nbytes


def test_remembered_words_take_little_memory():
    remembered = text.Remembered(len)
    tracemalloc.start()
    try:
        assert sum(remembered[b"%d" % i] for i in range(100_000, 400_000)) == 6 * 300_000
        now, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert now < 10_000_000


def test_fingerprints(docs, texts):
    other = docs.select((F.col("doc_id") + 7).alias("doc_id"), F.col("text").alias("other"))
    a, b = fingerprints.fingerprint(F.col("text")), fingerprints.fingerprint(F.col("other"))
    both = fingerprints.fingerprint(F.concat_ws(" ", "text", "other"))
    rows = docs.join(other, "doc_id").select(
        "doc_id", fingerprints.resemblance(a, b).alias("alike"), fingerprints.containment(a, b).alias("within"),
        fingerprints.distinct_runs(a).alias("runs"), fingerprints.merged(a, b).alias("merged"), both.alias("both"),
    )
    for row in rows.collect():
        x, y = _runs(texts[row.doc_id], 5), _runs(texts[row.doc_id - 7], 5)
        assert row.alike == pytest.approx(len(x & y) / len(x | y) if x | y else 1, abs=0.12)
        assert row.within == pytest.approx(len(x & y) / len(x) if x else 1, abs=0.25)
        assert row.runs == pytest.approx(len(x), rel=0.25)
        # Where the texts meet there are up to four new runs, and short texts stop being one run.
        assert len(set(row.merged) - set(row.both)) <= 6
        assert row.merged == sorted(set(row.merged))


def test_each_value_meets_the_next_smaller_one(spark):
    values = [5, -3, 10**12, 8, 0, 77]
    found = {row.v: row.next for row in fingerprints.following(spark.createDataFrame([(v,) for v in values], "v long")).collect()}
    order = sorted(values, reverse=True)
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_benchmark_items(spark, docs, texts, none):
    items = [(i, text) for i, text in enumerate(texts[7:60:6])] + [(90, None), (91, ""), (None, "x y"), (92, "One")]
    items += [(93, " ".join(texts[-22].split()[5:40]))] if texts[-22] else []
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmarks.find_benchmark_items(docs, benchmark)
    wanted = {
        (i, item)
        for i, text in enumerate(texts)
        for item, own in items
        if item is not None and _runs(own, 5) and len(_runs(own, 5) & _runs(text, 5)) >= 0.8 * len(_runs(own, 5))
    }
    assert {(row.doc_id, leak.item_id) for row in found.collect() for leak in row.leaks} == wanted
    assert found.columns == [*(name for name in docs.columns if name != "leaks"), "leaks"]
    assert benchmarks.find_benchmark_items(none, benchmark).count() == 0
    assert benchmarks.find_benchmark_items(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_items_in_long_documents(spark):
    """Every item of five to nine words is found wherever it hides."""
    rng = random.Random(11)
    items = [" ".join(_words(rng, 5 + i % 5)) for i in range(600)]
    rows = []
    for i, item in enumerate(items):
        words = _words(rng, 300)
        at = rng.randrange(300)
        rows.append((i, " ".join([*words[:at], item, *words[at:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmarks.find_benchmark_items(docs, benchmark).collect()
    assert all(row.doc_id in {leak.item_id for leak in row.leaks} for row in found)


def test_quality_on_held_out_texts(spark, mid_dir, docs, none):
    scored = quality.document_quality(spark, mid_dir).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.9
    model = quality.fit_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert {row.score for row in quality.score_quality(docs, model).collect()} == {0.5}
    assert quality.score_quality(none, model).count() == 0


def test_quality_model_takes_little_memory_beside_its_sample():
    rng = np.random.default_rng(3)
    shape = (quality.SAMPLE_ROWS, quality.TERMS + quality.WORDS)
    rows = (rng.random(shape, np.float32) < 0.995 ** np.arange(shape[1])).astype(np.float32)
    labels = rng.integers(0, 2, len(rows))
    tracemalloc.start()
    try:
        model = quality.Neighbours.of({}, rows, labels)
        _, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.vectors.shape == (len(rows), quality.AXES)
    assert most < 2.5 * rows.nbytes


def test_main_axes_are_those_of_the_largest_eigenvalues():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((300, 80)) * 0.9 ** np.arange(80)
    products = rows.T @ rows
    axes, (_, expected) = quality.main_axes(products, 10), np.linalg.eigh(products)
    assert np.abs(axes.T @ expected[:, -10:]) == pytest.approx(np.eye(10), abs=1e-6)
    assert not np.isnan(quality.main_axes(np.zeros((5, 5)), 10)).any()


def test_texts_of_random_letters_score_lower(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").where("doc_id < 400").select("doc_id", "text")
    rng = random.Random(6)
    letters = {low: [chr(low + i) for i in range(26)] for low in (65, 97)}

    def scrambled(text):
        return "".join(rng.choice(letters[ord(c) & 96 | 1]) if "A" <= c <= "Z" or "a" <= c <= "z" else c for c in text or "")

    rows = documents.collect()
    others = spark.createDataFrame([(row.doc_id, scrambled(row.text)) for row in rows], documents.schema)
    model = quality.quality_model(documents, spark.read.parquet(f"{mid_dir}/labels.parquet"))
    before, after = (quality.score_quality(part, model).agg(F.avg("score")).first()[0] for part in (documents, others))
    assert after < before - 0.1


def test_model_beats_word_counts_on_held_out_texts(spark, mid_dir, none):
    rows = perplexity.document_perplexity(spark, mid_dir)
    totals = rows.groupBy("held_out").agg(F.sum("score").alias("score"), F.sum("base_score").alias("base"))
    for row in totals.collect():
        assert row.base < row.score < 0
    assert perplexity.score_texts(none, F.lit(False)).count() == 0


@pytest.mark.parametrize("own_context", [1, 1000])
def test_model_is_a_distribution(spark, own_context):
    """The chances of all known words and the unknown one add up to one.

    The words have one ending. If they also share a context, texts of two words
    tell the chance of an end after a word, by which texts of one are divided.
    """
    learnt = ["aend bend aend cend", "bend bend aend", None, "", "cend aend aend bend aend"]
    words = ["aend", "bend", "cend", "unseenend"]
    asked = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    rows = [(i, text, False) for i, text in enumerate(learnt)] + [(10 + i, text, True) for i, text in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    found = {row.id: row for row in perplexity.score_texts(docs, F.col("out"), own_context=own_context).collect()}
    assert (found[0].train_tokens, found[0].n_tokens, found[14].n_known) == (17, 5, 1)
    chance = {text: 10 ** found[10 + i].score for i, text in enumerate(asked)}
    one, two = (sum(chance[text] for text in asked if len(text.split()) == size) for size in (1, 2))
    assert 0 < two < one < 1 - chance[""]
    if own_context > 1:
        assert one / (1 - two / one) == pytest.approx(1 - chance[""])


def test_model_learns_what_follows_a_word(spark):
    """Words of one ending are followed by different ones."""
    rng = random.Random(9)
    follows = {"bigend": "left", "badend": "right"}
    texts = [" ".join(f"{word} {follows[word]}" for word in rng.choices(list(follows), k=20)) for _ in range(60)]
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(-1, "bigend left", True), (-2, "bigend right", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    apart = []
    for own_context in (10**6, 100):
        found = {row.id: row.score for row in perplexity.score_texts(docs, F.col("out"), own_context=own_context).collect()}
        apart.append(found[-1] - found[-2])
    assert abs(apart[0]) < 0.5 and apart[1] > 1
