"""Operators on vectors and on word use, against plain Python statements of their rules."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemetra.llm import divergence, negatives, neighbours

SCHEMA = "vec_id long, label int, embedding array<float>, id string, run string, home string, links string"


def _odd(vector):
    return not vector or any(x is None or not np.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: a large group of near copies, chains, copies, odd cases."""
    rng = np.random.default_rng(3)
    centre, found = rng.normal(size=8), []
    found += [centre + rng.normal(size=8) * 0.05 for _ in range(150)]
    found += [np.cos(turn) * np.eye(8)[0] + np.sin(turn) * np.eye(8)[1] for turn in np.arange(0, 3, 0.25)]
    found += [rng.normal(size=8) * rng.choice([0.1, 1, 30]) for _ in range(200)]
    found += found[:10] + found[-10:] + [np.array([1e-30] * 8), np.array([1e30] + [0] * 7)]
    rows = [[float(np.float32(x)) for x in vector] for vector in found]
    rows += [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [1.0, 2.0] + [0.0] * 6]
    return [(i * 5 % 997, None if i % 41 == 0 else i % 3, row) for i, row in enumerate(rows)]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, *["kept"] * 4) for row in rows], SCHEMA).repartition(3)


def _padded(vector):
    return np.array(vector + [0.0] * (8 - len(vector)))


@pytest.mark.parametrize("sizes", [{}, {"cells": 7, "task_vectors": 20}])
@pytest.mark.parametrize("cosine", [0.95, 0.6])
def test_near_vectors(spark, vectors, sizes, cosine):
    usable = {key: _padded(vector) / np.abs(_padded(vector)).max() for key, _, vector in vectors if not _odd(vector) and any(vector)}
    usable = {key: vector / np.linalg.norm(vector) for key, vector in usable.items()}
    links = {a: [b for b, other in usable.items() if b != a and own @ other >= cosine] for a, own in usable.items()}
    group = {key: key for key, _, _ in vectors}
    for start in sorted(links):
        waiting = [start] if group[start] == start else []
        while waiting:
            at = waiting.pop()
            new = [key for key in links[at] if group[key] > start]
            group.update(dict.fromkeys(new, start))
            waiting += new
    found = neighbours.near_vectors(_frame(spark, vectors), cosine, **sizes).collect()
    assert len(found) == len(vectors)
    assert {row.id: (row.n_links, row.component) for row in found} == {key: (len(links.get(key, [])), group[key]) for key in group}


def test_near_vectors_with_odd_ids(spark):
    rows = [(None, 1, [1.0, 0.0]), (4, 1, [1.0, 0.0]), (4, 1, [1.0, 0.0]), (2, 1, [1.0, 0.1])]
    found = neighbours.near_vectors(_frame(spark, rows)).collect()
    assert sorted((row.id or 0, row.n_links, row.component) for row in found) == [(0, 0, None), (2, 2, 2), (4, 4, 2), (4, 4, 2)]
    assert neighbours.near_vectors(_frame(spark, [])).collect() == []
    assert [row.n_links for row in neighbours.near_vectors(_frame(spark, [(1, 1, None)])).collect()] == [0]


def test_hard_negatives(spark, vectors):
    rows = [(key, label, vector) for key, label, vector in vectors if vector is None or max([abs(x or 0) for x in vector], default=0) < 1e6]
    whole = {
        key: (label, [int(x) for x in np.floor(_padded(vector) * 256)]) for key, label, vector in rows if label is not None and not _odd(vector)
    }
    expected = []
    for anchor in [key for key in whole if key % 6 == 0]:
        label, own = whole[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(own, vector)), key) for key, (_, vector) in whole.items() if key != anchor)
        positives = [(-score, key) for score, key in ranked if whole[key][0] == label][:5]
        for high, positive in positives:
            near = [(-score, key) for score, key in ranked if whole[key][0] != label and 50 * high <= -100 * score <= 95 * high]
            expected += [(anchor, positive, rank + 1, key, high, score) for rank, (score, key) in enumerate(near[:3])]
    found = negatives.hard_negatives(_frame(spark, rows + rows[:40]), F.col("vec_id") % 6 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected) != []
    assert negatives.hard_negatives(_frame(spark, []), F.lit(True)).collect() == []
    assert negatives.hard_negatives(_frame(spark, [(None, None, None), (1, 1, [1.0])]), F.lit(True)).collect() == []


def test_buckets_leave_no_vector_out():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 6)) * rng.choice([5, 300], size=(300, 1)))
    bucket = negatives.Bucket(np.arange(300), np.zeros(300), vectors)
    left = 0
    for anchor in vectors[:50]:
        reached, length = negatives.scores(vectors, anchor), float(np.linalg.norm(anchor))
        for least in np.quantile(reached, [0, 0.5, 0.9, 0.99, 1]):
            found = np.arange(300)[bucket.within(anchor / length, length, least)]
            assert set(np.flatnonzero(reached >= least)) <= set(found)
            left += 300 - len(found)
    assert left > 15_000


def test_scores_beyond_doubles_are_exact():
    large = 2**30 + 1
    assert negatives.scores(np.array([[float(large), 1.0]]), np.array([float(large), 1.0])).tolist() == [large * large + 1]


@pytest.mark.parametrize("task_uses", [50, 2_000_000])
def test_source_divergence(spark, task_uses):
    rng = random.Random(8)
    vocabulary = ["Wort", "été", "a", "B", "ab", "日本", "𝒳", "z"] + [f"{a}{b}" for a in "qrstuvw" for b in "klmnop"]
    rows = [(lang, source, None) for lang, source in [(None, "x"), ("none", "x"), ("none", "y"), ("de", "silent")]]
    for _ in range(400):
        source = rng.choice([None, "s1", "s2", "s3", "S3", "ü"])
        words = rng.choices(vocabulary, [1 + hash_ % (3 + len(source or "")) for hash_ in range(len(vocabulary))], k=rng.randrange(30))
        rows.append((rng.choice(["de", "fr", None]), source, rng.choice([" ", "-", "1"]).join(words)))
    least = 15
    uses, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        uses[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    expected = []
    for lang in texts:
        kept = [term for term, count in texts[lang].items() if count >= least]
        sources = {source: own for (of, source), own in uses.items() if of == lang}
        sources[None] = sum(sources.values(), Counter())
        share = {}
        for source, own in sources.items():
            total = sum(own[term] for term in kept)
            share[source] = [1 + 10**9 * (own[term] + 2) // (total + 2 * len(kept)) for term in kept]
        usual = share.pop(None)
        for source, own in share.items():
            pairs = [(-sum(map(apart, own, other)), name.encode()) for name, other in share.items() if name != source]
            terms = [(-apart(p, q), term.encode()) for term, p, q in zip(kept, own, usual) if p > q and sources[source][term]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                expected += [(lang, source, part, item.decode(), -value, rank + 1) for rank, (value, item) in enumerate(values)]
    frame = spark.createDataFrame([(*row, "kept", 7) for row in rows], "lang string, source string, text string, term string, uses int")
    found = divergence.source_divergence(frame.repartition(3), least, task_uses=task_uses).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {row.part for row in found} == {"pair", "term"}
    assert divergence.source_divergence(frame.limit(0)).collect() == []
