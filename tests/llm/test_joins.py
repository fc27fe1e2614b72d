"""Similar documents and vectors against a comparison of all pairs."""

import math
import random
import re
import time

import pytest

from wardstat.llm.jaccard import similar_documents
from wardstat.llm.vectors import near_equal_vectors


def groups(items, linked):
    """Links and smallest reachable item of each item, from all pairs."""
    root, links = {x: x for x in items}, dict.fromkeys(items, 0)
    for a in items:
        for b in items:
            if a < b and linked(a, b):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {x: low if y == high else y for x, y in root.items()}
    return {x: (links[x], root[x]) for x in items}


@pytest.mark.parametrize("small", [2, 2048])
def test_similar_documents(spark, corpus, small):
    docs = corpus.filter("doc_id is not null and doc_id <> 6")
    sets = {}
    for x in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", x.text or "")
        sets[x.doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    expected = groups(sorted(sets), lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = {x.doc_id: (x.n_links, x.group_id) for x in similar_documents(docs, small=small).collect()}
    assert found == expected
    assert any(links for links, _ in expected.values())


def test_repeated_and_missing_ids(spark, corpus):
    assert similar_documents(corpus).count() >= corpus.count()
    assert similar_documents(corpus.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [5, 1000])
def test_vectors(spark, tile):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        base = [rng.gauss(0, 1) for _ in range(12)]
        rows += [(3 * i, base, i % 2), (3 * i + 1, [x + rng.gauss(0, 0.12) for x in base], i % 2), (3 * i + 2, base, 1 - i % 2)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 12, 0), (903, [math.nan] * 12, 0), (904, [None] * 12, 0), (905, rows[0][1], None), (906, [1.0], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (v, label) for i, v, label in rows if i < 901}

    def linked(a, b):
        (x, k), (y, m) = usable[a], usable[b]
        return k == m and sum(p * q for p, q in zip(x, y)) >= 0.98 * math.hypot(*x) * math.hypot(*y)

    expected = groups(sorted(usable), linked) | {i: (0, i) for i in range(901, 907)}
    found = near_equal_vectors(vectors, tile=tile).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == expected
    assert all(x.kept == (x.vec_id == x.component_id) for x in found)
    assert near_equal_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, 2.0, 3.0 + i / 100], 0) for i in range(4)] + [(10, [1.0, 2.0], 0), (11, [1.0, 2.0], 0), (12, [1.0, 2.01], 0), (13, [1.0, 2.0], 1), (20, [5.0], 0)]
    found = near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = {i: (3, 0) for i in range(4)} | {10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13), 20: (0, 20)}
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == expected


def test_vectors_just_below_the_threshold(spark):
    rows = [(label, [1.0, 0.0], label) for label in (0, 1)]
    rows += [(2 + label, [math.cos(x), math.sin(x)], label) for label, x in enumerate((math.acos(0.98 - 5e-10), math.acos(0.98 + 5e-10)))]
    found = near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.vec_id: x.n_links for x in found} == {0: 0, 2: 0, 1: 1, 3: 1}


def test_very_large_and_very_small_vectors(spark):
    rows = [(i, [x * scale for x in (1.0, 2.0, 3.0 + i / 100)], 0) for i, scale in enumerate((1e200, 1e-200, 1.0, 1e300, 5e-310))]
    found = near_equal_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == dict.fromkeys(range(5), (4, 0))


def near_copies(n, seed=2):
    """Made-up texts: one of 200 words, and each copy with one word changed."""
    rng = random.Random(seed)
    words = [f"w{rng.randint(0, 9999)}" for _ in range(200)]
    for i in range(n):
        copy = list(words)
        for place in rng.sample(range(200), 1):
            copy[place] = f"x{rng.randint(0, 10**9)}"
        yield i, " ".join(copy)


def test_large_group_of_near_copies(spark):
    """Nearly all links of 3,000 near copies are found, in seconds."""
    texts = list(near_copies(3000))
    shingles = [{hash(tuple(text.split()[i : i + 5])) for i in range(196)} for _, text in texts]
    known = {i: sum(len(shingles[i] & x) >= 0.8 * len(shingles[i] | x) for x in shingles) - 1 for i in range(0, 3000, 100)}
    began = time.monotonic()
    found = {x.doc_id: (x.n_links, x.group_id) for x in similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert time.monotonic() - began < 120
    assert all(group == 0 for _, group in found.values())
    assert min(known.values()) > 2900
    assert sum(found[i][0] for i in known) >= 0.98 * sum(known.values()) and all(found[i][0] <= n for i, n in known.items())
