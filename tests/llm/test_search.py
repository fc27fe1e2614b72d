"""Ranked search and hard negatives against a plain statement of their rules."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardstat.llm import lexical, negatives
from wardstat.llm.lexical import rank_documents
from wardstat.llm.negatives import hard_negatives

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, k=10):
    """Scores every document for every query."""
    held = [(i, Counter(terms(text))) for i, text in docs]
    n, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    with_term = Counter(word for _, c in held for word in c)
    out = []
    for query, text in queries:
        scores = []
        for i, c in held:
            length = 100 - 75 + 75 * c.total() * n // max(1, total)
            score = 0
            for word in terms(text):
                if c[word]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * with_term[word] + 1)))
                    score += weight * (10**9 * c[word] // (1000 * c[word] + 8 * length))
            scores.append((-score, i))
        out += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("segment", [4, 1 << 16])
@pytest.mark.parametrize("block", [50, 1 << 21])
def test_ranked_documents(spark, monkeypatch, segment, block):
    monkeypatch.setattr(lexical, "SEGMENT_DOCS", segment)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "日本", "X9", "don't", "a_b"]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.choice([1, 3, 20, 200]))) for _ in range(120)]
    docs = [*enumerate(texts), *((200 + i, texts[3]) for i in range(30)), (300, None), (301, ""), (302, "?!"), (303, "é É x9 X9")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 12])))) for i in range(25)] + [(30, None), (31, "unknown"), (32, texts[3]), (33, "w0 w0 w0 W1")]
    given = spark.createDataFrame([(i, x, i) for i, x in docs], "doc_id long, text string, score long"), spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(tuple(x) for x in rank_documents(*given, block=block).collect()) == ranked(docs, queries)


def test_search_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0


def mined(rows, is_anchor):
    """All scores of every anchor, in order."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows]
    out = []
    for anchor, own, a in whole:
        if is_anchor(anchor):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i, label) for i, label, b in whole if i != anchor and len(a) == len(b))
            for p, positive, _ in [x for x in scores if x[2] == own][:5]:
                fits = [(i, s) for s, i, label in scores if label != own and 50 * -p <= 100 * -s <= 95 * -p][:3]
                out += [(anchor, positive, rank + 1, i, -p, -s) for rank, (i, s) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block", [300, 1 << 18])
def test_hard_negatives(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS_BLOCK", block)
    monkeypatch.setattr(negatives, "ANCHORS_BLOCK", block)
    rng = random.Random(1)
    centre = [rng.gauss(0, 0.2) for _ in range(10)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in centre], i % 3) for i in range(150)]
    rows += [(200 + i, rows[4][1], i % 2) for i in range(12)] + [(300 + i, [rng.gauss(0, 1) for _ in range(70)], i % 2) for i in range(20)] + [(400, [0.0] * 10, 1), (410, [0.5], 1)]
    odd = [(None, rows[0][1], 0), (500, None, 0), (510, [math.nan] * 10, 0), (520, [None] * 10, 0), (530, [math.inf] * 10, 0), (540, rows[0][1], None), (550, [], 0), rows[10]]
    vectors = spark.createDataFrame([(*x, "clash") for x in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(x) for x in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()) == mined(rows, lambda i: i % 10 == 0)
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0
