"""Removal of repeats against a plain statement of the rule: count every window, cover the repeated ones."""

import re
from collections import Counter

import pytest

from wardstat.llm import suffixes
from wardstat.llm.passages import remove_repeated_passages


def kept(units_of_rows, size):
    windows = Counter(tuple(u[i : i + size]) for u in units_of_rows for i in range(len(u) - size + 1))
    for units in units_of_rows:
        reach, out = 0, []
        for i, unit in enumerate(units):
            if i + size <= len(units) and windows[tuple(units[i : i + size])] > 1:
                reach = i + size
            if i >= reach:
                out.append(unit)
        yield out


def test_passages(spark, corpus):
    rows = corpus.collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", x.text or "") for x in rows]
    expected = [(x.doc_id, len(w), len(w) - len(k), " ".join(k)) for x, w, k in zip(rows, words, kept(words, 35))]
    found = remove_repeated_passages(corpus)
    assert set(corpus.columns) < set(found.columns)
    found = [(x.doc_id, x.n_words, x.n_removed, x.text) for x in found.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_untouched_texts_can_keep_their_white_space(spark):
    docs = spark.createDataFrame([(1, "a  b\n\nc "), (2, None)], "doc_id long, text string")
    assert {x.text for x in remove_repeated_passages(docs, tidy=False).collect()} == {"a  b\n\nc ", ""}


@pytest.mark.parametrize("shared", [0, 100])
def test_text(spark, corpus, monkeypatch, shared):
    monkeypatch.setattr(suffixes, "SHARED", shared)
    rows = corpus.collect()
    texts = [(x.text or "").encode() for x in rows]
    expected = [(x.doc_id, len(t), len(t) - len(k), bytes(k)) for x, t, k in zip(rows, texts, kept(texts, 200))]
    found = [(x.doc_id, x.n_bytes, x.n_removed, bytes(x.text)) for x in suffixes.remove_repeated_text(corpus).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark, corpus):
    none = corpus.limit(0)
    assert remove_repeated_passages(none).count() == 0
    assert suffixes.remove_repeated_text(none).count() == 0
