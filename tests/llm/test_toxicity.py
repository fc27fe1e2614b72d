"""Toxicity scores on held-out documents, and on odd rows."""

import random

from wardstat.llm.jobs import held_out
from wardstat.llm.toxicity import score, train


def test_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    judged = score(docs, train(docs, labels.filter(~held_out()))).join(labels, "doc_id").filter(held_out() & labels["toxic"].isNotNull())
    counts = {(x.toxic, x.predicted): x["count"] for x in judged.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts[1, 0])
    assert counts[0, 1] <= 0.03 * (counts[0, 0] + counts[0, 1])


def test_one_document_copied_many_times_teaches_no_words(spark):
    """Made-up texts: 'grelb' and 'snorfing' stand in for insults; one toxic text has a hundred copies."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(600)]

    def text(*others):
        return " ".join(rng.choices(vocabulary, k=80) + [x for _ in range(4) for x in (*others, *rng.choices(vocabulary, k=5))])

    toxic = [text("grelb", "snorfing") for _ in range(60)]
    copied = text("grelb", *(word := ["unusualword", "anotherrareword"]))
    rows = [*((x, 1) for x in toxic + [copied] * 100), *((text(), 0) for _ in range(300))]
    docs = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(rows)], "doc_id long, text string")
    model = train(docs, spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int"))
    new = spark.createDataFrame([(i, text(*(["grelb", "snorfing"] if i % 2 else word))) for i in range(20)], "doc_id long, text string")
    found = {x.doc_id: x.predicted for x in score(new, model).collect()}
    assert found == {i: i % 2 for i in range(20)}


def test_odd_rows(spark, corpus):
    labels = spark.createDataFrame([(5, 1), (6, 0), (7, None), (99, 1), (None, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0), labels.filter("toxic = 1")):
        found = score(corpus, train(corpus, known)).collect()
        assert len(found) == corpus.count() and all(0 <= x.score <= 1 for x in found)
    assert all(x.predicted == 0 for x in found)
    assert score(corpus.limit(0), train(corpus, labels)).count() == 0
    assert train(corpus.limit(0), labels).ordinary
