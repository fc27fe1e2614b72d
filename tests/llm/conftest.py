from pathlib import Path

import pytest

REPO = str(Path(__file__).resolve().parents[2])
DOCS = "doc_id long, text string, n_bytes string, score string, ranges string"


@pytest.fixture(autouse=True)
def workers_find_the_library(spark):
    spark.sparkContext.environment["PYTHONPATH"] = REPO


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up texts with nulls, copies, near copies, shared passages, ties, periodic and long texts."""
    prose = [" ".join(f"w{(i * 7919 + j * j * 31) % 9973}" for j in range(160)) for i in range(8)]
    near = prose[0].split()
    near[80] = "changed"
    texts = [None, "", " \n", "one", "Ünïcode — 日本 it's 5 o'clock", *prose, prose[0], " ".join(near), prose[1][:400] + " tail " + prose[2][300:800]]
    texts += ["ab " * 300, "ab " * 250, "é" * 500, " ".join(prose * 12)]
    rows = [(i, text, "clash", None, "clash") for i, text in enumerate(texts)]
    rows += [rows[6], (None, prose[3], None, None, None), (6, "same id, other text", None, None, None)]
    return spark.createDataFrame(rows, DOCS)
