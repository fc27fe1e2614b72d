"""Score documents for quality with boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.boosting import Trees, fit
from wardstat.llm.windows import BYTE_CODES, RollingHash, blocks, utf8, words

SAMPLE = 20_000
ACCEPT = 0.7
GROUPS = [
    np.arange(ord("a"), ord("z") + 1),
    np.arange(ord("A"), ord("Z") + 1),
    np.arange(ord("0"), ord("9") + 1),
    np.array([10, 13]),
    np.array([9, 32]),
    *(np.array([ord(x) for x in group]) for group in (".", ",;:", "!?", "|", "#*_~^", "$%&@=+", "\"'`", "()[]{}<>", "/\\", "-")),
    np.arange(128, 192),
    np.arange(192, 256),
]
GROUP_OF = np.full(256, len(GROUPS))
for _i, _group in enumerate(GROUPS):
    GROUP_OF[_group] = _i


def statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of statistics for each text: shares of kinds of characters, word lengths, how often words
    and lines recur, how words end and begin."""
    n, kinds = len(bounds) - 1, len(GROUPS) + 1
    size = np.diff(bounds)
    doc = np.repeat(np.arange(n), size)
    shares = np.bincount(doc * kinds + GROUP_OF[data], minlength=n * kinds).reshape(n, kinds) / np.maximum(size, 1)[:, None]
    starts, ends, word_bounds = words(data, bounds)
    count = np.diff(word_bounds)
    of = np.repeat(np.arange(n), count)
    many = np.maximum(count, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(of, values, n) / many

    length = ends - starts
    average = mean(length)
    hashes = RollingHash(BYTE_CODES[data]).at(starts, ends)
    order = np.lexsort((hashes, of))
    new = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1]))[: len(of)]
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(of)))
    top = np.zeros(n)
    np.maximum.at(top, of[order][first], times)
    follows = np.append(False, (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1]))[: len(of)]
    begin, end = GROUP_OF[data[starts]], GROUP_OF[data[ends - 1]]
    letter_end = (end < 2) | (end >= len(GROUPS) - 2)
    columns = [
        np.log1p(size),
        np.log1p(count),
        average,
        np.sqrt(np.maximum(mean(length.astype(float) ** 2) - average**2, 0)),
        np.bincount(of[order][first], minlength=n) / many,
        np.bincount(of[order][first], times == 1, n) / many,
        top / many,
        mean(follows),
        mean(length == 1),
        mean(letter_end),
        mean(begin == 1),
        mean((begin == 1) & (end == 1)),
        mean(~letter_end & (end != 5) & (end != 6)),
    ]
    return np.column_stack([*columns, shares])


def batch_statistics(texts: pa.Array) -> np.ndarray:
    data, bounds = utf8(texts)
    rows = [np.zeros((0, 13 + len(GROUPS) + 1))]
    for start, stop in blocks(np.diff(bounds)):
        own = bounds[start : stop + 1]
        rows.append(statistics(data[own[0] : own[-1]], own - own[0]))
    return np.concatenate(rows)


def whole(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> Trees:
    """Fit the classifier on at most `sample` labelled documents, chosen by a hash of their ids.

    The sample's statistics, a few numbers a document, are gathered on the driver. Labels that are
    null, or whose document is missing, are left out. If none is left, nothing speaks against any
    document: all score 1 and are accepted.
    """
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch_statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["label", "row"])

    known = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled"]).select("label", whole(text_col).alias("text"))
    rows = known.mapInArrow(measure, "label double, row array<double>").toPandas()
    if rows.empty:
        return replace(fit(np.zeros((0, 0)), np.zeros(0)), base=np.inf)
    return fit(np.stack(rows["row"].to_numpy()), rows["label"].to_numpy())


def score(docs: DataFrame, model: Trees, text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The columns of `docs` with `score` (0 to 1) and `predicted` (1 from `accept` on), which replace
    columns of these names. A null text scores as an empty one."""
    kept = docs.drop("score", "predicted")
    given = kept.withColumn("score", whole(text_col))
    schema = given.drop("score").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch_statistics(batch.column(batch.num_columns - 1)))
            columns = [*batch.columns[:-1], pa.array(scores), pa.array((scores >= accept).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return given.mapInArrow(run, schema)
