"""Groups of linked rows: whole groups within a task, and connected components across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.sources.tables import new_run_dir


def whole_groups(batches: Iterator[pa.RecordBatch], key: int, enough: int) -> Iterator[pa.Table]:
    """Join sorted batches into tables of whole groups (rows of one value in column `key`), of at least
    `enough` bytes but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch.column(key))
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            changes = np.append(0, changes)
        start, waiting, row = 0, sum(x.nbytes for x in held), max(1, batch.nbytes // batch.num_rows)
        for stop in changes.tolist():
            if waiting + (stop - start) * row >= enough:
                yield pa.Table.from_batches([*held, batch.slice(start, stop - start)])
                held, start, waiting = [], stop, 0
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest item that each of n items reaches over the links a[i] - b[i]."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of `edges` (a, b) reaches; smallest nodes are left out.

    Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
    one, then its smaller neighbours. Rounds grow with the logarithm of the longest path. Each round is
    written to the shared folder, so lost executors cost one round at most.
    """
    spark = edges.sparkSession
    now = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        path = new_run_dir(spark, "links")
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = small.union(least).distinct()
