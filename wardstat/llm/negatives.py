"""Mine hard negatives: rows of other labels that score close below an anchor's best rows of its own label.

Vectors are turned at random and kept as one-bit codes: the signs of their components, and how well the code
is aligned with the vector. What a code leaves over is coded again, a few layers deep. The product of two
vectors is estimated from counts of common bits. By the Cauchy-Schwarz inequality, the estimate is off by no
more than the product of what is left of both, so every pair has a certain interval for its score. Only pairs
whose interval reaches the wanted ranks and range are scored, in whole numbers. The result is exact.

Every anchor meets every row, in blocks: a task holds one block of anchors and one of rows, and returns the
few best of each anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.sources.tables import new_run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: The range of a negative's score, in percent of the positive's.
RANGE = (50, 95)
#: Components held by a block of rows, and by one of anchors.
ROWS_BLOCK, ANCHORS_BLOCK = 1 << 18, 1 << 19
#: Pairs compared at a time.
PAIRS = 1 << 16
#: For each layer of codes, into how many bits the components of anchors are rounded.
LEVELS = (8, 7, 6, 5, 5, 4)


def rotate(rows: np.ndarray) -> np.ndarray:
    """The same random rotation of every row, its length filled up to a power of two, 64 at least."""
    n, width = rows.shape
    size = max(64, 1 << (width - 1).bit_length())
    out = np.zeros((n, size))
    out[:, :width] = rows
    signs = np.random.default_rng(3).choice([-1.0, 1.0], (2, size))
    for flip in signs:
        out *= flip
        step = 1
        while step < size:
            pair = out.reshape(n, -1, 2, step)
            out = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
        out /= np.sqrt(size)
    return out


def packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


class Codes:
    """Layers of one-bit codes of rows, each under a further rotation. A layer's code times its alignment is
    the part of the row that it stands for; `rest` is the length of what all of them leave."""

    def __init__(self, rows: np.ndarray):
        left, self.layers = rows, []
        for _ in LEVELS:
            left = rotate(left)
            bits = left >= 0
            aligned = np.abs(left).mean(axis=1)
            self.layers.append((packed(bits), aligned, bits.sum(axis=1)))
            left = left - aligned[:, None] * np.where(bits, 1.0, -1.0)
        self.rest, self.length = np.linalg.norm(left, axis=1), np.linalg.norm(rows, axis=1)

    def intervals(self, anchors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest product that each anchor can have with each of `rows`."""
        length = np.linalg.norm(anchors, axis=1)
        off = np.outer(length, self.rest[rows] + 1e-9 * self.length[rows])
        estimate = np.zeros(off.shape)
        for levels, (bits, aligned, ones) in zip(LEVELS, self.layers):
            anchors, bits, aligned = rotate(anchors), bits[rows], aligned[rows]
            size = anchors.shape[1]
            low = anchors.min(axis=1, keepdims=True)
            step = np.maximum(anchors.max(axis=1, keepdims=True) - low, 1e-300) / (2**levels - 1)
            level = np.rint((anchors - low) / step).astype(np.int64)
            common = np.zeros(off.shape, np.int32)
            for k in range(levels):
                plane = packed((level >> k) & 1 == 1)
                for word in range(bits.shape[1]):
                    common += np.multiply(np.bitwise_count(plane[:, word, None] & bits[:, word]), 1 << k, dtype=np.int32)
            estimate += aligned * (step * 2 * common + (low * (2 * ones[rows] - size) - step * level.sum(axis=1, keepdims=True)))
            off += np.outer(np.linalg.norm(anchors - low - step * level, axis=1), aligned * np.sqrt(size))
        return estimate - off, estimate + off


def at_least(low: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest of each row, which k columns reach for certain."""
    if low.shape[1] < k:
        return np.full((len(low), 1), -np.inf)
    return np.partition(low, low.shape[1] - k, axis=1)[:, low.shape[1] - k, None]


def first(k: int, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the k highest scores of each anchor, the smaller id first on equal ones."""
    order = np.lexsort((ids, -score, anchor))
    return order[np.arange(len(order)) - np.searchsorted(anchor[order], anchor[order]) < k]


def meetings(anchors: DataFrame, rows: DataFrame, *known: str) -> DataFrame:
    """Every block of anchors with every block of rows of the same vector length. `known`: what anchors bring."""
    columns = ["width", "id", "label", "v"]
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1)).alias("row_block")
    left = anchors.select(*columns, F.lit(True).alias("asks"), "anchor_block", others, *known)
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("anchor_blocks") - 1)).alias("anchor_block")
    right = rows.filter("anchor_blocks > 0").select(*columns, F.lit(False).alias("asks"), others, "row_block")
    return left.unionByName(right, allowMissingColumns=True).groupBy("width", "anchor_block", "row_block")


def sides(table: pa.Table):
    """Anchors and rows of a meeting, each as (ids, labels, whole vectors), and the anchors' table."""
    asks = table.column("asks").combine_chunks()
    anchors, rows = table.filter(asks), table.filter(pa.compute.invert(asks))
    width = table.column("width")[0].as_py()
    out = [(x.column("id").to_numpy(), x.column("label").to_numpy(), x.column("v").combine_chunks().flatten().to_numpy().reshape(-1, width)) for x in (anchors, rows)]
    return *out, anchors


def chunks(anchors: np.ndarray, rows: np.ndarray):
    """Parts of `anchors` that can meet all of `rows` at a time."""
    step = max(1, PAIRS // max(1, len(rows)))
    return [anchors[a : a + step] for a in range(0, len(anchors) if len(rows) else 0, step)]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, between: tuple[int, int] = RANGE, scale: int = SCALE,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of `is_anchor`.

    Components are multiplied by `scale` and rounded down; a score is the inner product of the whole numbers,
    which must fit 64 bits. An anchor's positives are the `positives` highest-scoring other rows of its label.
    For each of them, its negatives are the `negatives` highest-scoring rows of other labels whose scores are
    `between` so many percent of the positive's. Equal scores rank by ascending id.

    Rows without id, label or vector, or with null or non-finite components, take no part. Vectors of different
    length never meet. Of rows that repeat an id, the one of the smallest label and vector counts.
    """
    spark = vectors.sparkSession
    fine = F.forall(F.col("v"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    given = given.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & fine)
    one = given.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*")
    path = new_run_dir(spark, "vectors")
    one.select("id", "label", "asks", F.transform("v", lambda x: F.floor(x * scale)).alias("v"), F.size("v").alias("width")).write.parquet(path)
    whole = spark.read.parquet(path)
    sizes = whole.groupBy("width").agg(
        F.ceil(F.count("*") * F.col("width") / ROWS_BLOCK).alias("row_blocks"), F.ceil(F.count_if("asks") * F.col("width") / ANCHORS_BLOCK).alias("anchor_blocks")
    )
    rows = whole.join(sizes, "width").withColumn("row_block", F.pmod(F.xxhash64("id"), F.col("row_blocks")))
    anchors = rows.filter("asks").withColumn("anchor_block", F.pmod(F.xxhash64("id"), F.col("anchor_blocks")))

    def best_positives(table: pa.Table) -> pa.Table:
        (asking, own, a), (ids, labels, b), _ = sides(table)
        out, codes = [np.zeros((3, 0), np.int64)], Codes(b)
        for label in np.unique(own).tolist():
            same = np.flatnonzero(labels == label)
            for part in chunks(np.flatnonzero(own == label), same):
                low, high = codes.intervals(a[part], same)
                other = asking[part, None] != ids[same]
                i, j = np.nonzero(other & (high >= at_least(np.where(other, low, -np.inf), positives)))
                i, j = part[i], same[j]
                score = np.einsum("ij,ij->i", a[i], b[j])
                kept = first(positives, i, score, ids[j])
                out.append(np.stack([asking[i[kept]], ids[j[kept]], score[kept]]))
        return pa.table(dict(zip(("anchor", "id", "score"), np.concatenate(out, axis=1))))

    def best_negatives(table: pa.Table) -> pa.Table:
        (asking, own, a), (ids, labels, b), known = sides(table)
        out, codes = [np.zeros((5, 0), np.int64)], Codes(b)
        lists = known.column("positives").combine_chunks()
        found, count = lists.flatten(), lists.value_lengths().to_numpy()
        end = np.cumsum(count)
        positive, goal = found.field("id").to_numpy(), found.field("score").to_numpy()
        least, most = between[0] * np.minimum.reduceat(goal, end - count) / 100, between[1] * np.maximum.reduceat(goal, end - count) / 100
        for part in chunks(np.arange(len(asking)), ids):
            low, high = codes.intervals(a[part], np.arange(len(ids)))
            i, j = np.nonzero((own[part, None] != labels) & (high >= least[part, None]) & (low <= most[part, None]))
            i = part[i]
            score = np.einsum("ij,ij->i", a[i], b[j])
            for k in range(positives):
                at = np.minimum(end[i] - count[i] + k, len(goal) - 1)
                inside = np.flatnonzero((k < count[i]) & (between[0] * goal[at] <= 100 * score) & (100 * score <= between[1] * goal[at]))
                kept = inside[first(negatives, i[inside], score[inside], ids[j[inside]])]
                out.append(np.stack([asking[i[kept]], positive[at[kept]], ids[j[kept]], goal[at[kept]], score[kept]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), np.concatenate(out, axis=1))))

    near = meetings(anchors, rows).applyInArrow(best_positives, "anchor long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    path = new_run_dir(spark, "positives")
    anchors.join(near, "id").write.parquet(path)
    far = meetings(spark.read.parquet(path), rows, "positives").applyInArrow(best_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
