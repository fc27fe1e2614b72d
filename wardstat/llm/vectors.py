"""Find near-equal vectors of the same label by comparing tiles in PCA order.

Vectors are scaled to length one and turned so that the directions of most variance come first. They are
cut into tiles along the first one; only tiles within reach of the threshold meet. A pair of tiles adds up
products of leading dimensions and bounds the rest by the norms of what is left of both vectors, so most
pairs drop out before all dimensions are read. Survivors too near the threshold for rounding are settled by
the cosine of the vectors as given.

Equal vectors are one class and travel once, so a vector that fills a third of the table costs one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.groups import components, local_roots
from wardstat.sources.tables import new_run_dir

SIMILAR = 0.98
TILE = 1000
STEPS = (8, 16, 32)
SLACK = 1e-9


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, whose lists are of one length, as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of the unit vectors in `unit`, their orthonormal directions, those of most variance
    first. Each task sums up products; the driver gets one square matrix per length."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for n in np.unique(sizes).tolist():
                rows = matrix(batch.column(0).filter(pa.array(sizes == n)))
                totals[n] = rows.T @ rows + totals.get(n, 0)
        for n, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, n)), pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["n", "i", "value"])

    sums = vectors.select("unit").mapInArrow(products, "n long, i long, value double").groupBy("n", "i").agg(F.sum("value").alias("value")).toPandas()
    return {int(n): np.linalg.eigh(x.sort_values("i")["value"].to_numpy().reshape(n, n))[1][:, ::-1] for n, x in sums.groupby("n")}


def close_pairs(a: np.ndarray, b: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (row of a, row of b, product) of unit vectors in PCA order whose product reaches `similar`,
    or misses it by no more than SLACK."""
    rest_a, rest_b = (np.sqrt(np.maximum(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1], 0)) for x in (a, b))
    width, done = a.shape[1], min(STEPS[0], a.shape[1])
    so_far = a[:, :done] @ b[:, :done].T
    if done < width:
        i, j = np.nonzero(so_far + np.outer(rest_a[:, done], rest_b[:, done]) >= similar - SLACK)
    else:
        i, j = np.nonzero(so_far >= similar - SLACK)
    so_far = so_far[i, j]
    for stop in (*STEPS[1:], width):
        stop = min(stop, width)
        if stop == done:
            continue
        for part in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
            so_far[part] += np.einsum("ij,ij->i", a[i[part], done:stop], b[j[part], done:stop])
        left = rest_a[i, stop] * rest_b[j, stop] if stop < width else 0
        keep = so_far + left >= similar - SLACK
        i, j, so_far, done = i[keep], j[keep], so_far[keep], stop
    return i, j, so_far


def reaches(a: np.ndarray, b: np.ndarray, similar: float) -> np.ndarray:
    """Whether the cosine of each row of a with the same row of b is at least `similar`."""
    dot, aa, bb = (np.einsum("ij,ij->i", x, y) for x, y in ((a, b), (a, a), (b, b)))
    return dot >= similar * np.sqrt(aa) * np.sqrt(bb)


def near_equal_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similar: float = SIMILAR, tile: int = TILE) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of `vectors`.

    Two vectors link if their labels and lengths are equal and their cosine, in doubles, is at least `similar`.
    n_links counts the other vectors linked directly; component_id is the smallest id reachable; kept is
    true for that one. Vectors that are null, zero, or hold null or non-finite components, and those without a label, link with nothing. So do rows without an id, which
    come back with a null component and are not kept. Rows repeated under one id link with each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    peak = F.array_max(F.transform("v", lambda x: F.coalesce(F.abs(x), F.lit(float("nan")))))
    # Squares of very large or small components would not fit. Divisors are repeated so as to be worked out once.
    scaled = F.zip_with("v", F.array_repeat(peak, F.size("v")), lambda x, most: x / most)
    length = F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda s, x: s + x * x))
    fine = F.col("id").isNotNull() & F.col("label").isNotNull() & (peak > 0) & (peak < float("inf"))
    path = new_run_dir(spark, "vectors")
    rows.filter(fine).groupBy("label", "v").agg(F.min("id").alias("class"), F.count("*").alias("copies")).withColumns(
        {"unit": F.zip_with(scaled, F.array_repeat(length, F.size("v")), lambda x, whole: x / whole), "kind": F.struct("label", F.size("v").alias("n"))}
    ).write.parquet(path)
    classes = spark.read.parquet(path)
    axes = principal_axes(classes)
    if not axes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    reach = math.sqrt(2 - 2 * similar) + SLACK
    leading = F.create_map(*[x for n, turn in axes.items() for x in (F.lit(n), F.array(*[F.lit(float(y)) for y in turn[:, 0]]))])
    first = F.aggregate(F.zip_with("unit", leading[F.col("kind.n")], lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    placed = classes.withColumn("cell", F.floor(first / reach))
    cells = placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    placed = placed.join(cells, ["kind", "cell"]).withColumn("tile", F.pmod(F.xxhash64("class", "v"), F.col("tiles")))
    meets = cells.alias("x").join(cells.alias("y"), F.expr("x.kind = y.kind and y.cell between x.cell - 1 and x.cell + 1"))
    meets = meets.groupBy("x.kind", "x.cell").agg(F.collect_list(F.struct("y.cell", "y.tiles")).alias("near"))
    others = F.expr("flatten(transform(near, c -> transform(sequence(0L, c.tiles - 1), t -> struct(c.cell as cell, t as tile))))")
    own = F.struct("cell", "tile")
    spread = placed.join(meets, ["kind", "cell"]).select("kind", "class", "copies", "v", own.alias("own"), F.explode(others).alias("other"))
    spread = spread.select("kind", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") <= F.col("other")).alias("is_low"), "class", "copies", "v")

    def compare(table: pa.Table) -> pa.Table:
        low, ids, copies = (table.column(x).to_numpy() for x in ("is_low", "class", "copies"))
        given = matrix(table.column("v").combine_chunks())
        given = np.ldexp(given, -np.frexp(np.abs(given).max(axis=1, keepdims=True))[1])  # exact, and squares fit
        turned = given / np.linalg.norm(given, axis=1, keepdims=True) @ axes[given.shape[1]]
        a, b = np.flatnonzero(low), np.flatnonzero(~low)
        if table.column("low")[0] == table.column("high")[0]:
            b = a
        i, j, product = close_pairs(turned[a], turned[b], similar)
        i, j, sure = a[i], b[j], product > similar + SLACK
        for part in np.array_split(np.flatnonzero(~sure), (~sure).sum() // 100_000 + 1):
            sure[part] = reaches(given[i[part]], given[j[part]], similar)
        i, j = i[sure], j[sure]
        if a is b:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        rank = np.argsort(ids, kind="stable")
        place = np.argsort(rank)
        root = ids[rank[local_roots(len(ids), place[i], place[j])[place]]]
        linked = links > 0
        return pa.table({"kind": table.column("kind").filter(pa.array(linked)), "class": ids[linked], "other": root[linked], "links": links[linked].astype(np.int64)})

    kind = classes.schema["kind"].dataType.simpleString()
    path = new_run_dir(spark, "links")
    spread.groupBy("kind", "low", "high").applyInArrow(compare, f"kind {kind}, class long, other long, links long").write.parquet(path)
    found = spark.read.parquet(path)
    roots = components(found.select(F.col("class").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("kind", "class").agg(F.sum("links").alias("links"))
    known = classes.select("label", "v", "kind", "class", "copies").join(links, ["kind", "class"], "left").join(roots, F.col("class") == F.col("node"), "left")
    component = F.coalesce("root", "class", "id")
    return rows.join(known, ["label", "v"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
