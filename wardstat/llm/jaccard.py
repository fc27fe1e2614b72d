"""Join documents whose sets of five-word shingles are alike, by chosen paths.

Each document is put into buckets by the least of its shingles under a random order: two documents meet
with a probability equal to their Jaccard similarity. A bucket that holds too many is split again by
other orders, which the bucket itself chooses, two for each split. Small buckets are compared by brute
force on whole sets. Independent runs repeat this until pairs at the threshold are found with the
target recall. A large bucket whose sets stay together when it is split holds sets that are nearly all alike;
it is split no further but cut into blocks, and every two blocks are compared.

Documents with equal sets are one class and travel once. A pair that meets in several buckets counts
in the first only, so no table of pairs is built: buckets return link counts, and who links to whom
as a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.groups import components, local_roots, whole_groups
from wardstat.llm.repeats import coded_blocks, word_codes
from wardstat.llm.windows import RollingHash
from wardstat.sources.tables import new_run_dir

SHINGLE = 5
SIMILAR = 0.8
RECALL = 0.999
SMALL = 2048
SPLITS = 3
ORDERS = 32
BRANCHES = 2
#: The share of a bucket's sets that stay together when it is split, from which splitting is given up.
TOGETHER = 0.6
SEEDS = np.random.default_rng(77).integers(1, 1 << 63, (2, ORDERS), dtype=np.uint64) | np.uint64(1)


def shingles(symbols: np.ndarray, bounds: np.ndarray, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of every text, and the texts' bounds in them. A text of fewer
    words is one shingle; one without words has none."""
    count = np.diff(bounds)
    places = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    ends = np.cumsum(places)
    doc = np.repeat(np.arange(len(count)), places)
    start = np.arange(len(doc)) - np.repeat(ends - places, places) + bounds[doc]
    hashes = RollingHash(symbols).at(start, start + np.minimum(count, n)[doc])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1]))[: len(doc)]
    return hashes[new], np.searchsorted(doc[new], np.arange(len(count) + 1))


def sketch(texts: DataFrame) -> DataFrame:
    """(id, content, size, least): a hash of each text's set, its size, and its least shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, symbols, bounds in coded_blocks(batch, word_codes):
                hashes, ends = shingles(symbols, bounds)
                size = np.diff(ends)
                full = np.flatnonzero(size)
                if not len(full):
                    continue
                starts = ends[:-1][full]
                least = [np.minimum.reduceat((hashes ^ a) * b, starts) for a, b in SEEDS.T]
                flat = np.stack(least, axis=1).ravel().view(np.int64)
                out = [
                    batch.column(0).slice(row, len(size)).take(pa.array(full)),
                    pa.array(np.add.reduceat(hashes * hashes, starts).view(np.int64)),
                    pa.array(size[full].astype(np.int32)),
                    pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * ORDERS, flat),
                ]
                yield pa.RecordBatch.from_arrays(out, names=["id", "content", "size", "least"])

    return texts.mapInArrow(run, "id long, content long, size int, least array<long>")


def buckets(sets: DataFrame, runs: int, small: int) -> DataFrame:
    """(id, bucket) of all buckets with company, none with many more than `small` sets."""
    spark = sets.sparkSession
    first = F.posexplode(F.slice("least", 1, runs)).alias("order", "value")
    level = sets.select("id", "least", first).select("id", "least", F.xxhash64("order", "value").alias("bucket"))
    path = new_run_dir(spark, "buckets")
    counts = level.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    level.join(counts, "bucket").write.parquet(path)
    level = spark.read.parquet(path)
    found, dense = level.filter(F.col("n") <= small).select("id", "bucket"), None
    level = level.filter(F.col("n") > small)
    for _ in range(SPLITS):
        if level.isEmpty():
            break
        orders = F.array(*[F.pmod(F.xxhash64("bucket", F.lit(i)), F.lit(ORDERS)).cast("int") for i in range(BRANCHES)])
        parts = level.select("id", "least", F.col("bucket").alias("whole"), F.col("n").alias("of"), F.explode(F.array_distinct(orders)).alias("order"))
        parts = parts.withColumn("bucket", F.xxhash64("whole", "order", F.expr("least[order]")))
        counts = parts.groupBy("whole", "of", "bucket").agg(F.count("*").alias("n"))
        # A bucket whose sets nearly all stay together won't get smaller: it is compared as it is, once.
        alike = counts.groupBy("whole").agg((F.max(F.col("n") / F.col("of")) >= TOGETHER).alias("alike"))
        path = new_run_dir(spark, "buckets")
        counts.filter("n > 1").join(alike.filter("not alike"), "whole").select("bucket", "n").write.parquet(f"{path}/counts")
        alike.filter("alike").select(F.col("whole").alias("bucket")).write.parquet(f"{path}/alike")
        stays = level.join(spark.read.parquet(f"{path}/alike"), "bucket", "left_semi")
        dense = stays if dense is None else dense.unionByName(stays)
        parts.select("id", "least", "bucket").join(spark.read.parquet(f"{path}/counts"), "bucket").write.parquet(f"{path}/parts")
        level = spark.read.parquet(f"{path}/parts")
        found = found.unionByName(level.filter(F.col("n") <= small).select("id", "bucket"))
        level = level.filter(F.col("n") > small)
    level = level if dense is None else level.unionByName(dense)
    blocks = F.ceil(F.col("n") * 2 / small)
    level = level.select("id", "bucket", F.pmod(F.xxhash64("id"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return found.unionByName(level.select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))


def common(sets: list[np.ndarray]) -> np.ndarray:
    """How many items each two sets have in common; what only one set holds isn't counted."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    tokens, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[which] > 1
    owner, token = owner[shared], (np.cumsum(count > 1) - 1)[which[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        a, b = np.searchsorted(token, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, int(token[-1]) + 1 - low)), np.float32)
        held[owner[a:b], token[a:b] - low] = 1
        both += held @ held.T
    return both


def alike(sets: list[np.ndarray], similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of sets with at least the given Jaccard similarity."""
    size, both = np.array([len(x) for x in sets], np.int64), common(sets)
    union = size[:, None] + size[None, :] - both
    return np.nonzero(np.triu(both >= similar * union - 1e-6, 1))


def compare(texts: DataFrame, found: DataFrame, similar: float) -> DataFrame:
    """(id, other, links): per bucket, each set's number of links, as the documents they stand for, and
    the smallest id it reaches there."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each bucket a set is in, with the set in 32-bit hashes."""
        for batch in batches:
            given = batch.column(2)
            offsets = np.asarray(given.offsets)
            for row, symbols, bounds in coded_blocks(batch, word_codes):
                hashes, ends = shingles(symbols, bounds)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                raw = [short[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
                n = np.diff(offsets[row : row + len(raw) + 1])
                doc = np.repeat(np.arange(len(raw)), n)
                took = pa.array(doc + row)
                out = [given.values.slice(offsets[row], len(doc)), batch.column(0).take(took), batch.column(1).take(took), given.take(took), pa.array(raw, pa.binary()).take(pa.array(doc))]
                yield pa.RecordBatch.from_arrays(out, names=["bucket", "id", "copies", "buckets", "items"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 0, 1 << 22):
            bucket, ids, copies = (table.column(i).to_numpy() for i in range(3))
            items = [np.frombuffer(x, np.uint32) for x in table.column(4).to_pylist()]
            cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)).tolist()
            out: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                i, j = alike(items[a:b], similar)
                if not len(i):
                    continue
                linked, at = np.unique(np.append(i, j), return_inverse=True)
                met = table.column(3).take(linked + a).combine_chunks()
                earlier = [x[x < bucket[a]] for x in np.split(met.flatten().to_numpy(), np.cumsum(met.value_lengths().to_numpy())[:-1])]
                own = common(earlier)[at[: len(i)], at[len(i) :]] == 0
                i, j = i[own], j[own]
                links = np.bincount(i, copies[a + j], b - a) + np.bincount(j, copies[a + i], b - a)
                linked = np.flatnonzero(links)
                rank = np.argsort(ids[a:b])
                back = np.argsort(rank)
                root = ids[a:b][rank[local_roots(b - a, back[i], back[j])[back]]]
                out.append(np.stack([ids[a:b], root, links.astype(np.int64)])[:, linked])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], names=["id", "other", "links"])

    asked = found.groupBy("id").agg(F.collect_set("bucket").alias("buckets"))
    rows = texts.join(asked, "id").select("id", "copies", "buckets", "text")
    rows = rows.mapInArrow(load, "bucket long, id long, copies long, buckets array<long>, items binary")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(match, "id long, other long, links long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similar: float = SIMILAR, recall: float = RECALL, small: int = SMALL) -> DataFrame:
    """One row per document: (id_col, class_id, group_id, n_links).

    class_id: the smallest id with the same set of shingles; group_id: the smallest id reachable over
    links; n_links: other documents whose sets have a Jaccard similarity of at least `similar`, copies
    included. Words are runs without white space, compared as they are.

    Texts without words (null, empty) link with nothing. Rows that repeat an id are one document if
    their texts are equal; rows without an id come back in groups of no one (null).
    """
    spark = docs.sparkSession
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similar)) + 1
    if runs > ORDERS:
        raise ValueError(f"a recall of {recall} at a similarity of {similar} takes {runs} runs; there are {ORDERS}")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    known = texts.filter("id is not null")
    path = new_run_dir(spark, "sketches")
    sketch(known).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.groupBy("content", "size").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    path = new_run_dir(spark, "classes")
    sketches.join(classes, ["content", "size"]).select("id", "class", "copies", F.when(F.col("id") == F.col("class"), F.col("least")).alias("least")).write.parquet(path)
    members = spark.read.parquet(path)
    sets = members.filter("least is not null").select("id", "copies", "least").dropDuplicates(["id"])
    found = buckets(sets, runs, small)
    path = new_run_dir(spark, "matches")
    compare(known.join(sets.select("id", "copies"), "id").dropDuplicates(["id"]), found, similar).write.parquet(path)
    matches = spark.read.parquet(path)
    links = matches.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "class")
    roots = components(matches.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "class")
    grouped = members.select("id", "class", "copies").distinct().join(links, "class", "left").join(roots, "class", "left")
    grouped = grouped.select(
        F.col("id").alias("found_id"), "class", F.coalesce("root", "class").alias("root"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")
    )
    ids = texts.select("id")
    return ids.join(grouped, ids["id"] == grouped["found_id"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class", "id").alias("class_id"),
        F.coalesce("root", "id").alias("group_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
