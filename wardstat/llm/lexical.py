"""Rank documents for text queries by weighted terms, with posting lists that bound whole ranges of documents.

Each posting list of a segment of documents carries a sparse table over its impacts, which finds the greatest
impact within any range of documents by two lookups. The greatest impacts of a query's terms, summed, bound
the score of every document in a range. A search starts from the whole segment and always opens the most
promising ranges: each is split at the document with its greatest impact, whose score is worked out, and the
two sides are bounded anew. Ranges that can't reach the best documents found so far are dropped.

Scores are integers, so every result is exact. Documents are read twice, and nothing but best results leaves
the tasks that read them. Queries are answered in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.llm.windows import BYTE_CODES, RollingHash, blocks, utf8, words
from wardstat.sources.tables import new_run_dir

BEST = 10
#: Characters of queries that are answered together.
QUERY_BLOCK = 1 << 21
#: Postings of a segment, and documents, whichever is reached first.
SEGMENT, SEGMENT_DOCS = 1 << 20, 1 << 16
#: Ranges that each query opens at a time.
OPENED = 16
#: How much a document's length counts, in percent, and the share of that in a term's saturation.
LENGTH_PERCENT, SATURATION = 75, 8

#: ASCII letters in lower case, digits, and all bytes of other characters stay; the rest separates terms.
TERM_BYTES = np.full(256, 0x20, np.uint8)
for _low, _high, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 0x20), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    TERM_BYTES[_low : _high + 1] = np.arange(_low, _high + 1) + _shift


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every term of texts lying one after another, and the texts' bounds in them."""
    data = TERM_BYTES[data]
    starts, ends, term_bounds = words(data, bounds)
    return RollingHash(BYTE_CODES[data]).at(starts, ends), term_bounds


class Queries:
    """The terms of a block of queries: numbered, with how often each query holds them."""

    def __init__(self, texts: list[str]):
        hashes, bounds = term_hashes(*utf8(pa.array(texts, pa.string())))
        self.known, term = np.unique(hashes, return_inverse=True)
        query = np.repeat(np.arange(len(texts)), np.diff(bounds))
        pairs, self.times = np.unique(query * max(1, len(self.known)) + term, return_counts=True)
        self.query, self.term = np.divmod(pairs, max(1, len(self.known)))
        self.count = len(texts)

    def weigh(self, weight: np.ndarray) -> None:
        """Keep what terms add to a score: their weight, for each time the query holds them."""
        self.gain = weight[self.term] * self.times
        self.query, self.term, self.gain = (x[self.gain > 0] for x in (self.query, self.term, self.gain))
        self.first = np.searchsorted(self.query, np.arange(self.count + 1))


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(id, size, terms, times) of every document: how many terms it has, and which of `known` how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for start, stop in blocks(np.diff(bounds)):
                own = bounds[start : stop + 1]
                hashes, ends = term_hashes(data[own[0] : own[-1]], own - own[0])
                term = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                found = np.flatnonzero(known[term] == hashes) if len(known) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(stop - start), np.diff(ends))
                pairs, times = np.unique(doc[found] * max(1, len(known)) + term[found], return_counts=True)
                doc, term = np.divmod(pairs, max(1, len(known)))
                cuts = np.searchsorted(doc, np.arange(stop - start + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (term, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), pa.array(np.diff(ends)), *lists], names=["id", "size", "terms", "times"])

    return docs.mapInArrow(run, "id long, size long, terms array<int>, times array<int>")


class Segment:
    """Posting lists of some documents, numbered by ascending id, with sparse tables over their impacts."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray):
        self.ids, self.width = ids, len(ids) + 1
        keys = term * self.width + doc
        order = np.argsort(keys, kind="stable")
        self.keys, self.impact = keys[order], impact[order]
        # tables[j][i]: where the greatest impact of the 2**j postings from i on stands, the first of equals
        longest = int(np.bincount(term).max()) if len(term) else 0
        self.tables = [np.arange(len(keys), dtype=np.int32)]
        while 2 ** len(self.tables) <= longest:
            last, step = self.tables[-1], 2 ** (len(self.tables) - 1)
            left, right = last[:-step], last[step:]
            self.tables.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the greatest impact of each stretch of postings stands; no stretch is empty."""
        level = np.frexp(end - start)[1] - 1
        left, right = np.zeros(len(start), np.int32), np.zeros(len(start), np.int32)
        for j in np.unique(level).tolist():
            at = np.flatnonzero(level == j)
            left[at], right[at] = self.tables[j][start[at]], self.tables[j][end[at] - 2**j]
        return np.where(self.impact[left] >= self.impact[right], left, right)

    def search(self, queries: Queries, best: Best) -> None:
        """Put every document among the best of a query into `best`."""
        query = np.flatnonzero(np.diff(queries.first))
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.ids))
        bound, top = self.bounds(queries, query, low, high)
        while True:
            hope = best.allows(query, bound, self.ids[np.minimum(low, len(self.ids) - 1)])
            query, low, high, bound, top = (x[hope] for x in (query, low, high, bound, top))
            if not len(query):
                return
            order = np.lexsort((-bound, query))
            turn = np.arange(len(query)) - np.searchsorted(query[order], query[order])
            now, later = order[turn < OPENED], order[turn >= OPENED]
            best.add(query[now], self.scores(queries, query[now], top[now]), self.ids[top[now]])
            sides = np.tile(query[now], 2), np.append(low[now], top[now] + 1), np.append(top[now], high[now])
            sides = tuple(x[sides[1] < sides[2]] for x in sides)
            query, low, high, bound, top = (
                np.append(x[later], y) for x, y in zip((query, low, high, bound, top), (*sides, *self.bounds(queries, *sides)))
            )

    def spread(self, queries: Queries, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `query`, a row per term of that query: (row, place in the queries' terms)."""
        count = np.diff(queries.first)[query]
        row = np.repeat(np.arange(len(query)), count)
        return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + queries.first[query[row]]

    def bounds(self, queries: Queries, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most that a document of each range can score, and the document with the greatest single gain."""
        row, at = self.spread(queries, query)
        key = queries.term[at] * self.width
        start, end = np.searchsorted(self.keys, key + low[row]), np.searchsorted(self.keys, key + high[row])
        full = np.flatnonzero(end > start)
        row, at, where = row[full], at[full], self.greatest(start[full], end[full])
        gain = queries.gain[at] * self.impact[where]
        bound, top = np.zeros(len(query), np.int64), low.copy()
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
        if len(first):
            bound[row[first]] = np.add.reduceat(gain, first)
            most = np.repeat(np.maximum.reduceat(gain, first), np.diff(np.append(first, len(row))))
            hit = np.flatnonzero(gain == most)[::-1]
            top[row[hit]] = self.keys[where[hit]] % self.width
        return bound, top

    def scores(self, queries: Queries, query: np.ndarray, doc: np.ndarray) -> np.ndarray:
        row, at = self.spread(queries, query)
        key = queries.term[at] * self.width + doc[row]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        out = np.zeros(len(query), np.int64)
        np.add.at(out, row, np.where(self.keys[place] == key, queries.gain[at] * self.impact[place], 0))
        return out


class Best:
    """The `k` documents of the highest scores above 0 for each query, the smaller id first on equal ones."""

    def __init__(self, queries: int, k: int):
        self.k, self.query, self.score, self.id = k, *(np.zeros(0, np.int64) for _ in range(3))
        self.least, self.last = np.zeros(queries, np.int64), np.full(queries, np.iinfo(np.int64).min)

    def allows(self, query: np.ndarray, bound: np.ndarray, first_id: np.ndarray) -> np.ndarray:
        """Whether documents from `first_id` on that score `bound` at most may be among the best."""
        return (bound > self.least[query]) | ((bound == self.least[query]) & (first_id < self.last[query]))

    def add(self, query: np.ndarray, score: np.ndarray, doc_id: np.ndarray) -> None:
        new = self.allows(query, score, doc_id)
        query, score, doc_id = (np.append(x, y[new]) for x, y in ((self.query, query), (self.score, score), (self.id, doc_id)))
        order = np.lexsort((doc_id, -score, query))
        turn = np.arange(len(query)) - np.searchsorted(query[order], query[order])
        self.query, self.score, self.id = (x[order[turn < self.k]] for x in (query, score, doc_id))
        full = order[turn == self.k - 1]
        self.least[query[full]], self.last[query[full]] = score[full], doc_id[full]


def search(found: DataFrame, queries: Queries, docs: int, terms: int, k: int) -> DataFrame:
    """(query, id, score): the best documents of each partition of `found` for each query."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size, rows = [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                held.append(part)
                size, rows = size + len(part.column(2).flatten()), rows + len(part)
                if size >= SEGMENT or rows >= SEGMENT_DOCS:
                    yield pa.Table.from_batches(held)
                    held, size, rows = [], 0, 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries.count, k)
        for table in segments(batches):
            table = table.sort_by("id").combine_chunks()
            ids, size = table.column("id").to_numpy(), table.column("size").to_numpy()
            lists = table.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            if not len(doc):
                continue
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * docs // terms
            impact = 10**9 * times // (1000 * times + SATURATION * length[doc])
            Segment(ids, doc, lists.flatten().to_numpy().astype(np.int64), impact).search(queries, best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.query, best.id, best.score)], names=["query", "id", "score"])

    return found.mapInArrow(run, "query long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text", k: int = BEST, block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id_col, rank, id_col, score): the `k` best documents of each query, fewer if fewer score above 0.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z are lower-cased.
    A term weighs more the fewer documents hold it, counts with diminishing returns the more often a document
    holds it, and less in documents that are longer than the mean. Equal scores rank by ascending id.

    Null texts have no terms; queries without any are left out of the result. Rows that repeat a query are
    answered each; rows that repeat a document are ranked each. Documents without an id take no part.
    """
    spark = docs.sparkSession
    given = queries.select(F.col(query_id_col).cast("long").alias("id"), F.coalesce(F.col(query_text_col).cast("string"), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    parts, count = [], size // block + 1
    for part in range(count):
        asked = given.filter(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == part).collect()
        wanted = Queries([x.text for x in asked])
        path = new_run_dir(spark, "postings")
        postings(texts, wanted.known).write.parquet(path)
        found = spark.read.parquet(path)
        n, total = found.filter("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
        held = np.zeros(len(wanted.known), np.int64)
        for term, docs_with in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = docs_with
        wanted.weigh(np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * x + 1))) for x in held.tolist()], np.int64))
        ids = spark.createDataFrame([(i, x.id) for i, x in enumerate(asked)], "query long, asked long")
        best = search(found, wanted, n, total, k).join(F.broadcast(ids), "query")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        parts.append(best.withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("asked").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
