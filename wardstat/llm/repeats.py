"""Find every window of symbols that starts at more than one place of a corpus.

The search narrows down before it looks closely:

1. Each document's windows are grouped by their anchor (`windows.anchor_ranges`); a row per anchor
   holds a hash of the anchor and one of the whole stretch its windows span.
2. Anchors at one place only are done. Equal stretches at two places settle all their windows.
3. What is left are the edges of repeats: one representative of each different stretch around a
   repeated anchor. `edge_windows` counts their single windows.

Texts are shuffled by document once: all later joins with them use the same exchange.

Counting combines before it shuffles, so a passage or text that fills a third of the corpus costs
a row per task. No pair of documents is ever formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.windows import BYTE_CODES, RollingHash, anchor_ranges, blocks, merged, utf8, words
from wardstat.sources.tables import new_run_dir

KEY = ["doc", "version"]
ANCHORS = "doc long, version int, anchor long, stretch long, first int, last int, reach int"


def byte_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], bounds


def word_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, word_bounds = words(data, bounds)
    return RollingHash(BYTE_CODES[data]).at(starts, ends), word_bounds


def coded_blocks(batch: pa.RecordBatch, codes: Callable):
    """(first row, symbol codes, document bounds) of blocks of the batch's texts (last column)."""
    data, bounds = utf8(batch.column(batch.num_columns - 1))
    for start, stop in blocks(np.diff(bounds)):
        own = bounds[start : stop + 1]
        yield start, *codes(data[own[0] : own[-1]], own - own[0])


def keyed(docs: DataFrame, id_col: str, text_col: str, *others: Column) -> DataFrame:
    """(doc, version, text, others): the id with a hash of the text, which tells apart rows that share
    an id, and the text without nulls."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.hash(text).alias("version"), text.alias("text"), *others)


def same_doc(left: DataFrame, right: DataFrame):
    """Join condition on KEY that also matches missing ids."""
    return left["doc"].eqNullSafe(right["doc"]) & (left["version"] == right["version"])


def anchor_rows(texts: DataFrame, codes: Callable, window: int, gram: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, symbols, bounds in coded_blocks(batch, codes):
                rolling = RollingHash(symbols)
                grams = rolling.all(gram)
                doc, anchor, first, last = anchor_ranges(grams, bounds, window, gram)
                if not len(doc):
                    continue
                stretch = rolling.at(first, last + window) + (anchor - first).astype(np.uint64)
                found = grams[anchor]
                # Text of a short period repeats at once: one row for the run of its equal stretches.
                new = np.append(True, (stretch[1:] != stretch[:-1]) | (found[1:] != found[:-1]) | (doc[1:] != doc[:-1]))
                reach = last[np.append(np.flatnonzero(new)[1:], len(new)) - 1]
                doc, found, stretch, first, last = (x[new] for x in (doc, found, stretch, first, last))
                took = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(took),
                        batch.column(1).take(took),
                        pa.array(found.view(np.int64)),
                        pa.array(stretch.view(np.int64)),
                        *(pa.array((x - bounds[doc]).astype(np.int32)) for x in (first, last, reach)),
                    ],
                    names=["doc", "version", "anchor", "stretch", "first", "last", "reach"],
                )

    return texts.mapInArrow(scan, ANCHORS)


def repeated_anchors(texts: DataFrame, codes: Callable, window: int, gram: int) -> tuple[DataFrame, DataFrame]:
    """(settled, edges).

    settled: (doc, version, first, last) ranges of window starts that repeat as a whole.
    edges: (doc, version, anchor, first, last, places) one place of every different stretch around
    anchors that stand in several; places: how often the anchor occurs.
    """
    rows = anchor_rows(texts, codes, window, gram)
    copies = F.sum(F.when(F.col("reach") > F.col("last"), 2).otherwise(1))
    repeated = rows.groupBy("anchor").agg(copies.alias("places"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
    repeated = repeated.filter("places > 1").select("anchor", "places", (F.col("low") == F.col("high")).alias("alike"))
    path = new_run_dir(texts.sparkSession, "anchors")
    rows.join(repeated, "anchor").write.parquet(path)
    rows = texts.sparkSession.read.parquet(path)
    mixed = rows.filter("not alike")
    place = [F.first(x).alias(x) for x in [*KEY, "first", "last", "places"]]
    stretches = mixed.groupBy("anchor", "stretch").agg(copies.alias("copies"), *place)
    settled = rows.filter("alike").unionByName(mixed.join(stretches.filter("copies > 1"), ["anchor", "stretch"], "left_semi"))
    return settled.select(*KEY, "first", F.col("reach").alias("last")), stretches.drop("stretch", "copies")


def edge_windows(texts: DataFrame, edges: DataFrame, codes: Callable, window: int) -> DataFrame:
    """(doc, version, first, last) of the windows in `edges` that stand in more than one of them."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(2)
            ranges = wanted.flatten()
            first, last = (np.asarray(ranges.field(i)).astype(np.int64) for i in (1, 2))
            anchor = ranges.field(0)
            lengths = np.diff(np.asarray(wanted.offsets))
            ends = np.cumsum(lengths)
            for row, symbols, bounds in coded_blocks(batch, codes):
                stop = row + len(bounds) - 1
                own = np.arange(ends[row] - lengths[row], ends[stop - 1])
                doc = np.repeat(np.arange(row, stop), lengths[row:stop])
                n = last[own] - first[own] + 1
                at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                which, took = np.repeat(own, n), pa.array(np.repeat(doc, n))
                place = at + np.repeat(bounds[doc - row], n)
                grams = RollingHash(symbols).at(place, place + window)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(took), batch.column(1).take(took), anchor.take(pa.array(which)), pa.array(grams.view(np.int64)), pa.array(at.astype(np.int32))],
                    names=["doc", "version", "anchor", "content", "first"],
                )

    asked = edges.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("ranges"))
    rows = (
        texts.join(asked, same_doc(texts, asked))
        .select(texts["doc"], texts["version"], "ranges", "text")
        .mapInArrow(hashed, "doc long, version int, anchor long, content long, first int")
    )
    repeated = rows.groupBy("anchor", "content").agg(F.count("*").alias("places")).filter("places > 1")
    return rows.join(repeated, ["anchor", "content"], "left_semi").select(*KEY, "first", F.col("first").alias("last"))


def cut(docs: DataFrame, id_col: str, text_col: str, repeats: DataFrame, window: int, keep: Callable, kind: str, units: str) -> DataFrame:
    """Take the repeated windows out of every document.

    repeats: (doc, version, first, last) ranges of window starts. keep(data, bounds, covered) gets a
    block of texts and each document's covered stretches, and returns (kept bytes, their bounds,
    units, removed units, removed runs). Returns the columns of `docs` with `text_col` replaced by the
    kept text as `kind`, and the columns n_<units>, n_removed and n_spans, which replace columns of
    the same names.
    """
    added = [f"n_{units}", "n_removed", "n_spans"]
    rest = [f for f in docs.schema.fields if f.name not in [*added, text_col]]
    ranges = repeats.groupBy(*KEY).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    # Named and ordered as in `keyed`, so that both joins share an exchange.
    others = [F.col(f"`{f.name}`").alias(f"given_{i}") for i, f in enumerate(rest) if (f.name, f.dataType.simpleString()) != (id_col, "bigint")]
    texts = keyed(docs, id_col, text_col, *others)
    given = [texts[f"given_{i}" if f"given_{i}" in texts.columns else "doc"] for i in range(len(rest))]
    joined = texts.join(ranges, same_doc(texts, ranges), "left").select(*given, ranges["ranges"], texts["text"])
    names = [*(f.name for f in rest), text_col, *added]
    to = pa.binary() if kind == "binary" else pa.string()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(batch.num_columns - 1))
            for start, stop in blocks(np.diff(bounds)):
                part = batch.slice(start, stop - start)
                own = bounds[start : stop + 1]
                given = part.column(part.num_columns - 2)
                count = np.asarray(given.value_lengths().fill_null(0))
                flat = given.drop_null().flatten()
                first, last = (np.asarray(flat.field(i)).astype(np.int64) for i in (0, 1))
                doc = np.repeat(np.arange(stop - start), count)
                kept, ends, *figures = keep(data[own[0] : own[-1]], own - own[0], doc, first, last + window)
                offsets = pa.py_buffer(ends.astype(np.int32).tobytes())
                out = pa.Array.from_buffers(to, stop - start, [None, offsets, pa.py_buffer(kept.tobytes())])
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], out, *(pa.array(x.astype(np.int64)) for x in figures)], names=names)

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), f"`{text_col}` {kind}", *(f"{x} long" for x in added)]
    return joined.mapInArrow(strip, ", ".join(fields))


def covered(bounds: np.ndarray, doc: np.ndarray, first: np.ndarray, end: np.ndarray):
    """Which symbols the stretches cover, and how many are covered, in how many runs, by document."""
    starts, ends = merged(first + bounds[doc], end + bounds[doc])
    change = np.zeros(bounds[-1] + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, ends, 1)
    gone = np.cumsum(change[:-1]) > 0
    total = np.append(0, np.cumsum(gone))
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[-1]]
    begins[heads] = gone[heads]
    runs = np.append(0, np.cumsum(begins))
    return gone, np.diff(total[bounds]), np.diff(runs[bounds])
