"""Remove text that repeats byte for byte, with suffix arrays over the places where repeats end.

`repeats` settles stretches that recur as a whole. Around the edges of repeats, suffixes that share
an anchor meet in one task. There an enhanced suffix array (sorted suffixes with the length of the
prefix that neighbours share) is scanned with a stack: every node of its tree of common-prefix
intervals whose occurrences differ in the byte before them is a maximal repeat, and covers all its
occurrences.

Anchors at more than `SHARED` places in unequal surroundings (the edges of a passage that very many
documents hold) are too many for one task. Their windows are spread by content and counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.groups import whole_groups
from wardstat.llm.repeats import KEY, byte_codes, covered, cut, edge_windows, keyed, repeated_anchors, same_doc
from wardstat.llm.windows import BLOCK, BYTE_CODES, RollingHash, merged, utf8

LENGTH = 200
GRAM = 32
SHARED = 100


def maximal_repeats(data: np.ndarray, bounds: np.ndarray, length: int):
    """Maximal repeats of at least `length` bytes among pieces of text lying one after another.

    Returns (start, end) of every occurrence of every repeat. A repeat is maximal if its occurrences
    can't all be extended to the left, nor all to the right, by the same byte.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    starts = np.flatnonzero(left >= length)
    prefixes = RollingHash(BYTE_CODES[data]).all(length)[starts]
    _, which, count = np.unique(prefixes, return_inverse=True, return_counts=True)
    starts = starts[count[which] > 1]
    if not len(starts):
        return none, none
    width = int(left[starts].max())
    padded = np.append(data + np.uint8(1), np.zeros(width, np.uint8))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    suffixes[np.arange(width) >= left[starts][:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel())
    suffixes, starts = suffixes[order], starts[order]
    same = (suffixes[1:] == suffixes[:-1]) & (suffixes[1:] != 0)
    shared = np.where(same.all(axis=1), width, same.argmin(axis=1))
    before = np.where(np.isin(starts, bounds), -1, data[starts - 1].astype(np.int16))
    differs = np.append(0, np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0)))
    found = np.array(list(prefix_intervals(shared, length)), np.int64).reshape(-1, 3)
    size, low, high = found[differs[found[:, 2]] > differs[found[:, 1]]].T
    n = high - low + 1
    at = starts[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
    return at, at + np.repeat(size, n)


def prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each interval of a suffix array whose suffixes share a prefix of at
    least `least`, inner ones first. shared[i]: the prefix that suffixes i and i + 1 share."""
    long = np.flatnonzero(shared >= least)
    stack: list[tuple[int, int]] = []
    last = -1
    for i, size in zip(long.tolist(), shared[long].tolist()):
        start = i
        if i != last + 1:
            while stack:
                top, low = stack.pop()
                yield top, low, last + 1
        while stack and stack[-1][0] > size:
            top, start = stack.pop()
            yield top, start, i
        if not stack or stack[-1][0] < size:
            stack.append((size, start))
        last = i
    while stack:
        top, low = stack.pop()
        yield top, low, last + 1


def surroundings(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """The text that the windows of every edge span: (doc, version, anchor, first, piece)."""
    asked = edges.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("ranges"))
    whole = texts.join(asked, same_doc(texts, asked)).select(texts["doc"], texts["version"], "ranges", F.col("text").cast("binary").alias("bytes"))
    return whole.select(*KEY, "bytes", F.inline("ranges")).select(
        *KEY, "anchor", "first", F.expr(f"substring(bytes, first + 1, last - first + {length})").alias("piece")
    )


def edge_repeats(texts: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """(doc, version, first, last) of the windows in `edges` that stand in more than one of them."""

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        pieces = rows.column("piece").combine_chunks()
        data, bounds = utf8(pieces)
        starts, ends = maximal_repeats(data, bounds, length)
        piece = np.searchsorted(bounds, starts, side="right") - 1
        starts, ends = merged(starts + piece, ends + piece)  # a gap after each piece
        bounds = bounds + np.arange(len(bounds))
        piece = np.searchsorted(bounds, starts, side="right") - 1
        shift = np.asarray(rows.column("first"))[piece] - bounds[piece]
        took = pa.array(piece)
        out = [rows.column(x).combine_chunks().take(took) for x in KEY]
        out += [pa.array((x + shift).astype(np.int32)) for x in (starts, ends - length)]
        yield pa.RecordBatch.from_arrays(out, names=[*KEY, "first", "last"])

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, 2, BLOCK):
            yield from search(rows)

    pieces = surroundings(texts, edges, length)
    return pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(by_anchor, "doc long, version int, first int, last int")


def keep_bytes(data, bounds, doc, first, end):
    """The bytes outside the given stretches."""
    gone, removed, runs = covered(bounds, doc, first, end)
    n = np.diff(bounds)
    return data[~gone], np.append(0, np.cumsum(n - removed)), n, removed, runs


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts elsewhere.

    Texts are taken as UTF-8. Strings are judged on the input, so all copies go, the first included;
    copies in the same document count, and may overlap. Returns the columns of `docs`, with
    `text_col` holding the bytes that are left as binary (a cut may split a character), and n_bytes,
    n_removed and n_spans (runs of removed bytes).

    Null, empty and short texts have nothing to remove. Rows repeated with the same text are copies
    of one another. Rows with no id, or the same id and other texts, are documents of their own.
    """
    texts = keyed(docs, id_col, text_col)
    settled, edges = repeated_anchors(texts, byte_codes, length, GRAM)
    repeats = settled.unionByName(edge_repeats(texts, edges.filter(F.col("places") <= SHARED), length))
    repeats = repeats.unionByName(edge_windows(texts, edges.filter(F.col("places") > SHARED), byte_codes, length))
    return cut(docs, id_col, text_col, repeats, length, keep_bytes, "binary", "bytes")
