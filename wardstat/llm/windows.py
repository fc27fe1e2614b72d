"""Rolling hashes and content-chosen anchors over sequences of symbols, in numpy.

A sequence is an array of 64-bit symbol codes (`BYTE_CODES[byte]`, or one hash per word). Several
documents lie one after another in one array; no window crosses from one into the next.

Anchors follow winnowing: of the k-grams inside a window, the one with the least hash is its
anchor, the rightmost of equals. The choice depends on the window's content alone, so equal
windows have equal anchors at equal places, wherever they stand.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any stretch of a symbol sequence, from one pass of prefix sums."""

    table = (powers(BASE, 1), powers(INVERSE, 1))

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        if len(RollingHash.table[0]) <= n:
            RollingHash.table = powers(BASE, n + n // 4 + 1), powers(INVERSE, n + n // 4 + 1)
        up, self.back = RollingHash.table
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * up[:n], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        """The hash of the stretch of `length` symbols from every place that has one."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)

    def at(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of `width` values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def anchor_ranges(grams: np.ndarray, bounds: np.ndarray, window: int, gram: int):
    """Group the windows of each document by their anchor.

    grams: hash of the k-gram at every place; bounds: where each document starts, and the end.
    Returns arrays (document, anchor, first, last): windows starting at first..last share the anchor.
    """
    width = window - gram + 1
    values = (grams >> np.uint64(32)).astype(np.uint32)
    empty = np.zeros(0, np.int64)
    if len(values) < width:
        return empty, empty, empty, empty
    least = sliding_min(values, width)
    first, last = bounds[:-1], bounds[1:] - window
    docs = np.flatnonzero(last >= first)
    enters = values[width - 1 :] == least
    change = enters.copy()
    change[1:] |= least[1:] > least[:-1]
    change[first[docs]] = True
    starts = np.flatnonzero(change)
    doc = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts <= last[doc]
    starts, doc = starts[inside], doc[inside]
    anchors = starts + width - 1
    look = np.flatnonzero(~enters[starts])
    for part in np.array_split(look, len(look) // 20_000 + 1):
        spans = values[starts[part][:, None] + np.arange(width - 1, -1, -1)]
        anchors[part] = starts[part] + width - 1 - spans.argmin(axis=1)
    ends = np.append(starts[1:] - 1, 0)
    final = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, bool)
    ends = ends[: len(starts)]
    ends[final] = last[doc[final]]
    return doc, anchors, starts, ends


BLOCK = 150_000


def blocks(lengths: np.ndarray, size: int = BLOCK):
    """Cut a run of documents into blocks of about `size` symbols, so that work arrays stay in the
    processor's cache; a longer document is a block of its own."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop
        start = stop


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column without nulls, and the row bounds in them, uncopied."""
    column = column.cast("large_binary")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, bounds: np.ndarray):
    """Words (runs without ASCII white space) of documents lying one after another.

    Returns the first and past-the-last byte of every word, and each document's bounds in words.
    """
    inside = ~WHITE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open stretches as sorted stretches that don't touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def characters(data: np.ndarray, bounds: np.ndarray) -> tuple[str, np.ndarray, np.ndarray]:
    """Texts lying one after another as one string, its code points, and the texts' bounds in it.

    Bytes that are not UTF-8 become replacement characters.
    """
    try:
        text = data.tobytes().decode("utf-8")
        ends = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
    except UnicodeDecodeError:
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:])]
        text, ends = "".join(texts), np.append(0, np.cumsum([len(x) for x in texts]))
    return text, np.frombuffer(text.encode("utf-32-le"), np.uint32), ends
