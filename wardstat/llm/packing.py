"""Cut and pack documents into training sequences of several context sizes.

Every document is a run of token ids with an end id after it. Packing is hierarchical:

1. Each document is routed to tiers: as many whole windows of the largest size as it fills, then
   its rest goes to the smallest size that holds it.
2. Each tier packs its documents on end into sequences of its size.
3. Gaps in a tier's last window are filled from shorter tiers, the shortest pieces last, so that at
   most one sequence per task has padding.

Sequences of a power of two need no padding. Every sequence also gets a step group: groups hold about
the same number of ids whatever the sizes in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.cache import ByContent
from wardstat.llm.windows import BYTE_CODES, RollingHash, blocks, utf8, words

SIZES = (256, 512, 1024, 2048)
END_ID = 1
STEP_IDS = 1 << 16
HELD = 4_000_000
# Bytes of text tokenized at once: large blocks look up fewer recurring words.
BLOCK = 1_000_000
# Latin, Greek and Cyrillic letters lie below this character; every Unicode version agrees on them.
LETTERS_END = "\u0530"
# What byte-level tokenizers write for a space.
SPACE_SYMBOL = "\u0120"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_size int, step_group long"


BYTES = np.arange(256)
LETTERS = np.isin(BYTES | 32, range(ord("a"), ord("z") + 1)) & (BYTES < 128)
MARKS = (BYTES > 32) & (BYTES < 127) & ~LETTERS & ~np.isin(BYTES, [ord("'"), ord("|")])


@cache
def word_tokenizer(path: str) -> ByContent:
    """Ids by word, for a tokenizer that ignores case and white space, and splits letters from marks.

    Kept for a worker's later tasks.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    normalizer, model = tokenizer.normalizer, tokenizer.model
    symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def compute(texts: list[str]) -> list[list[int]]:
        # Words of letters alone go straight to the model, as the steps before it leave them whole.
        found: list = [None] * len(texts)
        plain = [i for i, x in enumerate(texts) if x.isalpha() and max(x) < LETTERS_END]
        normal = normalizer.normalize_str(" ".join([texts[i] for i in plain])).split(" ") if plain else []
        plain = [(i, x) for i, x in zip(plain, normal, strict=True) if x.isalpha()]
        if plain:
            mapped = symbols.pre_tokenize_str(" ".join([x for _, x in plain]))[0][0].split(SPACE_SYMBOL)
            for (i, _), word in zip(plain, mapped, strict=True):
                found[i] = [token.id for token in model.tokenize(word)]
        rest = [i for i, x in enumerate(found) if x is None]
        if rest:
            for i, x in zip(rest, tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
                found[i] = x.ids
        return found

    return ByContent(compute)


def token_ids(data: np.ndarray, bounds: np.ndarray, by_word: ByContent) -> tuple[np.ndarray, np.ndarray]:
    """Ids of documents lying one after another, each closed by END_ID, and the documents' bounds."""
    starts, ends, _ = words(data, bounds)
    letters, marks = LETTERS[data], MARKS[data]
    first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    first[1:-1] = last[1:-1] = (letters[1:] & marks[:-1]) | (marks[1:] & letters[:-1])
    first[starts] = last[ends] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    word_bounds = np.searchsorted(starts, bounds)
    special = b"<|" in data.tobytes()  # the names of special tokens keep their case
    hashes = RollingHash(BYTE_CODES[data if special else np.where(letters, data | 32, data)]).at(starts, ends)
    ids, length = by_word.lists(hashes, lambda i: data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace"))
    doc_ends = np.append(0, np.cumsum(length))[word_bounds[1:]]
    return np.insert(ids, doc_ends, END_ID), np.append(0, doc_ends + np.arange(1, len(bounds)))


def pack(lengths: np.ndarray, sizes: tuple[int, ...] = SIZES):
    """Pack documents of the given lengths.

    Returns arrays (document, start, length, sequence, offset) of pieces, and the sequences' sizes.
    """
    largest = sizes[-1]
    whole = lengths // largest
    doc = np.repeat(np.arange(len(lengths)), whole)
    turn = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([doc, turn * largest, np.full_like(doc, largest), np.arange(len(doc)), np.zeros_like(doc)])]
    made = [np.full(len(doc), largest)]
    count = len(doc)
    rest = lengths - whole * largest
    # Longest rests first: each tier takes its own documents, then fills its last window from the next.
    tier = np.searchsorted(sizes, rest)
    order = np.argsort(-tier, kind="stable")
    order = order[rest[order] > 0]
    ends = np.cumsum(rest[order])
    total = int(ends[-1]) if len(ends) else 0
    windows, at = [], 0
    for size, reach in zip(sizes[::-1], [*(ends[tier[order] >= t][-1:].sum() for t in range(len(sizes) - 1, 0, -1)), total]):
        n = -(-(int(reach) - at) // size) if reach > at else 0
        n = min(n, (total - at) // size)
        windows += [size] * n
        at += n * size
    for size in sizes[::-1]:
        while total - at >= size:
            windows.append(size)
            at += size
    if at < total:
        windows.append(total - at)
    cuts = np.cumsum(windows).astype(np.int64)
    begins = np.unique(np.concatenate([ends - rest[order], cuts[:-1]])) if total else np.zeros(0, np.int64)
    owner = np.searchsorted(ends, begins, side="right")
    window = np.searchsorted(cuts, begins, side="right")
    doc = order[owner]
    start = begins - (ends - rest[order])[owner] + whole[doc] * largest
    offset = begins - (cuts - windows)[window] if total else begins
    pieces.append(np.stack([doc, start, np.diff(np.append(begins, total)), window + count, offset]))
    return np.concatenate(pieces, axis=1), np.concatenate([*made, np.array(windows, np.int64)])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a training sequence.

    doc_id, start (ids of the document before the piece), length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), doc_tokens (ids of the whole document with the end id), sequence_id,
    offset in the sequence, sequence_size (ids in it) and step_group. Sequences that are not full to a
    power of two are to be padded to the largest size.

    A null or empty text is the end id alone. Rows with repeated or missing ids are packed as rows of
    their own. Tasks pack what they read, without a shuffle; sequence ids count within a task's range.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = word_tokenizer(tokenizer_path)
        first, step_ids = TaskContext.get().partitionId() << 36, 0
        held: list[tuple] = []

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal first, step_ids
            ids = np.concatenate([x[1] for x in held])
            lengths = np.concatenate([x[2] for x in held])
            names = pa.concat_arrays([x[0] for x in held])
            held.clear()
            (doc, start, length, sequence, offset), sizes = pack(lengths)
            begin = (np.cumsum(lengths) - lengths)[doc] + start
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            steps = (step_ids + np.cumsum(sizes) - sizes) // STEP_IDS
            base = TaskContext.get().partitionId() << 36
            columns = [start, length, sums, lengths[doc], sequence + first, offset, sizes[sequence], steps[sequence] + base]
            kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64()]
            out = [names.take(pa.array(doc)), *(pa.array(x, kind) for x, kind in zip(columns, kinds))]
            first += len(sizes)
            step_ids += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(out, names=[x.split()[0] for x in PIECES.split(", ")])

        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for begin, stop in blocks(np.diff(bounds), BLOCK):
                own = bounds[begin : stop + 1]
                ids, ends = token_ids(data[own[0] : own[-1]], own - own[0], by_word)
                held.append((batch.column(0).slice(begin, stop - begin), ids, np.diff(ends)))
                if sum(len(x[1]) for x in held) >= HELD:
                    yield from emit()
        if held:
            yield from emit()

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(run, PIECES)
