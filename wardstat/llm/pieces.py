"""Encode text into the pieces of a SentencePiece BPE model, and back, with a streaming Viterbi search.

A BPE encoding is the one path of pieces in which every two neighbours would stay apart if they were
encoded alone. The search therefore keeps, for each place in the text, the one piece that can end there,
with a pointer to where it starts. Pieces have a greatest length, so only that many places are live; once
all their pointers lead back to one boundary, what lies before it is final and leaves the window.

Pieces never reach from a word into the space after it, so texts are searched word by word, and each
worker searches a recurring word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.cache import ByContent
from wardstat.llm.windows import BYTE_CODES, RollingHash, blocks, utf8

SPACE = "▁"
NEVER = float("inf")


class Pieces:
    """A SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(x[3:5], 16): i for i, x in enumerate(names) if model.is_byte(i)}
        plain = [i for i in range(len(names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.raw = [b""] * len(names)
        for i in plain:
            self.raw[i] = names[i].replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        # Pieces of spaces alone come last of all merges; they are joined after the search.
        self.spaces = {len(names[i]): i for i in plain if not names[i].strip(SPACE)}
        self.ids = {names[i]: i for i in plain if names[i].strip(SPACE) or names[i] == SPACE}
        self.names = names
        self.longest = max(map(len, self.ids))
        # When a piece comes into being: characters are there from the start.
        self.time = {name: -1.0 if len(name) == 1 else -model.get_score(i) for name, i in self.ids.items()}
        self.parts = {name: self.last_merge(name) for name in self.ids if len(name) > 1}
        self.known: dict[tuple[str, str], bool] = {}

    def last_merge(self, name: str) -> tuple[str, str]:
        """The two pieces whose merge makes `name`."""
        parts = list(name)
        while len(parts) > 2:
            times = [self.time.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            i = times.index(min(times))
            if times[i] == NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], "".join(parts[1:])

    def apart(self, left: str, right: str) -> bool:
        """Whether the pieces stay apart when encoded together: no merge across their border comes
        before both have grown past the parts that it would take."""
        key = (left, right)
        if key not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            self.known[key] = self.stays(left, right)
        return self.known[key]

    def stays(self, left: str, right: str) -> bool:
        left_grows = right_grows = NEVER
        while True:
            merge = self.time.get(left + right, NEVER)
            if merge < left_grows and merge <= right_grows and merge < NEVER:
                return False
            # Go back in time to before the younger of the two was merged.
            a, b = self.time.get(left, -1.0), self.time.get(right, -1.0)
            if a < 0 and b < 0:
                return True
            if a > b or (a == b and a >= 0):
                left_grows, left = a, self.parts[left][1]
            else:
                right_grows, right = b, self.parts[right][0]

    def search(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as it is final."""
        piece: dict[int, str] = {0: ""}
        done = 0
        for end in range(1, len(text) + 1):
            for start in range(max(done, end - self.longest), end):
                name = text[start:end]
                if start in piece and (name in self.ids or end - start == 1) and (start == 0 or self.apart(piece[start], name)):
                    piece[end] = name
                    break
            if end - done > 4 * self.longest:
                back = [x for x in piece if x > end - self.longest]
                while len(set(back)) > 1:
                    latest = max(back)
                    back = [x - len(piece[x]) if x == latest else x for x in back]
                yield from self.path(piece, done, back[0])
                done = back[0]
                piece = {x: name for x, name in piece.items() if x >= done}
        yield from self.path(piece, done, len(text))

    @staticmethod
    def path(piece: dict[int, str], start: int, end: int) -> list[str]:
        out = []
        while end > start:
            out.append(piece[end])
            end -= len(piece[end])
        return out[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text in which spaces are SPACE."""
        out: list[int] = []
        run = 0
        for name in [*self.search(text), ""]:
            if name == SPACE:
                run += 1
                continue
            while run:
                size = max(x for x in self.spaces if x <= run)
                out.append(self.spaces[size])
                run -= size
            if name in self.ids:
                out.append(self.ids[name])
            else:
                out += [self.bytes[x] for x in name.encode()]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids, without the space that encoding puts before it."""
        raw = self.raw
        return b"".join([raw[i] for i in ids.tolist()])[1:]


@cache
def load(path: str) -> tuple[Pieces, ByContent]:
    """A model and its cache of words, kept for a worker's later tasks."""
    pieces = Pieces(path)
    return pieces, ByContent(lambda texts: [pieces.encode(x.replace(" ", SPACE)) for x in texts])


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, n_tokens, restored): each whole text in ids of the model, without begin or end ids.

    restored tells whether decoding the ids gave the text back byte for byte. Null and empty texts have
    no ids. One row for every row given.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, by_word = load(model_path)
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for first, stop in blocks(np.diff(bounds)):
                own = bounds[first : stop + 1] - bounds[first]
                text = data[bounds[first] : bounds[stop]]
                space, line = text == 32, text == 10
                begins = space | line
                begins[1:] &= ~(space[1:] & space[:-1])
                begins[1:] |= line[:-1]
                begins[own[:-1][own[:-1] < len(text)]] = True
                starts = np.flatnonzero(begins)
                ends = np.append(starts[1:], len(text))[: len(starts)]
                hashes = RollingHash(BYTE_CODES[text]).at(starts, ends)
                ids, length = by_word.lists(hashes, lambda i: text[starts[i] : ends[i]].tobytes().decode("utf-8", "replace"))
                cuts = np.append(0, np.cumsum(length))[np.searchsorted(starts, own)]
                back = [pieces.decode(ids[a:b]) == text[c + 1 : d].tobytes() for a, b, c, d in zip(cuts[:-1], cuts[1:], own[:-1], own[1:])]
                lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.view(np.int32)))
                out = [batch.column(0).slice(first, stop - first), lists, pa.array(np.diff(cuts)), pa.array(back, pa.bool_())]
                yield pa.RecordBatch.from_arrays(out, names=[id_col, "ids", "n_tokens", "restored"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marked = F.when(text == "", "").otherwise(F.concat(F.lit(" "), text))
    return docs.select(F.col(id_col).cast("long"), marked).mapInArrow(run, f"`{id_col}` long, ids array<int>, n_tokens long, restored boolean")
