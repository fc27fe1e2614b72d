"""Count a byte-level BPE tokenizer's tokens with two compiled transducers.

The tokenizer's splitting rule is compiled into a deterministic transducer over character kinds, whose
transitions say whether a word ends before the character. Its merges are compiled into a second one over the
bytes of words, whose transitions carry how many tokens each byte adds. Text is cut into chunks that are read side by side. As the state in which a chunk starts is not
known, each chunk is first read from every state; these state maps compose in a parallel prefix scan,
which gives the true starting states for the pass that emits.

Each word that a worker meets is read by the second transducer once.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.cache import ByContent
from wardstat.llm.windows import RollingHash, blocks, characters, mix, utf8

CHUNK = 64
# Kinds of characters. White space is marked if it is the last before a word; an apostrophe, if an
# English ending of one or two letters follows it.
LETTER, DIGIT, OTHER, SPACE, LAST_SPACE, BLANK, LAST_BLANK, SHORT, LONG = range(9)
KINDS = 9
# States: what the last character was, or how many letters of an English ending are still to come.
START, IN_LETTERS, IN_DIGITS, IN_OTHER, AFTER_SPACE, IN_BLANKS, ENDING_1, ENDING_2, ENDED = range(9)
STATES = 9
SINGLE, DOUBLE = "stmd", ("re", "ve", "ll")


@cache
def character_kinds() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    out = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)], np.uint8)
    out[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    out[32] = SPACE
    return out


@cache
def transducer() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a word starts, by state and kind. Kinds + KINDS: first of a text."""
    to, starts = np.zeros((STATES, 2 * KINDS), np.uint8), np.ones((STATES, 2 * KINDS), bool)
    runs = {LETTER: IN_LETTERS, DIGIT: IN_DIGITS, OTHER: IN_OTHER}
    for state in range(STATES):
        for kind in range(KINDS):
            blank = kind in (SPACE, LAST_SPACE, BLANK, LAST_BLANK)
            if blank:
                to[state, kind] = AFTER_SPACE if kind in (SPACE, LAST_SPACE) else IN_BLANKS
                starts[state, kind] = state not in (AFTER_SPACE, IN_BLANKS) or kind in (LAST_SPACE, LAST_BLANK)
            elif state in (ENDING_1, ENDING_2):
                to[state, kind] = ENDED if state == ENDING_1 else ENDING_1
                starts[state, kind] = False
            elif kind in (SHORT, LONG) and state not in (IN_OTHER, AFTER_SPACE):
                to[state, kind] = ENDING_1 if kind == SHORT else ENDING_2
            else:
                to[state, kind] = runs.get(kind, IN_OTHER)
                starts[state, kind] = state not in (to[state, kind], AFTER_SPACE)
    to[:, KINDS:] = to[START, :KINDS]
    return to, starts


def kinds_of(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each character's kind with what it needs to know of the two after it in its text."""
    kinds = character_kinds()[points]
    last = np.zeros(len(points) + 2, bool)
    last[bounds[1:][bounds[1:] > 0] - 1] = True
    blank = np.append((kinds == SPACE) | (kinds == BLANK), [True, True])
    kinds[~blank[1:-1] & blank[:-2] & ~last[:-2]] += 1
    quotes = np.flatnonzero((points == 0x27) & ~last[:-2])
    after = np.append(points, [0, 0]).astype(np.uint32)
    one, two = after[quotes + 1], after[quotes + 2]
    kinds[quotes[np.isin(one, [ord(x) for x in SINGLE])]] = SHORT
    pair = np.isin(one.astype(np.uint64) << np.uint64(32) | two, [ord(a) << 32 | ord(b) for a, b in DOUBLE])
    kinds[quotes[pair & ~last[quotes + 1]]] = LONG
    return kinds


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a word starts at each character: run the transducer over all chunks at once."""
    to, starts = transducer()
    chunks = -(-len(kinds) // CHUNK)
    columns = np.zeros((chunks, CHUNK), np.uint8)
    columns.ravel()[: len(kinds)] = kinds
    columns = np.ascontiguousarray(columns.T)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = to[maps, column[:, None]]
    step = 1
    while step < chunks:  # prefix scan: after it, row i maps through chunks 0 to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.append(np.uint8(START), maps[:-1, START])
    out = np.empty((CHUNK, chunks), bool)
    for i, column in enumerate(columns):
        out[i] = starts[state, column]
        state = to[state, column]
    return out.T.ravel()[: len(kinds)]


def count_block(data: np.ndarray, bounds: np.ndarray, counts: ByContent, special: list[str]) -> np.ndarray:
    """Tokens of each text of a block."""
    text, points, ends = characters(data, bounds)
    if not len(points):
        return np.zeros(len(bounds) - 1, np.int64)
    firsts, marked = [ends[:-1][ends[:-1] < len(points)]], []
    for mark in special:
        at = text.find(mark)
        while at >= 0:
            if np.searchsorted(ends, at, "right") == np.searchsorted(ends, at + len(mark), "left"):
                marked.append((at, at + len(mark)))
            at = text.find(mark, at + len(mark))
    pieces = np.unique(np.concatenate([ends, np.array(marked, np.int64).ravel()]))
    kinds = kinds_of(points, pieces)
    for a, b in marked:
        kinds[a:b] = OTHER
        firsts.append(np.array([a, b][: 1 + (b < len(points))]))
    kinds[np.unique(np.concatenate(firsts))] += KINDS
    starts = np.flatnonzero(word_starts(kinds))
    stops = np.append(starts[1:], len(points))
    hashes = RollingHash(mix(points.astype(np.uint64) + np.uint64(1)) | np.uint64(1)).at(starts, stops)
    tokens, _ = counts.lists(hashes, lambda i: text[starts[i] : stops[i]])
    total = np.append(0, np.cumsum(tokens.astype(np.int64)))
    return np.diff(total[np.searchsorted(starts, ends)])


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: visible Latin-1 characters stand for
    themselves, and the other bytes follow in order from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [x for x in range(256) if x not in visible]
    return {chr(x): x for x in visible} | {chr(0x100 + i): x for i, x in enumerate(hidden)}


class Merges:
    """BPE merges as a deterministic transducer over bytes, which emits how many tokens each byte adds.

    A word's tokens are the one path in which every two neighbours stay apart when encoded alone. A state
    holds the places of the word where a longer token may still start: the bytes since then, the token that ends
    there, and the tokens up to there less those of the whole. Transitions are built when a word first needs
    them. A byte may take tokens away, when it lets earlier ones merge.
    """

    GREATEST = 500_000  # transitions kept; then building starts afresh, which changes no count

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        letters = byte_letters()
        self.special = {x["content"] for x in model["added_tokens"]}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["model"]["merges"]]
        self.rank = {tuple(bytes(letters[c] for c in part) for part in pair): i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.tokens = {bytes([x]) for x in range(256)} | self.parts.keys()
        self.beginnings = {x[:i] for x in self.parts for i in range(1, len(x))}
        self.known: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states = [((b"", b"", 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.known.clear()

    def apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those within them."""
        key = (left, right)
        if key not in self.known:
            self.known[key] = self._apart(left, right)
        return self.known[key]

    def _apart(self, left: bytes, right: bytes) -> bool:
        never = len(self.rank)
        left_grows = right_grows = never
        while True:
            across = self.rank.get((left, right), never)
            if across < left_grows and across <= right_grows and across < never:
                return False
            made = [self.rank[self.parts[x]] if x in self.parts else -1 for x in (left, right)]
            if max(made) < 0:
                return True
            if made[0] >= made[1]:  # undo the latest merge
                left_grows, left = made[0], self.parts[left][1]
            else:
                right_grows, right = made[1], self.parts[right][0]

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Builds a transition: the next state and the tokens that the byte adds."""
        grown = [(since + bytes([byte]), before, n) for since, before, n in self.states[state]]
        token, added = next((x, n + 1) for x, before, n in grown if x in self.tokens and (not before or self.apart(before, x)))
        after = tuple((x, before, n - added) for x, before, n in grown if x in self.beginnings) + ((b"", token, 0),)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], added

    def count(self, word: str) -> int:
        """Tokens of one word; a special string is one."""
        if word in self.special:
            return 1
        if len(self.steps) > self.GREATEST:
            self.clear()
        state = total = 0
        steps = self.steps
        for byte in word.encode("utf-8", "replace"):
            key = state << 8 | byte
            found = steps.get(key)
            if found is None:
                found = steps[key] = self.step(state, byte)
            state, added = found
            total += added
        return total


@cache
def word_counts(path: str) -> tuple[ByContent, list[str]]:
    """Token counts by word, kept for a worker's later tasks, and the tokenizer's special strings."""
    merges = Merges(path)
    return ByContent(lambda words: [[merges.count(x)] for x in words]), sorted(merges.special)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens): each text's length in UTF-8 and in tokens of a byte-level BPE tokenizer.

    tokenizer_path: a `tokenizers` JSON file that splits text as GPT-2 does. No tokens are added;
    special strings in a text count as the tokenizer's default has it. Null and empty texts have none.
    One row for every row given, in any order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = word_counts(tokenizer_path)
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            tokens = [np.zeros(0, np.int64)]
            for start, stop in blocks(np.diff(bounds)):
                own = bounds[start : stop + 1]
                tokens.append(count_block(data[own[0] : own[-1]], own - own[0], counts, special))
            out = [batch.column(0), pa.array(np.diff(bounds)), pa.array(np.concatenate(tokens))]
            yield pa.RecordBatch.from_arrays(out, names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("id"), text).mapInArrow(run, "id long, n_bytes long, n_tokens long")
