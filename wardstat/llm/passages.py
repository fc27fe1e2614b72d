"""Remove passages of words that a corpus holds more than once, by seed and extend.

Seeds are winnowed anchors: of the 8-word grams in each window of 35 words, the one with the least
hash. Places that share a seed are joined on it, and a match is extended both ways by comparing what
stands around the seed: first as far as the seed's windows reach, then, where matches end, window by
window. What is kept of a match are its repeats of at least 35 words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from wardstat.llm.repeats import covered, cut, edge_windows, keyed, repeated_anchors, word_codes
from wardstat.llm.windows import words

WINDOW = 35
SEED = 8


def keep_words(data, bounds, doc, first, end, tidy=True):
    """The words outside the given stretches, one space between two of a document. Unless `tidy`, texts
    that lose nothing stay as they are."""
    starts, ends, word_bounds = words(data, bounds)
    gone, removed, runs = covered(word_bounds, doc, first, end)
    count = np.diff(word_bounds)
    of = np.repeat(np.arange(len(count)), count)
    keep = ~gone if tidy else ~gone & (removed > 0)[of]
    of, starts, ends = of[keep], starts[keep], ends[keep]
    if not tidy:
        same = np.flatnonzero((removed == 0) & (np.diff(bounds) > 0))
        of, starts, ends = (np.concatenate(x) for x in ((of, same), (starts, bounds[same]), (ends, bounds[same + 1])))
        order = np.argsort(of, kind="stable")
        of, starts, ends = of[order], starts[order], ends[order]
    last = np.append(of[1:] != of[:-1], True)[: len(of)]
    length = ends - starts + ~last
    stop = np.cumsum(length)
    place = np.repeat(starts - stop + length, length) + np.arange(length.sum())
    kept = np.append(data, np.uint8(32))[place]
    kept[stop[~last] - 1] = 32
    per_doc = np.append(0, np.cumsum(np.bincount(of, length, len(count))))
    return kept, per_doc, count, removed, runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, seed: int = SEED, tidy: bool = True) -> DataFrame:
    """Remove every word covered by a window of `window` words whose words also start elsewhere.

    Words are runs without ASCII white space, compared as they are. Windows are judged on the input,
    so all copies of a passage go, the first included. Returns the columns of `docs`, with
    `text_col` holding the kept words joined by one space, and n_words, n_removed and n_spans (runs of
    removed words). Unless `tidy`, texts that lose nothing keep their white space.

    Null, empty and short texts have nothing to remove. Rows repeated with the same text are copies
    of one another. Rows with no id, or the same id and other texts, are documents of their own.
    """
    texts = keyed(docs, id_col, text_col)
    settled, edges = repeated_anchors(texts, word_codes, window, seed)
    repeats = settled.unionByName(edge_windows(texts, edges, word_codes, window))
    return cut(docs, id_col, text_col, repeats, window, partial(keep_words, tidy=tidy), "string", "words")
