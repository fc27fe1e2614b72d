"""Values of recurring words, worked out once per worker for each word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LIMIT = 1_000_000


class ByContent:
    """Looks up integer lists by content hash and asks `compute` for the ones it has not seen.

    At most `limit` lists are held; when full, it starts anew, which costs time only.
    """

    def __init__(self, compute: Callable[[list], list], limit: int = LIMIT):
        self.compute, self.limit, self.known = compute, limit, {}

    def lists(self, hashes: np.ndarray, content: Callable[[int], object]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all items on end, and each item's length. content(i): what item i holds."""
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > self.limit:
            self.known = {}
        known, keys = self.known, keys.tolist()
        new = [i for i, key in enumerate(keys) if key not in known]
        for i, out in zip(new, self.compute([content(first[i]) for i in new])):
            known[keys[i]] = np.array(out, np.uint32).tobytes()
        found = [known[key] for key in keys]
        size = np.array([len(x) for x in found], np.int64) // 4
        start = np.cumsum(size) - size
        length = size[which]
        place = np.repeat(start[which] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.frombuffer(b"".join(found), np.uint32)[place], length
