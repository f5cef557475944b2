"""Looking up what many short strings stand for, with numpy doing the work that repeats."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice
from zlib import crc32

import numpy as np


class Seen(dict):
    """Numbers each new key in turn."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def gather(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``begins`` and have ``sizes`` items, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


#: Tokens of a text: runs of letters and digits, and runs of other signs.
tokens = re.compile(r"[^\W_]+|[^\w\s]+|_+").findall


class TokenHasher:
    """Turns texts into hashes of their tokens.

    ``find`` gives the tokens of a stretch between white space. Each stretch is looked at once and remembered, for up
    to ``kept`` stretches.
    """

    def __init__(self, find: Callable[[str], list[str]] = tokens, kept: int = 150_000):
        self.find, self.kept = find, kept
        self._forget()

    def _forget(self) -> None:
        self.seen = Seen()
        self.hashes, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all tokens of all texts in one array, and the number of tokens of each text."""
        if len(self.seen) > self.kept:
            self._forget()
        known, number = len(self.seen), self.seen.__getitem__
        rows = [np.fromiter(map(number, t.split()), np.int32) if t else np.empty(0, np.int32) for t in texts]
        new = [self.find(s) for s in islice(self.seen, known, None)]
        hashes = [crc32(token.encode("utf-8", "surrogatepass")) for tokens in new for token in tokens]
        self.hashes = np.concatenate((self.hashes, np.array(hashes, np.uint32)))
        self.sizes = np.concatenate((self.sizes, np.array([*map(len, new)], np.int64)))
        flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
        upto = np.concatenate(([0], np.cumsum(self.sizes[flat])))
        begins = np.cumsum(self.sizes) - self.sizes
        return self.hashes[gather(begins[flat], self.sizes[flat])], np.diff(upto[np.cumsum([0, *map(len, rows)])])
