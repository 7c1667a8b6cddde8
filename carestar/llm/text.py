"""Small text helpers shared by the corpus operators.

Words are maximal runs of characters other than the ASCII white space ``\\x20`` and ``\\x09`` to
``\\x0D``. Python's ``bytes.split()`` cuts at exactly these characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space, the only characters that separate words.
SPACE = " \t\n\v\f\r"

_MASK = (1 << 64) - 1


def few_rows(batches: Iterator[pa.RecordBatch], most: int = 256) -> Iterator[pa.RecordBatch]:
    """Batches of at most so many rows, so that what is made of their texts never fills a task's memory."""
    for batch in batches:
        for first in range(0, len(batch), most):
            yield batch.slice(first, most)


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2 to the 64, by repeated doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


class ShingleHasher:
    """64-bit hashes of every run of ``width`` words of a text, A-Z lower-cased.

    A polynomial over the bytes gives the hash of any slice from two running totals, so all
    shingles of a text come from a few array operations. ``seed`` fixes the byte values, so all
    tasks and runs agree.
    """

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, width: int = 5, seed: int = 5):
        self.width = width
        self._bytes = np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64)
        self._reserve(1 << 16)

    def _reserve(self, n: int) -> None:
        self._up = _powers(self._BASE, n)
        self._down = _powers(pow(self._BASE, -1, 1 << 64), n)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes: the whole sequence as one if the text has fewer words, none without words."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        line = np.frombuffer(b" ".join(words), np.uint8)
        if len(line) > len(self._up):
            self._reserve(2 * len(line))
        total = np.empty(len(line) + 1, np.uint64)
        total[0] = 0
        np.cumsum(self._bytes[line] * self._up[: len(line)], out=total[1:])
        gaps = np.flatnonzero(line == 32)
        starts = np.concatenate([[0], gaps + 1])
        ends = np.append(gaps, len(line))
        width = min(self.width, len(words))
        starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
        hashes = (total[ends] - total[starts]) * self._down[starts]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        return np.unique(hashes)
