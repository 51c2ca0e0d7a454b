"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters (A-Z lower-cased), digits and characters
beyond ASCII.  Whole batches of text are cut and hashed with numpy, so a
word costs a few dozen nanoseconds and no Python object.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Maps A-Z to a-z and every byte outside a word to a space.
FOLD = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit changes half of the output bits."""
    u = np.uint64
    x = (x ^ (x >> u(30))) * u(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> u(27))) * u(0x94D049BB133111EB)
    return x ^ (x >> u(31))


def folded_words(text: str) -> list[str]:
    """The words of one text, in order."""
    return [word.decode() for word in text.encode().translate(FOLD).split()]


@dataclass
class Words:
    """Words of a list of texts: text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    folded: bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def span(self, begin: int, end: int) -> str:
        """Words ``begin:end``, joined by single spaces."""
        # Bytes are cut at ASCII spaces only; other spaces, such as U+00A0, belong to words.
        return b" ".join(self.folded[self.starts[begin] : self.ends[end - 1]].split()).decode()

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and where each begins."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[k : k + n]
        at = np.flatnonzero(np.arange(n) + size <= np.repeat(self.first[1:], self.counts)[:n])
        return mix(total[at] + np.uint64(size)), at


class WordHasher:
    """Cuts texts into words and hashes them; keeps its power tables between batches."""

    def __init__(self) -> None:
        self.byte_value = mix(np.arange(1, 257, dtype=np.uint64))
        self.power = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        base = 0x9E3779B97F4A7C15
        for name, factor in (("power", base), ("inverse", pow(base, -1, 1 << 64))):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps))

    def __call__(self, texts: list[bytes]) -> Words:
        folded = b" ".join([b"", *texts, b""]).translate(FOLD)
        data = np.frombuffer(folded, np.uint8)
        if len(data) > len(self.power):
            self._grow(len(data) * 5 // 4)
        inside = data != 0x20
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is the sum of byte value times power over its bytes, moved to position zero.
        sums = np.cumsum(self.byte_value[data] * self.power[: len(data)])
        hashes = mix((sums[ends - 1] - sums[starts - 1]) * self.inverse[starts])
        begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return Words(hashes, np.searchsorted(starts, begins), starts, ends, folded)
