"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed together; it bounds the memory of the arrays.
CHUNK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit integers over all bits; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """n odd 64-bit integers, the same in every process."""
    return mix(np.arange(seed, seed + n, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


class WordHasher:
    """64-bit hashes of the words of texts: runs of bytes other than ASCII white space.

    A word is a polynomial in BASE over its bytes. Running sums over a whole
    chunk of text give all words at once; dividing by the power at its start
    makes the hash independent of the place.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, lower: bool = False):
        self.value = constants(256, 1)
        if lower:
            self.value[65:91] = self.value[97:123]
        self.white = np.zeros(256, bool)
        self.white[[9, 10, 11, 12, 13, 32]] = True
        self.up = self.down = np.ones(0, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.up) < n:
            for name, base in (("up", self.BASE), ("down", pow(self.BASE, -1, 1 << 64))):
                powers = np.full(n, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def chunks(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first, words, bounds): text first + k has the hashes words[bounds[k]:bounds[k + 1]]."""
        part, size, first = [], 0, 0
        for i, text in enumerate([*texts, None]):
            if i == len(texts) or size >= CHUNK:
                if part:
                    yield first, *self._words(part)
                part, size, first = [], 0, i
            if i < len(texts):
                part.append((text or "").encode("utf-8", "replace"))
                size += len(part[-1]) + 1

    def _words(self, part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(part) + b" ", np.uint8)
        self._reach(len(data))
        white = self.white[data]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.up[: len(data)], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self.down[starts])
        texts = np.cumsum([1] + [len(p) + 1 for p in part])
        return words, np.searchsorted(starts, texts)

    def spans(self, words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the words from each `first` to the one before `last`, unrelated to those of `sequences`."""
        self._reach(len(words) + 1)
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=sums[1:])
        return mix((sums[last] - sums[first]) * self.down[first])


class TermHasher(WordHasher):
    """The same for terms: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z."""

    def __init__(self):
        super().__init__(lower=True)
        self.white[:128] = True
        for first, last in ("09", "AZ", "az"):
            self.white[ord(first) : ord(last) + 1] = False


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n words from each word on; the last n - 1 words of `words` start none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i, c in enumerate(constants(n, 1000 * n)):
        total += words[i : len(words) - n + 1 + i] * c
    return mix(total)
