"""Hashes of words and word windows for many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, unchanged.  Hashes are polynomials over 64-bit
integers, so the hash of any run follows from two running sums; equal runs
have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SEPARATORS = b" \t\n\v\f\r"
# Bytes of text that are hashed at a time; a longer text is taken whole.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def powers(n: int, base: int) -> np.ndarray:
    """``base ** 0 ... base ** (n - 1)``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(29))


class Hasher:
    """Hashes runs of items; keeps its tables of powers from one use to the next."""

    def __init__(self, seed: int = 1, ignore_case: bool = False, separators: bytes = SEPARATORS):
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64)
        values[list(separators)] = 0
        if ignore_case:
            values[65:91] = values[97:123]
        self.values, self.up, self.down = values, powers(0, BASE), powers(0, INVERSE)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = powers(n, BASE), powers(n, INVERSE)

    def sums(self, h: np.ndarray) -> np.ndarray:
        """Running sums from which `run` gets the hash of any run of ``h``."""
        self.reach(len(h) + 1)
        out = np.zeros(len(h) + 1, np.uint64)
        np.cumsum(h * self.up[: len(h)], out=out[1:])
        return out

    def run(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the items ``start`` up to ``end``, for arrays of both."""
        return mixed((sums[end] - sums[start]) * self.down[start] + (end - start).astype(np.uint64))


class Texts:
    """The words of some texts: where they start and end, their hashes, and each text's first word.

    ``first`` has one entry more than there are texts; text ``i`` has the
    words ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, texts: list[bytes], hasher: Hasher):
        self.buffer = b" ".join([*texts, b""])
        data = np.frombuffer(self.buffer, np.uint8)
        self.offsets = np.cumsum([0, *[len(t) + 1 for t in texts]])
        values = hasher.values[data]
        edges = np.flatnonzero(np.diff((values != 0).view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        hasher.reach(len(data) + 1)
        values *= hasher.up[: len(data)]
        self.hashes = np.zeros(0, np.uint64)
        if len(self.starts):
            self.hashes = mixed(np.add.reduceat(values, self.starts) * hasher.down[self.starts])
        self.first = np.searchsorted(self.starts, self.offsets)


def in_chunks(texts: Iterable[str | None], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of whole texts of about ``chunk_bytes``, each with the index of its first; null counts as empty."""
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append((text or "").encode())
        size += len(run[-1])
        if size >= chunk_bytes:
            yield start, run
            start, run, size = i + 1, [], 0
    if run:
        yield start, run


def windows(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``length`` words inside one text, and how many each text has."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    starts = np.repeat(first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return starts, counts
