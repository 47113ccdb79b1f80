"""Hashes of word sequences, computed for a whole batch of texts at once.

A word is a run of letters and digits in lower case.  Its hash is a polynomial over
its bytes, taken as a difference of running sums, so no word is ever cut out.  The
same is done over word hashes for runs of words.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(BASE, -1, 1 << 64)
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)]) & (np.arange(256) != 0)
IN_WORD[128:] = True


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as were needed so far."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            step = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(BASE, step, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, step, 1 << 64))])
        return cls.up[:n], cls.down[:n]


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each start and end, the same wherever the run lies."""
    up, down = Powers.to(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    return scrambled((sums[ends] - sums[starts]) * down[starts])


def shingled(texts: list[str | None], width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, the text of each, and per text a digest of all words and their number.

    A text of fewer words has one run, of all its words; one without words has none.
    """
    coded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*coded, b""]), np.uint8)
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    words = _runs(BYTE[data], starts, ends)
    edges = np.searchsorted(starts, np.cumsum([0, *(len(c) + 1 for c in coded)]))
    first, n_words = edges[:-1], np.diff(edges)
    digests = _runs(words, first, edges[1:])
    n_runs = np.where(n_words == 0, 0, np.maximum(n_words - width + 1, 1))
    of = np.repeat(np.arange(len(texts)), n_runs)
    at = np.arange(len(of)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs) + first[of]
    return _runs(words, at, np.minimum(at + width, edges[1:][of])), of, digests, n_words


def counted(hashes: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes within each text in order, their texts and how often each occurs."""
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])])) if len(of) else np.empty(0, np.int64)
    return hashes[new], of[new], np.diff(np.concatenate([new, [len(of)]]))
