"""Fast 64-bit hashes of words and word sequences, whole texts at a time."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers of it keep every bit of a byte's value
_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([[np.uint64(1)], np.full(max(n, 2 * len(_powers)) - 1, _STEP)]).cumprod(dtype=np.uint64)
    return _powers


def word_hashes(text: str, lower: bool = True) -> np.ndarray:
    """One hash per word, A-Z lower-cased first; words are split at spaces and ASCII white space."""
    raw = text.encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw.lower() if lower else raw, dtype=np.uint8)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    letters, starts = data[inside], np.flatnonzero(first[inside])
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(_BYTES[letters] * _powers_up_to(int(lengths.max()))[place], starts))


def shingle_hashes(text: str, words: int) -> np.ndarray:
    """The distinct hashes of all ``words``-word sequences in ascending order; a shorter text is one sequence."""
    hashes = word_hashes(text)
    if not len(hashes):
        return np.zeros(0, dtype=np.int64)
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = total * _STEP + hashes[i:len(hashes) - width + 1 + i]
    return np.unique(mix(total + np.uint64(width)).view(np.int64))
