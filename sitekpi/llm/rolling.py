"""Hashes of many substrings at once, from running sums over the bytes of a text.

A byte b at place i adds (b + 1) * BASE**i to the running sum, in 64-bit arithmetic. The
difference of two sums, times BASE to the power of minus the start, is a hash of the
bytes between them wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed with one table of powers; a longer text is hashed in blocks where words allow it.
BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(base: int, size: int) -> np.ndarray:
    """1, base, base**2 ... in 64-bit arithmetic, at least ``size`` of them."""
    return _powers(base, max(BLOCK + 1, 1 << (size - 1).bit_length()) if size > BLOCK + 1 else BLOCK + 1)


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the hash values so that all of their bits can be used."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each start up to its end."""
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words (runs of other than ASCII white space), with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(start + BLOCK, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        part = data[start:end]
        edges = np.diff(np.concatenate([[True], _SPACE[part], [True]]).astype(np.int8))
        found.append(substring_hashes(running_sums(part), np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; with fewer words, of the whole sequence."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + words[k : len(words) - size + 1 + k]
    return np.unique(mixed(total))
