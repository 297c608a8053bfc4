"""Words of a text and their hashes as numpy arrays, for use inside Spark tasks.

A word is a longest run of bytes other than ASCII white space (0x20, 0x09 to
0x0D) in the UTF-8 text.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PIECE = 1 << 22
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xC2B2AE3D27D4EB4F

_powers = {}


def powers(step: int, n: int) -> np.ndarray:
    """step ** 0, step ** 1, ... modulo 2 ** 64, at least ``n`` of them."""
    have = _powers.get(step)
    if have is None or len(have) < n:
        factors = np.full(max(1024, 2 * n), step, np.uint64)
        factors[0] = 1
        have = _powers[step] = np.cumprod(factors, dtype=np.uint64)
    return have


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def spans(data: bytes, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``gaps`` says which bytes separate words."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = gaps[np.frombuffer(data, np.uint8)]
    edge = np.diff(space)
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(data: bytes, gaps: np.ndarray = SPACE) -> np.ndarray:
    """A 64-bit hash of every word.  Long texts are worked through in pieces cut between words."""
    parts, at = [], 0
    while at < len(data):
        end = at + PIECE
        while end < len(data) and not gaps[data[end]]:
            end += 1
        piece = data[at:end]
        at = end
        start, stop = spans(piece, gaps)
        if len(start):
            length = stop - start
            first = np.cumsum(length) - length
            within = np.arange(int(length.sum())) - np.repeat(first, length)
            raw = np.frombuffer(piece, np.uint8)
            kept = raw[~gaps[raw]].astype(np.uint64) + np.uint64(1)
            parts.append(mixed(np.add.reduceat(kept * powers(BYTE_STEP, int(length.max()))[within], first)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def sequences(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` words, in order of their first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total = total * np.uint64(WORD_STEP) + hashes[i : i + n]
    return mixed(total)
