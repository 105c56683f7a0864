"""Document fingerprints by context-triggered piecewise hashing.

A hash over the last few bytes rolls through the text and ends a chunk
wherever its low bits are zero, so chunks depend on content, not on position,
and an edit changes only the chunks around it.  Each chunk becomes one
character.  The number of zero bits, the block level, is the lowest that gives
at most 64 chunks; the signatures of the two levels above it are stored too,
so that texts of different length can be compared at a level they share.

Two signatures are as alike as the share of characters that need no insertion
or deletion to turn one into the other, provided they have a run in common.
"""

from __future__ import annotations

import numpy as np

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CODE = np.full(256, 64, np.int64)
CODE[ALPHABET] = np.arange(64)
LONGEST = 64
LEVELS = 3
WINDOW = 7
RUN = 4
ONE = np.uint64(1)


def fingerprint(text: str) -> str:
    """``level:signature:signature:signature`` of a whole text, in UTF-8.

    Equal texts have equal fingerprints; an empty text has empty signatures.
    """
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if not len(data):
        return "0:::"
    rolling = data.copy()
    for back in range(1, min(WINDOW, len(data))):
        rolling[back:] += data[:-back] * np.uint32(pow(0x01000193, back, 1 << 32))
    rolling ^= rolling >> np.uint32(15)
    rolling *= np.uint32(0x85EBCA6B)
    rolling ^= rolling >> np.uint32(13)
    zeros = np.bitwise_count((rolling & -rolling) - np.uint32(1))
    above = np.bincount(zeros, minlength=33)[::-1].cumsum()[::-1]
    # The text's last chunk may end without a boundary.
    level = int(np.argmax(above < LONGEST))
    signatures = []
    for low in range(level, level + LEVELS):
        ends = np.flatnonzero(zeros >= low) + 1
        starts = np.append(0, ends[ends < len(data)])
        chunks = np.add.reduceat(rolling, starts, dtype=np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(26)
        signatures.append(ALPHABET[chunks].tobytes().decode())
    return ":".join([str(level), *signatures])


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """How alike each pair of fingerprints is, from 0 to 1.

    All pairs are compared at once: the longest common subsequence of two
    signatures takes a few bit operations per character of one of them.
    Fingerprints without a common block level score 0, equal ones 1.
    """
    pairs = []
    for a, b in zip(left, right):
        (low_a, *a_parts), (low_b, *b_parts) = a.split(":"), b.split(":")
        level = max(int(low_a), int(low_b))
        at_a, at_b = level - int(low_a), level - int(low_b)
        shared = at_a < LEVELS and at_b < LEVELS
        pairs.append((a_parts[at_a], b_parts[at_b]) if shared else ("", ""))
    n = len(pairs)
    size = np.array([[len(a), len(b)] for a, b in pairs], np.int64).reshape(n, 2)
    codes = [
        CODE[np.frombuffer("".join(p[k].ljust(LONGEST, "=") for p in pairs).encode(), np.uint8)].reshape(n, LONGEST)
        for k in (0, 1)
    ]
    every = np.arange(n)
    where = np.zeros((n, 65), np.uint64)
    for i in range(LONGEST):
        where[every, codes[0][:, i]] |= ONE << np.uint64(i)
    where[:, 64] = 0
    free = np.full(n, ~np.uint64(0))
    runs = [np.zeros(n, np.uint64) for _ in range(RUN)]
    longest = np.zeros(n, np.int64)
    for j in range(LONGEST):
        match = where[every, codes[1][:, j]]
        used = free & match
        free = (free + used) | (free & ~match)
        for k in range(RUN - 1, 0, -1):
            runs[k] = runs[k - 1] << ONE & match
        runs[0] = match
        for k in range(RUN):
            longest[(runs[k] != 0) & (longest < k + 1)] = k + 1
    common = np.bitwise_count(~free).astype(float)
    alike = 2 * common / np.maximum(1, size.sum(axis=1))
    alike[longest < np.clip(size.min(axis=1), 1, RUN)] = 0
    alike[[a == b for a, b in zip(left, right)]] = 1
    return alike
