"""Fingerprints and their likeness against slow versions in plain Python; the texts are random."""

from __future__ import annotations

import random

import pytest

from ballotline.llm import fuzzyhash

WORD = 1 << 32


def _hash_at(data: bytes, end: int) -> int:
    """The hash of the last bytes up to and including ``end``."""
    value = sum(data[end - back] * 0x01000193**back for back in range(min(fuzzyhash.WINDOW, end + 1))) % WORD
    value = (value ^ value >> 15) * 0x85EBCA6B % WORD
    return value ^ value >> 13


def _slow_fingerprint(text: str) -> str:
    data = text.encode()
    hashes = [_hash_at(data, i) for i in range(len(data))]

    def chunks(level):
        found, chunk = [], []
        for value in hashes:
            chunk.append(value)
            if value % (1 << level) == 0:
                found.append(chunk)
                chunk = []
        return found, found + [chunk] if chunk else found

    level = next(n for n in range(33) if len(chunks(n)[0]) < fuzzyhash.LONGEST)
    letters = fuzzyhash.ALPHABET.tobytes().decode()
    signatures = (
        "".join(letters[(sum(c) % WORD * 0x9E3779B1 % WORD) >> 26] for c in chunks(n)[1]) for n in range(level, level + 3)
    )
    return ":".join([str(level), *signatures])


def _slow_likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    (low_a, *parts_a), (low_b, *parts_b) = a.split(":"), b.split(":")
    shared = {int(low_a) + n: x for n, x in enumerate(parts_a)}.keys() & {int(low_b) + n for n in range(3)}
    if not shared:
        return 0.0
    x, y = parts_a[min(shared) - int(low_a)], parts_b[min(shared) - int(low_b)]
    run = min(4, len(x), len(y))
    if not run or not any(x[i : i + run] in y for i in range(len(x) - run + 1)):
        return 0.0
    row = [0] * (len(y) + 1)
    for p in x:
        new = [0]
        for j, q in enumerate(y):
            new.append(row[j] + 1 if p == q else max(row[j + 1], new[j]))
        row = new
    return 2 * row[-1] / (len(x) + len(y))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé語 ", k=draw.randint(1, 9))) for _ in range(300)]
    plain = [" ".join(draw.choices(words, k=n)) for n in (0, 1, 2, 5, 20, 60, 200, 500, 900)]
    edited = [x[: len(x) // 2] + draw.choice(words) + x[len(x) // 2 + 5 :] for x in plain]
    return [*plain, *edited, *[x + x for x in plain], "a", "a" * 3000, "\x00"]


def test_fingerprints_equal_a_slow_version(texts):
    for text in texts:
        assert fuzzyhash.fingerprint(text) == _slow_fingerprint(text)


def test_likeness_equals_edit_distance(texts):
    marks = [fuzzyhash.fingerprint(x) for x in texts]
    pairs = [(a, b) for a in marks for b in marks]
    got = fuzzyhash.likeness(*map(list, zip(*pairs)))
    assert got.tolist() == pytest.approx([_slow_likeness(a, b) for a, b in pairs])
    assert ((got > 0) & (got < 1)).sum() > 20
