"""Hard negatives, turn repair and source mixtures against brute force; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from ballotline.llm import hardnegatives, mixing, turnrepair

VECTORS = "vec_id bigint, embedding array<float>, label int, score string"


def expected_negatives(rows, wanted=5, percent=80):
    """Sort every anchor's rows and look for each window from the start."""
    usable = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(row, usable.get(vec_id, row))
    out = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, own = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, kind) for i, (kind, v) in usable.items() if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:wanted]:
            inside = [s for s in scored if s[2] != label and -percent * top <= -100 * s[0] <= -100 * top][:wanted]
            out += [(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_per_block", [4096, 60])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(hardnegatives, "ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(hardnegatives, "ANCHORS_PER_BLOCK", rows_per_block // 4)
    rng = random.Random(5)
    rows = [(i, [rng.choice([0.0, 0.25, 0.5, -0.125]) for _ in range(4)], rng.randrange(3), "own") for i in range(150)]
    rows += [(150, None, 1, ""), (160, [1.0, None], 1, ""), (170, [math.inf, 1.0], 1, ""), (180, [1.0], None, "")]
    rows += [(None, [1.0], 1, ""), (190, [0.5], 2, ""), (200, [], 2, ""), rows[10], (30, [0.5] * 4, 0, "")]
    got = hardnegatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows)


def test_hard_negatives_of_huge_components_and_of_nothing(spark):
    rows = [(0, [1e30], 1, ""), (1, [1e30], 1, ""), (2, [9e29], 2, ""), (3, [0.0], 2, "")]
    got = hardnegatives.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert [(r.negative_id, r.negative_score) for r in got] == [(2, 2**63 - 1)]
    assert hardnegatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0


def all_repairs(turns, extra_inserts=2):
    """Cost and letters of every edit sequence that gives a legal order, by trying them all."""
    def walk(i, order, cost, letters, inserts):
        if i == len(turns):
            if legal(order):
                yield cost, letters
        if inserts:
            for role in "ua":
                yield from walk(i, order + role, cost + 3, letters + "I", inserts - 1)
        if i < len(turns):
            turn = turns[i]
            yield from walk(i + 1, order, cost + 4, letters + "D", inserts)
            if turn.fault not in ("blank", "duplicate"):
                more = 3 if turn.fault == "truncated" else 0
                yield from walk(i + 1, order + (turn.role[:1] or "?"), cost + more, letters + "K", inserts)
                for role in "ua":
                    yield from walk(i + 1, order + role, cost + 3 + more, letters + "R", inserts)

    def legal(order):
        rest = order.removeprefix("s")
        return not order or (rest != "" and rest == "ua" * (len(rest) // 2))

    return walk(0, "", 0, "", extra_inserts)


def test_cheapest_edits_equal_all_edits():
    kinds = [("system", "a."), ("user", "b."), ("assistant", "c"), ("", "d."), ("user", " "), ("tool", "e.")]
    for n in range(5):
        for chosen in product(kinds, repeat=n):
            turns = turnrepair.mark_faults([(role, f"{i % 3}{text}" if text.strip() else text) for i, (role, text) in enumerate(chosen)])
            assert turnrepair.cheapest_edits(turns) == min(all_repairs(turns)), chosen


def test_repair_reports_faults_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello"), (1, 3, "user", "Hi."), (1, 3, "user", "Hi."),
        (2, None, None, None), (3, 2, "user", "a?"), (3, 1, "user", "\t"), (3, None, "user", "b!"),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id bigint, turn bigint, role string, text string, cost string")
    got = {r.conv_id: r for r in turnrepair.repair(table).collect()}
    assert [got[1][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [1, 0, 1, 1, 2]
    assert (got[2].audit, got[2].cost, got[2].repaired, got[2].gaps) == ("D", 4, [], 0)
    assert [(t.role, t.text) for t in got[3].repaired] == [("user", "b!"), ("assistant", "a?")]
    assert turnrepair.repair(table.limit(0)).count() == 0


def test_a_long_conversation_is_repaired(spark):
    turns = turnrepair.mark_faults([("user" if i % 2 else "assistant", f"{i}.") for i in range(3000)])
    cost, audit = turnrepair.cheapest_edits(turns)
    assert (cost, audit) == (6, "I" + "K" * 3000 + "I")


DOCS = "doc_id bigint, text string, source string, size string"


def shared_targets(sizes, weights, share, passes):
    """Share words out, hold sources at their limit and share the excess anew until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, held = share * sum(sizes.values()), {}
    while True:
        free = [n for n in names if n not in held]
        part = {n: (left - sum(held.values())) * weight[n] / sum(weight[m] for m in free) for n in free}
        above = [n for n in free if part[n] > passes * sizes[n]]
        if not above:
            return held | part
        held |= {n: passes * sizes[n] for n in above}


def test_mixture_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "word " * rng.randrange(40), rng.choice(["a", "b", "c", "c", "c", "é", None]), "") for i in range(2000)]
    rows += [(None, "no id", "a", ""), (5, None, "a", ""), rows[3], rows[3], (3000, " \t", "blank", "")]
    table = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(table, weights=(3, 1, 2), share=1.5).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = shared_targets(sizes, (3, 1, 2), 1.5, 2)
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 0.5 + 1e-6
        passes = int(target // max(1, sizes[source]))
        assert all(passes * r.size <= r.taken <= min(2, passes + 1) * r.size for r in own)
    again = mixing.mix(table.repartition(7), weights=(3, 1, 2), share=1.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert mixing.mix(table.limit(0)).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    rows = [(i, "word " * 10, "a", str(i % 2)) for i in range(4000)]
    quality = F.when(F.col("size") == "1", 3.0).otherwise(1.0)
    got = mixing.mix(spark.createDataFrame(rows, DOCS), share=0.2, quality=quality).where("taken > 0")
    good = got.where("doc_id % 2 = 1").count()
    assert 0.68 < good / got.count() < 0.78
