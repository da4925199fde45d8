"""Pairs for an evening of dates equal going through all likings in order."""

from __future__ import annotations

import random

import pytest

from ratewise.operators.pairing import mutual_likings, pair_up
from ratewise.plans import feed, members

PAIR = "member_a long, member_b long, liking long"


def _one_by_one(likings):
    taken, meet = set(), set()
    for a, b, liking in sorted(likings, key=lambda p: (-p[2], p[0], p[1])):
        if not taken & {a, b}:
            taken |= {a, b}
            meet.add((a, b, liking))
    return meet


def _meets(spark, likings, one_task):
    rows = [tuple(r) for r in pair_up(spark.createDataFrame(likings, PAIR), one_task).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("one_task", [0, 20, 1000])
def test_pairs_equal_going_through_likings_one_by_one(spark, one_task):
    rng = random.Random(4)
    pairs = {tuple(sorted(rng.sample(range(-5, 60), 2))) for _ in range(300)} | {(7, m) for m in range(8, 60)}
    likings = [(a, b, rng.randint(2, 6)) for a, b in sorted(pairs)]  # many ties, and one member whom everybody knows
    assert _meets(spark, likings, one_task) == _one_by_one(likings)


def test_small_cases(spark):
    assert _meets(spark, [(1, 2, 15), (2, 3, 18), (3, 4, 17), (1, 4, 9)], 0) == {(2, 3, 18), (1, 4, 9)}
    chain = [(n, n + 1, 10) for n in range(12)]  # every pair waits for the one before
    assert _meets(spark, chain, 5) == {(n, n + 1, 10) for n in range(0, 12, 2)}
    assert _meets(spark, [], 0) == set()


def test_only_members_who_rated_each_other_can_meet(spark):
    ratings = [(1, 2, 9), (2, 1, 4), (1, 3, 10), (4, 4, 10), (5, 6, None), (6, 5, 8), (8, 7, 1), (7, 8, 1)]
    got = mutual_likings(spark.createDataFrame(ratings, "from_member_id long, to_member_id long, rating long"))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 13), (7, 8, 2)}


@pytest.mark.parametrize("part", ["sf001", "odd"])
def test_whole_tables(spark, request, part):
    folder = request.getfixturevalue(part)
    scores = {(r.from_member_id, r.to_member_id): r.rating for r in feed.unified_ratings(spark, folder).collect()
              if 1 <= r.rating <= 10}
    likings = [(a, b, n + scores[b, a]) for (a, b), n in scores.items() if a < b and (b, a) in scores]
    got = [tuple(r) for r in members.date_pairs(spark, folder).collect()]
    assert sorted(got) == sorted(_one_by_one(likings)) and got
