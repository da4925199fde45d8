"""Held-out accuracy of the learned models."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ratewise.operators.matches import recommend_members


def _rmse(df, pred="prediction"):
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col("rating")) ** 2))).collect()[0][0]


def test_members_get_unrated_favourites_of_their_group(spark):
    # Made-up ratings: women like even members and men like odd ones.
    rng = random.Random(5)
    genders = [(i, "F" if i < 50 else "M") for i in range(100)] + [(500, "F")]
    rows, favourites = [], {}
    for rater in range(100):
        for rated in rng.sample(range(100), 60):
            good = (rated % 2 == 0) == (rater < 50)
            rows.append((len(rows), rater, rated, rng.randint(8, 10) if good else rng.randint(1, 3)))
        favourites[rater] = {i for i in range(100) if (i % 2 == 0) == (rater < 50)}
    history = spark.createDataFrame(rows, "line_no long, from_member_id long, to_member_id long, rating long")
    members = spark.createDataFrame(genders, "member_id long, gender string")
    out = recommend_members(history, members, top=5).collect()
    seen = {(r[1], r[2]) for r in rows}
    assert {r.from_member_id for r in out} == {*range(100), 500}
    assert not seen & {(r.from_member_id, r.to_member_id) for r in out}
    assert all(r.from_member_id != r.to_member_id for r in out)
    assert all(r.to_member_id in favourites[r.from_member_id % 500] for r in out)


def test_members_who_rated_the_favourites_get_the_next_best(spark):
    # Made-up ratings: member r has rated members 0 to 3r, who are the best liked.
    rows = [(100 * r + m, r, m, 100 - m) for r in range(30) for m in range(3 * r + 1)]
    history = spark.createDataFrame(rows, "line_no long, from_member_id long, to_member_id long, rating long")
    members = spark.createDataFrame([(m, "FM"[m % 2]) for m in range(90)], "member_id long, gender string")
    few, all_ = (sorted(tuple(r)[:3] for r in recommend_members(history, members, top=4, shortlist=n).collect())
                 for n in (4, 1000))
    assert few == all_
    assert sum(r[0] == 20 for r in few) == 4
