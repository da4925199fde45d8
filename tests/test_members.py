"""Fair scores against a direct solution, and small made-up circles of members."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators import members


def _fair(spark, rows):
    df = spark.createDataFrame(rows, "from_member_id long, to_member_id long, rating long")
    return {r.member_id: r for r in members.fair_scores(df).collect()}


def test_one_rater_with_two_scores(spark):
    got = _fair(spark, [(1, 2, 4), (1, 3, 8)])
    assert got[2].fair_score == pytest.approx(5.6667, abs=1e-4)
    assert got[3].fair_score == pytest.approx(6.3333, abs=1e-4)
    assert (got[2].n_raters, got[2].avg_rating) == (1, 4.0)


def test_fair_scores_equal_the_least_squares_solution(spark):
    rng = np.random.default_rng(3)
    pairs = {(int(f), int(t)) for f, t in zip(rng.integers(0, 40, 500), rng.integers(20, 60, 500))}
    pairs |= {(0, t) for t in range(20, 60)} | {(f, 59) for f in range(40)}  # one eager rater, one popular member
    rows = [(f, t, int(rng.integers(1, 11))) for f, t in sorted(pairs)]
    got = _fair(spark, rows)
    raters, rated = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(raters) + len(rated)))
    for i, (f, t, _) in enumerate(rows):
        design[i, raters.index(f)] = design[i, len(raters) + rated.index(t)] = 1
    scores = np.array([r[2] for r in rows], float)
    offsets = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (scores - scores.mean()))
    want = dict(zip(rated, scores.mean() + offsets[len(raters):]))
    assert {m: r.fair_score for m, r in got.items()} == pytest.approx(want, abs=1e-4)


def test_fair_scores_without_ratings(spark):
    assert _fair(spark, []) == {}


def test_ratings_dealt_out_are_not_shuffled_again(spark):
    ratings = spark.range(200).selectExpr("id % 20 from_member_id", "id % 7 to_member_id")
    kept = members.dealt_out(ratings, "to_member_id", 5)
    try:
        steps = spark.range(7).selectExpr("id to_member_id", "id step").repartition(5, "to_member_id")
        joined = kept.join(steps.hint("merge"), "to_member_id")
        assert joined.count() == 200
        above_ratings = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert "InMemoryTableScan" in above_ratings and "Exchange" not in above_ratings
    finally:
        kept.unpersist()


def test_circles(spark):
    rows = [(0, 1, 2), (1, 2, 1), (2, 2, 3), (3, 3, 1), (4, 3, 4), (5, 5, 5), (6, 6, None)]
    df = spark.createDataFrame(rows, "line_no long, from_member_id long, to_member_id long")
    got = {r.id: (r.n_links, r.n_triangles, round(r.clustering, 4)) for r in members.circles(df).collect()}
    assert got == {1: (2, 1, 1.0), 2: (2, 1, 1.0), 3: (3, 1, 0.3333), 4: (1, 0, 0.0), 5: (0, 0, 0.0), 6: (0, 0, 0.0)}


def test_circles_send_one_row_per_link_not_per_pair_of_partners(spark):
    # Thirty members who all rate each other: 435 links, 4,060 triangles.
    history = spark.createDataFrame([(i, j) for i in range(30) for j in range(i)], "from_member_id long, to_member_id long")
    found = members.circles(history)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "mid" in line and "high" in line]
    assert {(r.id, r.n_links, r.n_triangles, r.clustering) for r in found.collect()} == {(i, 29, 406, 1.0) for i in range(30)}
