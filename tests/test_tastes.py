"""Recommendations by personal taste: what is learned, and how much the hashed search finds."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators.tastes import best_matches, learn_tastes, recommend_by_taste
from ratewise.sources.tables import read_input

NO_PAIRS = "from_member_id long, to_member_id long"


def _latest(suggestions):
    return (suggestions.where("rating between 1 and 10 and from_member_id <> to_member_id")
            .groupBy("from_member_id", "to_member_id").agg(F.max_by("rating", "suggestion_id").alias("rating")))


def test_factors_predict_held_out_scores(spark, sf001):
    scores = _latest(read_input(spark, sf001, "suggestion_ratings")).withColumn(
        "held", F.pmod(F.xxhash64("from_member_id", "to_member_id"), F.lit(10)) == 0).cache()
    mean, raters, rated = learn_tastes(scores.where("not held"))
    test = (scores.where("held").join(raters.toDF("from_member_id", "u"), "from_member_id")
            .join(rated.toDF("to_member_id", "v"), "to_member_id").toPandas())
    guess = np.clip(mean + (np.stack(test.u) * np.stack(test.v)).sum(axis=1), 1, 10)
    error, constant = (np.sqrt(np.mean((test.rating - g) ** 2)) for g in (guess, mean))
    assert error < 0.75 * constant


@pytest.mark.parametrize("n_rated", [40, 6000])
def test_search_finds_the_largest_products(spark, n_rated):
    rng = np.random.default_rng(1)
    u, v = rng.normal(size=(300, 4)), rng.normal(size=(n_rated, 4)) * rng.uniform(0.2, 1, (n_rated, 1))
    # Most raters share one taste, so one bucket is searched by nearly all.
    u[100:] = u[0] + rng.normal(size=(200, 4)) / 50
    raters, rated = (spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(m)], "member_id long, vector array<float>")
                     for m in (u, v))
    barred = spark.createDataFrame([(i, j) for i in range(300) for j in range(0, 40, 3)], NO_PAIRS)
    found = best_matches(raters, rated, barred, 10).toPandas()
    products = u @ v.T
    products[:, :40:3] = -np.inf
    products[np.arange(min(300, n_rated)), np.arange(min(300, n_rated))] = -np.inf
    exact = {(i, j) for i, row in enumerate(np.argsort(-products, axis=1)[:, :10].tolist()) for j in row}
    got = set(zip(found.from_member_id, found.to_member_id))
    assert len(found) == len(got) and not any(np.isneginf(products[i, j]) for i, j in got)
    assert len(exact & got) >= 0.9 * len(exact)


def test_search_among_short_vectors_next_to_long_ones(spark):
    rng = np.random.default_rng(3)
    # Nearly all are very short next to a few long ones, which once put them into one bucket together.
    u, v = rng.normal(size=(400, 4)), rng.normal(size=(5000, 4)) * np.r_[np.full(12, 50.0), rng.uniform(0.2, 1, 4988)][:, None]
    raters, rated = (spark.createDataFrame([(i + first, x.tolist()) for i, x in enumerate(m)], "member_id long, vector array<float>")
                     for m, first in ((u, 10_000), (v, 0)))
    barred = spark.createDataFrame([(i + 10_000, j) for i in range(400) for j in range(12)], NO_PAIRS)
    found = best_matches(raters, rated, barred, 10, longest=40).toPandas()
    products = u @ v.T
    products[:, :12] = -np.inf
    exact = {(i + 10_000, j) for i, row in enumerate(np.argsort(-products, axis=1)[:, :10].tolist()) for j in row}
    assert len(exact & set(zip(found.from_member_id, found.to_member_id))) >= 0.9 * len(exact)


def test_search_recall_on_learned_tastes(spark, sf001):
    _, raters, rated = learn_tastes(_latest(read_input(spark, sf001, "suggestion_ratings")))
    found = best_matches(raters, rated, spark.createDataFrame([], NO_PAIRS), 10).toPandas()
    a, b = raters.toPandas(), rated.toPandas()
    products = np.stack(a.vector).astype(float) @ np.stack(b.vector).astype(float).T
    products[a.member_id.to_numpy()[:, None] == b.member_id.to_numpy()] = -np.inf
    best = b.member_id.to_numpy()[np.argsort(-products, axis=1)[:, :10]]
    exact = {(m, j) for m, row in zip(a.member_id, best.tolist()) for j in row}
    assert len(exact & set(zip(found.from_member_id, found.to_member_id))) >= 0.9 * len(exact)


def test_taste_that_no_column_tells(spark):
    # Made-up scores: each rater likes one of three kinds of members, whatever the genders.
    rng = random.Random(9)
    kinds = [rng.randrange(3) for _ in range(240)]
    rows = [(n, a, b, rng.randint(8, 10) if kinds[a] == kinds[b] else rng.randint(1, 3))
            for n, (a, b) in enumerate((rng.randrange(200), rng.randrange(240)) for _ in range(9000))]
    rows += [(10 ** 6, 0, 1, None), (10 ** 6 + 1, 0, 2, 0), (10 ** 6 + 2, 3, 3, 10)]
    suggestions = spark.createDataFrame(rows, "suggestion_id long, from_member_id long, to_member_id long, rating long")
    genders = spark.createDataFrame([(m, "FM"[m % 2]) for m in range(250)], "member_id long, gender string")
    history = spark.createDataFrame([(1, 7, 8, 5)], "line_no long, from_member_id long, to_member_id long, rating long")
    out = recommend_by_taste(history, suggestions, genders, top=5).collect()
    scored = {(r[1], r[2]) for r in rows if r[3]} | {(7, 8)}
    assert not scored & {(r.from_member_id, r.to_member_id) for r in out}
    assert all(r.from_member_id != r.to_member_id for r in out)
    by_member = {m: sum(r.from_member_id == m for r in out) for m in range(250)}
    assert set(by_member.values()) == {5}
    personal = [r for r in out if r.from_member_id < 200]
    assert sum(kinds[r.from_member_id] == kinds[r.to_member_id] for r in personal) > 0.97 * len(personal)


def test_no_scores_at_all(spark):
    suggestions = spark.createDataFrame([(1, 1, 2, None)], "suggestion_id long, from_member_id long, to_member_id long, rating long")
    history = spark.createDataFrame([(1, 1, 2, 9), (2, 3, 1, 4)], "line_no long, from_member_id long, to_member_id long, rating long")
    genders = spark.createDataFrame([], "member_id long, gender string")
    out = recommend_by_taste(history, suggestions, genders).collect()
    assert {(r.from_member_id, r.to_member_id) for r in out} == {(3, 2)}
