"""What each member likes, learned from scores alone, and the members who suit that best.

A factor model gives raters and rated members short vectors whose product tells a score. The
largest products are found by hashing: rated members are scaled into the unit ball and lifted onto
the sphere above it, where the largest product is the smallest angle. Random planes then cut
the sphere into buckets, and a rater meets only those who share a bucket in one of several tables.
The few longest vectors, which make most of the largest products, meet every rater.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.matches import recommend_members
from ratewise.operators.recommend import id_index
from ratewise.session import ship_package, stored

#: Length of the vectors, and weight that keeps those of rarely seen members short.
RANK = 4
SHRINKAGE = 0.1

#: Hash tables, further buckets that a rater looks into in each, and members in a bucket on average.
TABLES = 16
PROBES = 4
BUCKET = 16

#: Vectors that every rater's is compared with, and ranges of length among the others.
LONGEST = 4096
RANGES = 12


def learn_tastes(scores: DataFrame, rank: int = RANK, seed: int = 7) -> tuple[float, DataFrame, DataFrame]:
    """The mean score, and ``member_id, vector`` of raters and of rated members.

    ``scores`` has one ``rating`` per ``from_member_id`` and ``to_member_id``, and is not empty. The
    product of two vectors is by how much the rater would score the other above the mean.
    """
    raters, rated = (id_index(scores, c, i) for c, i in (("from_member_id", "_u"), ("to_member_id", "_i")))
    rows = stored(scores.join(raters, "from_member_id").join(rated, "to_member_id").select("_u", "_i", "rating"), "tastes")
    mean = rows.agg(F.avg("rating")).first()[0]
    model = ALS(userCol="_u", itemCol="_i", ratingCol="above", rank=rank, regParam=SHRINKAGE, maxIter=12, seed=seed,
                checkpointInterval=5).fit(rows.withColumn("above", (F.col("rating") - mean).cast("float")))

    def named(factors: DataFrame, ids: DataFrame, column: str, index: str) -> DataFrame:
        return stored(factors.join(ids, factors.id == ids[index])
                      .select(F.col(column).alias("member_id"), F.col("features").alias("vector")), "tastes")

    return (mean, named(model.userFactors, raters, "from_member_id", "_u"),
            named(model.itemFactors, rated, "to_member_id", "_i"))


def _product(a: str, b: str, rank: int) -> Column:
    return sum((F.col(a)[k].cast("double") * F.col(b)[k] for k in range(rank)), F.lit(0.0))


def _bucketed(vectors: DataFrame, planes: np.ndarray, longest: float, probes: int) -> DataFrame:
    """``vectors`` with one row per ``bucket``; ``probes`` > 0 marks the side that searches.

    ``planes`` is tables x dimensions x bits. A searcher also looks behind the planes it lies closest to.
    """
    tables, _, bits = planes.shape

    def codes(column: pd.Series) -> pd.Series:
        x = np.stack(column.to_numpy()).astype(float)
        if probes:
            lift = np.zeros(len(x))
        else:
            x = x / longest
            lift = np.sqrt(np.maximum(0, 1 - (x ** 2).sum(axis=1)))
        sides = np.einsum("nd,tdb->ntb", np.c_[x, lift], planes)
        found = ((sides > 0) * (1 << np.arange(bits))).sum(axis=2)[..., None]
        if probes:
            near = np.argsort(np.abs(sides), axis=2)[..., :probes]
            found = np.concatenate([found, found ^ (1 << near)], axis=2)
        found = found + (np.arange(tables) << bits)[:, None]
        return pd.Series(list(found.reshape(len(x), -1)))

    return vectors.withColumn("bucket", F.explode(F.pandas_udf(codes, "array<bigint>")("vector")))


def best_matches(raters: DataFrame, rated: DataFrame, barred: DataFrame, top: int, rank: int = RANK,
                 tables: int = TABLES, probes: int = PROBES, seed: int = 7, longest: int = LONGEST) -> DataFrame:
    """``from_member_id, to_member_id, product``: for each rater, the ``top`` largest products found.

    Pairs in ``barred`` are left out. The ``longest`` vectors are compared with every rater's, which
    tells how large a product must be to matter. The others are hashed apart by length, each range half as long
    as the one before, since short vectors would share a bucket next to long ones. A rater looks only into ranges
    that can hold a product large enough, and only such products are shuffled.
    """
    ship_package(raters.sparkSession)
    pair = ["from_member_id", "to_member_id"]
    order = Window.partitionBy("from_member_id").orderBy(F.desc("product"), "to_member_id")

    def ranked(found: DataFrame) -> DataFrame:
        # A pair that met in several tables has one product and so one rank.
        return found.withColumn("_n", F.dense_rank().over(order)).where(F.col("_n") <= top)

    size = F.sqrt(_product("vector", "vector", rank))
    head = stored(rated.orderBy(F.desc(size), "member_id").limit(longest)
                  .select(F.col("member_id").alias("to_member_id"), "vector"), "tastes")
    listed = head.collect()
    ids, vectors = np.array([r[0] for r in listed], np.int64), np.array([r[1] for r in listed], float).reshape(-1, rank)

    def nearest(tastes: pd.Series, wanted: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(tastes), 256):
            products = np.stack(tastes.iloc[start:start + 256].to_numpy()).astype(float) @ vectors.T
            for row, n in zip(products, np.minimum(wanted.iloc[start:start + 256], len(ids)), strict=True):
                found.append(ids[np.argpartition(-row, n - 1)[:n]] if n else ids)
        return pd.Series(found)

    # As many more as a rater has barred, and one for themselves.
    barred_here = (barred.join(F.broadcast(head), "to_member_id", "left_semi").distinct()
                   .groupBy(F.col("from_member_id").alias("member_id")).agg(F.count(F.lit(1)).alias("n")))
    wanted = top + 1 + F.coalesce("n", F.lit(0))
    near = (raters.join(barred_here, "member_id", "left")
            .select(F.col("member_id").alias("from_member_id"), F.col("vector").alias("taste"),
                    F.explode(F.pandas_udf(nearest, "array<bigint>")("vector", wanted)).alias("to_member_id"))
            .join(F.broadcast(head), "to_member_id").where("from_member_id <> to_member_id")
            .select(*pair, _product("taste", "vector", rank).alias("product")).join(barred, pair, "left_anti"))
    found = stored(ranked(near), "tastes")

    rest = stored(rated.join(F.broadcast(head), rated.member_id == head.to_member_id, "left_anti")
                  .withColumn("size", size), "tastes")
    limit = rest.agg(F.max("size")).first()[0]
    if not limit:  # none left, or only such that say nothing
        return found.drop("_n").distinct()
    halvings = F.least(F.floor(F.log2(limit / F.col("size"))), F.lit(RANGES - 1))
    rest = rest.withColumn("range", F.coalesce(halvings, F.lit(RANGES - 1)).cast("int"))
    least = found.where(F.col("_n") == top).select(F.col("from_member_id").alias("member_id"), F.col("product").alias("least"))
    searchers = stored(raters.join(least, "member_id", "left")
                       .withColumn("least", F.coalesce("least", F.lit(float("-inf")))).withColumn("size", size), "tastes")
    planes = np.random.default_rng(seed).normal(size=(tables, rank + 1, 62))
    searching, filed = [], []
    for number, n in sorted(rest.groupBy("range").count().collect()):
        bits, reach = max(1, int(np.ceil(np.log2(n / BUCKET)))), limit / 2 ** number
        some = planes[..., :bits]
        searching.append(_bucketed(searchers.where(F.col("size") * reach * (1 + 1e-9) > F.col("least")), some, 1.0, min(probes, bits))
                         .select(F.col("member_id").alias("from_member_id"), F.col("vector").alias("taste"), "least",
                                 F.lit(number).alias("range"), "bucket"))
        filed.append(_bucketed(rest.where(F.col("range") == number), some, reach, 0)
                     .select(F.col("member_id").alias("to_member_id"), "vector", "range", "bucket"))
    # Stored, so that Spark can split a bucket that very many raters look into.
    searching, filed = (stored(reduce(DataFrame.union, parts), "tastes") for parts in (searching, filed))
    met = (searching.join(filed, ["range", "bucket"]).withColumn("product", _product("taste", "vector", rank))
           .where("from_member_id <> to_member_id and product >= least").select(*pair, "product")
           .join(barred, pair, "left_anti"))
    return ranked(found.drop("_n").union(met)).drop("_n").distinct()


def recommend_by_taste(history: DataFrame, suggestions: DataFrame, genders: DataFrame, top: int = 10) -> DataFrame:
    """``from_member_id, to_member_id, rank, predicted_rating``: up to ``top`` unrated members for everyone known.

    Tastes are learned from each member's latest score of every profile suggested to them. Members
    who scored no suggestion, or have rated nearly all who suit them, are also offered the favourites of
    their gender. Nobody is offered themselves or someone they have rated; ``rank`` 0 is the best match.
    """
    pair = ["from_member_id", "to_member_id"]
    scores = stored(suggestions.where("rating between 1 and 10 and from_member_id <> to_member_id")
                    .groupBy(*pair).agg(F.max_by("rating", "suggestion_id").alias("rating")), "tastes")
    ratings = history.select("line_no", *pair, "rating").union(
        scores.select(F.lit(-1).cast("bigint"), *pair, "rating"))
    if scores.isEmpty():
        found = recommend_members(ratings, genders, top).drop("rank")
    else:
        mean, raters, rated = learn_tastes(scores)
        own = stored(best_matches(raters, rated, ratings.select(*pair), top).select(*pair, F.least(
            F.greatest(mean + F.col("product"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating"), "product"), "tastes")
        served = own.groupBy("from_member_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= top)
        favourites = recommend_members(ratings, genders, top, without=served.select("from_member_id")).drop("rank")
        more = (favourites.join(own, pair, "left_anti")
                .withColumn("product", F.lit(None).cast("double")))
        found = own.unionByName(more)
    # Scores end at 10, so the product decides among the very best.
    ties = ["product"] if "product" in found.columns else []
    order = Window.partitionBy("from_member_id").orderBy(
        F.desc("predicted_rating"), *(F.desc(c) for c in ties), "to_member_id")
    return (found.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < top)
            .select(*pair, "rank", "predicted_rating"))
