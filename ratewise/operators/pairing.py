"""One partner each: members who like each other most meet first."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.session import fresh_run_dir, ship_package, stored

#: Pairs that one task can go through in order: three numbers each, so about 25 MB.
ONE_TASK = 1_000_000

_PLACED = "place bigint, member_a bigint, member_b bigint, liking bigint"


def mutual_likings(ratings: DataFrame) -> DataFrame:
    """``member_a, member_b, liking`` for members who rated each other: the smaller id, the greater id, both ratings' sum.

    ``ratings`` has one row per (from_member_id, to_member_id).
    """
    return (ratings.where("from_member_id <> to_member_id and rating is not null")
            .groupBy(F.least("from_member_id", "to_member_id").alias("member_a"),
                     F.greatest("from_member_id", "to_member_id").alias("member_b"))
            .agg(F.sum("rating").alias("liking"), F.count(F.lit(1)).alias("_n"))
            .where("_n = 2").drop("_n"))


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    taken: set[int] = set()
    for pairs in batches:
        meets = []
        for a, b in zip(pairs["member_a"].tolist(), pairs["member_b"].tolist()):
            meets.append(a not in taken and b not in taken)
            if meets[-1]:
                taken |= {a, b}
        yield pairs[pd.Series(meets, pairs.index, dtype=bool)]


def pair_up(likings: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """The pairs that meet when all are gone through from the greatest liking down, each member meeting once.

    Ties go to the smaller ``member_a``, then ``member_b``. A pair that comes first for both of its
    members meets whatever happens elsewhere, so each round lets all such pairs meet at once and
    drops the other pairs of their members. Once no more than ``one_task`` pairs are left, one task
    goes through them in order: the last pairs often wait for each other in long chains, which would
    take a round per link.

    Pairs are numbered in order once, so a round compares single numbers. Every round is written to
    the shared work folder, and a lost executor costs at most that round.
    """
    spark = likings.sparkSession
    ship_package(spark)
    order = [F.desc("liking"), F.asc("member_a"), F.asc("member_b")]
    work = fresh_run_dir(spark, "pairs")
    left = stored(likings.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select(F.monotonically_increasing_id().alias("place"), "member_a", "member_b", "liking"), "pairs")
    n_left, rounds = left.count(), 0
    while n_left > one_task:
        first = (left.select("place", F.explode(F.array("member_a", "member_b")).alias("member"))
                 .groupBy("member").agg(F.min("place").alias("place")))
        first_for_both = first.groupBy("place").agg(F.count(F.lit(1)).alias("_n")).where("_n = 2").select("place")
        met = f"{work}/met/round={rounds}"
        left.join(first_for_both, "place").write.parquet(met)
        taken = spark.read.schema(_PLACED).parquet(met).select(
            F.explode(F.array("member_a", "member_b")).alias("member"))
        counted = Observation(f"pairs_left_{rounds}")
        (left.join(taken, F.col("member_a") == F.col("member"), "left_anti")
         .join(taken, F.col("member_b") == F.col("member"), "left_anti")
         .observe(counted, F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/left/round={rounds}"))
        left = spark.read.schema(_PLACED).parquet(f"{work}/left/round={rounds}")
        n_left, rounds = counted.get["n"], rounds + 1
    (left.coalesce(1).sortWithinPartitions("place").mapInPandas(_in_order, _PLACED)
     .write.parquet(f"{work}/met/round={rounds}"))
    return spark.read.schema(_PLACED).parquet(f"{work}/met").select("member_a", "member_b", "liking")
