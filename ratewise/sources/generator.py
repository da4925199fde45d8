"""Synthetic rating feeds for load tests, generated in parallel by Spark.

Every row is a pure function of its position and the seed, so a generated
table is the same however it is partitioned, and it can be as large as the
cluster can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: int, n: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(n))


def generate_ratings(spark: SparkSession, rows: int, seed: int = 0, members: int = 10000,
                     scores: int = 10, partitions: int | None = None) -> DataFrame:
    """``rows`` ratings with rater and rated ids uniform in [0, members) and scores in [0, scores)."""
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return base.select(
        F.col("id").alias("seq"),
        _uniform(seed, 1, members).alias("from_member_id"),
        _uniform(seed, 2, members).alias("to_member_id"),
        _uniform(seed, 3, scores).alias("rating"))
