"""Sketch-based estimates for dashboards over very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import movies, sketches
from ratewise.sources.tables import read_input


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct raters (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct(read_input(spark, folder, "rating_history"), "from_member_id")


def heavy_raters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Raters sending at least about 1% of all ratings, found in one bounded-memory pass."""
    rows = read_input(spark, folder, "rating_history").where(F.col("to_member_id").isNotNull())
    return sketches.heavy_hitters(rows, "from_member_id")


def approx_movie_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact score count and sketched median score per movie."""
    scores = movies.score_rows(read_input(spark, folder, "movie_scores"))
    q = sketches.approx_quantiles(scores, ["movie_id"], "rating", [0.5])
    return q.select("movie_id", "n", F.col("quantiles")[0].alias("median_estimate"))
