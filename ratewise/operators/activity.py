"""Who rates how much, and how genders rate each other, over the ratings file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.genders import gender_pairs
from ratewise.operators.ranking import top_k, top_k_per_group


def ratings_per_rater(history: DataFrame) -> DataFrame:
    """Per rater, the number of rows with a rated member; repeats count, null ratings count.

    A hot rater is no problem: counting combines map-side before the shuffle.
    """
    return history.groupBy("from_member_id").agg(F.count("to_member_id").alias("cnt"))


def count_raters(history: DataFrame) -> DataFrame:
    """Number of distinct raters (the groups of ``ratings_per_rater``)."""
    return history.select("from_member_id").distinct().agg(F.count(F.lit(1)).alias("n"))


def top_raters(history: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest rater counts, ties by the smaller id, with position."""
    counts = ratings_per_rater(history)
    best = top_k(counts, [F.col("cnt").desc(), F.col("from_member_id").asc()], k)
    return best.select("pos", "from_member_id", "cnt")


def top_raters_by_gender(history: DataFrame, genders: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest rater counts within each gender of the rater."""
    counts = ratings_per_rater(history)
    labelled = counts.join(gender_pairs(genders),
                           counts.from_member_id == F.col("member_id")).drop("member_id")
    best = top_k_per_group(labelled, ["gender"], [F.col("cnt").desc(), F.col("from_member_id").asc()], k)
    return best.select("gender", "idx", "from_member_id", "cnt")


def rating_flow_by_gender(history: DataFrame, genders: DataFrame) -> DataFrame:
    """Number and mean of ratings from each gender to each gender.

    Ratings are summed per (rater, rated) pair, then per (rater, rated gender),
    before each gender join. The join inputs are thereby bounded by the number
    of pairs and of raters, and a hot rater or rated member adds one row per
    partner, not one per rating.
    """
    g = gender_pairs(genders)
    rows = history.where(F.col("to_member_id").isNotNull() & F.col("rating").isNotNull())
    per_pair = rows.groupBy("from_member_id", "to_member_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    to_gender = (per_pair.join(g.withColumnRenamed("gender", "to_gender"),
                               per_pair.to_member_id == F.col("member_id"))
                 .groupBy("from_member_id", "to_gender")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    both = to_gender.join(g.withColumnRenamed("gender", "from_gender"),
                          to_gender.from_member_id == F.col("member_id"))
    return (both.groupBy("from_gender", "to_gender")
            .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("_s"))
            .select("from_gender", "to_gender", "n_ratings",
                    (F.col("_s") / F.col("n_ratings")).alias("avg_rating")))


def history_checks(history: DataFrame, genders: DataFrame) -> DataFrame:
    """Validation counts over the ratings file, in one row."""
    has_to = F.col("to_member_id").isNotNull()
    base = history.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has_to).alias("n_null_to"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(F.col("from_member_id") == F.col("to_member_id")).alias("n_self"),
        F.count_if(has_to).alias("_n_with_to"))
    pairs = history.where(has_to).select("from_member_id", "to_member_id").distinct().agg(
        F.count(F.lit(1)).alias("n_pairs"))
    ids = history.select(F.explode(F.array("from_member_id", "to_member_id")).alias("id")).where(
        F.col("id").isNotNull()).distinct()
    unknown = ids.join(genders.select("member_id").distinct(), ids.id == F.col("member_id"),
                       "left_anti").agg(F.count(F.lit(1)).alias("n_unknown"))
    # Three one-row aggregates side by side.
    return (base.withColumn("_k", F.lit(1))
            .join(pairs.withColumn("_k", F.lit(1)), "_k")
            .join(unknown.withColumn("_k", F.lit(1)), "_k")
            .select("n_rows", "n_null_to", "n_null_rating", "n_self", "n_pairs",
                    (F.col("_n_with_to") - F.col("n_pairs")).alias("n_repeat_rows"), "n_unknown"))
