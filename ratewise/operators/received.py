"""What members receive in the live ratings table, and its distribution by gender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.genders import gender_pairs
from ratewise.operators.positions import group_positions

QUANTILES = (0.25, 0.5, 0.75)


def received_totals(live: DataFrame, column: str = "rating") -> DataFrame:
    """Per rated member, the sum of ``column`` (``rating`` or ``batch_time``) over its rows."""
    return (live.groupBy(F.col("to_member_id").alias("member_id"))
            .agg(F.sum(column).cast("bigint").alias("total")))


def totals_by_gender(totals: DataFrame, genders: DataFrame) -> DataFrame:
    """Totals labelled with every stored gender of the member; members without one drop out."""
    return totals.join(gender_pairs(genders), "member_id").select("member_id", "gender", "total")


def gender_count_min_max(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("gender").agg(
        F.count(F.lit(1)).alias("n"), F.min("total").alias("min_total"),
        F.max("total").alias("max_total"))


def positions_by_gender(labelled: DataFrame, size_col: str | None = None) -> DataFrame:
    """Zero-based position within the gender by total, then member id."""
    return group_positions(labelled, ["gender"], "total", "member_id", "pos", size_col)


def box_by_gender(labelled: DataFrame) -> DataFrame:
    """Five-number summary per gender with quartiles picked by position.

    q1, median and q3 are the totals at zero-based positions floor(n * p),
    without interpolation; positions coincide for n < 3. Integer arithmetic
    keeps floor(n * p) exact for any n.
    """
    pos = positions_by_gender(labelled, size_col="n")
    at = {0.25: F.expr("n div 4"), 0.5: F.expr("n div 2"), 0.75: F.expr("(n * 3) div 4")}
    pick = {p: F.max(F.when(F.col("pos") == at[p], F.col("total"))) for p in QUANTILES}
    return pos.groupBy("gender").agg(
        F.first("n").alias("n"), F.min("total").alias("min"), pick[0.25].alias("q1"),
        pick[0.5].alias("median"), pick[0.75].alias("q3"), F.max("total").alias("max"))


def approx_box_by_gender(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same summary with sketched quartiles, in one aggregation pass.

    n, min and max are exact. The quartiles come from a mergeable quantile
    sketch whose rank error is at most n / accuracy plus one position, far
    inside 1% of n, and are values that occur in the group.
    """
    qs = F.percentile_approx("total", list(QUANTILES), accuracy)
    return (labelled.groupBy("gender")
            .agg(F.count(F.lit(1)).alias("n"), F.min("total").alias("min"), qs.alias("_q"),
                 F.max("total").alias("max"))
            .select("gender", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "max"))
