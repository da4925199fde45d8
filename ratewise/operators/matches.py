"""Members that a member has not rated yet and is likely to rate highly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.operators.genders import member_gender
from ratewise.operators.positions import group_positions
from ratewise.session import stored


def recommend_members(history: DataFrame, genders: DataFrame, top: int = 10, shortlist: int = 40,
                      damping: float = 5.0, without: DataFrame | None = None) -> DataFrame:
    """``from_member_id, to_member_id, rank, predicted_rating``: up to ``top`` members for everyone known.

    A prediction is the mean score, plus how members of the rater's gender rate the other
    member, plus how the rater's own scores for that member's gender differ from that; both
    are shrunk towards zero by ``damping`` ratings. Genders are compared without case and
    outer spaces; members without one form a group of their own. Members who never rated
    get their group's favourites, or everybody's if nobody in their group has rated.

    Nobody is recommended themselves or someone they have rated anywhere in the file. Within
    a pair of genders everyone shares one ranking. All read its first ``shortlist`` members;
    of these, each takes ``top`` and as many more as they have rated. A rater who has rated so many
    that fewer than ``top`` are left reads on, as far as their own number of ratings can matter. Rows so grow with members and ratings, not
    with pairs of members, and ``shortlist`` does not change the result.

    Members in ``without`` (``from_member_id``) get no recommendations.
    """
    shortlist = max(shortlist, top)
    pair = ["from_member_id", "to_member_id"]
    rated = (history.where("to_member_id is not null and rating is not null")
             .groupBy(*pair).agg(F.max_by("rating", "line_no").alias("rating")))
    known = member_gender(genders.withColumn("gender", F.upper(F.trim("gender"))))
    rater = known.select(F.col("member_id").alias("from_member_id"), F.col("gender").alias("from_gender"))
    target = known.select(F.col("member_id").alias("to_member_id"), F.col("gender").alias("to_gender"))
    unknown, all_groups = F.lit("unknown"), F.lit("all")
    scores = (rated.join(rater, "from_member_id", "left").join(target, "to_member_id", "left")
              .withColumn("from_gender", F.coalesce("from_gender", unknown))
              .withColumn("to_gender", F.coalesce("to_gender", unknown)))
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0
    every_group = scores.withColumn("from_gender", F.explode(F.array("from_gender", all_groups)))
    liked = stored(every_group.groupBy("from_gender", "to_gender", "to_member_id").agg(
        (F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + damping)).alias("liked")), "favourites")
    taste = (scores.join(liked, ["from_gender", "to_gender", "to_member_id"]).groupBy("from_member_id", "to_gender")
             .agg((F.sum(F.col("rating") - mean - F.col("liked")) / (F.count(F.lit(1)) + damping)).alias("taste")))
    ranked = group_positions(liked.withColumn("_order", -F.col("liked")), ["from_gender", "to_gender"],
                             "_order", "to_member_id", "_n").drop("_order")
    candidates = ranked.where(F.col("_n") < shortlist)
    groups = candidates.select("from_gender").distinct().withColumn("group", F.col("from_gender"))
    everyone = (history.select("from_member_id").union(genders.select("member_id")).distinct()
                .join(rater, "from_member_id", "left").withColumn("from_gender", F.coalesce("from_gender", unknown))
                .join(groups, "from_gender", "left")
                .select("from_member_id", F.coalesce("group", all_groups).alias("from_gender")))
    if without is not None:
        everyone = everyone.join(without, "from_member_id", "left_anti")
    seen = history.select(*pair).distinct()
    barred = seen.union(everyone.select("from_member_id", F.col("from_member_id").alias("to_member_id"))).distinct()
    counts = stored(barred.join(everyone, "from_member_id").join(ranked, ["from_gender", "to_member_id"])
                    .groupBy("from_member_id", "from_gender", "to_gender")
                    .agg(F.count(F.lit(1)).alias("_barred"), F.count_if(F.col("_n") < shortlist).alias("_listed")), "favourites")
    further = (counts.where(shortlist - F.col("_listed") < top)
               .withColumn("_n", F.explode(F.sequence(F.lit(shortlist).cast("bigint"), F.col("_barred") + top - 1)))
               .join(ranked, ["from_gender", "to_gender", "_n"]))
    predicted = F.least(F.greatest(mean + F.col("liked") + F.coalesce("taste", F.lit(0.0)), F.lit(1.0)), F.lit(10.0))
    listed = (everyone.join(F.broadcast(candidates.select("from_gender", "to_gender").distinct()), "from_gender")
              .join(counts.select("from_member_id", "to_gender", "_listed"), ["from_member_id", "to_gender"], "left")
              .join(F.broadcast(candidates), ["from_gender", "to_gender"])
              .where(F.col("_n") < top + F.coalesce("_listed", F.lit(0))))
    offered = [*pair, "to_gender", "liked"]
    fresh = (listed.select(*offered).union(further.select(*offered))
             .where("from_member_id <> to_member_id").join(seen, pair, "left_anti")
             .join(taste, ["from_member_id", "to_gender"], "left").withColumn("predicted_rating", predicted))
    order = Window.partitionBy("from_member_id").orderBy(F.desc("predicted_rating"), F.desc("liked"), "to_member_id")
    return (fresh.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < top)
            .select(*pair, "rank", "predicted_rating"))
