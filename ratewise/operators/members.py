"""What members' ratings of each other say about them: profiles, fair scores and circles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.operators.graph import distinct_endpoints
from ratewise.session import stored

#: The most ratings, on average, in one part of those that ``fair_scores`` goes through in every round.
RATINGS_PER_PART = 4_000_000


def profiles(ratings: DataFrame, genders: DataFrame) -> DataFrame:
    """Gender, ratings given and received, and mutual ratings of every member known to either table.

    ``ratings`` has one row per rater and rated member. Both directions of a pair meet in one
    aggregation on the unordered pair, which a member with very many ratings cannot skew, and
    each pair then adds one row to either member's counts.
    """
    a, b = F.col("from_member_id"), F.col("to_member_id")
    pairs = ratings.groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).agg(
        F.max(F.when(a <= b, F.col("rating"))).alias("ab"), F.max(F.when(a >= b, F.col("rating"))).alias("ba"))
    other = F.col("a") != F.col("b")
    mutual = (other & F.col("ab").isNotNull() & F.col("ba").isNotNull()).cast("bigint").alias("mutual")
    no_gender = F.lit(None).cast("string").alias("gender")
    ends = F.array(F.struct(F.col("a").alias("member_id"), no_gender, F.col("ab").alias("given"),
                            F.col("ba").alias("received"), mutual),
                   F.struct(F.when(other, F.col("b")).alias("member_id"), no_gender, F.col("ba").alias("given"),
                            F.col("ab").alias("received"), mutual))
    rated = pairs.select(F.inline(ends)).where("member_id is not null")
    listed = genders.selectExpr("member_id", "gender", "cast(null as bigint) given",
                                "cast(null as bigint) received", "0L mutual")
    return rated.unionByName(listed).groupBy("member_id").agg(
        F.min("gender").alias("gender"),
        F.count("given").alias("n_given"), F.avg("given").alias("avg_given"),
        F.count("received").alias("n_received"), F.avg("received").alias("avg_received"),
        F.sum("mutual").alias("n_mutual"))


def dealt_out(ratings: DataFrame, end: str, parts: int) -> DataFrame:
    """Raters and rated members, kept on the executors' disks by one ``end``; rows dealt out alike join them where they are."""
    return (ratings.select("from_member_id", "to_member_id").repartition(parts, end).sortWithinPartitions(end)
            .persist(StorageLevel.DISK_ONLY))


def fair_scores(ratings: DataFrame, damping: float = 5.0, tolerance: float = 1e-5,
                max_rounds: int = 500) -> DataFrame:
    """Each rated member's mean score, corrected for how generous or harsh their raters are.

    A rating is read as the overall mean plus an offset of the rater plus an offset of the rated
    member; the offsets minimise the squared error plus ``damping`` times their own squares. The
    raters' offsets follow from those of the members they rate, so only the latter are solved for, by
    conjugate gradients. A round spreads one number per member over the ratings and back, two
    aggregations that combine before they shuffle, and writes one row per rated member to the
    shared work folder. The ratings themselves are dealt out once, by rated member and by rater, and
    stay in place: rounds only move numbers to them. It stops once no offset can be further than
    ``tolerance`` from its value at the minimum, and fails after ``max_rounds``.
    """
    spark = ratings.sparkSession
    ratings = stored(ratings.select("from_member_id", "to_member_id", "rating"), "fair_scores")
    n_ratings, mean = ratings.agg(F.count("rating"), F.coalesce(F.avg("rating"), F.lit(0.0))).first()
    n, damp = F.count(F.lit(1)), F.lit(damping)

    # The rest a rater leaves unexplained, and how much of a common shift their own offset would absorb.
    # Totals are stored before they meet the ratings again, so that Spark can split the busiest raters there.
    raters = stored(ratings.groupBy("from_member_id").agg(
        (F.sum(F.col("rating") - mean) / (n + damp)).alias("offset"), (n / (n + damp)).alias("absorbed")), "fair_scores")
    weight = F.col("n_raters") + damp
    start = (ratings.join(raters, "from_member_id").groupBy(F.col("to_member_id").alias("member_id"))
             .agg(n.alias("n_raters"), F.avg("rating").alias("avg_rating"),
                  F.sum(F.col("rating") - mean - F.col("offset")).alias("rest"), F.sum("absorbed").alias("absorbed"))
             .withColumn("found", F.lit(0.0)).withColumn("step", F.col("rest") / weight))
    seen = Observation()
    state = stored(start.observe(seen, F.max(F.col("absorbed") / weight).alias("shift")).drop("absorbed"), "fair_scores")
    # With no rated member there is nothing to solve; otherwise errors are at most rest / weight / slack.
    slack = 1.0 - (seen.get["shift"] or 0.0)

    # Few parts let each add up much of what it sends to one member.
    parts = max(spark.sparkContext.defaultParallelism, -(-n_ratings // RATINGS_PER_PART))
    by_member, by_rater = (dealt_out(ratings, end, parts) for end in ("to_member_id", "from_member_id"))
    try:
        for _ in range(max_rounds):
            steps = state.selectExpr("member_id to_member_id", "step").repartition(parts, "to_member_id")
            spread = (by_member.join(steps, "to_member_id").groupBy("from_member_id")
                      .agg((F.sum("step") / (n + damp)).alias("echo")).repartition(parts, "from_member_id"))
            back = (by_rater.join(spread, "from_member_id").groupBy(F.col("to_member_id").alias("member_id"))
                    .agg(F.sum("echo").alias("echo")))
            moved = state.join(back, "member_id").withColumn("pull", weight * F.col("step") - F.col("echo")).drop("echo")
            seen = Observation()
            moved = stored(moved.observe(
                seen, F.max(F.abs("rest") / weight).alias("worst"), F.sum(F.col("step") * F.col("pull")).alias("step_pull"),
                F.sum(F.col("rest") * F.col("rest") / weight).alias("rest_rest"),
                F.sum(F.col("rest") * F.col("pull") / weight).alias("rest_pull"),
                F.sum(F.col("pull") * F.col("pull") / weight).alias("pull_pull")), "fair_scores")
            s = seen.get
            if (s["worst"] or 0.0) <= tolerance * slack:
                return state.select("member_id", "n_raters", "avg_rating", (mean + F.col("found")).alias("fair_score"))
            length = s["rest_rest"] / s["step_pull"]
            left = max(s["rest_rest"] - 2 * length * s["rest_pull"] + length * length * s["pull_pull"], 0.0)
            rest = F.col("rest") - length * F.col("pull")
            state = moved.select("member_id", "n_raters", "avg_rating", rest.alias("rest"),
                                 (F.col("found") + length * F.col("step")).alias("found"),
                                 (rest / weight + left / s["rest_rest"] * F.col("step")).alias("step"))
    finally:
        by_member.unpersist()
        by_rater.unpersist()
    raise RuntimeError(f"fair scores did not settle within {max_rounds} rounds")


def circles(history: DataFrame) -> DataFrame:
    """Per member: partners, pairs of partners who are linked themselves, and their share of all such pairs.

    Two members are linked when either has rated the other. Every link points from its end with
    fewer partners to the one with more, so nobody has more than sqrt(2 * links) outgoing links, however
    many partners they have, and each triangle is found once, from its least linked corner.
    """
    a, b = F.col("from_member_id"), F.col("to_member_id")
    links = stored(history.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(),
                   "circles")
    degree = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_links"))
    ends = (links.join(degree.selectExpr("id a", "struct(n_links, id) ka"), "a")
            .join(degree.selectExpr("id b", "struct(n_links, id) kb"), "b"))
    # Each member's outgoing links in one list, the least linked partner first.
    partners = F.transform(F.array_sort(F.collect_list("high")), lambda x: x["id"])
    out = stored(ends.select(F.least("ka", "kb").alias("low"), F.greatest("ka", "kb").alias("high"))
                 .groupBy(F.col("low.id").alias("low")).agg(partners.alias("partners")), "circles")
    # A partner is sent the list of those behind them, rather than one row for each, and looks for their own among these.
    corners = (out.select("low", "partners", F.posexplode("partners").alias("at", "mid"))
               .where(F.col("at") < F.size("partners") - 1)
               .select("low", "mid", F.slice("partners", F.col("at") + 2, F.size("partners")).alias("others")))
    closed = (corners.join(out.select(F.col("low").alias("mid"), "partners"), "mid")
              .select("low", "mid", F.array_intersect("others", "partners").alias("high")).where(F.size("high") > 0))
    n = F.size("high").cast("bigint")
    found = F.concat(F.array(F.struct(F.col("low").alias("id"), n.alias("n")), F.struct(F.col("mid").alias("id"), n.alias("n"))),
                     F.transform("high", lambda x: F.struct(x.alias("id"), F.lit(1).cast("bigint").alias("n"))))
    per_member = closed.select(F.inline(found)).groupBy("id").agg(F.sum("n").alias("n_triangles"))
    pairs = F.col("n_links") * (F.col("n_links") - 1) / 2
    return (distinct_endpoints(history).join(degree, "id", "left").join(per_member, "id", "left")
            .na.fill(0, ["n_links", "n_triangles"])
            .withColumn("clustering", F.when(F.col("n_links") < 2, 0.0).otherwise(F.col("n_triangles") / pairs)))
