"""The directed rating graph: edges, vertices, samples and PageRank.

Every rating with a rated member is one directed edge; parallel edges and
self-loops stay. Vertices are every member that rates or is rated, whether or
not the member reference file lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.genders import gender_pairs, member_gender
from ratewise.operators.positions import dense_index
from ratewise.operators.ranking import top_k_per_group


class PageRankNotConverged(RuntimeError):
    """PageRank reached its iteration cap with messages still in flight."""


def graph_edges(history: DataFrame) -> DataFrame:
    """One numbered edge per rating with a rated member, numbered in file order."""
    rows = history.where(F.col("to_member_id").isNotNull()).select(
        "line_no", F.col("from_member_id").alias("src"), F.col("to_member_id").alias("dst"), "rating")
    return dense_index(rows, "line_no", "edge_id").select("edge_id", "src", "dst", "rating")


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """Each edge as two rows: (src, out 1, in 0) and (dst, out 0, in 1)."""
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))))
    return edges.select(ends.alias("e")).select("e.*")


def endpoint_degrees(edges: DataFrame, out_col: str = "out_degree", in_col: str = "in_degree") -> DataFrame:
    """Every endpoint once, with its out- and in-degree; a self-loop counts once each way."""
    return _endpoint_rows(edges).groupBy("id").agg(
        F.sum("o").cast("bigint").alias(out_col), F.sum("i").cast("bigint").alias(in_col))


def distinct_endpoints(history: DataFrame) -> DataFrame:
    """Every member that rates, or is rated, once."""
    rows = history.select("from_member_id", "to_member_id")
    ids = F.explode(F.array("from_member_id", "to_member_id")).alias("id")
    return rows.select(ids).where(F.col("id").isNotNull()).distinct()


def graph_vertices(edges: DataFrame, genders: DataFrame) -> DataFrame:
    """Vertices with gender (least stored value; null without one) and degrees."""
    deg = endpoint_degrees(edges)
    return (deg.join(member_gender(genders), deg.id == F.col("member_id"), "left")
            .select("id", "gender", "out_degree", "in_degree"))


def sample_edges(edges: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each edge independently with probability ``fraction``, repeatably.

    The draw is a hash of the edge id and the seed mapped to [0, 1), so the
    sample depends only on the data, the fraction and the seed, never on how
    the rows are partitioned.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("edge_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return edges.where(u < F.lit(fraction))


def sampled_subgraph(sample: DataFrame) -> DataFrame:
    """Vertices touched by sampled edges, with their sampled degrees."""
    return endpoint_degrees(sample, "out_edges", "in_edges")


_MESSAGES = T.StructType([T.StructField("id", T.LongType()), T.StructField("delta", T.DoubleType())])


def pagerank(spark: SparkSession, edges: DataFrame, tol: float = 0.001, reset: float = 0.15,
             max_iter: int = 500, work: str | None = None,
             edges_per_part: int = 1 << 20) -> DataFrame:
    """Delta PageRank run until no vertex changes by more than ``tol``.

    Every vertex starts with rank = delta = ``reset``. In each round a vertex
    that received messages in the previous round (every vertex in round one)
    and whose delta exceeds ``tol`` sends delta / out_degree along each
    out-edge, parallel edges counted separately. A vertex that receives sets
    delta = (1 - reset) * sum and adds it to its rank. The loop stops when
    nothing is sent; vertices without out-edges keep what they receive. Ranks
    are raw, not rescaled. Raises ``PageRankNotConverged`` after ``max_iter``
    rounds.

    Only the messages of a round carry state: the senders of the next round
    are exactly this round's receivers whose new delta exceeds ``tol``, and a
    rank is ``reset`` plus every delta the vertex received. So each round
    joins the current senders (one row per receiver of the last round) to the
    weighted edges and aggregates by destination; the full vertex table is
    touched only once at the end. Parallel edges are collapsed once into
    (src, dst, multiplicity / out_degree).

    Each round is one job that writes its messages as a Parquet partition of
    the shared work folder ``work`` and counts them on the way (an observed
    metric, no extra job). The next round reads them back, so lineage is one
    round deep and a lost executor costs at most the current round.

    The out-edges of a vertex with more than ``edges_per_part`` of them are stored in
    several parts, and each part gets a copy of the sender's row, so no task holds
    all edges of one busy rater. Whether senders are broadcast is left to Spark.
    """
    import uuid

    from pyspark.sql import Observation

    from ratewise.session import fresh_run_dir

    work = (work or fresh_run_dir(spark, "pagerank")).rstrip("/")
    damping = 1.0 - reset
    counted = Observation("pagerank_vertices")
    degrees = endpoint_degrees(edges.select("src", "dst"))
    parts = F.ceil(F.col("out_degree") / edges_per_part)
    degrees.observe(counted, F.count(F.lit(1)).alias("n"), F.count_if(parts > 1).alias("busy")).write.mode("overwrite").parquet(f"{work}/vertices")
    degrees = spark.read.schema("id bigint, out_degree bigint, in_degree bigint").parquet(f"{work}/vertices")
    n_senders = counted.get["n"]
    out_deg = degrees.where(F.col("out_degree") > 0).select(F.col("id").alias("src"), "out_degree", parts.alias("parts"))
    busy = out_deg.where("parts > 1").select("src", "parts")  # at most one row per edges_per_part edges
    # The weighted edges are stored bucketed by src and part: when the senders are too
    # many to broadcast, each round shuffles only the senders into the edge
    # buckets, never the edges themselves. Bucket count follows the graph's
    # size (about 50,000 vertices a bucket) up to the shuffle partition count.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, min(partitions, -(-n_senders // 50_000)))
    edge_table = "pagerank_edges_" + uuid.uuid4().hex
    (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
     .join(out_deg, "src")
     .select("src", F.pmod(F.xxhash64("dst"), "parts").alias("part"), "dst",
             (F.col("mult") / F.col("out_degree")).alias("w"))
     .write.mode("overwrite").bucketBy(buckets, "src", "part").option("path", f"{work}/edges")
     .saveAsTable(edge_table))
    weighted = spark.table(edge_table)

    senders = degrees.select(F.col("id").alias("src"), F.lit(reset).alias("delta")) if reset > tol else None
    rounds = 0
    while senders is not None:
        if rounds == max_iter:
            spark.sql(f"DROP TABLE IF EXISTS {edge_table}")
            raise PageRankNotConverged(f"PageRank did not converge within {max_iter} rounds")
        if counted.get["busy"]:
            last_part = F.coalesce("parts", F.lit(1)) - 1
            senders = senders.join(busy, "src", "left").select(
                "src", "delta", F.explode(F.sequence(F.lit(0).cast("bigint"), last_part)).alias("part"))
        else:
            senders = senders.withColumn("part", F.lit(0).cast("bigint"))
        received = (weighted.join(senders, ["src", "part"])
                    .groupBy(F.col("dst").alias("id"))
                    .agg((F.sum(F.col("w") * F.col("delta")) * damping).alias("delta")))
        seen = Observation(f"pagerank_round_{rounds}")
        path = f"{work}/messages/round={rounds}"
        received.observe(seen, F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("delta") > tol).alias("senders")).write.mode("overwrite").parquet(path)
        if seen.get["n"] == 0:
            break
        rounds += 1
        n_senders = seen.get["senders"]
        senders = None if n_senders == 0 else (
            spark.read.schema(_MESSAGES).parquet(path)
            .where(F.col("delta") > tol).select(F.col("id").alias("src"), "delta"))
    spark.sql(f"DROP TABLE IF EXISTS {edge_table}")
    ids = degrees.select("id")
    if rounds == 0:
        return ids.select("id", F.lit(reset).alias("rank"))
    stored = T.StructType([*_MESSAGES.fields, T.StructField("round", T.LongType())])
    gained = (spark.read.schema(stored).parquet(f"{work}/messages").where(F.col("round") < rounds)
              .groupBy("id").agg(F.sum("delta").alias("_gain")))
    return (ids.join(gained, "id", "left")
            .select("id", (F.lit(reset) + F.coalesce(F.col("_gain"), F.lit(0.0))).alias("rank")))


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Ranks scaled by V / S so that they sum to the number of vertices V."""
    totals = ranks.agg(F.count(F.lit(1)).alias("_v"), F.sum("rank").alias("_s"))
    return (ranks.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k")
            .select("id", (F.col("rank") * F.col("_v") / F.col("_s")).alias("rank")))


def top_ranks_by_gender(ranks: DataFrame, genders: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` highest ranks per stored gender; vertices without a gender drop out."""
    labelled = ranks.join(gender_pairs(genders), ranks.id == F.col("member_id")).drop("member_id")
    best = top_k_per_group(labelled, ["gender"], [F.col("rank").desc(), F.col("id").asc()], k)
    return best.select("gender", "idx", "id", "rank")
