"""Graph jobs over the ratings file: edges, vertices, samples and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import graph
from ratewise.sources.tables import read_input


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rating_history")


def rating_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One numbered directed edge per rating, in file order."""
    return graph.graph_edges(_history(spark, folder))


def distinct_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Every member who rates or is rated, once."""
    return graph.distinct_endpoints(_history(spark, folder))


def rating_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices with gender and degrees."""
    edges = _history(spark, folder).where("to_member_id IS NOT NULL").selectExpr(
        "from_member_id AS src", "to_member_id AS dst")
    return graph.graph_vertices(edges, read_input(spark, folder, "member_genders"))


def sample_edges(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A repeatable Bernoulli sample of the edges."""
    return graph.sample_edges(rating_graph_edges(spark, folder), fraction, seed)


def sampled_subgraph(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Vertices touched by the edge sample, with sampled degrees."""
    return graph.sampled_subgraph(sample_edges(spark, folder, fraction, seed))


def _edge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _history(spark, folder).where("to_member_id IS NOT NULL").selectExpr(
        "from_member_id AS src", "to_member_id AS dst")


def pagerank(spark: SparkSession, folder: str, tol: float = 0.001, reset: float = 0.15) -> DataFrame:
    """Raw PageRank of every member in the rating graph."""
    return graph.pagerank(spark, _edge_pairs(spark, folder), tol, reset)


def pagerank_normalized(spark: SparkSession, folder: str, tol: float = 0.001, reset: float = 0.15) -> DataFrame:
    """PageRank rescaled to sum to the number of vertices."""
    return graph.normalize_ranks(pagerank(spark, folder, tol, reset))


def top_ranks_by_gender(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    """The ``k`` highest-ranked members per gender."""
    return graph.top_ranks_by_gender(pagerank(spark, folder), read_input(spark, folder, "member_genders"), k)


# Reference SQL (standard SQL over tables registered under their input names),
# stating what the exact jobs above return; the tests compare the jobs with it.

RATING_GRAPH_EDGES_SQL = """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS edge_id, from_member_id AS src, to_member_id AS dst, rating
FROM rating_history WHERE to_member_id IS NOT NULL
"""

DISTINCT_ENDPOINTS_SQL = """
SELECT from_member_id AS id FROM rating_history
UNION
SELECT to_member_id FROM rating_history WHERE to_member_id IS NOT NULL
"""

RATING_GRAPH_VERTICES_SQL = """
WITH edges AS (SELECT from_member_id AS src, to_member_id AS dst FROM rating_history WHERE to_member_id IS NOT NULL),
ends AS (SELECT src AS id, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges),
deg AS (SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree FROM ends GROUP BY id),
g AS (SELECT member_id, min(gender) AS gender FROM member_genders WHERE gender IS NOT NULL GROUP BY member_id)
SELECT d.id, g.gender, d.out_degree, d.in_degree FROM deg d LEFT JOIN g ON d.id = g.member_id
"""
