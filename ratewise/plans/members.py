"""Jobs that describe members by how they rate each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import members, pairing
from ratewise.plans import feed
from ratewise.sources.tables import read_input


def member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per member: gender, ratings given and received, and mutual ratings."""
    return members.profiles(feed.unified_ratings(spark, folder), read_input(spark, folder, "member_genders"))


def fair_member_scores(spark: SparkSession, folder: str, damping: float = 5.0) -> DataFrame:
    """Scores of rated members, corrected for generous and harsh raters; ratings off the 1 to 10 scale don't count."""
    return members.fair_scores(feed.unified_ratings(spark, folder).where("rating between 1 and 10"), damping)


def date_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of members for an evening of dates, one partner each; those who like each other most meet first."""
    ratings = feed.unified_ratings(spark, folder).where("rating between 1 and 10")
    return pairing.pair_up(pairing.mutual_likings(ratings))


def rating_circles(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each member's partners are linked among themselves."""
    return members.circles(read_input(spark, folder, "rating_history"))


# Reference SQL (standard SQL over tables registered under their input names),
# stating what the jobs above return; the tests compare the jobs with it.

MEMBER_PROFILES_SQL = f"""
WITH ratings AS ({feed.UNIFIED_RATINGS_SQL}),
ids AS (SELECT from_member_id AS member_id FROM ratings UNION SELECT to_member_id FROM ratings
        UNION SELECT member_id FROM member_genders),
given AS (SELECT from_member_id AS member_id, count(*) AS n, avg(rating) AS m FROM ratings GROUP BY 1),
received AS (SELECT to_member_id AS member_id, count(*) AS n, avg(rating) AS m FROM ratings GROUP BY 1),
mutual AS (
  SELECT x.from_member_id AS member_id, count(*) AS n FROM ratings x JOIN ratings y
  ON x.from_member_id = y.to_member_id AND x.to_member_id = y.from_member_id
  WHERE x.from_member_id <> x.to_member_id GROUP BY 1)
SELECT i.member_id, (SELECT min(gender) FROM member_genders g WHERE g.member_id = i.member_id) AS gender,
       coalesce(g.n, 0) AS n_given, g.m AS avg_given, coalesce(r.n, 0) AS n_received, r.m AS avg_received,
       coalesce(m.n, 0) AS n_mutual
FROM ids i LEFT JOIN given g USING (member_id) LEFT JOIN received r USING (member_id) LEFT JOIN mutual m USING (member_id)
"""

RATING_CIRCLES_SQL = """
WITH links AS (
  SELECT from_member_id AS a, to_member_id AS b FROM rating_history WHERE from_member_id <> to_member_id
  UNION SELECT to_member_id, from_member_id FROM rating_history WHERE from_member_id <> to_member_id),
ids AS (SELECT from_member_id AS id FROM rating_history
        UNION SELECT to_member_id FROM rating_history WHERE to_member_id IS NOT NULL),
degree AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a),
triangles AS (SELECT x.a AS id, count(*) AS n FROM links x JOIN links y ON x.b = y.a JOIN links z ON y.b = z.a AND z.b = x.a
              WHERE x.b < y.b GROUP BY x.a)
SELECT id, coalesce(d.n, 0) AS n_links, coalesce(t.n, 0) AS n_triangles,
       CASE WHEN d.n >= 2 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) ELSE 0.0 END AS clustering
FROM ids LEFT JOIN degree d USING (id) LEFT JOIN triangles t USING (id)
"""
