"""Jobs over the ratings file and the member reference file.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.functions import lines
from ratewise.operators import activity, genders as gender_ops
from ratewise.operators.positions import dense_index
from ratewise.sources.catalog import register_external_table
from ratewise.sources.tables import read_input, table_path


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rating_history")


def _genders(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "member_genders")


def ratings_per_rater(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings given per member, repeats included."""
    return activity.ratings_per_rater(_history(spark, folder))


def count_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Number of members who gave at least one rating."""
    return activity.count_raters(_history(spark, folder))


def top_raters(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most active raters."""
    return activity.top_raters(_history(spark, folder), k)


def top_raters_by_gender(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most active raters within each gender."""
    return activity.top_raters_by_gender(_history(spark, folder), _genders(spark, folder), k)


def rating_flow_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of ratings from each gender to each gender."""
    return activity.rating_flow_by_gender(_history(spark, folder), _genders(spark, folder))


def history_head_rows(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    """The first ``n`` lines of the ratings file, as a preview."""
    return _history(spark, folder).orderBy("line_no").limit(n)


def history_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """A dense zero-based index of every line in file order."""
    return dense_index(_history(spark, folder).select("line_no"), "line_no", "idx")


def rating_history_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, self-ratings, repeated pairs and unknown members of the ratings file."""
    return activity.history_checks(_history(spark, folder), _genders(spark, folder))


def member_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose gender rows disagree."""
    return gender_ops.gender_conflicts(_genders(spark, folder))


def gender_table_register(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Register the member file as a typed catalog table and query it by name.

    Without ``name`` the table is called ``member_genders_<hash of the path>``,
    so folders of different data never share a name.
    """
    path = table_path(folder, "member_genders")
    if name is None:
        name = "member_genders_" + hashlib.sha1(path.encode()).hexdigest()[:10]
    return register_external_table(spark, name, schemas.GENDERS, path, "parquet")


def format_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the file as keyed CSV messages in wire order."""
    h = _history(spark, folder).where(
        F.col("from_member_id").isNotNull() & F.col("to_member_id").isNotNull()
        & F.col("rating").isNotNull())
    return h.select("line_no", F.col("from_member_id").cast("string").alias("msg_key"),
                    lines.format_line(F.col("from_member_id"), F.col("to_member_id"),
                                      F.col("rating")).alias("msg_value"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct keys of every input table."""
    keys = {
        "rating_messages": ["topic_partition", "msg_offset"],
        "rating_history": ["line_no"],
        "member_genders": ["member_id"],
        "movie_catalog": ["movie_id"],
        "movie_scores": ["user_id", "movie_id"],
    }
    parts = []
    for name, key in keys.items():
        df = read_input(spark, folder, name)
        rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
        distinct = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("n_keys"))
        parts.append(rows.withColumn("_j", F.lit(1)).join(distinct.withColumn("_j", F.lit(1)), "_j")
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (standard SQL over tables registered under their input names),
# stating what each job above returns; the tests compare the jobs with it.

RATINGS_PER_RATER_SQL = """
SELECT from_member_id, count(to_member_id) AS cnt
FROM rating_history GROUP BY from_member_id
"""

COUNT_RATERS_SQL = """
SELECT count(DISTINCT from_member_id) AS n FROM rating_history
"""

TOP_RATERS_SQL = """
SELECT CAST(pos AS INTEGER) AS pos, from_member_id, cnt FROM (
  SELECT from_member_id, cnt, row_number() OVER (ORDER BY cnt DESC, from_member_id) - 1 AS pos
  FROM (SELECT from_member_id, count(to_member_id) AS cnt FROM rating_history GROUP BY from_member_id)
) WHERE pos < 100
"""

TOP_RATERS_BY_GENDER_SQL = """
WITH counts AS (
  SELECT from_member_id, count(to_member_id) AS cnt FROM rating_history GROUP BY from_member_id),
genders AS (
  SELECT DISTINCT member_id, gender FROM member_genders WHERE gender IS NOT NULL),
ranked AS (
  SELECT g.gender, c.from_member_id, c.cnt,
         row_number() OVER (PARTITION BY g.gender ORDER BY c.cnt DESC, c.from_member_id) - 1 AS idx
  FROM counts c JOIN genders g ON c.from_member_id = g.member_id)
SELECT gender, CAST(idx AS INTEGER) AS idx, from_member_id, cnt FROM ranked WHERE idx < 100
"""

RATING_FLOW_BY_GENDER_SQL = """
WITH genders AS (
  SELECT DISTINCT member_id, gender FROM member_genders WHERE gender IS NOT NULL)
SELECT f.gender AS from_gender, t.gender AS to_gender, count(*) AS n_ratings, avg(h.rating) AS avg_rating
FROM rating_history h
JOIN genders f ON h.from_member_id = f.member_id
JOIN genders t ON h.to_member_id = t.member_id
WHERE h.to_member_id IS NOT NULL AND h.rating IS NOT NULL
GROUP BY f.gender, t.gender
"""

HISTORY_HEAD_ROWS_SQL = """
SELECT line_no, from_member_id, to_member_id, rating FROM rating_history ORDER BY line_no LIMIT 25
"""

HISTORY_ROW_INDEX_SQL = """
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS idx FROM rating_history
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'rating_messages' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT topic_partition, msg_offset FROM rating_messages)) AS n_keys
FROM rating_messages
UNION ALL
SELECT 'rating_history', count(*), count(DISTINCT line_no) FROM rating_history
UNION ALL
SELECT 'member_genders', count(*), count(DISTINCT member_id) FROM member_genders
UNION ALL
SELECT 'movie_catalog', count(*), count(DISTINCT movie_id) FROM movie_catalog
UNION ALL
SELECT 'movie_scores', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_scores)) FROM movie_scores
"""

GENDER_TABLE_REGISTER_SQL = """
SELECT member_id, gender FROM member_genders
"""

FORMAT_RATING_LINES_SQL = """
SELECT line_no, CAST(from_member_id AS VARCHAR) AS msg_key,
       CAST(from_member_id AS VARCHAR) || ',' || CAST(to_member_id AS VARCHAR) || ',' || CAST(rating AS VARCHAR)
         AS msg_value
FROM rating_history
WHERE from_member_id IS NOT NULL AND to_member_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_HISTORY_CHECKS_SQL = """
WITH ids AS (
  SELECT from_member_id AS id FROM rating_history
  UNION SELECT to_member_id FROM rating_history WHERE to_member_id IS NOT NULL),
pairs AS (
  SELECT count(*) AS n_pairs FROM (
    SELECT DISTINCT from_member_id, to_member_id FROM rating_history WHERE to_member_id IS NOT NULL))
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE to_member_id IS NULL) AS n_null_to,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating,
       count(*) FILTER (WHERE from_member_id = to_member_id) AS n_self,
       (SELECT n_pairs FROM pairs) AS n_pairs,
       count(*) FILTER (WHERE to_member_id IS NOT NULL) - (SELECT n_pairs FROM pairs) AS n_repeat_rows,
       (SELECT count(*) FROM ids WHERE id NOT IN (SELECT member_id FROM member_genders)) AS n_unknown
FROM rating_history
"""

MEMBER_GENDER_CONFLICTS_SQL = """
SELECT member_id, list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)) AS genders,
       count(*) AS n_rows
FROM member_genders GROUP BY member_id
HAVING count(DISTINCT gender) > 1
"""
