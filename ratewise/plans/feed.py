"""Batch jobs over the raw rating feed and the live ratings it defines.

The live ratings table (latest accepted rating per pair) is what the
ingestion stream maintains; the batch form here computes the same rows in one
pass over the feed, for jobs that summarise the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.operators import feed as feed_ops, received
from ratewise.session import fresh_run_dir
from ratewise.sources.keyed import KeyedTable
from ratewise.sources.tables import read_input

# Noon UTC of 2026-05-04, the default audit point.
DEFAULT_AS_OF_MS = 1777896000000


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "rating_messages")


def _genders(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "member_genders")


def live_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The current rating per (rater, rated) pair."""
    return feed_ops.latest_ratings(_feed(spark, folder))


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed message once."""
    return feed_ops.dedup_messages(_feed(spark, folder)).select(
        "msg_offset", "topic_partition", "msg_key", "msg_value", "msg_ts")


def parse_rating_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed ratings, one per distinct accepted message."""
    return feed_ops.parse_messages(_feed(spark, folder), strict).select(
        "topic_partition", "msg_offset", "from_member_id", "to_member_id", "rating", "msg_ts")


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the distinct messages whose lines are rejected to a rejects table, with the reason, and read it."""
    table = KeyedTable(spark, fresh_run_dir(spark, "rejects"), schemas.REJECTS, schemas.REJECTS_KEYS).create()
    table.upsert(feed_ops.reject_messages(_feed(spark, folder)))
    return table.current()


def unified_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per pair from the ratings file and the live table; the live one counts where both have it."""
    pair = ["from_member_id", "to_member_id"]
    past = (read_input(spark, folder, "rating_history").where("to_member_id is not null and rating is not null")
            .groupBy(*pair).agg(F.max_by("rating", "line_no").alias("past_rating")))
    return (live_ratings(spark, folder).join(past, pair, "full")
            .select(*pair, F.coalesce("rating", "past_rating").alias("rating"), "batch_time", "past_rating"))


def stamp_batch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message with the end of its 2-second batch."""
    msgs = feed_ops.dedup_messages(_feed(spark, folder).select("topic_partition", "msg_offset", "msg_ts"))
    return feed_ops.stamp_batch_time(msgs)


def live_ratings_as_of(spark: SparkSession, folder: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The live table as it stood after the batch ending at ``as_of_ms``."""
    return feed_ops.ratings_as_of(_feed(spark, folder), as_of_ms)


def late_messages(spark: SparkSession, folder: str, delay_ms: int = 10000) -> DataFrame:
    """Messages lagging their partition's progress by more than ``delay_ms``."""
    return feed_ops.late_messages(_feed(spark, folder), delay_ms)


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, accepted and rejected lines per 2-second batch."""
    return feed_ops.batch_row_counts(_feed(spark, folder))


def reject_counts_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per hour and reason with their share of the hour."""
    return feed_ops.reject_counts_by_reason(_feed(spark, folder))


def rating_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs holding each current score, and their share of all pairs."""
    per_value = live_ratings(spark, folder).groupBy("rating").agg(F.count(F.lit(1)).alias("n_pairs"))
    total = per_value.agg(F.sum("n_pairs").alias("_total")).withColumn("_j", F.lit(1))
    return (per_value.withColumn("_j", F.lit(1)).join(total, "_j")
            .select("rating", "n_pairs", (F.col("n_pairs") / F.col("_total")).alias("share")))


def received_totals(spark: SparkSession, folder: str, column: str = "rating") -> DataFrame:
    """Per rated member, the sum of ``column`` over its live rows."""
    return received.received_totals(live_ratings(spark, folder), column)


def received_totals_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Total received score labelled with each stored gender of the member."""
    return received.totals_by_gender(received_totals(spark, folder), _genders(spark, folder))


def gender_count_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Members, least and greatest total received score per gender."""
    return received.gender_count_min_max(received_totals_by_gender(spark, folder))


def received_positions_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Positions within gender by total received score, then member id."""
    return received.positions_by_gender(received_totals_by_gender(spark, folder)).select(
        "gender", "member_id", "total", "pos")


def received_box_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary per gender of total received scores."""
    return received.box_by_gender(received_totals_by_gender(spark, folder))


def received_box_batch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary per gender of summed batch times."""
    totals = received.received_totals(live_ratings(spark, folder), "batch_time")
    return received.box_by_gender(received.totals_by_gender(totals, _genders(spark, folder)))


def mutual_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of members who currently rate each other, once per pair, with both scores.

    Both directions of a pair meet in one aggregation on the unordered pair, so
    the feed is read once and a hot member spreads over many keys.
    """
    a, b = F.col("from_member_id"), F.col("to_member_id")
    both = live_ratings(spark, folder).where(a != b).groupBy(
        F.least(a, b).alias("member_a"), F.greatest(a, b).alias("member_b")).agg(
        F.max(F.when(a < b, F.col("rating"))).alias("rating_ab"),
        F.max(F.when(a > b, F.col("rating"))).alias("rating_ba"), F.max("batch_time").alias("matched_at"))
    return both.where("rating_ab is not null and rating_ba is not null")


def rating_changes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Replaced ratings per hour: how many, how many raised or lowered, and the mean change."""
    return feed_ops.rating_changes_by_hour(_feed(spark, folder))


def rater_sessions(spark: SparkSession, folder: str, gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Per rater, accepted messages, bursts separated by more than ``gap_ms``, and messages per burst."""
    return feed_ops.rater_sessions(_feed(spark, folder), gap_ms)


def approx_received_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-gender summary with sketched quartiles, for very large live tables."""
    return received.approx_box_by_gender(received_totals_by_gender(spark, folder))


# Reference SQL (standard SQL over tables registered under their input names),
# stating what each job above returns; the tests compare the jobs with it.

# Distinct messages with their three parsed fields and the reject reason.
MESSAGES_CTE = """
msgs AS (SELECT DISTINCT msg_offset, topic_partition, msg_key, msg_value, msg_ts FROM rating_messages),
fields AS (
  SELECT *, string_split(msg_value, ',') AS parts FROM msgs),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(parts[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(parts[1], ' ') AS BIGINT) END AS f1,
    CASE WHEN regexp_full_match(parts[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(parts[2], ' ') AS BIGINT) END AS f2,
    CASE WHEN regexp_full_match(parts[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(parts[3], ' ') AS BIGINT) END AS f3
  FROM fields),
classified AS (
  SELECT *,
    CASE WHEN msg_value IS NULL THEN 'null'
         WHEN msg_value = '' THEN 'empty'
         WHEN len(parts) < 3 THEN 'short'
         WHEN f1 IS NULL OR f2 IS NULL OR f3 IS NULL THEN 'bad_number' END AS reason,
    (epoch_ms(msg_ts) - epoch_ms(msg_ts) % 2000) + 2000 AS batch_time
  FROM typed),
accepted AS (
  SELECT topic_partition, msg_offset, f1 AS from_member_id, f2 AS to_member_id, f3 AS rating, msg_ts, batch_time
  FROM classified WHERE reason IS NULL),
live AS (
  SELECT from_member_id, to_member_id,
         arg_max(rating, (msg_offset, topic_partition)) AS rating,
         arg_max(batch_time, (msg_offset, topic_partition)) AS batch_time
  FROM accepted GROUP BY from_member_id, to_member_id),
genders AS (SELECT DISTINCT member_id, gender FROM member_genders WHERE gender IS NOT NULL)
"""

MESSAGE_DEDUP_SQL = """
SELECT DISTINCT msg_offset, topic_partition, msg_key, msg_value, msg_ts FROM rating_messages
"""

PARSE_RATING_LINES_SQL = "WITH " + MESSAGES_CTE + """
SELECT topic_partition, msg_offset, from_member_id, to_member_id, rating, msg_ts FROM accepted
"""

RATING_LINE_REJECTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT topic_partition, msg_offset, msg_key, msg_value, msg_ts, reason FROM classified WHERE reason IS NOT NULL
"""

STAMP_BATCH_TIME_SQL = "WITH " + MESSAGES_CTE + """
SELECT topic_partition, msg_offset, msg_ts, batch_time FROM classified
"""

UNIFIED_RATINGS_SQL = "WITH " + MESSAGES_CTE + """,
past AS (
  SELECT from_member_id, to_member_id, arg_max(rating, line_no) AS past_rating FROM rating_history
  WHERE to_member_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)
SELECT from_member_id, to_member_id, coalesce(rating, past_rating) AS rating, batch_time, past_rating
FROM (SELECT from_member_id, to_member_id, rating, batch_time FROM live) FULL JOIN past USING (from_member_id, to_member_id)
"""

LIVE_RATINGS_SQL = "WITH " + MESSAGES_CTE + """
SELECT from_member_id, to_member_id, rating, batch_time FROM live
"""

LIVE_RATINGS_AS_OF_SQL = "WITH " + MESSAGES_CTE + """
SELECT from_member_id, to_member_id,
       arg_max(rating, (msg_offset, topic_partition)) AS rating,
       arg_max(batch_time, (msg_offset, topic_partition)) AS batch_time
FROM accepted WHERE batch_time <= 1777896000000
GROUP BY from_member_id, to_member_id
"""

LATE_MESSAGES_SQL = """
WITH msgs AS (SELECT DISTINCT topic_partition, msg_offset, msg_ts FROM rating_messages),
prior AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM msgs)
SELECT topic_partition, msg_offset, msg_ts, max_prior_ts, epoch_ms(max_prior_ts) - epoch_ms(msg_ts) AS lag_ms
FROM prior WHERE epoch_ms(max_prior_ts) - epoch_ms(msg_ts) > 10000
"""

BATCH_ROW_COUNTS_SQL = "WITH " + MESSAGES_CTE + """
SELECT batch_time, count(*) AS n_messages, count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM classified GROUP BY batch_time
"""

REJECT_COUNTS_BY_REASON_SQL = "WITH " + MESSAGES_CTE + """,
hours AS (SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS n FROM classified GROUP BY 1)
SELECT c.hour_start, c.reason, c.n_rejects, c.n_rejects / h.n AS share
FROM (SELECT date_trunc('hour', msg_ts) AS hour_start, reason, count(*) AS n_rejects
      FROM classified WHERE reason IS NOT NULL GROUP BY 1, 2) c
JOIN hours h ON c.hour_start = h.hour_start
"""

RATING_VALUE_HISTOGRAM_SQL = "WITH " + MESSAGES_CTE + """
SELECT rating, count(*) AS n_pairs, count(*) / (SELECT count(*) FROM live) AS share FROM live GROUP BY rating
"""

RECEIVED_TOTALS_SQL = "WITH " + MESSAGES_CTE + """
SELECT to_member_id AS member_id, CAST(sum(rating) AS BIGINT) AS total FROM live GROUP BY to_member_id
"""

RECEIVED_TOTALS_BY_GENDER_SQL = "WITH " + MESSAGES_CTE + """,
totals AS (SELECT to_member_id AS member_id, CAST(sum(rating) AS BIGINT) AS total FROM live GROUP BY 1)
SELECT t.member_id, g.gender, t.total FROM totals t JOIN genders g ON t.member_id = g.member_id
"""

GENDER_COUNT_MIN_MAX_SQL = "WITH " + MESSAGES_CTE + """,
totals AS (SELECT to_member_id AS member_id, CAST(sum(rating) AS BIGINT) AS total FROM live GROUP BY 1)
SELECT g.gender, count(*) AS n, min(t.total) AS min_total, max(t.total) AS max_total
FROM totals t JOIN genders g ON t.member_id = g.member_id GROUP BY g.gender
"""

RECEIVED_POSITIONS_BY_GENDER_SQL = "WITH " + MESSAGES_CTE + """,
totals AS (SELECT to_member_id AS member_id, CAST(sum(rating) AS BIGINT) AS total FROM live GROUP BY 1)
SELECT g.gender, t.member_id, t.total,
       row_number() OVER (PARTITION BY g.gender ORDER BY t.total, t.member_id) - 1 AS pos
FROM totals t JOIN genders g ON t.member_id = g.member_id
"""


def _box_sql(column: str) -> str:
    return "WITH " + MESSAGES_CTE + f""",
totals AS (SELECT to_member_id AS member_id, CAST(sum({column}) AS BIGINT) AS total FROM live GROUP BY 1),
pos AS (
  SELECT g.gender, t.total,
         row_number() OVER (PARTITION BY g.gender ORDER BY t.total, t.member_id) - 1 AS pos,
         count(*) OVER (PARTITION BY g.gender) AS n
  FROM totals t JOIN genders g ON t.member_id = g.member_id)
SELECT gender, any_value(n) AS n, min(total) AS min,
       max(total) FILTER (WHERE pos = n // 4) AS q1,
       max(total) FILTER (WHERE pos = n // 2) AS median,
       max(total) FILTER (WHERE pos = (3 * n) // 4) AS q3,
       max(total) AS max
FROM pos GROUP BY gender
"""


RECEIVED_BOX_BY_GENDER_SQL = _box_sql("rating")
RECEIVED_BOX_BATCH_TIME_SQL = _box_sql("batch_time")

MUTUAL_MATCHES_SQL = "WITH " + MESSAGES_CTE + """
SELECT a.from_member_id AS member_a, a.to_member_id AS member_b, a.rating AS rating_ab, b.rating AS rating_ba,
       greatest(a.batch_time, b.batch_time) AS matched_at
FROM live a JOIN live b ON a.from_member_id = b.to_member_id AND a.to_member_id = b.from_member_id
WHERE a.from_member_id < a.to_member_id
"""

RATING_CHANGES_BY_HOUR_SQL = "WITH " + MESSAGES_CTE + """,
ordered AS (
  SELECT msg_ts, rating,
         lag(rating) OVER (PARTITION BY from_member_id, to_member_id ORDER BY msg_offset, topic_partition) AS prev
  FROM accepted)
SELECT date_trunc('hour', msg_ts) AS hour_start, count(*) AS n_changes,
       count(*) FILTER (WHERE rating > prev) AS n_raised, count(*) FILTER (WHERE rating < prev) AS n_lowered,
       avg(abs(rating - prev)) AS avg_abs_change
FROM ordered WHERE prev IS NOT NULL GROUP BY 1
"""

RATER_SESSIONS_SQL = "WITH " + MESSAGES_CTE + """,
ordered AS (
  SELECT from_member_id, epoch_ms(msg_ts) AS ms,
         lag(epoch_ms(msg_ts)) OVER (PARTITION BY from_member_id ORDER BY epoch_ms(msg_ts)) AS prev
  FROM accepted)
SELECT from_member_id, count(*) AS n_messages,
       count(*) FILTER (WHERE prev IS NULL OR ms - prev > 1800000) AS n_sessions,
       count(*) / count(*) FILTER (WHERE prev IS NULL OR ms - prev > 1800000) AS messages_per_session
FROM ordered GROUP BY from_member_id
"""
