"""Matches, reported live: a member answers another's rating soon after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratewise.operators import feed as feed_ops
from ratewise.sources.keyed import KeyedTable

MATCHES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("from_member_id", T.LongType()),
    T.StructField("to_member_id", T.LongType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("answered_at", T.TimestampType()),
    # Greatest for the earliest answer, which is the one that a match keeps.
    T.StructField("earliness", T.LongType()),
])


RATINGS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("from_member_id", T.LongType()),
    T.StructField("to_member_id", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
])


def match_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder.rstrip('/')}/matches", MATCHES, ("topic_partition", "msg_offset"), ("earliness",)).create()


def recent_ratings(table: KeyedTable, within_minutes: int = 30, watermark: str = "7 hours") -> KeyedTable:
    """The ratings that can still be part of a new match, stored beside the table of matches.

    The watermark follows the newest rating. Each rewrite drops what lies so far behind it that no answer can come.
    """
    def trim(rows: DataFrame) -> DataFrame:
        newest = rows.agg(F.max("msg_ts").alias("_newest"))
        gone = F.expr(f"_newest - INTERVAL {watermark} - INTERVAL {within_minutes} MINUTES")
        return rows.crossJoin(F.broadcast(newest)).where(F.col("msg_ts") >= gone).drop("_newest")

    return KeyedTable(table.spark, f"{table.first_location}_recent", RATINGS, ("topic_partition", "msg_offset"),
                      rewrite_every=table.rewrite_every, trim=trim).create()


def answered_ratings(ratings: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Each rating that the rated member answered in time, with the earliest answer.

    Few pairs of members have rated each other, so the others are left out first. The rest is put in
    order once: going back in time, the last answer seen is the earliest after a rating. Time
    is cut into spans, in which a rating meets the answers of its own span and the next, so that a
    pair with very many ratings is spread over many tasks.
    """
    a, b = F.col("from_member_id"), F.col("to_member_id")
    up = a < b
    rows = ratings.where(a != b).select("*", F.least(a, b).alias("_low"), F.greatest(a, b).alias("_high"), up.alias("_up"))
    mutual = rows.groupBy("_low", "_high").agg(F.min("_up").alias("_all"), F.max("_up").alias("_any")).where(
        F.col("_any") & ~F.col("_all")).select("_low", "_high")
    at, width = F.unix_micros("msg_ts"), within_minutes * 60_000_000
    span = F.floor(at / width)
    placed = (rows.join(mutual, ["_low", "_high"]).withColumn("_at", at)
              .select("*", F.posexplode(F.array(span, span - 1)).alias("_as_answer", "_span")))
    later = Window.partitionBy("_low", "_high", "_span").orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("_up"), F.min(F.when(~F.col("_up"), F.col("_at"))).over(later)).otherwise(
        F.min(F.when(F.col("_up"), F.col("_at"))).over(later))
    found = placed.withColumn("_answer", answer).where((F.col("_as_answer") == 0) & (F.col("_answer") - F.col("_at") <= width))
    return found.select("topic_partition", "msg_offset", "from_member_id", "to_member_id", F.col("msg_ts").alias("rated_at"),
                        F.timestamp_micros("_answer").alias("answered_at"), (-F.col("_answer")).alias("earliness"))


def write_batch(batch: DataFrame, batch_id: int, table: KeyedTable, recent: KeyedTable, within_minutes: int = 30) -> None:
    """Store one micro-batch's ratings, then the matches among them and the recent ones.

    Only ratings near the batch's own times can be part of a new match.
    """
    ratings = feed_ops.accepted(feed_ops.classify(batch)).where("from_member_id <> to_member_id")
    seen, at, width = Observation(), F.unix_micros("msg_ts"), within_minutes * 60_000_000
    # A copy of a message has the same key and the same matches, so copies may stay.
    recent.upsert(ratings.observe(seen, F.min(at).alias("first"), F.max(at).alias("last")), batch_id, distinct_keys=True)
    first, last = seen.get["first"], seen.get["last"]
    if first is None:
        return
    near = recent.stored_rows(batch_id).where(F.col("msg_ts").between(
        F.timestamp_micros(F.lit(first - width)), F.timestamp_micros(F.lit(last + width))))
    table.upsert(answered_ratings(near.select(*RATINGS.names), within_minutes), batch_id)


def start_matches(feed: DataFrame, table: KeyedTable, checkpoint: str, within_minutes: int = 30,
                  watermark: str = "7 hours", interval_ms: int = 2000, trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per answered rating, with its earliest answer.

    Copies of messages, further answers and replayed batches meet the same key, so none adds a match.
    """
    recent = recent_ratings(table, within_minutes, watermark)
    return (feed.writeStream.foreachBatch(lambda df, i: write_batch(df, i, table, recent, within_minutes))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{interval_ms} milliseconds"})).start())


def matches(table: KeyedTable) -> DataFrame:
    return table.current().drop("earliness")
