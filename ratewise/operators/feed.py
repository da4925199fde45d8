"""Jobs over the raw rating feed (topic_partition, msg_offset, msg_key, msg_value, msg_ts).

A message is named by (topic_partition, msg_offset); a redelivered message
appears again with identical columns. Jobs that count messages deduplicate on
that pair first. Jobs that keep the latest rating per pair do not need to: the
per-key maximum is the same with or without copies, so they skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import lines
from ratewise.operators.keys import latest_by_position
from ratewise.operators.positions import DEFAULT_BUCKET_BITS

MESSAGE_KEY = ("topic_partition", "msg_offset")


def dedup_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset); copies are identical, so any is kept."""
    return feed.dropDuplicates(list(MESSAGE_KEY))


def classify(feed: DataFrame) -> DataFrame:
    """Add the three parsed fields and ``reason`` (null for an accepted line)."""
    parsed = lines.parsed_fields(F.col("msg_value"))
    with_fields = feed.select("*", *parsed)
    reason = lines.reject_reason(F.col("msg_value"), [F.col(c) for c in lines.FIELDS])
    return with_fields.withColumn("reason", reason)


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted messages as typed ratings."""
    return classified.where(F.col("reason").isNull()).select(
        "topic_partition", "msg_offset", *lines.FIELDS, "msg_ts")


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages, stored columns unchanged, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "msg_key", "msg_value", "msg_ts", "reason")


def parse_messages(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Typed ratings, one per distinct accepted message.

    Lines are parsed before copies are dropped: copies parse alike, and the
    shuffle then carries three numbers per message instead of the raw line,
    whose trailing fields can run to thousands of characters.

    ``strict`` fails the job on the first rejected line instead of dropping it.
    """
    classified = classify(feed)
    if strict:
        classified = classified.where(F.assert_true(
            F.col("reason").isNull(), "rejected feed line in strict mode").isNull())
    # Dropping copies first also computes each parsed field once: a filter
    # above the deduplication cannot be pushed below it and re-evaluated. All
    # columns are of fixed width, which lets it hash instead of sort.
    kept = classified.select("topic_partition", "msg_offset", *lines.FIELDS, "msg_ts",
                             F.col("reason").isNull().alias("_accepted"))
    return dedup_messages(kept).where("_accepted").drop("_accepted")


def reject_messages(feed: DataFrame) -> DataFrame:
    """Quarantine rows: one per distinct message whose line is rejected.

    Only rejected rows reach the deduplication shuffle, so raw lines are
    shuffled for the few messages that need them.
    """
    return dedup_messages(rejected(classify(feed)))


def classified_messages(feed: DataFrame) -> DataFrame:
    """(topic_partition, msg_offset, msg_ts, reason), one row per distinct message.

    The reason travels as a number: with text among the columns, copies would be dropped by sorting.
    """
    reasons = F.array(*[F.lit(x) for x in lines.REASONS])
    number = F.array_position(reasons, F.col("reason")).alias("_reason")
    distinct = dedup_messages(classify(feed).select("topic_partition", "msg_offset", "msg_ts", number))
    return distinct.select("topic_partition", "msg_offset", "msg_ts",
                           F.get(reasons, F.col("_reason").cast("int") - 1).alias("reason"))


def stamp_batch_time(df: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Add ``batch_time``, the end of the micro-batch interval the message arrived in."""
    return df.withColumn("batch_time", lines.batch_end_ms(F.col("msg_ts"), interval_ms))


def latest_ratings(feed: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """The live ratings table computed in one pass: latest accepted rating per pair.

    The latest message is the one with the greatest msg_offset, then the
    greater topic_partition. Copies of a message collapse in the per-pair
    maximum, so no separate deduplication shuffle is needed.
    """
    rows = stamp_batch_time(classify(feed), interval_ms)
    return latest_by_position(rows, ("from_member_id", "to_member_id"), "msg_offset", "topic_partition",
                              ("rating", "batch_time"), include=F.col("reason").isNull())


def ratings_as_of(feed: DataFrame, as_of_ms: int, interval_ms: int = 2000) -> DataFrame:
    """The live ratings table as it stood after the batch ending at ``as_of_ms``.

    batch_time <= as_of_ms holds exactly when msg_ts is before the start of the
    interval that ends after as_of_ms, so the cut is a plain timestamp filter
    that reaches the Parquet scan.
    """
    cutoff_ms = as_of_ms - as_of_ms % interval_ms
    cut = feed.where(F.col("msg_ts") < F.timestamp_millis(F.lit(cutoff_ms)))
    return latest_ratings(cut, interval_ms)


def late_messages(feed: DataFrame, delay_ms: int = 10000,
                  bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Messages whose time lags the greatest earlier time of their partition by more than ``delay_ms``.

    The running maximum over offsets is computed in offset ranges: the maximum
    of every earlier range comes from a small per-range table, and only rows
    inside one range are sorted together. A hot partition is therefore spread
    over many tasks instead of one. Copies don't change a range's maximum.
    """
    arrived = feed.select("topic_partition", "msg_offset", "msg_ts", F.shiftright("msg_offset", bucket_bits).alias("_range"))
    msgs = dedup_messages(arrived)
    per_range = arrived.groupBy("topic_partition", "_range").agg(F.max("msg_ts").alias("_range_max"))
    earlier = Window.partitionBy("topic_partition").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    prior_ranges = per_range.select("topic_partition", "_range",
                                    F.max("_range_max").over(earlier).alias("_prior_ranges"))
    within = Window.partitionBy("topic_partition", "_range").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    with_prior = msgs.withColumn("_prior_in_range", F.max("msg_ts").over(within)).join(
        prior_ranges, ["topic_partition", "_range"])
    max_prior = F.greatest("_prior_in_range", "_prior_ranges")
    lag = F.unix_millis(F.col("max_prior_ts")) - F.unix_millis(F.col("msg_ts"))
    return (with_prior.select("topic_partition", "msg_offset", "msg_ts", max_prior.alias("max_prior_ts"))
            .where(F.col("max_prior_ts").isNotNull())
            .withColumn("lag_ms", lag)
            .where(F.col("lag_ms") > delay_ms))


def batch_row_counts(feed: DataFrame, interval_ms: int = 2000) -> DataFrame:
    """Messages, accepted and rejected lines per micro-batch interval."""
    msgs = stamp_batch_time(classified_messages(feed), interval_ms)
    ok = F.col("reason").isNull()
    return msgs.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(ok).alias("n_accepted"),
        F.count_if(~ok).alias("n_rejected"))


def hour_of(column: str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    ms = F.unix_millis(column)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def reject_counts_by_reason(feed: DataFrame) -> DataFrame:
    """Rejected lines per hour and reason, with their share of the hour's messages."""
    msgs = classified_messages(feed).withColumn("hour_start", hour_of("msg_ts"))
    per_reason = msgs.groupBy("hour_start", "reason").agg(F.count(F.lit(1)).alias("n"))
    hour = Window.partitionBy("hour_start")
    return (per_reason.withColumn("_hour_total", F.sum("n").over(hour))
            .where(F.col("reason").isNotNull())
            .select("hour_start", "reason", F.col("n").alias("n_rejects"),
                    (F.col("n") / F.col("_hour_total")).alias("share")))


def rating_changes_by_hour(feed: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Per hour, how many accepted ratings replaced an earlier rating of the same pair, and by how much.

    A message replaces the pair's previous message in (msg_offset,
    topic_partition) order. The previous score is found in offset ranges, as
    in ``late_messages``: the last score of every earlier range of the pair
    comes from a small per-range table, and only rows inside one range are
    sorted together, so even a pair rated millions of times is spread over
    many tasks.
    """
    pair = ["from_member_id", "to_member_id"]
    in_range = F.shiftright("msg_offset", bucket_bits)
    rows = parse_messages(feed).withColumn("_range", in_range)
    last_in_range = latest_by_position(classify(feed).withColumn("_range", in_range), (*pair, "_range"), "msg_offset",
                                       "topic_partition", ("rating",), include=F.col("reason").isNull()
                                       ).withColumnRenamed("rating", "_last")
    earlier = Window.partitionBy(*pair).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before_range = last_in_range.select(
        *pair, "_range", F.last("_last").over(earlier).alias("_before_range"))
    within = Window.partitionBy(*pair, "_range").orderBy("msg_offset", "topic_partition")
    with_prev = rows.withColumn("_prev_in_range", F.lag("rating").over(within)).join(
        before_range, [*pair, "_range"])
    prev = F.coalesce("_prev_in_range", "_before_range")
    changes = with_prev.select(hour_of("msg_ts").alias("hour_start"), "rating",
                               prev.alias("_prev")).where(F.col("_prev").isNotNull())
    delta = F.col("rating") - F.col("_prev")
    return changes.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count_if(delta > 0).alias("n_raised"),
        F.count_if(delta < 0).alias("n_lowered"),
        F.avg(F.abs(delta)).alias("avg_abs_change"))


def rater_sessions(feed: DataFrame, gap_ms: int = 30 * 60 * 1000, range_bits: int = 20) -> DataFrame:
    """Per rater, accepted messages and the bursts they form.

    A burst (session) starts at a rater's first message and at every message
    more than ``gap_ms`` after the rater's previous one in time. Time is cut into
    ranges of 2^range_bits milliseconds (about 17 minutes), or fewer where the gap is
    shorter, so a burst can only start with the first message of a range. Each range is
    summed up as it is shuffled, and only these few rows per rater are put in order,
    however much the rater sends.
    """
    bits = max(min(range_bits, gap_ms.bit_length() - 1), 0)
    # Rejected messages have no time here, which leaves one column less to hold while copies are dropped.
    sent = F.when(F.col("reason").isNull(), F.unix_millis("msg_ts")).alias("_ms")
    messages = dedup_messages(classify(feed).select(*MESSAGE_KEY, "from_member_id", sent)).where("_ms is not null")
    ranges = (messages.groupBy("from_member_id", F.shiftright("_ms", bits).alias("_range"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_ms").alias("_first"), F.max("_ms").alias("_last")))
    previous = F.lag("_last").over(Window.partitionBy("from_member_id").orderBy("_range"))
    starts = F.col("_before").isNull() | (F.col("_first") - F.col("_before") > gap_ms)
    return (ranges.withColumn("_before", previous).groupBy("from_member_id")
            .agg(F.sum("_n").alias("n_messages"), F.count_if(starts).alias("n_sessions"))
            .withColumn("messages_per_session", F.col("n_messages") / F.col("n_sessions")))
