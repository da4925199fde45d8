"""Declared schemas of the inputs and of the keyed output tables.

Inputs are always read with these schemas, so no job pays for schema
inference and a changed file fails loudly instead of silently re-typing.
"""

from pyspark.sql import types as T

# The rating feed as read from the keyed message log.
FEED = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

# The static file of past dating ratings.
HISTORY = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("from_member_id", T.LongType()),
    T.StructField("to_member_id", T.LongType()),
    T.StructField("rating", T.LongType()),
])

# Scores that members gave to profiles suggested to them; a greater id is a later suggestion.
SUGGESTIONS = T.StructType([
    T.StructField("suggestion_id", T.LongType()),
    T.StructField("from_member_id", T.LongType()),
    T.StructField("to_member_id", T.LongType()),
    T.StructField("rating", T.LongType()),
])

# The member reference file.
GENDERS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("gender", T.StringType()),
])

# The movie list.
MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

# Viewers' movie scores; the score is kept as text on input.
MOVIE_SCORES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("rated_at", T.LongType()),
])

INPUTS = {
    "rating_messages": FEED,
    "rating_history": HISTORY,
    "member_genders": GENDERS,
    "suggestion_ratings": SUGGESTIONS,
    "movie_catalog": MOVIES,
    "movie_scores": MOVIE_SCORES,
}

# Keyed live ratings table: one current row per (rater, rated) pair. The
# message position is stored so that later writes can be ordered against it.
LIVE_RATINGS = T.StructType([
    T.StructField("from_member_id", T.LongType()),
    T.StructField("to_member_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
])
LIVE_RATINGS_KEYS = ("from_member_id", "to_member_id")
LIVE_RATINGS_ORDER = ("msg_offset", "topic_partition")

# Quarantined feed messages.
REJECTS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])
REJECTS_KEYS = ("topic_partition", "msg_offset")

# Messages per micro-batch interval.
BATCH_COUNTS = T.StructType([
    T.StructField("batch_time", T.LongType()),
    T.StructField("n_messages", T.LongType()),
    T.StructField("n_accepted", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])

MOVIES_TABLE = MOVIES
MOVIES_KEYS = ("movie_id",)

MOVIES_WITH_RATINGS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("genres", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("rated_at", T.LongType()),
])
MOVIES_WITH_RATINGS_KEYS = ("movie_id", "user_id")
MOVIES_WITH_RATINGS_ORDER = ("rated_at", "rating")

MOVIE_AVERAGES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("avg_rating", T.FloatType()),
    T.StructField("max_rating", T.FloatType()),
    T.StructField("genres", T.StringType()),
    T.StructField("title", T.StringType()),
])

MOVIE_RATING_LISTS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("ratings", T.ArrayType(T.DoubleType())),
])
