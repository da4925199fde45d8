"""Properties: parsing undoes formatting, upserts ignore batch boundaries and
repeats, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.functions import lines
from ratewise.operators import feed as feed_ops
from ratewise.operators.positions import group_positions
from ratewise.sources.keyed import KeyedTable
from ratewise.sources.tables import read_input
from tests.compare import normalized

INT64 = st.integers(min_value=-(2**63), max_value=2**63 - 1)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(INT64, INT64, INT64), min_size=1, max_size=40))
def test_parse_undoes_format(spark, triples):
    df = spark.createDataFrame(triples, "f long, t long, r long")
    line = lines.format_line(F.col("f"), F.col("t"), F.col("r"))
    back = df.select(*lines.parsed_fields(line)).collect()
    assert sorted(tuple(r) for r in back) == sorted(triples)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(1, 10)), min_size=1, max_size=30),
       st.lists(st.integers(1, 10), min_size=1, max_size=6), st.integers(0, 5))
def test_upsert_ignores_batch_boundaries_and_replays(spark, tmp_path_factory, ratings, cuts, replay):
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(i, 0, str(f), f"{f},{t},{r}", t0 + dt.timedelta(seconds=i)) for i, (f, t, r) in enumerate(ratings)]
    feed = spark.createDataFrame(rows, schemas.FEED)
    want = normalized(feed_ops.latest_ratings(feed).collect())
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("live")), schemas.LIVE_RATINGS, schemas.LIVE_RATINGS_KEYS,
                       schemas.LIVE_RATINGS_ORDER, message_position=True).create()
    start, version, batches = 0, 0, []
    while start < len(rows):
        size = cuts[version % len(cuts)]
        batches.append(rows[start:start + size])
        start += size
        version += 1
    for v, batch in enumerate(batches):
        part = spark.createDataFrame(batch, schemas.FEED)
        table.upsert(feed_ops.stamp_batch_time(feed_ops.accepted(feed_ops.classify(part))), version=v)
    again = min(replay, len(batches) - 1)
    part = spark.createDataFrame(batches[again], schemas.FEED)
    table.upsert(feed_ops.stamp_batch_time(feed_ops.accepted(feed_ops.classify(part))), version=again)
    got = table.current().select("from_member_id", "to_member_id", "rating", "batch_time")
    assert normalized(got.collect()) == want


def test_results_survive_repartitioning(spark, sf0001):
    feed = read_input(spark, sf0001, "rating_messages")
    a = normalized(feed_ops.latest_ratings(feed).collect())
    b = normalized(feed_ops.latest_ratings(feed.repartition(11)).collect())
    assert a == b
    totals = feed_ops.latest_ratings(feed).groupBy(F.col("to_member_id").alias("member_id"), F.lit("g").alias("g")).agg(
        F.sum("rating").alias("total"))
    p1 = normalized(group_positions(totals, ["g"], "total", "member_id").collect())
    p2 = normalized(group_positions(totals.repartition(7), ["g"], "total", "member_id").collect())
    assert p1 == p2
