"""Hand-made cases for the rules the jobs follow, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise import schemas
from ratewise.functions import lines
from ratewise.operators import activity, feed as feed_ops, graph, received
from ratewise.operators.positions import dense_index, group_positions
from ratewise.sources.keyed import KeyedTable

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def feed_rows(spark, values, start=0, partition=0, step_ms=100):
    rows = [(start + i, partition, v.split(",")[0] if v else v, v, T0 + dt.timedelta(milliseconds=step_ms * (start + i)))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.FEED)


def test_accepted_lines(spark):
    df = feed_ops.parse_messages(feed_rows(spark, ["1, 2 ,3", "1,2,3,extra", "+7,-8,0", " 4,5,6 , ,"]))
    got = sorted((r.from_member_id, r.to_member_id, r.rating) for r in df.collect())
    assert got == [(1, 2, 3), (1, 2, 3), (4, 5, 6), (7, -8, 0)]


def test_rejected_lines_and_reasons(spark):
    # Made-up malformed feed lines, one per rule.
    values = ["1,2", "a,2,3", "1,2,3.5", "1,2,99999999999999999999", "", None, "1\t,2,3", "1;2;3",
              "١,2,3", "1,,3", "1,2,3\n"]
    df = feed_ops.reject_messages(feed_rows(spark, values))
    got = {r.msg_offset: r.reason for r in df.collect()}
    assert got == {0: "short", 1: "bad_number", 2: "bad_number", 3: "bad_number", 4: "empty", 5: "null",
                   6: "bad_number", 7: "short", 8: "bad_number", 9: "bad_number", 10: "bad_number"}


def test_strict_mode_fails_on_a_bad_line(spark):
    with pytest.raises(Exception):
        feed_ops.parse_messages(feed_rows(spark, ["1,2,3", "x"]), strict=True).collect()
    assert feed_ops.parse_messages(feed_rows(spark, ["1,2,3"]), strict=True).count() == 1


def test_batch_end_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=m),)
                                for m in (0, 1999, 2000, 3999)], "ts timestamp")
    got = [r[0] for r in df.select(lines.batch_end_ms(F.col("ts"))).collect()]
    assert got == [2000, 2000, 4000, 4000]


def test_format_then_parse_round_trip(spark):
    rows = [(7, 42, 9), (-1, 0, 10), (2**62, -(2**62), 0)]
    df = spark.createDataFrame(rows, "f long, t long, r long").select(
        lines.format_line(F.col("f"), F.col("t"), F.col("r")).alias("v"))
    assert [r.v for r in df.collect()][0] == "7,42,9"
    back = df.select(*lines.parsed_fields(F.col("v"))).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_latest_rating_wins_whatever_the_batches(spark, tmp_path):
    values = ["1,2,5", "1,3,4", "1,2,3"]
    for cut in ([3], [1, 2], [2, 1], [1, 1, 1]):
        table = KeyedTable(spark, str(tmp_path / f"t{len(cut)}{cut[0]}"), schemas.LIVE_RATINGS,
                           schemas.LIVE_RATINGS_KEYS, schemas.LIVE_RATINGS_ORDER).create()
        start = 0
        for version, size in enumerate(cut):
            batch = feed_rows(spark, values[start:start + size], start=start)
            rows = feed_ops.stamp_batch_time(feed_ops.accepted(feed_ops.classify(batch)))
            table.upsert(rows, version=version)
            table.upsert(rows, version=version)  # a replayed batch changes nothing
            start += size
        got = sorted((r.from_member_id, r.to_member_id, r.rating) for r in table.current().collect())
        assert got == [(1, 2, 3), (1, 3, 4)], cut


def test_keyed_write_rejects_null_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "m"), schemas.MOVIES, schemas.MOVIES_KEYS).create()
    with pytest.raises(Exception):
        table.upsert(spark.createDataFrame([(None, "x", "y")], schemas.MOVIES))


def _labelled(spark, totals):
    return spark.createDataFrame([(i, "F", t) for i, t in enumerate(totals)], "member_id long, gender string, total long")


@pytest.mark.parametrize("totals,expected", [
    ([10, 20, 30, 40], (4, 10, 20, 30, 40, 40)),
    ([40, 10, 30, 20], (4, 10, 20, 30, 40, 40)),
    ([5], (1, 5, 5, 5, 5, 5)),
    ([5, 9], (2, 5, 5, 9, 9, 9)),
])
def test_box_quartiles_by_position(spark, totals, expected):
    row = received.box_by_gender(_labelled(spark, totals)).collect()[0]
    assert tuple(row)[1:] == expected


def _ranks(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.id: r.rank for r in graph.pagerank(spark, df).collect()}


def test_pagerank_chain(spark):
    got = _ranks(spark, [(1, 2), (2, 3)])
    assert got == pytest.approx({1: 0.15, 2: 0.2775, 3: 0.385875})


def test_pagerank_parallel_edges(spark):
    got = _ranks(spark, [(1, 2), (1, 2), (1, 3)])
    assert got == pytest.approx({1: 0.15, 2: 0.235, 3: 0.1925})


def test_pagerank_iteration_cap_raises(spark):
    df = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    with pytest.raises(graph.PageRankNotConverged):
        graph.pagerank(spark, df, max_iter=3)


def test_missing_gender_keeps_vertex_but_leaves_gender_lists(spark):
    history = spark.createDataFrame([(0, 1, 9, 5)], schemas.HISTORY)
    genders = spark.createDataFrame([(1, "F")], schemas.GENDERS)
    edges = history.selectExpr("from_member_id AS src", "to_member_id AS dst")
    vertices = {r.id: r.gender for r in graph.graph_vertices(edges, genders).collect()}
    assert vertices == {1: "F", 9: None}
    ranks = graph.pagerank(spark, edges)
    assert {r.id for r in ranks.collect()} == {1, 9}
    top = graph.top_ranks_by_gender(ranks, genders, 10).collect()
    assert [(r.gender, r.id) for r in top] == [("F", 1)]


def test_top_k_ties_by_smaller_id(spark):
    history = spark.createDataFrame([(i, u, 100 + i, 5) for i, u in enumerate([3, 1, 2])], schemas.HISTORY)
    got = [(r.pos, r.from_member_id) for r in activity.top_raters(history, 2).collect()]
    assert sorted(got) == [(0, 1), (1, 2)]


def test_dense_index_over_small_buckets(spark):
    keys = [3, 17, 18, 19, 100, 101, 5000, -7, 64, 65]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.idx for r in dense_index(df, "k", bucket_bits=2).collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_group_positions_with_heavy_ties(spark):
    rows = [(g, i, (i * 7) % 5 if i % 3 else 2) for g in ("a", "b") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {(r.g, r.id): r.pos for r in group_positions(df, ["g"], "v", "id").collect()}
    for g in ("a", "b"):
        ordered = sorted((v, i) for gg, i, v in rows if gg == g)
        assert [got[(g, i)] for _, i in ordered] == list(range(len(ordered)))


def test_late_messages_across_offset_ranges(spark):
    ms = [0, 50_000, 1_000, 60_000, 70_000, 30_000, 80_000, 79_000, 10_000]
    rows = [(i, 0, "k", "1,2,3", T0 + dt.timedelta(milliseconds=m)) for i, m in enumerate(ms)]
    df = spark.createDataFrame(rows, schemas.FEED)
    got = {r.msg_offset: r.lag_ms for r in feed_ops.late_messages(df, 10_000, bucket_bits=1).collect()}
    want = {}
    for i, m in enumerate(ms):
        prior = max(ms[:i], default=None)
        if prior is not None and m < prior - 10_000:
            want[i] = prior - m
    assert got == want


def test_generated_ratings_are_repeatable_and_in_range(spark):
    from ratewise.sources.generator import generate_ratings
    a = generate_ratings(spark, 5000, seed=3, partitions=3).collect()
    b = generate_ratings(spark, 5000, seed=3, partitions=7).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert all(0 <= r.from_member_id < 10000 and 0 <= r.to_member_id < 10000 and 0 <= r.rating < 10 for r in a)
    assert len({r.rating for r in a}) == 10


def test_pagerank_same_with_split_raters_and_shuffled_senders(spark, sf0001):
    from ratewise.sources.tables import read_input
    edges = read_input(spark, sf0001, "rating_history").where("to_member_id IS NOT NULL").selectExpr(
        "from_member_id AS src", "to_member_id AS dst")
    whole = {r.id: r.rank for r in graph.pagerank(spark, edges).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        split = {r.id: r.rank for r in graph.pagerank(spark, edges, edges_per_part=20).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert split == pytest.approx(whole, rel=1e-12)


def test_columns_bind_by_name_on_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "live"), schemas.LIVE_RATINGS, schemas.LIVE_RATINGS_KEYS,
                       schemas.LIVE_RATINGS_ORDER, message_position=True).create()
    first = spark.createDataFrame([(1, 2, 7, 4000, 0, 0)],
                                  "from_member_id long, to_member_id long, rating long, batch_time long, "
                                  "msg_offset long, topic_partition int")
    second = first.select("batch_time", "msg_offset", "topic_partition", "rating", "to_member_id", "from_member_id")
    table.upsert(first, version=0)
    table.upsert(second, version=1)
    rows = [tuple(r) for r in table.current().collect()]
    assert rows == [(1, 2, 7, 4000, 0, 0)]


def test_keyed_table_in_the_catalog(spark, tmp_path):
    name = "movies_" + tmp_path.name.replace("-", "_")
    table = KeyedTable(spark, str(tmp_path / "movies"), schemas.MOVIES, schemas.MOVIES_KEYS, name=name).create()
    table.create()  # creating again changes nothing
    table.upsert(spark.createDataFrame([(19, 'Heat, "The"', "Drama"), (20, "x", "y")], schemas.MOVIES))
    table.upsert(spark.createDataFrame([(19, "Heat (1995)", "Drama|Crime")], schemas.MOVIES))
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["primary_key"] == "movie_id"
    assert spark.sql(f"SELECT count(*) FROM {name}").collect()[0][0] == 3  # every stored version
    current = {r.movie_id: r.title for r in table.current().collect()}
    assert current == {19: "Heat (1995)", 20: "x"}


def test_rating_changes_across_offset_ranges(spark):
    # Made-up re-ratings of two pairs, spread over offsets so that small ranges split them.
    scores = [(1, 2, 5), (1, 2, 7), (3, 4, 2), (1, 2, 7), (1, 2, 3), (3, 4, 9), (1, 2, 8), (3, 4, 9)]
    rows = [(i * 3, 0, str(f), f"{f},{t},{r}", T0 + dt.timedelta(minutes=40 * i)) for i, (f, t, r) in enumerate(scores)]
    df = spark.createDataFrame(rows, schemas.FEED)
    got = {r.hour_start.replace(tzinfo=UTC) if r.hour_start.tzinfo is None else r.hour_start:
           (r.n_changes, r.n_raised, r.n_lowered, r.avg_abs_change)
           for r in feed_ops.rating_changes_by_hour(df, bucket_bits=2).collect()}
    want: dict = {}
    last: dict = {}
    for i, (f, t, r) in enumerate(scores):
        if (f, t) in last:
            hour = (T0 + dt.timedelta(minutes=40 * i)).replace(minute=0)
            n, up, down, total = want.get(hour, (0, 0, 0, 0))
            prev = last[(f, t)]
            want[hour] = (n + 1, up + (r > prev), down + (r < prev), total + abs(r - prev))
        last[(f, t)] = r
    assert got == {h: (n, up, down, total / n) for h, (n, up, down, total) in want.items()}


def test_rater_sessions_across_time_ranges(spark):
    # Made-up send times (seconds) of two raters; 30-minute gaps split bursts.
    times = {1: [0, 60, 4000, 4100, 9000, 9001, 20000], 2: [100, 100, 7000]}
    rows, offset = [], 0
    for rater, secs in times.items():
        for s in secs:
            rows.append((offset, 0, str(rater), f"{rater},9,5", T0 + dt.timedelta(seconds=s)))
            offset += 1
    df = spark.createDataFrame(rows, schemas.FEED)
    got = {r.from_member_id: (r.n_messages, r.n_sessions)
           for r in feed_ops.rater_sessions(df, gap_ms=1800 * 1000, range_bits=21).collect()}
    assert got == {1: (7, 4), 2: (3, 2)}


def test_hours_are_utc_in_a_half_hour_time_zone(spark, sf0001):
    counts = {}
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = feed_ops.reject_counts_by_reason(spark.read.parquet(f"{sf0001}/rating_messages.parquet"))
            counts[zone] = {(r.ms, r.reason): r.n_rejects
                            for r in rows.selectExpr("unix_millis(hour_start) as ms", "reason", "n_rejects").collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert counts["UTC"] == counts["Asia/Kolkata"]
    assert all(ms % 3_600_000 == 0 for ms, _ in counts["UTC"])
