"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from ratewise.operators import activity, feed as feed_ops
from ratewise.plans import feed as feed_plans
from ratewise.sources.tables import read_input


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_cut_reaches_the_scan(spark, sf0001):
    text = plan(feed_plans.live_ratings_as_of(spark, sf0001))
    assert "LessThan(msg_ts," in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(activity.ratings_per_rater(read_input(spark, sf0001, "rating_history")))
    assert "ReadSchema: struct<from_member_id:bigint,to_member_id:bigint>" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf0001):
    df = activity.top_raters_by_gender(read_input(spark, sf0001, "rating_history"),
                                       read_input(spark, sf0001, "member_genders"), 10)
    assert "WindowGroupLimit" in plan(df)


def test_live_table_reduction_is_a_hash_aggregate_without_python(spark, sf0001):
    text = plan(feed_ops.latest_ratings(read_input(spark, sf0001, "rating_messages")))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_parsing_stays_in_the_jvm(spark, sf0001):
    text = plan(feed_plans.parse_rating_lines(spark, sf0001))
    assert "Python" not in text and "ArrowEval" not in text


def test_copies_of_messages_are_dropped_by_hashing(spark, sf0001):
    for job in (feed_plans.parse_rating_lines, feed_plans.batch_row_counts, feed_plans.late_messages):
        assert "SortAggregate" not in plan(job(spark, sf0001))


def test_matches_read_the_feed_once(spark, sf0001):
    assert plan(feed_plans.mutual_matches(spark, sf0001)).count("FileScan") == 1


def test_sessions_follow_from_sums_without_a_join(spark, sf0001):
    assert "Join" not in plan(feed_plans.rater_sessions(spark, sf0001))
