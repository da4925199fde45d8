"""Expected rows written out by hand for small tables made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from ratewise import schemas
from ratewise.plans import dating, feed

NOON = dt.datetime(2026, 5, 4, 12, 0, tzinfo=dt.timezone.utc)


def _at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


TABLES = {
    "rating_messages": [
        (0, 0, "1", "1,2,7", _at(0)), (0, 0, "1", "1,2,7", _at(0)),  # redelivered
        (1, 0, "1", "1,2,3", _at(1)), (2, 0, "2", "2,1,9", _at(2)), (3, 0, "2", "2,1", _at(3.999)),
        (4, 0, "3", "3,3,5", _at(4)), (5, 0, "1", "1,4,5", _at(3600)), (6, 0, None, None, _at(3601)),
        (0, 1, "4", "4,x,5", _at(3602)), (1, 1, "4", "4,y,5", _at(3603)), (1, 1, "4", "4,y,5", _at(3603))],
    "rating_history": [
        (1, 1, 2, 4), (2, 1, 2, 8), (3, 2, 1, 5), (4, 3, 3, 1), (5, 1, None, 2), (6, 1, 3, None), (7, 9, 2, 10)],
    "member_genders": [(1, "F"), (1, "F"), (2, "M"), (2, None), (3, "F"), (3, " F"), (3, "F"), (4, None)],
    "movie_catalog": [(1, "One", "Drama"), (1, "One", "Drama"), (2, "Two", "War")],
    "movie_scores": [
        (7, 1, "4", 100), (7, 1, "4", 100), (7, 1, "4.0", 100), (7, 2, "3.5", 100), (7, 2, " 4.5 ", 100),
        (8, 1, "n/a", 100), (8, 1, None, 101), (8, 9, "2.0", 100), (8, 9, "2.0", 200)],
}

MS = int(NOON.timestamp() * 1000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_gender_conflicts(spark, folder):
    assert [tuple(r) for r in dating.member_gender_conflicts(spark, folder).collect()] == [(3, [" F", "F"], 3)]


def test_rejects_by_utc_hour_in_a_half_hour_time_zone(spark, folder):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = feed.reject_counts_by_reason(spark, folder).selectExpr(
            "unix_millis(hour_start) ms", "reason", "n_rejects", "round(share, 4) share").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {tuple(r) for r in got} == {
        (MS, "short", 1, 0.2), (MS + 3_600_000, "null", 1, 0.25), (MS + 3_600_000, "bad_number", 2, 0.5)}
