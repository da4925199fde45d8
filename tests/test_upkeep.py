"""Tables that are rewritten between writes: readers see no change, replaced rows go."""

from __future__ import annotations

import os
import uuid

import pytest

from ratewise import schemas
from ratewise.sources.keyed import KeyedTable, TotalsTable

BATCHES = [[(1, 2, 5, 2000, 0, 0), (1, 3, 6, 2000, 1, 0)], [(1, 2, 9, 4000, 7, 0)], [(1, 2, 4, 6000, 3, 0), (4, 4, 1, 6000, 8, 0)]]
WANT = [(1, 2, 9, 4000, 7, 0), (1, 3, 6, 2000, 1, 0), (4, 4, 1, 6000, 8, 0)]


def _rows(df):
    return sorted(tuple(r)[:6] for r in df.collect())


def _table(spark, folder, name=None, every=900):
    return KeyedTable(spark, f"{folder}/live", schemas.LIVE_RATINGS, schemas.LIVE_RATINGS_KEYS,
                      schemas.LIVE_RATINGS_ORDER, name=name, message_position=True, rewrite_every=every).create()


def _write(spark, table, n):
    table.upsert(spark.createDataFrame(BATCHES[n], schemas.LIVE_RATINGS), version=n)


def test_a_query_started_before_a_rewrite_still_finishes(spark, tmp_path):
    table = _table(spark, tmp_path, "upkeep_" + uuid.uuid4().hex)
    _write(spark, table, 0), _write(spark, table, 1)
    reading = table.current()
    table.rewrite(1)
    assert _rows(reading) == WANT[:2] == _rows(table.current()) == _rows(table.stored_rows())
    _write(spark, table, 2), _write(spark, table, 1)  # the second batch is replayed
    assert _rows(table.current()) == WANT
    table.rewrite(2)
    assert _rows(table.stored_rows()) == WANT == _rows(spark.table(table.name))
    assert not os.path.exists(f"{tmp_path}/live")  # left two rewrites ago


def test_a_rewrite_that_stops_half_way(spark, tmp_path, monkeypatch):
    table = _table(spark, tmp_path)
    for n in range(3):
        _write(spark, table, n)
    with monkeypatch.context() as m:
        m.setattr(table, "current", lambda: spark.range(1).selectExpr("raise_error('stopped')"))
        with pytest.raises(Exception, match="stopped"):
            table.rewrite(2)
    assert _rows(table.current()) == WANT == _rows(_table(spark, tmp_path).current())
    table.rewrite(2)
    assert _rows(table.stored_rows()) == WANT


def test_a_later_run_goes_on_where_the_table_was_moved(spark, tmp_path):
    table = _table(spark, tmp_path, every=2)
    _write(spark, table, 0), _write(spark, table, 1)  # rewritten here
    later = _table(spark, tmp_path)
    assert later.location.endswith("live-000000000001")
    _write(spark, later, 2)
    assert _rows(later.current()) == WANT
    later.rewrite(2)
    assert later.location.endswith("live-000000000002")
    assert os.path.exists(table.location)  # made by the earlier run, so not removed


def test_a_batch_replayed_after_the_rewrite_that_followed_it(spark, tmp_path):
    table = _table(spark, tmp_path, every=2)
    _write(spark, table, 0), _write(spark, table, 1)  # rewritten here, before the stream noted the batch as done
    later = _table(spark, tmp_path, every=2)
    _write(spark, later, 1)
    assert _rows(later.current()) == WANT[:2] and later.next_version() == 2
    _write(spark, later, 2)
    later.rewrite(later.next_version() - 1)
    assert _rows(later.stored_rows()) == WANT


def test_totals_add_up_once(spark, tmp_path):
    def at():
        return TotalsTable(spark, f"{tmp_path}/totals", schemas.BATCH_COUNTS, ("batch_time",), rewrite_every=2).create()

    table = at()
    for version in (0, 1, 1, 0, 2, 2):  # the second batch is replayed after a rewrite, the third before one
        table.upsert(spark.createDataFrame([(2000, 3, 2, 1), (2000 * version, 1, 1, 0)], schemas.BATCH_COUNTS), version)
        table = at()
    assert _rows(table.current()) == [(0, 1, 1, 0), (2000, 10, 7, 3), (4000, 1, 1, 0)]
    table.rewrite(2)
    assert _rows(table.stored_rows().drop("_version")) == [(0, 1, 1, 0), (2000, 10, 7, 3), (4000, 1, 1, 0)]
