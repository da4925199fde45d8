"""Match events and burst alerts: cut into batches, stopped, restarted and replayed, and their state."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from ratewise import schemas
from ratewise.streaming import bursts


def _messages(spark, folder, batches):
    """Made-up feed: each batch is a list of (second, rater, rated), one file each."""
    offset = 0
    for i, batch in enumerate(batches):
        rows = []
        for second, rater, rated in batch:
            rows.append((offset, 0, str(rater), f"{rater},{rated},5", dt.datetime.fromtimestamp(second, dt.timezone.utc)))
            offset += 1
        spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.mode("append").parquet(f"{folder}/{i:03d}")
    return spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_much_rated_members_are_found_among_all():
    rows = [(1, 10, 1), (1, 10, 5), (2, 0, 3), (2, 59, 3), (3, 0, 3), (3, 60, 3), (4, 0, 5), (5, 0, 1), (6, 7, 900)]
    members, seconds, counts = bursts.per_second(*np.array(rows[::-1], np.int64).T)
    assert list(zip(members, seconds, counts))[0] == (1, 10, 6) and len(members) == len(rows) - 1
    assert bursts.much_rated(members, seconds, counts, 5, 60).tolist() == [1, 2, 6]
    assert bursts.much_rated(members[:1], seconds[:1], counts[:1], 9, 60).tolist() == []


def test_bursts_equal_a_count_of_every_second():
    rng = np.random.default_rng(4)
    for _ in range(50):
        seconds = np.unique(rng.integers(0, 400, 30))
        counts = rng.integers(1, 4, len(seconds))
        total = {s: sum(int(c) for t, c in zip(seconds, counts) if s - 59 <= t <= s) for s in range(100, 470)}
        expected = []
        for s, c in total.items():
            if c > 5:
                if expected and expected[-1][1] == s - 1:
                    expected[-1] = (expected[-1][0], s, max(expected[-1][2], c))
                else:
                    expected.append((s, s, c))
        assert bursts.bursts(seconds, counts, 5, 60, 100) == expected


def test_members_without_news_send_nothing():
    state = SimpleNamespace(hasTimedOut=False, exists=False, getCurrentWatermarkMs=lambda: 0, update=lambda value: None,
                            setTimeoutTimestamp=lambda ms: None)
    sent = {n: [len(f) for f in bursts._follow(5, 60, (0,), iter([pd.DataFrame({"to_member_id": [7] * n, "second": [100] * n})]), state)]
            for n in (5, 6)}
    assert sent == {5: [], 6: [1]}
