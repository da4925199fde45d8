"""Alerts while a member is receiving unusually many ratings.

Each member has a state: how many ratings arrived in each recent second, and the alerts that can
still change. It is freed once the watermark has passed them, when the member's group gets its next
ratings or a timer wakes it. The states of a group of members are kept together, as a few columns, and
only members who received enough ratings for an alert are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratewise.functions import lines
from ratewise.operators import feed as feed_ops
from ratewise.session import ship_package
from ratewise.sources.keyed import KeyedTable

#: An alert with a peak of 0 has been withdrawn: late messages made it part of another.
ALERTS = T.StructType([
    T.StructField("member_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("peak", T.LongType()),
])

_STATE = ("settled bigint,members array<bigint>,seconds array<bigint>,counts array<bigint>,"
          "alerts array<struct<member:bigint,start:bigint,end:bigint,peak:bigint>>")

#: Members are followed in so many groups at most: handing a group to Python costs far more than a member's own work.
GROUPS = 1 << 11
#: Seconds of event time after which a group without new ratings is woken at the earliest, to free what it can.
WAKE_AFTER = 600

Alert = tuple[int, int, int]


def alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder.rstrip('/')}/alerts", ALERTS, ("member_id", "started_at")).create()


def bursts(seconds: np.ndarray, counts: np.ndarray, more_than: int, span: int, since: int) -> list[Alert]:
    """First second, last second and peak of each run of seconds from ``since`` on in which a member
    had received ``more_than`` ratings or more in the last ``span`` seconds, by one at least."""
    # The total rises when ratings arrive, falls when they leave the span, and stays level in between.
    times, place = np.unique(np.concatenate([seconds, seconds + span]), return_inverse=True)
    level = np.cumsum(np.bincount(place, np.concatenate([counts, -counts]), len(times))).astype(np.int64)
    found: list[Alert] = []
    for start, end, total in zip(times[:-1].tolist(), (times[1:] - 1).tolist(), level[:-1].tolist()):
        if total <= more_than or end < since:
            continue
        start = max(start, since)
        if found and found[-1][1] == start - 1:
            found[-1] = (found[-1][0], end, max(found[-1][2], total))
        else:
            found.append((start, end, total))
    return found


def joined(open_: Alert | None, later: list[Alert]) -> list[Alert]:
    """``later`` alerts, the first of them merged with ``open_`` if it follows on directly."""
    if open_ is None:
        return later
    if later and later[0][0] == open_[1] + 1:
        return [(open_[0], later[0][1], max(open_[2], later[0][2])), *later[1:]]
    return [open_, *later]


def per_second(members: np.ndarray, seconds: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows ordered by member and second, those of the same second added up."""
    order = np.lexsort((seconds, members))
    members, seconds = members[order], seconds[order]
    first = np.flatnonzero(np.append(True, (members[1:] != members[:-1]) | (seconds[1:] != seconds[:-1])))
    return members[first], seconds[first], np.add.reduceat(counts[order], first)


def much_rated(members: np.ndarray, seconds: np.ndarray, counts: np.ndarray, more_than: int, span: int) -> np.ndarray:
    """Members who received more than ``more_than`` ratings within some ``span``; rows come from ``per_second``."""
    # A row for every rating, of which no second needs more than would raise an alert by themselves.
    each = np.repeat(np.arange(len(members)), np.minimum(counts, more_than + 1))
    start, end = each[:max(len(each) - more_than, 0)], each[more_than:]
    return np.unique(members[start[(members[start] == members[end]) & (seconds[end] - seconds[start] < span)]])


def changes(seconds: np.ndarray, counts: np.ndarray, more_than: int, span: int, settled: int,
            sent: list[Alert]) -> tuple[list[Alert], list[Alert]]:
    """A member's alerts, and which of them are new, changed or withdrawn since they were ``sent``."""
    # What lies before the settled second no message can change, so it is taken from what was sent.
    before = next(((a, settled - 1, p) for a, e, p in sent if a < settled <= e + 1), None)
    alerts = joined(before, bursts(seconds, counts, more_than, span, settled))
    gone = {a[0] for a in sent} - {a[0] for a in alerts}
    return alerts, [a for a in alerts if a not in sent] + [(a, a, 0) for a in sorted(gone)]


def _follow(more_than: int, span: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs() // 1000
    settled, *stored, alerts = state.get if state.exists else (None, [], [], [], [])
    members, seconds, counts = (np.array(x, np.int64) for x in stored)
    sent: dict[int, list[Alert]] = {}
    for member, *alert in alerts:
        sent.setdefault(member, []).append(tuple(alert))
    rows = []
    if not state.hasTimedOut:
        arrived = pd.concat([f[["to_member_id", "second"]] for f in frames])
        to, at = arrived["to_member_id"].to_numpy(), arrived["second"].to_numpy()
        settled = int(at.min()) if settled is None else settled
        members, seconds, counts = per_second(np.concatenate([members, to]), np.concatenate([seconds, at]),
                                              np.concatenate([counts, np.ones(len(to), np.int64)]))
        for member in np.intersect1d(much_rated(members, seconds, counts, more_than, span), to).tolist():
            own = slice(np.searchsorted(members, member), np.searchsorted(members, member, "right"))
            sent[member], news = changes(seconds[own], counts[own], more_than, span, settled, sent.get(member, []))
            rows += [(member, *a) for a in news]
    # Later messages are newer than the watermark, so no alert that ended before it can change.
    recent = seconds > watermark - span
    members, seconds, counts = members[recent], seconds[recent], counts[recent]
    alerts = [(member, *a) for member, own in sent.items() for a in own if a[1] >= watermark - 1]
    if len(members) or alerts:
        state.update((watermark, members.tolist(), seconds.tolist(), counts.tolist(), alerts))
        free = np.concatenate([seconds + span, np.array([a[2] + 2 for a in alerts], np.int64)]).min()
        state.setTimeoutTimestamp(max(int(free), watermark + WAKE_AFTER) * 1000)
    elif state.exists:
        state.remove()
    if rows:
        yield pd.DataFrame(np.array(rows, np.int64), columns=["member_id", "first", "last", "peak"])


def burst_changes(feed: DataFrame, more_than: int = 5, span: int = 60, watermark: str = "7 hours") -> DataFrame:
    """New, changed and withdrawn alerts as a stream."""
    ship_package(feed.sparkSession)
    # A filter before the copies are dropped would parse each line again for every field it checks. Rejected
    # lines get a time that is always late instead, so they leave with the late ones and don't move the watermark.
    timed = feed_ops.classify(feed).select(
        *feed_ops.MESSAGE_KEY, *lines.FIELDS, "reason",
        F.when(F.col("reason").isNull(), F.col("msg_ts")).otherwise(F.timestamp_seconds(F.lit(0))).alias("msg_ts"))
    distinct = timed.withWatermark("msg_ts", watermark).dropDuplicatesWithinWatermark([*feed_ops.MESSAGE_KEY])
    ratings = feed_ops.accepted(distinct).select("to_member_id", "msg_ts", F.unix_seconds("msg_ts").alias("second"))
    grouped = ratings.withColumn("group", F.pmod(F.xxhash64("to_member_id"), F.lit(GROUPS)))
    found = grouped.groupBy("group").applyInPandasWithState(
        partial(_follow, more_than, span), "member_id bigint, first bigint, last bigint, peak bigint", _STATE,
        "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("member_id", F.timestamp_seconds("first").alias("started_at"),
                        F.timestamp_seconds("last").alias("ended_at"), "peak")


def start_burst_alerts(feed: DataFrame, table: KeyedTable, checkpoint: str, more_than: int = 5, span: int = 60,
                       watermark: str = "7 hours", interval_ms: int = 2000, trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts of all members up to date in ``table``; a replayed batch rewrites its own changes."""
    return (burst_changes(feed, more_than, span, watermark).writeStream.outputMode("append")
            .foreachBatch(lambda df, i: table.upsert(df, version=i)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{interval_ms} milliseconds"})).start())


def alerts(table: KeyedTable) -> DataFrame:
    return table.current().where("peak > 0")
