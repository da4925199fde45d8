"""Removal of word windows that repeat anywhere in the corpus, found by level-wise doubling.

Every window of the wanted length is judged by a shorter one inside it: of all windows of
the level's length, the one with the smallest hash. Equal windows have equal shorter ones. So where
the shorter window stands alone in the corpus, the wanted ones around it do too, and where all its
places have equal surroundings, these repeat as a whole. Only the rest goes on to twice
the length, until the wanted length decides it or no candidate is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import CHUNK_BYTES, RollingHash, _mixed, text_bytes, whole_text
from ratewise.session import ship_package, stored

#: Words in a window that must not stand anywhere else, and the least length that levels start from.
WINDOW = 35
SHORTEST = 8

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Names a row by hashes of its id and text, so that repeated rows are treated alike.
_ROW = ["doc", "check"]
_RUNS = "doc bigint, check int, at int, n int, print bigint, around bigint"


def levels(window: int) -> list[int]:
    """Lengths that double up to ``window``."""
    found = [window]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, -(-found[0] // 2))
    return found


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes of texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    first[bounds[:-1][filled]] = inside[bounds[:-1][filled]]
    last[bounds[1:][filled] - 1] = inside[bounds[1:][filled] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def window_runs(words: np.ndarray, open_: np.ndarray, length: int, window: int, rolling: RollingHash
                ) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows that are judged by the same shorter one.

    ``words`` are word hashes, and ``open_`` says at which words an undecided window starts.
    Returns first start and number of the windows, hash of the shorter one and hash of the whole run.
    """
    starts = np.flatnonzero(open_)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    sums, other = rolling.prefixes(words), rolling.prefixes(_mixed(words ^ np.uint64(0x9E3779B97F4A7C15)))
    at = np.arange(len(words) - length + 1)
    prints = rolling.between(sums, at, at + length)
    views = np.lib.stride_tricks.sliding_window_view(prints, window - length + 1)
    chosen = starts + views[starts].argmin(axis=1) if len(starts) < len(views) // 4 else starts + views.argmin(axis=1)[starts]
    heads = np.flatnonzero(np.r_[True, (np.diff(starts) != 1) | (np.diff(chosen) != 0)])
    first, last = starts[heads], starts[np.r_[heads[1:], len(starts)] - 1]
    place = (chosen[heads] - first).astype(np.uint64)
    return first, last - first + 1, prints[chosen[heads]], _mixed(rolling.between(other, first, last + window) + place)


def _runs(texts: DataFrame, length: int, window: int) -> DataFrame:
    """Runs of undecided windows of ``doc, check, text, open``; a null ``open`` leaves all of them undecided."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            data, bounds = text_bytes(batch.column(2))
            docs, checks, opens = (batch.column(i) for i in (0, 1, 3))
            a = 0
            while a < len(batch):
                # As many texts at a time as fill a chunk; a longer text alone.
                b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + CHUNK_BYTES, "right")) - 1)
                part, cuts = data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
                starts, ends = word_bounds(part, cuts)
                words = rolling.between(rolling.prefixes(part), starts, ends)
                begin = np.searchsorted(starts, cuts)
                open_ = np.zeros(len(words), bool)
                for i in range(b - a):
                    if opens[a + i].is_valid:
                        for run in opens[a + i].as_py():
                            open_[begin[i] + run["at"]:begin[i] + run["at"] + run["n"]] = True
                    else:
                        open_[begin[i]:max(begin[i], begin[i + 1] - window + 1)] = True
                first, n, prints, around = window_runs(words, open_, length, window, rolling)
                own = np.searchsorted(begin, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [docs.take(pa.array(own + a)), checks.take(pa.array(own + a)), pa.array(first - begin[own], pa.int32()),
                     pa.array(n, pa.int32()), pa.array(prints.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc", "check", "at", "n", "print", "around"])
                a = b

    return texts.select(*_ROW, "text", "open").mapInArrow(each, _RUNS)


def repeated_windows(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, check, at, n``: from word ``at`` on, ``n`` windows in a row that also start elsewhere.

    ``texts`` has ``doc, check, text``.
    """
    nothing = F.lit(None).cast("array<struct<at:int,n:int>>")
    texts, found = texts.withColumn("open", nothing), []
    for length in levels(window):
        runs = stored(_runs(texts, length, window), "repeats")
        # At the wanted length, both hashes together tell windows apart.
        key = ["print", "around"] if length == window else ["print"]
        repeated = stored(runs.groupBy(*key).agg(F.count(F.lit(1)).alias("places"), F.min("around").alias("a"),
                                                 F.max("around").alias("b"))
                          .where("places > 1").select(*key, (F.col("a") == F.col("b")).alias("whole")), "repeats")
        judged = stored(runs.join(repeated, key).select(*_ROW, "at", "n", "whole"), "repeats")
        found.append(judged.where("whole").drop("whole"))
        candidates = judged.where("not whole")
        if length == window or candidates.isEmpty():
            break
        candidates = candidates.groupBy(*_ROW).agg(F.collect_list(F.struct("at", "n")).alias("open"))
        texts = stored(texts.drop("open").join(candidates, _ROW), "repeats")
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    Words end at ASCII white space. A word goes if it lies in ``window`` consecutive words that
    also start anywhere else, in another document or the same one, overlaps included. ``kept``
    is what is left, joined by single spaces. All windows are judged on the whole input. Null texts
    count as empty, repeated rows repeat each other's windows, a null ``doc_id`` is an id like
    any other, other columns are ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", whole_text()).alias("doc"),
                        F.hash("doc_id", whole_text()).alias("check"), whole_text().alias("text"))
    repeated = (repeated_windows(texts.drop("doc_id"), window).groupBy(*_ROW)
                .agg(F.collect_list(F.struct("at", "n")).alias("runs")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                stay = np.ones(len(words), bool)
                for run in runs.as_py() or ():
                    stay[run["at"]:run["at"] + run["n"] + window - 1] = False
                left = words if stay.all() else [words[i] for i in np.flatnonzero(stay).tolist()]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    schema = docs.select("doc_id", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"),
                         F.lit("").alias("kept")).schema
    return (texts.join(repeated, _ROW, "left").select("doc_id", F.encode("text", "UTF-8").alias("text"), "runs")
            .mapInArrow(each, schema))
