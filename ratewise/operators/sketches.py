"""Bounded-memory estimates for very large rating tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.session import ship_package, stored


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``column``.

    The sketch is merged map-side, so the estimate costs one scan and a
    few kilobytes per task; ``rsd`` is its relative standard deviation. The
    result is deterministic for the same data.
    """
    return df.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("n_estimate"))


def approx_quantiles(df: DataFrame, group: list[str], value: str, fractions: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, exact count and sketched quantiles (rank error about n / accuracy)."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, fractions, accuracy).alias("quantiles"))


def _misra_gries(counts: pd.Series, capacity: int) -> pd.Series:
    """Reduce a counter set to at most ``capacity`` entries (Misra-Gries step).

    Subtracting the (capacity + 1)-th largest count from every counter and
    dropping the non-positive ones keeps each estimate within
    (total weight) / (capacity + 1) below the truth.
    """
    if len(counts) <= capacity:
        return counts
    cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
    reduced = counts - cut
    return reduced[reduced > 0]


def heavy_hitters(df: DataFrame, column: str, capacity: int = 400,
                  report_share: float = 0.0075) -> DataFrame:
    """Values that make up a large share of rows, with under-estimated counts.

    Each task streams its rows through a Misra-Gries summary of at most
    ``capacity`` counters, one Arrow batch at a time, and emits the summary
    plus its row count (one pass, bounded memory). Summaries are merged with
    a grouped sum and reduced once more by the (capacity + 1)-th largest merged
    count, found with a bounded top-k. Every estimate is at most the truth and
    at least truth - m / (capacity + 1), m being the number of rows. A value is
    reported when its estimate reaches ``report_share`` * m: with the defaults,
    every value with 1% of the rows is reported and none under 0.5% is.
    """
    ship_package(df.sparkSession)
    ids = df.select(F.col(column).cast("bigint").alias("v"))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch["v"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            summary = _misra_gries(summary, capacity)
        out = pd.DataFrame({"v": summary.index.astype("int64"), "c": summary.to_numpy(dtype="int64"),
                            "rows": np.zeros(len(summary), dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"v": [None], "c": [0], "rows": [rows]})
                         .astype({"c": "int64", "rows": "int64"})], ignore_index=True)

    # A few hundred counters per task are written once; the raw rows are not read again.
    parts = stored(ids.mapInPandas(summarize, "v bigint, c bigint, rows bigint"), "heavy_hitters")
    merged = parts.groupBy("v").agg(F.sum("c").alias("c"), F.sum("rows").alias("rows"))
    counters = merged.where(F.col("v").isNotNull()).select("v", "c")
    # The (capacity + 1)-th largest merged count; the rows after the top are few.
    nth = (counters.orderBy(F.desc("c")).limit(capacity + 1)
           .agg(F.count(F.lit(1)).alias("k"), F.min("c").alias("least"))
           .select(F.when(F.col("k") > capacity, F.col("least")).otherwise(0).alias("cut")))
    total = parts.agg(F.sum("rows").alias("m"))
    return (counters.crossJoin(F.broadcast(nth)).crossJoin(F.broadcast(total))  # one row each
            .select(F.col("v").alias(column), (F.col("c") - F.col("cut")).alias("est_cnt"), "m")
            .where(F.col("est_cnt") >= F.col("m") * report_share)
            .drop("m"))
