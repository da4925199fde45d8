"""Dense positions in sort order without a single-task sort.

A window without a partition (``row_number() OVER (ORDER BY x)``) moves every
row into one task. These helpers instead cut the order into parts, number rows
inside each part, and turn the parts' counts into starting offsets with a window
over the small table of counts.

``dense_index`` is for keys with few gaps, such as line numbers, and needs no
sampling; ``group_positions`` takes any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import stored

# Rows per bucket for unique integer keys: 2^20, about a million rows a task.
DEFAULT_BUCKET_BITS = 20


def dense_index(df: DataFrame, key: str, idx_col: str = "idx",
                bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``idx`` = number of rows with a smaller ``key``; ``key`` is a unique integer.

    Buckets are fixed ranges of the key (``key >> bucket_bits``), so a bucket
    never holds more than 2^bucket_bits rows.
    """
    rows = df.withColumn("_bucket", F.shiftright(F.col(key), bucket_bits))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (rows.withColumn("_rn", within).join(starts, "_bucket")
            .withColumn(idx_col, F.col("_start") + F.col("_rn") - 1).drop("_rn", "_start", "_bucket"))


def group_positions(df: DataFrame, group: Sequence[str], value: str, tiebreak: str | None = None,
                    pos_col: str = "pos", size_col: str | None = None) -> DataFrame:
    """Zero-based position within ``group`` by (``value``, ``tiebreak``) ascending.

    The order must be unique within a group, and groups are not null. Rows are sorted into as many
    ranges as the session has shuffle partitions and written once with their place, to the shared
    work folder; a group's positions are those places, shifted by what its earlier ranges hold. Ties
    of ``value`` may span ranges, so nothing depends on how values are spread.

    With ``size_col`` the group's row count is added as well.
    """
    order = [*group, value, *([tiebreak] if tiebreak else [])]
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "positions")
    # The id's high bits number the range and its low 33 bits the row within it.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy("_range", *group).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(
        "_range", *group, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        *([F.sum("_n").over(Window.partitionBy(*group)).alias(size_col)] if size_col else []))
    return (placed.join(shifts, ["_range", *group]).withColumn(pos_col, F.col("_place") + F.col("_shift"))
            .select(*df.columns, *([size_col] if size_col else []), pos_col))
