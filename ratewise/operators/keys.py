"""Latest row per key, the reduction behind every keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str]) -> DataFrame:
    """Per key, the ``payload`` of the row with the greatest ``order`` columns.

    A grouped maximum of a struct led by the ordering columns: partial
    aggregation collapses repeated keys before the shuffle, and no sort of the
    whole table is needed.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def latest_by_position(df: DataFrame, keys: Sequence[str], offset: str, partition: str,
                       payload: Sequence[str], partition_bits: int = 16,
                       include: Column | None = None) -> DataFrame:
    """Per key, the ``payload`` of the message with the greatest (offset, partition).

    The position is packed into one long, offset in the high bits, so each
    payload column is a ``max_by`` over a primitive ordering and the
    aggregation runs as a hash aggregate with map-side combining (a struct
    maximum needs a sort-based aggregate). Positions that do not fit
    (negative values, a partition of 2^16 or more, an offset of 2^47 or more)
    fail the job rather than compare wrongly. Offset and partition themselves, where
    ``payload`` names them, are read back from the packed position.

    With ``include``, only rows where it holds take part; keys without such
    a row give no output row. Filtering inside the aggregation instead of
    before it keeps whatever computed ``include`` from being evaluated twice.
    """
    limit = 63 - partition_bits
    fits = ((F.col(offset) >= 0) & (F.col(offset) < F.lit(1 << limit))
            & (F.col(partition) >= 0) & (F.col(partition) < F.lit(1 << partition_bits)))
    packed = F.when(F.assert_true(fits, "message position out of range").isNull(),
                    F.shiftleft(F.col(offset), partition_bits) + F.col(partition))
    if include is not None:
        packed = F.when(include, packed)
    with_pos = df.withColumn("_pos", packed)
    position = {offset: F.shiftright("_best", partition_bits), partition: F.col("_best").bitwiseAND((1 << partition_bits) - 1)}
    out = with_pos.groupBy(*keys).agg(F.max("_pos").alias("_best"),
                                      *[F.max_by(c, "_pos").alias(c) for c in payload if c not in position])
    return out.where(F.col("_best").isNotNull()).select(
        *keys, *[position[c].cast(df.schema[c].dataType).alias(c) if c in position else c for c in payload])
