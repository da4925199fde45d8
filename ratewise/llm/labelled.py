"""Bounded training samples of labelled texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.texts import text_bytes, whole_text


#: Bytes of text in a sample; a text over a hundredth of that is never drawn.
MOST_BYTES = 64 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    max_bytes: int = MOST_BYTES) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, the same ones on every run.

    Rows are drawn by a hash of their id, from the labelled rows of ``docs`` alone, and together hold
    at most ``max_bytes``. Rows whose label is null or not 0 or 1, and ids that ``labels`` holds
    with both values, are left out. The sampled ids are few enough, by ``max_rows``, to be
    sent to every task, so the texts are never shuffled.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
             .groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("_most"))
             .where("doc_id is not null and label = _most").select("doc_id", "label"))
    sizes = docs.select("doc_id", F.octet_length(whole_text()).cast("bigint").alias("_size")).where(F.col("_size") <= max_bytes // 100)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = sizes.join(known, "doc_id").orderBy(*order).limit(max_rows)
    drawn = (drawn.withColumn("_sum", F.sum("_size").over(Window.orderBy(*order))).where(F.col("_sum") <= max_bytes)
             .select("doc_id", "label").distinct())
    texts = docs.select("doc_id", whole_text().alias("text")).where(F.octet_length("text") <= max_bytes // 100)
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")


def held_out(share: int, remainder: int) -> F.Column:
    """Whether the CRC-32 of the id as text leaves ``remainder`` when divided by ``share``.

    A row without an id is never held out.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder, F.lit(False))


def text_batches(batch: pa.RecordBatch, column: int, most_bytes: int):
    """Slices of a batch with about ``most_bytes`` of text each: (slice, bytes, bounds)."""
    at = 0
    _, bounds = text_bytes(batch.column(column))
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        part = batch.slice(at, end - at)
        yield part, *text_bytes(part.column(column))
        at = end
