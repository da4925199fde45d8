"""Exact duplicates, found by merging sorted runs of text digests as a tree.

Every partition starts as one run of digests. In each round, groups of runs
exchange their entries by digest and merge: of equal entries only the smallest
document id and the number of rows go on. A text that fills a third of the
table is thus reduced inside each run first, and never meets in one task as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import whole_text
from ratewise.session import stored

#: Runs merged into one in each round.
FAN_IN = 8

#: States the result of ``duplicate_groups`` over the table ``documents``.
DUPLICATE_GROUPS_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the SHA-256 of the text with every run of white space as one space,
    the length and a second hash of that text, by which equal digests are verified, and the
    number of the run (the scanned partition) that the row starts in."""
    plain = F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " ")
    return (docs.select("doc_id", plain.alias("_plain"))
            .select("doc_id", F.sha2("_plain", 256).alias("text_sha256"),
                    F.octet_length("_plain").alias("n_bytes"), F.xxhash64("_plain").alias("check"),
                    F.spark_partition_id().alias("run")))


def merge_runs(digests: DataFrame, runs: int) -> DataFrame:
    """One row per distinct text: smallest ``doc_id`` as ``keep_id`` and ``group_size``.

    Entries merge only if digest, length and second hash all agree.
    """
    entry = ["text_sha256", "n_bytes", "check"]
    merged = [F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")]
    level = digests.select(*entry, F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
                           "run")
    while runs > FAN_IN:
        runs = -(-runs // FAN_IN)
        level = (level.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                 .groupBy("run", *entry).agg(*merged))
    return level.groupBy(*entry).agg(*merged)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if identical once each run of white space is one space; a
    null text counts as empty. The smallest ``doc_id`` of equal texts stays. Rows
    that repeat a ``doc_id`` and its text count separately in ``group_size`` and
    share one decision. A null ``doc_id`` stays only if all its equals are null too.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    digests = stored(text_digests(docs), "exact")
    last_run = digests.agg(F.max("run")).first()[0]
    groups = merge_runs(digests, 1 + (last_run or 0))
    # Stored, because Spark splits the rows of one common text only where no aggregate stands before the join.
    repeated = stored(groups.where("group_size > 1").select("text_sha256", "n_bytes", "check", "keep_id", "group_size"), "exact")
    joined = digests.join(repeated, ["text_sha256", "n_bytes", "check"], "left")
    size = F.coalesce("group_size", F.lit(1).cast("bigint"))
    keep = F.when(size > 1, F.col("keep_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", keep.alias("keep_id"), size.alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
