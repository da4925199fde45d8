"""The corpus operators applied to a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (archives, contamination, exact, licenses, pieces, quality, repeats, simhash, substrings,
                          token_counts, toxicity)
from ratewise.llm.labelled import held_out
from ratewise.llm.texts import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact.duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    held = held_out(3, 1)
    model = quality.train(docs.where(~held), read_table(spark, folder, "labels"))
    return _judged(quality.score(docs, model), held)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document and its offending sentences, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held = held_out(5, 0)
    model = toxicity.train(docs.where(~held), read_table(spark, folder, "labels"))
    return _judged(toxicity.score(docs, model), held)


def _judged(scores: DataFrame, held: Column) -> DataFrame:
    rest = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select("doc_id", held.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *rest)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is also in benchmark items."""
    return contamination.shared_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def piece_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's pieces, and digests of the text they decode to and of their places.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    rows = pieces.encode_texts(read_table(spark, folder, "documents"), model_file or _vocabulary("piece_bpe_32k.model"))
    return piece_digests(rows)


def piece_digests(rows: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256, starts_sha256`` of encoded texts.

    ``starts_sha256`` is over the byte of the text at which each piece starts, written like the ids.
    """
    def digest(numbers: str) -> Column:
        return F.sha2(F.array_join(F.col(numbers).cast("array<string>"), " "), 256)

    return rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest("ids").alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"), digest("starts").alias("starts_sha256"))


def paragraph_tokens(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of every paragraph of every document.

    ``ranks_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    return token_counts.section_tokens(read_table(spark, folder, "documents"),
                                       ranks_file or _vocabulary("byte_bpe_50k.tiktoken"))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages it shares with others or itself."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the compressed archives of all pages say about each page, read back from them."""
    rows = archives.archive_round_trip(read_table(spark, folder, "pages"))
    return rows.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_windows_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the word windows that also stand elsewhere."""
    rows = repeats.without_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
