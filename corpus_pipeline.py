"""From raw documents to token ids of a clean corpus.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where ``folder``
holds the tables ``labels`` and ``benchmark``, and returns what it keeps. All but the last
return the columns of ``documents``. ``run`` applies them to ``<folder>/documents.parquet``
and writes every step's result to the shared work folder before the next one reads it.
Null texts count as empty, and an empty table passes through every step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import contamination, exact, pieces, quality, simhash
from ratewise.llm.texts import read_table
from ratewise.session import stored


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with the id and a hash of the text as ``doc_id``.

    A decision on it holds for that text alone, not for others with the same id, and also without an id.
    """
    unknown = F.isnull("doc_id").alias("unknown")  # first, so that a known id is smaller than none
    return docs.withColumn("doc_id", F.struct(unknown, "doc_id", F.xxhash64("text").alias("text")))


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions``, made on ``_named(docs)``, name."""
    kept = _named(docs).withColumn("_id", F.col("doc_id.doc_id")).join(decisions.select("doc_id"), "doc_id", "left_semi")
    return kept.withColumn("doc_id", F.col("_id")).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts: those with a score of at least 0.5."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return _keep(docs, quality.score(_named(docs), model).where("score >= 0.5"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id.

    Of rows that repeat both id and text, any one stays.
    """
    kept = stored(exact.duplicate_groups(_named(docs)).where("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")),
                  "corpus")
    return _keep(docs, kept.where("n = 1")).unionByName(_keep(docs, kept.where("n > 1")).dropDuplicates(["doc_id", "text"]))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return _keep(docs, simhash.near_duplicates(_named(docs)).where("doc_id <=> component_id"))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    found = contamination.shared_passages(_named(docs), read_table(spark, folder, "benchmark"))
    return _keep(docs, found.where("not contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, starts, decoded`` of every document.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    return pieces.encode_texts(docs, model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
