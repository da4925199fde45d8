"""Documents that share passages with benchmark items, by winnowed fingerprints.

Of every window of words, the smallest hash of its word groups is its
fingerprint. Equal windows have equal fingerprints, so a shared passage of a
window's length or more always shares one. Only where a document's
fingerprint occurs in the benchmark are the windows themselves compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.licenses import LOWER, UPPER, words_of
from ratewise.llm.texts import whole_text, wrapped_id
from ratewise.session import stored

#: Words of a window, and of the groups whose smallest hash stands for it.
WINDOW = 10
GROUP = 5

#: Benchmark rows up to which they are sent to every task instead of being shuffled.
BROADCAST_ROWS = 1_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def group_hashes(df: DataFrame, words: str = "words") -> DataFrame:
    """Add ``hashes`` of single words and ``groups`` of GROUP consecutive ones, case aside."""
    df = df.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(F.lower(w))))
    group = F.transform(F.sequence(F.lit(0), F.size("hashes") - GROUP),
                        lambda i: F.xxhash64(*(F.col("hashes")[i + k] for k in range(GROUP))))
    return df.withColumn("groups", F.when(F.size("hashes") >= GROUP, group).otherwise(F.array().cast("array<bigint>")))


def fingerprint(i: Column, length: int) -> Column:
    """Fingerprint of the window of ``length`` words that starts at word ``i``.

    Windows shorter than WINDOW are whole items; their own hash is their fingerprint.
    """
    if length == WINDOW:
        return F.least(*(F.col("groups")[i + k] for k in range(WINDOW - GROUP + 1)))
    return F.xxhash64(F.lit(length), *(F.col("hashes")[i + k] for k in range(length)))


def window_starts(length: int) -> Column:
    n = F.size("hashes")
    return F.when(n >= length, F.sequence(F.lit(0), n - length)).otherwise(F.array().cast("array<int>"))


def window_text(i: Column, length: int) -> Column:
    return F.translate(F.array_join(F.slice("words", i + 1, length), " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, length, window, print``: every window of every item; a shorter item is one window."""
    rows = group_hashes(benchmark.select("item_id", words_of(whole_text()).alias("words")))

    def of(n: int) -> DataFrame:
        windows = F.transform(window_starts(n), lambda i: F.struct(
            F.lit(n).alias("length"), window_text(i, n).alias("window"), fingerprint(i, n).alias("print")))
        return (rows.where(F.size("words") >= WINDOW if n == WINDOW else F.size("words") == n)
                .select("item_id", F.explode(windows).alias("w")).select("item_id", "w.*"))

    return reduce(DataFrame.union, map(of, range(1, WINDOW + 1))).distinct()


def shared_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit if it lies in a stretch of the document equal to a window of an item:
    WINDOW consecutive words, or a whole shorter item; ASCII case does not count.
    ``n_items`` counts the items with such a window, and ``items_sha256`` is the SHA-256 of
    their ids, sorted as text and joined by commas (of the empty text without any). Null and
    empty texts have no words; items without words match nothing; items that share an id
    count once. Rows equal in ``doc_id`` and text get equal results; a null id is an id like any other.
    """
    windows = stored(benchmark_windows(benchmark), "contamination")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]
    prints = windows.select("print").distinct()
    n_prints, n_windows = prints.count(), windows.count()

    texts = docs.select(wrapped_id(), F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    words = ["doc_id", "text_key", words_of(F.col("text")).alias("words")]

    def every(n: int) -> Column:
        return F.transform(window_starts(n), lambda i: fingerprint(i, n))

    marks = F.array_distinct(F.flatten(F.array(F.array().cast("array<bigint>"), *map(every, lengths))))
    rows = stored(group_hashes(texts.select(*words)).select("doc_id", "text_key", F.size("words").cast("bigint").alias("n_words"),
                                             marks.alias("prints")), "contamination")
    key = ["doc_id", "text_key"]
    matched = (rows.select(*key, F.explode("prints").alias("print")).join(_small(prints, n_prints), "print")
               .groupBy(*key).agg(F.collect_set("print").alias("matched")))

    def hits(n: int) -> Column:
        near = F.filter(window_starts(n), lambda i: F.array_contains("matched", fingerprint(i, n)))
        return F.transform(near, lambda i: F.struct(i.alias("at"), F.lit(n).alias("length"),
                                                    window_text(i, n).alias("window")))

    nothing = F.array().cast("array<struct<at:int,length:int,window:string>>")
    # Texts are split into words after the join, so that it moves the texts alone.
    candidates = group_hashes(texts.join(matched, key).select(*words, "matched"))
    found = (candidates.select(*key, F.explode(F.flatten(F.array(nothing, *map(hits, lengths)))).alias("w"))
             .select(*key, "w.*")
             .join(_small(windows.select("length", "window").distinct(), n_windows), ["length", "window"]))
    found = stored(found, "contamination")
    n_hit = (found.select(*key, F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word")).distinct()
             .groupBy(*key).agg(F.count(F.lit(1)).alias("n_hit")))
    items = (found.select(*key, "length", "window").distinct()
             .join(_small(windows.select("length", "window", "item_id"), n_windows), ["length", "window"])
             .select(*key, F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_list("item")).alias("items")))
    joined = rows.select(*key, "n_words").join(n_hit.join(items, key), key, "left")
    listed = F.coalesce(F.array_join("items", ","), F.lit(""))
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return joined.select("doc_id.doc_id", "n_words", hit.alias("n_hit"),
                         F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                         F.sha2(listed, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
