"""Licence notices, found through a positional index of their rare words.

Notices are templates of words, kept as postings: word, template and position in it. Every
file is reduced to its licence words and their positions and joined with the postings. Words
of a template that stand in a file at the template's own distances agree on where it would
begin, so counting by that place aligns them all at once. A place counts only if it is proposed by
one of the template's words that are rarest in the corpus, and key phrases must be there word for word.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.texts import whole_text
from ratewise.session import stored


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, the phrases it must hold, and whether it is a plain licence name."""

    label: str
    text: str
    phrases: tuple[str, ...]
    name_only: bool = False


TEMPLATES = (
    Template("mit", "mit license", ("mit license",), name_only=True),
    Template("apache", "apache license", ("apache license",), name_only=True),
    Template("gpl", "general public license", ("general public license",), name_only=True),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("gpl-2.0", "gnu general public license version 2", ("general public license version 2",)),
    Template("gpl-3.0", "gnu general public license version 3", ("general public license version 3",)),
    Template("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             ("hereby granted free", "person obtaining")),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted",
             ("binary forms", "without modification")),
    Template("cc-by", "licensed under cc by", ("licensed", "cc by")),
    Template("cc-by-nc", "licensed under cc by nc", ("licensed", "cc by nc")),
    Template("cc-by-sa", "licensed under cc by sa", ("licensed", "cc by sa")),
)

#: Words too common to be indexed; they match anywhere, so no key phrase may hold one.
FILLERS = frozenset("a and any are in is of or the this to under use with".split())

#: Words by which each template is looked up, and the share of its weight that must be in place.
LOOKUP_WORDS = 2
LEAST_SHARE = 0.8
#: Shares are summed as whole numbers, so that their order does not matter.
SHARES = 10 ** 9

#: Everything but ASCII letters and digits and non-ASCII characters parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as an array, in their own case."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def _offsets(text: str) -> list[tuple[int, str]]:
    return [(i, w) for i, w in enumerate(text.split()) if w not in FILLERS]


def licence_words(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Per row: ``doc_id, n_words`` and ``hits``, its licence words as structs of position and lower-cased word."""
    known = sorted({w for t in templates for _, w in _offsets(t.text)})
    rows = docs.select("doc_id", words_of(whole_text()).alias("words"))
    hit = F.transform("words", lambda w, i: F.when(
        F.lower(w).isin(known), F.struct(i.alias("at"), F.translate(w, UPPER, LOWER).alias("word"))))
    return rows.select("doc_id", F.size("words").cast("bigint").alias("n_words"),
                       F.filter(hit, lambda h: h.isNotNull()).alias("hits"))


def word_weights(hits: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every licence word over all rows."""
    total = hits.count()
    counts = (hits.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect())
    weights = {r["word"]: math.log((total + 1) / r["count"]) for r in counts}
    return weights | {None: math.log(total + 2)}


def postings(templates: tuple[Template, ...], weights: dict[str, float]) -> list[dict]:
    """A row per template and word: its position, share of the template's weight, and role.

    ``rare`` words look the template up; ``key`` words belong to a phrase that must be whole, which takes ``keys`` of them.
    """
    rows = []
    for number, template in enumerate(templates):
        text, words = template.text.split(), _offsets(template.text)
        weight = {w: max(weights.get(w, weights[None]), 1e-6) for _, w in words}
        rare = sorted(words, key=lambda x: (-weight[x[1]], x))[:LOOKUP_WORDS]
        key = set()
        for phrase in map(str.split, template.phrases):
            at = next(i for i in range(len(text)) if text[i:i + len(phrase)] == phrase)
            key |= set(range(at, at + len(phrase)))
        total = sum(weight[w] for _, w in words)
        rows += [{"word": w, "template": number, "label": template.label, "name_only": template.name_only, "offset": i,
                  "share": round(weight[w] / total * SHARES), "rare": (i, w) in rare, "key": i in key, "keys": len(key)}
                 for i, w in words]
    return rows


def alignments(rows: DataFrame, templates: tuple[Template, ...]) -> DataFrame:
    """``row, label, name_only, first, share, whole`` for every place where a template may stand.

    ``share`` is how much of the template's weight is in place from word ``first`` on.
    """
    table = json.dumps(postings(templates, word_weights(rows)))
    kind = ("array<struct<word:string,template:int,label:string,name_only:boolean,offset:int,share:bigint,"
            "rare:boolean,key:boolean,keys:int>>")
    known = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(table), kind)))
    places = rows.select("row", F.inline("hits")).join(known, "word").groupBy(
        "row", "template", (F.col("at") - F.col("offset")).alias("first"))
    return (places.agg(F.first("label").alias("label"), F.first("name_only").alias("name_only"), F.max("rare").alias("rare"),
                       (F.count_if("key") == F.first("keys")).alias("whole"), F.sum("share").alias("share"))
            .where("rare").withColumn("share", F.least(F.col("share") / SHARES, F.lit(1.0))).drop("rare", "template"))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """One row per document with its licence names and notices.

    ``n_base`` counts the places of plain licence names, ``first_word`` and
    ``last_word`` are the smallest and largest word position of one (null without any), and
    ``base_labels`` their labels. ``labels`` adds those of longer notices whose key
    phrases stand there and of whose weight at least LEAST_SHARE is in place. Labels are
    distinct, sorted and joined by commas; ``score`` is the largest share of any template found
    at one place. Null and empty texts have no words, repeated rows get equal results, and an
    empty table gives an empty one. Only ``doc_id`` and ``text`` are read.
    """
    rows = stored(licence_words(docs, templates).withColumn("row", F.monotonically_increasing_id()), "licenses")
    stands = F.col("whole") & (F.col("share") >= LEAST_SHARE)
    base = stands & F.col("name_only")
    found = alignments(rows, templates).groupBy("row").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"), F.collect_set(F.when(base, F.col("label"))).alias("base"),
        F.collect_set(F.when(stands, F.col("label"))).alias("all"), F.max("share").alias("score"))

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return rows.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"),
        F.col("first_word").cast("bigint"), F.col("last_word").cast("bigint"), listed("base").alias("base_labels"),
        listed("all").alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
