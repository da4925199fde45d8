"""Removal of repeated word windows against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratewise.llm import repeats


def expected(rows, window):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    counts = Counter(tuple(words[i:i + window]) for words in texts for i in range(len(words) - window + 1))
    out = []
    for (doc, _), words in zip(rows, texts):
        gone = {i + k for i in range(len(words) - window + 1) if counts[tuple(words[i:i + window])] > 1 for k in range(window)}
        out.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=repr)


def corpus(seed, window):
    """Invented word soup with passages copied whole, changed, cut and repeated within a text."""
    rng = random.Random(seed)
    soup = ["".join(rng.choices("abcé☃", k=rng.randrange(1, 6))) for _ in range(200)]

    def words(n):
        return rng.choices(soup, k=n)

    passages = [words(rng.randrange(max(1, window - 2), 4 * window)) for _ in range(6)]
    texts = []
    for _ in range(90):
        text = words(rng.randrange(0, 2 * window))
        for _ in range(rng.randrange(3)):
            part = list(rng.choice(passages))
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "changed"
            text += part[rng.randrange(3):] + words(rng.randrange(4))
        texts.append(rng.choice([" ", "\t \n"]).join(text))
    texts += [None, "", " \n", "one", "same " * (3 * window), "a b " * window, " ".join(words(window - 1))] + texts[:5]
    rows = list(enumerate(texts))
    return rows + rows[7:9] + [(None, texts[3]), (None, texts[4]), (None, None)]


@pytest.mark.parametrize("window", [35, 20, 3, 1])
def test_removal_equals_a_plain_count(spark, window):
    rows = corpus(window, window)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, doc string").repartition(7)
    found = repeats.without_repeats(docs, window)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows, window)


def test_one_very_long_text(spark):
    rng = random.Random(3)
    text = " ".join(str(rng.randrange(10 ** 6)) for _ in range(400_000))
    passage = " ".join(text.split()[399_000:399_050])
    docs = spark.createDataFrame([(1, text), (2, f"start {passage} end")], "doc_id bigint, text string")
    assert {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()} == {1: 50, 2: 50}


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_levels_double_up_to_the_window():
    assert repeats.levels(35) == [9, 18, 35] and repeats.levels(1) == [1]
