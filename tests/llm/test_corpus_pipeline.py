"""What each step of the corpus job keeps, on a small corpus made up here."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from ratewise.session import stored


@pytest.fixture(scope="module")
def soup():
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]
    return lambda n: " ".join(rng.choices(vocabulary, k=n))


def test_rows_after_each_step(spark, tmp_path, soup):
    good = [soup(1500 if i == 3 else 120) for i in range(60)]
    bad = ["same " * 50 + soup(5) for _ in range(30)]
    near = " ".join(good[3].split()[:-1] + ["changed"])
    item = soup(30)
    rows = [(i, t) for i, t in enumerate(good + bad)]
    rows += [(1, good[1]), (200, good[2]), (201, near), (None, soup(100)), (None, good[5]), (7, bad[0]), (202, f"{soup(40)} {item} {soup(40)}")]
    spark.createDataFrame([(*r, "en", "made up", 1) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, step in corpus_pipeline.STAGES[:-1]:
        kept = stored(step(spark, docs, str(tmp_path)), "test")
        assert kept.columns == docs.columns
        docs = kept
        left.append(sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr))
    quality, exact, near_left, clean = left
    assert quality == sorted([r for r in rows if r[1] not in bad], key=repr)
    assert len(exact) == len({t for _, t in rows} - set(bad)) and (1, good[1]) in exact and (200, good[2]) not in exact
    assert (5, good[5]) in exact and (None, good[5]) not in exact
    assert (3, good[3]) in near_left and (201, near) not in near_left and len(near_left) == len(exact) - 1
    assert clean == [r for r in near_left if item not in r[1]] and len(clean) == len(near_left) - 1
    assert any(r[0] is None for r in clean)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
