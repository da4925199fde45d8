"""Exact copies, near copies and repeated strings against brute force, on small tables made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash

from ratewise.llm import exact, simhash, substrings
from ratewise.llm.components import connected_components

#: Odd rows: null, empty, white space only, repeated, not ASCII, one word many times.
ODD = [None, "", " \t\n", "a b", "a  b", "a\tb ", "Ünï ☃ 🎉", "x" * 700, "word " * 400, "word " * 300]


def texts(seed: int, n: int = 60) -> list[str | None]:
    """Invented word soup with copies, changed copies and shared passages."""
    rng = random.Random(seed)
    soup = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    out = [" ".join(rng.choices(soup, k=rng.randrange(1, 160))) for _ in range(n)]
    passage = " ".join(rng.choices(soup, k=70))
    for i in range(0, n, 4):
        words = out[i].split()
        words[rng.randrange(len(words))] = "changed"
        out += [out[i], " ".join(words), f"{out[i + 1]} {passage} {out[i + 2]}"]
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, "en") for i, t in enumerate(texts(1))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(5)


def test_one_common_text_is_split_over_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(40_000).selectExpr("id doc_id", "if(id % 20 = 0, cast(id as string), 'the same') text").repartition(16)
        found = exact.duplicate_groups(rows)
        assert len(found.collect()) == 40_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_exact_copies_equal_the_reference_sql(docs):
    got = {tuple(r) for r in exact.duplicate_groups(docs).collect()}
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert got == set(con.sql(exact.DUPLICATE_GROUPS_SQL).fetchall())


def test_merging_many_runs_changes_nothing(spark):
    rows = spark.range(2000).selectExpr("id as doc_id", "cast(id % 50 as string) as text").repartition(70)
    digests = exact.text_digests(rows).withColumnRenamed("run", "_run").selectExpr("*", "_run as run")
    merged = exact.merge_runs(digests, 70).collect()
    assert sorted(r.keep_id for r in merged) == list(range(50))
    assert {r.group_size for r in merged} == {40}


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    counts = [sum(xxhash.xxh64_intdigest(g, 42) >> b & 1 for g in grams) for b in range(64)]
    return sum(1 << b for b in range(64) if 2 * counts[b] > len(grams))


def components(n: int, links) -> list[int]:
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_near_copies_equal_all_pairs_compared(docs):
    rows = sorted((r.doc_id, plain_fingerprint(r.text)) for r in docs.collect())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if (rows[a][1] ^ rows[b][1]).bit_count() <= 3]
    want = {i: (f"{f:016x}", rows[c][0]) for (i, f), c in zip(rows, components(len(rows), links))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()} == want


def test_bit_planes_link_what_is_near_in_large_buckets():
    rng = np.random.default_rng(5)
    near = [int(b) ^ sum(1 << int(k) for k in set(rng.integers(0, 64, rng.integers(0, 5))))
            for b in rng.integers(0, 2**63, 12, dtype=np.uint64) for _ in range(25)]
    fps = np.unique(np.array(near, np.uint64))
    keys = np.sort(rng.integers(0, 3, len(fps)))
    at = {(int(k), int(f)): i for i, (k, f) in enumerate(zip(keys, fps.view(np.int64)))}
    links = [(a, b) for a in range(len(fps)) for b in range(a)
             if keys[a] == keys[b] and (int(fps[a]) ^ int(fps[b])).bit_count() <= 3]
    found = []
    for k in range(3):
        own = fps[keys == k].view(np.int64)
        found += [(at[k, int(a)], at[k, int(b)]) for a, b in zip(*simhash.link_buckets(np.full(len(own), k), own))]
    assert components(len(fps), found) == components(len(fps), links)
    assert len(found) < len(fps)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def plain_removal(rows: dict) -> dict:
    size, data = substrings.SPAN, {i: (t or "").encode() for i, t in rows.items()}
    seen = Counter(t[p:p + size] for t in data.values() for p in range(len(t) - size + 1))
    out = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - size + 1):
            if seen[t[p:p + size]] > 1:
                gone[p:p + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = len(t), int(gone.sum()), len(substrings.true_runs(gone)[0]), hashlib.sha256(kept).hexdigest(), kept
    return out


def test_repeated_strings_equal_brute_force(docs):
    copy = 420  # the text of row 0 again; here it has no id
    docs = docs.selectExpr(f"nullif(doc_id, {copy}) AS doc_id", "text", "kept")
    want = plain_removal({r.doc_id: r.text for r in docs.collect()})
    assert sum(x[1] for x in want.values()) > 5000
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in substrings.remove_repeats(docs).collect()} == want


def test_a_text_longer_than_a_chunk_repeats_itself(spark, monkeypatch):
    rng = random.Random(2)
    part = "".join(rng.choice("abcdefgh") for _ in range(900))
    long = part + "".join(rng.choice("ijkl") for _ in range(1_100_000)) + part
    rows = spark.createDataFrame([(1, long), (2, part[100:500])], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in substrings.remove_repeats(rows).collect()}
    assert got == {1: (1800, 2), 2: (400, 1)}


@pytest.mark.parametrize("job", [exact.duplicate_groups, simhash.near_duplicates, substrings.remove_repeats])
def test_an_empty_table_gives_an_empty_result(docs, job):
    assert job(docs.limit(0)).collect() == []
