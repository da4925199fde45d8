"""Prefix tries of conversations against plain sets of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from ratewise.llm import prefixes

#: Invented chat turns, made up for these tests.
LINES = ["hello", "Ünï ☃", "", None, "bye", "how are you", "fine"]


def expected(turns, members=()):
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(rows, key=lambda r: r[0])) for c, rows in convs.items()}
    paths |= {c: () for c in members if c not in paths}
    holders = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            holders[path[:depth]].append(conv)
    out = []
    for node, inside in holders.items():
        below = [v for v in holders if v[:len(node)] == node]
        leaves = [v for v in below if not any(len(w) == len(v) + 1 and w[:len(v)] == v for w in below)]
        ends = ",".join(str(c) for c in inside if paths[c] == node)
        out.append((inside[0], len(node), holders[node[:-1]][0] if node else None, len(inside),
                    sum(len(v) == len(node) + 1 for v in below), len(leaves),
                    sum((len(holders[v]) - 1) * len(v[-1][1]) for v in below if v), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def conversations(seed: int, n: int = 120):
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        start = [("user", "hello"), ("assistant", "fine")] if conv % 3 else []
        path = start + [(rng.choice(["user", None]), rng.choice(LINES)) for _ in range(rng.randrange(0, 5))]
        rows += [(conv * 7 % 1009, i or None, role, text) for i, (role, text) in enumerate(path)]
    # One conversation is held forty times, and one is much longer than the rest.
    rows += [(2000 + i, t, "user", "again") for i in range(40) for t in range(3)]
    return rows + [(5000, t, "user", f"turn {t % 5}") for t in range(70)] + [(None, 1, "user", "nobody's")]


@pytest.mark.parametrize("shard_turns", [1, 9, 1 << 17])
def test_nodes_equal_plain_prefixes(spark, monkeypatch, shard_turns):
    turns, members = conversations(shard_turns), [3, 9001, 9002]
    rows = sorted((b"".join(hashlib.md5(repr(t[1:]).encode()).digest() + len(t[2]).to_bytes(4, "big") for t in path), conv)
                  for conv, path in _plain_paths(turns, members).items())
    monkeypatch.setattr(prefixes, "SHARD_TURNS", shard_turns)
    batches = list(prefixes._shards((0, path, conv) for path, conv in rows))
    assert (len(batches) > 1) == (shard_turns < 10)
    root = hashlib.blake2b(digest_size=16).digest()
    roots = [r for b in batches for r in b.to_pylist() if r["depth"] == 0 and r["ids"] is None and r["node"] in (None, root)]
    whole = next(r for r in expected(turns, members) if r[1] == 0)
    assert tuple(sum(r[c] for r in roots) for c in prefixes._COUNTS) == whole[3:7]


def _plain_paths(turns, members):
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn or 0, role or "", text or ""))
    return {c: () for c in members} | {c: sorted(rows) for c, rows in convs.items()}


@pytest.mark.parametrize("ranges", [1, 8])
def test_whole_trie(spark, ranges):
    turns, members = conversations(5), [3, 9001, 9002]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = prefixes.prefix_nodes(
            spark.createDataFrame([(*t, "x") for t in turns],
                                  "conv_id bigint, turn bigint, role string, text string, path string").repartition(5),
            spark.createDataFrame([(m,) for m in members], "conv_id bigint"))
        assert sorted(map(tuple, found.collect()), key=repr) == expected(turns, members)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_empty_table(spark):
    assert prefixes.prefix_nodes(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_double_array_keeps_children_apart():
    rng = np.random.default_rng(2)
    paths = sorted({tuple(rng.integers(0, 40, rng.integers(1, 5)).tolist()) for _ in range(500)})
    lengths = np.array([len(p) for p in paths])
    trie, slots = prefixes.pack(np.concatenate([np.array(p) for p in paths]), np.cumsum(lengths) - lengths, lengths)
    seen = {}
    for path, end in zip(paths, np.cumsum(lengths)):
        at = 0
        for i, code in enumerate(path):
            below = trie.base[at] + code
            assert trie.check[below] == at and slots[end - len(path) + i] == below
            assert seen.setdefault(int(below), path[:i + 1]) == path[:i + 1]
            at = below
    assert len(seen) == len({p[:i + 1] for p in paths for i in range(len(p))})
