"""The trie of conversation prefixes: how often each opening occurs, and what sharing it would save.

Every conversation is a path of turns. The paths are sorted, equal ones by id, and cut into
shards of bounded size, so neither a common opening nor a common conversation gathers in one task.
Each shard packs its paths into a double array: the child of node ``s`` by turn ``c`` is the slot
``BASE[s] + c``, and ``CHECK`` of that slot is ``s``. Only the nodes on a shard's first and
last path can be shared with its neighbours; their counts are added up over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import ship_package, stored

#: Bytes of a turn in a path: the MD5 of role and text, and the text's length.
ITEM = 20

#: Turns after which a shard is closed, and ids in one piece of a list of ids.
SHARD_TURNS = 1 << 17
PIECE_IDS = 512

NODE_SCHEMA = ("node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ids string")
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


class DoubleArray:
    """BASE and CHECK arrays that grow as levels of children are added."""

    def __init__(self, size: int):
        self.base = np.zeros(size + 1, np.int64)
        self.check = np.full(size + 1, -1, np.int64)
        self.free = np.ones(size + 1, bool)
        self.free[0] = False
        self.end = 1  # every slot from here on is free

    def _reach(self, size: int) -> None:
        if size > len(self.free):
            more = max(size, 2 * len(self.free)) - len(self.free)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            self.free = np.concatenate([self.free, np.ones(more, bool)])

    def _first_fit(self, steps: np.ndarray) -> int:
        """The first slot from which all slots at ``steps`` are free."""
        self._reach(self.end + int(steps[-1]) + 1)
        open_slots = np.append(np.flatnonzero(self.free[:self.end]), self.end)
        at, many = 0, 64
        while True:
            tried = open_slots[at:at + many]
            fits = np.ones(len(tried), bool)
            for piece in range(0, len(steps), 1024):
                fits[fits] = self.free[tried[fits][:, None] + steps[piece:piece + 1024]].all(axis=1)
            if fits.any():
                return int(tried[fits.argmax()])
            at, many = at + many, min(4 * many, 4096)

    def add(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Add children, given with equal parents next to each other."""
        heads = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[heads, len(parents)])
        for head, size in zip(heads[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            own = np.sort(codes[head:head + size])
            slot = self._first_fit(own - own[0])
            self._set(np.full(size, parents[head]), own, slot - own[0])
        # An only child fits anywhere, so these fill the gaps.
        single = heads[sizes == 1]
        if len(single):
            self._reach(self.end + len(single))
            gaps = np.flatnonzero(self.free[:self.end + len(single)])[:len(single)]
            self._set(parents[single], codes[single], gaps - codes[single])

    def _set(self, parents: np.ndarray, codes: np.ndarray, base: np.ndarray | int) -> None:
        self.base[parents] = base
        slots = base + codes
        self.check[slots] = parents
        self.free[slots] = False
        self.end = max(self.end, int(slots.max()) + 1)


def pack(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The double array of sorted distinct paths, and the slot that each turn of them leads to.

    Path ``i`` is ``turns[starts[i]:starts[i] + lengths[i]]``, as dense turn ids.
    """
    trie, slots = DoubleArray(len(turns)), np.zeros(len(turns), np.int64)
    at, live, depth = np.zeros(len(lengths), np.int64), np.flatnonzero(lengths > 0), 0
    while len(live):
        codes, parents = turns[starts[live] + depth], at[live]
        first = np.r_[True, (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1])]
        trie.add(parents[first], codes[first])
        at[live] = slots[starts[live] + depth] = trie.base[parents] + codes
        depth += 1
        live = live[lengths[live] > depth]
    return trie, slots


def _common(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths begin with alike; -1 if there is no such path."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // ITEM
    x, y = (np.frombuffer(p, np.uint8, n * ITEM).reshape(n, ITEM) for p in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _prefix_keys(path: bytes, depth: int) -> Iterator[bytes]:
    """A key for each prefix of up to ``depth`` turns, from the empty one on."""
    state = hashlib.blake2b(digest_size=16)
    for d in range(depth + 1):
        yield state.digest()
        state.update(path[d * ITEM:(d + 1) * ITEM])


def shard_nodes(rows: list[tuple[bytes, int]], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """What one shard knows of the nodes of its conversations.

    ``rows`` are sorted (path, conv_id); ``before`` and ``after`` are the paths next to them.
    Nodes that the neighbours hold too have a key in ``node``. Each node is counted as new, and as
    a leaf, in one shard only, so that all counts of these nodes can be summed.
    """
    groups = [(path, [conv for _, conv in group]) for path, group in groupby(rows, key=lambda r: r[0])]
    paths = [path for path, _ in groups]
    lengths = np.array([len(p) // ITEM for p in paths])
    starts = np.cumsum(lengths) - lengths
    depths = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    items = b"".join(paths)
    by_level = np.argsort(depths, kind="stable")
    # Numbering turns level by level keeps the ids of siblings close together.
    found = np.empty(len(depths), object)
    found[:] = [items[i * ITEM:(i + 1) * ITEM] for i in by_level.tolist()]
    turns = np.empty(len(depths), np.int64)
    turns[by_level] = pd.factorize(found)[0]
    trie, slots = pack(turns, starts, lengths)

    size = len(trie.check)
    n, depth, chars = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    least = np.full(size, np.iinfo(np.int64).max)
    counts, firsts = np.array([len(c) for _, c in groups]), np.array([c[0] for _, c in groups])
    np.add.at(n, slots, np.repeat(counts, lengths))
    np.minimum.at(least, slots, np.repeat(firsts, lengths))
    n[0], least[0] = counts.sum(), firsts.min()
    depth[slots] = depths + 1
    chars[slots] = np.frombuffer(items, ">u4")[ITEM // 4 - 1::ITEM // 4]

    up, down = _common(before, paths[0]), _common(paths[-1], after)
    first = np.r_[0, slots[:lengths[0]]][:up + 1]
    last = np.r_[0, slots[starts[-1]:]][:down + 1]
    new, leaf = np.ones(size, bool), np.ones(size, bool)
    new[first] = False
    used = np.flatnonzero(trie.check >= 0)
    leaf[trie.check[used]] = leaf[last] = False

    parent = trie.check
    children = np.bincount(parent[used], new[used], size).astype(np.int64)
    leaves, saved = leaf.astype(np.int64), (n - new) * chars
    deepest_first = used[np.argsort(-depth[used], kind="stable")]
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    keys = dict(zip(first.tolist(), _prefix_keys(paths[0], up)))
    keys |= dict(zip(last.tolist(), _prefix_keys(paths[-1], down)))
    ends, pieces = {}, []
    for (_, convs), slot in zip(groups, np.where(lengths > 0, np.r_[slots, 0][starts + lengths - 1], 0).tolist()):
        if slot in keys:
            pieces += [(keys[slot], convs[i:i + PIECE_IDS]) for i in range(0, len(convs), PIECE_IDS)]
        else:
            ends[slot] = hashlib.sha256(",".join(map(str, convs)).encode()).hexdigest()

    nodes = np.r_[0, used]
    above = parent[nodes].tolist()
    nobody = [None] * len(pieces)
    nothing = [0] * len(pieces)
    columns = {
        "node": [keys.get(v) for v in nodes.tolist()] + [k for k, _ in pieces],
        "parent": [keys.get(v) for v in above] + nobody,
        "depth": depth[nodes].tolist() + nothing,
        "conv_id": least[nodes].tolist() + [convs[0] for _, convs in pieces],
        "parent_conv_id": [None if v < 0 or v in keys else int(least[v]) for v in above] + nobody,
        **{name: values[nodes].tolist() + nothing for name, values in zip(_COUNTS, (n, children, leaves, saved))},
        "ends_sha256": [ends.get(v, _NO_ENDS) for v in nodes.tolist()] + nobody,
        "ids": [None] * len(nodes) + [",".join(map(str, convs)) for _, convs in pieces]}
    types = [pa.binary()] * 2 + [pa.int64()] * 7 + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types)], list(columns))


def _shards(rows: Iterable[tuple[int, bytes, int | None]]) -> Iterator[pa.RecordBatch]:
    """Shards of sorted (range, path, conv_id); each range comes between its neighbours' paths, without a conv_id."""
    for _, group in groupby(rows, key=lambda r: r[0]):
        before, held, size = None, [], 0
        for _, path, conv in group:
            if held and (conv is None or size >= SHARD_TURNS):
                yield shard_nodes(held, before, path)
                before, held, size = held[-1][0], [], 0
            if conv is None:
                before = path
            else:
                held.append((path, conv))
                size += 1 + len(path) // ITEM
        if held:
            yield shard_nodes(held, before, None)


def _paths(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """``conv_id, path`` of every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    item = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                    F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", item.alias("item")).alias("at"))
    if members is not None:
        rows = rows.unionByName(members.select("conv_id"), allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("at"))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["item"]), "")).alias("path")))


def _ends(pieces: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of lists of ids that are spread over several rows; only one piece is held at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((node, ids) for b in batches for node, ids in zip(b.column(0).to_pylist(), b.column(2).to_pylist()))
        for node, group in groupby(rows, key=lambda r: r[0]):
            state = hashlib.sha256(next(group)[1].encode())
            for _, ids in group:
                state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])],
                                             ["node", "ends_sha256"])

    return (pieces.select("node", "conv_id", "ids").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(each, "node binary, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn`` (null first), equal
    ones by their content, and a null role or text is empty. Conversations in ``members`` count
    even without turns. Rows without a ``conv_id`` belong to no conversation and are left out.
    Repeated rows are turns of their own, other columns are ignored, and an empty table gives no rows.

    A node's members are the conversations that begin with it. Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``,
    members; ``n_children``; ``n_leaves``, nodes without children in its subtree, itself included;
    ``saved_tokens``, characters saved in the subtree if each node's last text were kept
    once; ``ends_sha256``, SHA-256 of the ids of members that end here, in order, joined by commas.
    """
    ship_package(turns.sparkSession)
    paths = stored(_paths(turns, members), "prefixes")
    order = ["path", "conv_id"]
    placed = stored(paths.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.spark_partition_id()), "prefixes")
    # Each range is sent the last path before it and the first one after it.
    edges = placed.groupBy("part").agg(F.min("place").alias("a"), F.max("place").alias("b"),
                                       F.min_by("path", "place").alias("head"), F.max_by("path", "place").alias("tail"))
    in_order = Window.orderBy("part")
    edges = edges.select("part", F.struct((F.col("a") - 1).alias("place"), F.lag("tail").over(in_order).alias("path")).alias("a"),
                         F.struct((F.col("b") + 1).alias("place"), F.lead("head").over(in_order).alias("path")).alias("b"))
    edges = edges.select("part", F.inline(F.array("a", "b"))).where("path is not null")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _shards(row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(3))))

    parts = stored(placed.unionByName(edges, allowMissingColumns=True)
                   .repartition("part").sortWithinPartitions("part", "place")
                   .select("part", "path", "conv_id").mapInArrow(each, NODE_SCHEMA), "prefixes")

    own = parts.where("node is null")
    shared = parts.where("node is not null")
    upper = stored(shared.where("ids is null").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS)), "prefixes")
    ends = _ends(shared.where("ids is not null"))
    upper_ends = upper.join(ends, "node", "left").fillna(_NO_ENDS, ["ends_sha256"])
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    below_shared = own.where("parent is not null").drop("parent_conv_id").join(parents, "parent")
    return (own.where("parent is null").select(columns).unionByName(below_shared.select(columns))
            .unionByName(upper_ends.join(parents, "parent", "left").select(columns)))
