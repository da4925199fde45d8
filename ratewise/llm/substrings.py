"""Repeated byte strings, found by sorting only those suffixes that can repeat.

Every 200-byte string has an anchor: its 24-byte part with the smallest hash. Equal
strings have equal anchors, so neighbouring strings with one anchor travel as one
run, and runs meet by anchor. Runs that occur only once are done with, and so are
anchors whose runs are all alike. What is left, the surroundings of places where copies begin
or end, is sorted by suffix: a multikey quicksort, eight bytes at a time, to a
shallow depth, then blind tries for the groups that still share their beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.labelled import text_batches
from ratewise.llm.texts import CHUNK_BYTES, RollingHash, text_bytes, whole_text, wrapped_id
from ratewise.session import ship_package, stored

#: Bytes of a repeated string, and of the anchors within it.
SPAN = 200
GRAM = 24

#: Most strings in a run, and bytes that the quicksort compares before tries take over.
RUN = 256
SHALLOW = 32

#: Bytes of runs that a task sorts at once, unless one anchor has more.
SORT_BYTES = 1 << 21

_PLACE_BITS = 21  # positions within a piece of text share a word with the anchors' hashes
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


def anchored_runs(data: np.ndarray, bounds: np.ndarray, rolling: RollingHash) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring SPAN-byte strings with one anchor, over all texts of at most 2 MB of data.

    Returns arrays: text, first string's byte in it, number of strings, anchor, hash of the run's
    bytes, and whether the anchor stands in the run more than once (the run may repeat itself).
    """
    if len(data) < SPAN:
        return *(np.zeros(0, np.int64) for _ in range(5)), np.zeros(0, bool)
    sums = rolling.prefixes(data)
    at = np.arange(len(data) - GRAM + 1)
    least = rolling.between(sums, at, at + GRAM) & ~_PLACE | at.astype(np.uint64)
    # Sliding minimum: windows of doubling width, then two that overlap.
    reach, width = SPAN - GRAM + 1, 1
    total = len(least) - reach + 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:total], least[reach - width:][:total])
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:total]
    inside = np.arange(total) + SPAN <= bounds[text + 1]
    anchor = least >> np.uint64(_PLACE_BITS)
    new = np.ones(total, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(new)
    sizes = np.diff(np.r_[edges, total])
    pieces = -(-sizes // RUN)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(edges, pieces) + step * RUN
    n = np.minimum(np.repeat(edges + sizes, pieces) - first, RUN)
    first, n = first[inside[first]], n[inside[first]]
    last = first + n - 1
    content = rolling.between(sums, first, last + SPAN)
    return (text[first], first - bounds[text[first]], n, anchor[first].astype(np.int64), content.view(np.int64),
            (least[first] & _PLACE) != (least[last] & _PLACE))


class BlindTrie:
    """Strings in order, told apart only at the bytes where they branch.

    Inserting a string follows branch bytes without comparing anything else, compares once
    with the leaf it arrives at, and branches off where the two part. That
    comparison gives the longest prefix the string shares with any other.
    """

    def __init__(self):
        self.root = None  # a leaf is an int; a branch is [depth, {byte: node}]
        self.strings: list[bytes] = []
        self.shared: list[int] = []

    def add(self, string: bytes) -> None:
        me = len(self.strings)
        self.strings.append(string)
        self.shared.append(0)
        if self.root is None:
            self.root = me
            return
        node = self.root
        while type(node) is list:
            depth, ways = node
            node = ways.get(string[depth] if depth < len(string) else -1)
            if node is None:
                node = next(iter(ways.values()))
        leaf, other = node, self.strings[node]
        size = min(len(string), len(other))
        apart = int.from_bytes(string[:size], "little") ^ int.from_bytes(other[:size], "little")
        common = ((apart & -apart).bit_length() - 1) // 8 if apart else size
        self.shared[me] = common
        self.shared[leaf] = max(self.shared[leaf], common)
        if not apart and len(string) == len(other):
            return  # equal to a string that is there: both share all of it
        above, way, node = None, None, self.root
        while type(node) is list and node[0] < common:
            above, way = node, string[node[0]]
            node = node[1][way]
        mine = string[common] if common < len(string) else -1
        if type(node) is list and node[0] == common:
            node[1][mine] = me
            return
        branch = [common, {other[common] if common < len(other) else -1: node, mine: me}]
        if above is None:
            self.root = branch
        else:
            above[1][way] = branch


def _classes(keys: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the keys (the last first), and where a new combination begins in it."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, new


def repeated_strings(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For every byte of ``data``, whether the SPAN bytes from it on also start elsewhere in its group.

    ``bounds`` parts the data into runs and ``groups`` names the anchor of each. Strings never cross runs.
    """
    repeated = np.zeros(len(data), bool)
    sizes = np.maximum(np.diff(bounds) - SPAN + 1, 0)
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.repeat(bounds[:-1], sizes) + offset
    kind = np.repeat(groups, sizes)
    # Eight bytes from each place on, as one big-endian number.
    padded = np.r_[data, np.zeros(8, np.uint8)]
    word = np.zeros(len(data), np.uint64)
    for k in range(8):
        word = (word << np.uint64(8)) | padded[k:k + len(data)]
    for depth in range(0, SHALLOW, 8):
        order, new = _classes((word[place + depth], kind))
        starts = np.flatnonzero(new)
        counts = np.diff(np.r_[starts, len(order)])
        more = np.repeat(counts > 1, counts)
        place = place[order][more]
        kind = np.repeat(np.arange(len(counts)), counts)[more]
    if not len(place):
        return repeated
    # ``kind`` is sorted and numbers the groups. If all places of a group, moved on by a byte,
    # are another whole group, its prefixes are the former's less one byte.
    starts = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
    counts = np.diff(np.r_[starts, len(kind)])
    of = np.full(len(data) + 1, -1)
    of[place] = np.repeat(np.arange(len(starts)), counts)
    end = bounds[np.searchsorted(bounds, place, "right")]
    after = np.where(place + SPAN < end, of[place + 1], -1)
    low, high = np.minimum.reduceat(after, starts), np.maximum.reduceat(after, starts)
    follows = (low == high) & (low >= 0) & (counts == counts[np.maximum(low, 0)])
    leads = np.ones(len(starts), bool)
    leads[low[follows]] = False
    shared = np.zeros(len(data) + 1, np.int64)
    raw = data.tobytes()

    def order_group(g: int) -> None:
        trie, own = BlindTrie(), place[starts[g]:starts[g] + counts[g]]
        for p, e in zip(own.tolist(), end[starts[g]:starts[g] + counts[g]].tolist()):
            trie.add(raw[p:e])
        shared[own] = trie.shared

    for g in np.flatnonzero(leads).tolist():
        order_group(g)
    # Hand the lengths on: a place without its own takes its forerunner's less one byte.
    led = np.zeros(len(data) + 1, bool)
    led[place[np.repeat(leads, counts)]] = True
    source = np.maximum.accumulate(np.where(led, np.arange(len(data) + 1), 0))[place]
    repeated[place] = shared[source] - (place - source) >= SPAN
    return repeated


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values begin, and where they end."""
    steps = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def find_runs(docs: DataFrame) -> DataFrame:
    """All anchored runs: ``doc_id, text_key, at, n, anchor, content, own``."""
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(2 * CHUNK_BYTES)
        for batch in batches:
            for part, data, bounds in text_batches(batch, 2, CHUNK_BYTES):
                for at in range(0, max(len(data), 1), CHUNK_BYTES):
                    # Only a text longer than this comes in several pieces; they overlap by a string less a byte.
                    end = min(at + CHUNK_BYTES + SPAN - 1, len(data))
                    cuts = bounds if len(part) > 1 else np.array([0, end - at])
                    text, first, *rest = anchored_runs(data[at:end] if len(part) == 1 else data, cuts, rolling)
                    rows = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(rows), part.column(1).take(rows), pa.array(first + at),
                         *map(pa.array, rest)], names)
                    if len(part) > 1:
                        break

    names = ["doc_id", "text_key", "at", "n", "anchor", "content", "own"]
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    schema = keyed.select("doc_id", "text_key", *(F.lit(0).cast("bigint").alias(c) for c in names[2:6]),
                          F.lit(True).alias("own")).schema
    return keyed.mapInArrow(each, schema)


def _cut_out(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add to each run its ``bytes``, read from its document."""
    per_doc = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "n", "anchor")).alias("runs"))
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    joined = keyed.join(per_doc, ["doc_id", "text_key"]).select("doc_id", "text_key", "runs", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_batches(batch, 3, CHUNK_BYTES):
                lists = part.column(2)
                own = lists.flatten()
                rows = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                at, n = (own.field(c).to_numpy() for c in ("at", "n"))
                raw, first = data.tobytes(), bounds[rows] + at
                cut = [raw[a:b] for a, b in zip(first.tolist(), (first + n + SPAN - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)), own.field("at"),
                     own.field("anchor"), pa.array(cut, pa.binary())], names)

    names = ["doc_id", "text_key", "at", "anchor", "bytes"]
    schema = runs.select("doc_id", "text_key", "at", "anchor", F.lit(b"").alias("bytes")).schema
    return joined.mapInArrow(each, schema)


def _sort_runs(runs: DataFrame) -> DataFrame:
    """Spans of repeated strings within runs that share an anchor: ``doc_id, text_key, at, end``."""
    names = ["doc_id", "text_key", "at", "end"]

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, bounds = text_bytes(table.column("bytes").combine_chunks())
        anchors = table.column("anchor").to_numpy()
        start, stop = true_runs(repeated_strings(data, bounds, anchors))
        row = np.searchsorted(bounds, start, "right") - 1
        at = table.column("at").to_numpy()[row] - bounds[row]
        rows = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks().take(rows), table.column("text_key").combine_chunks().take(rows),
             pa.array(at + start), pa.array(at + stop + SPAN - 1)], names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column(4).nbytes for b in held) >= SORT_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole:
                    yield found(table.slice(0, whole))
                held = table.slice(whole).to_batches()
        if held:
            yield found(pa.Table.from_batches(held))

    schema = runs.select("doc_id", "text_key", "at", F.col("at").alias("end")).schema
    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(each, schema)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans covered by strings of SPAN bytes that start anywhere else too: ``doc_id, text_key, at, end``.

    Spans of one document may overlap. ``text_key`` hashes the text.
    """
    runs = stored(find_runs(docs), "substrings")
    like = ["anchor", "content", "n"]
    anchors = (runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("rows"), F.max("own").alias("_own"),
        ((F.min("content") != F.max("content")) | (F.min("n") != F.max("n"))).alias("mixed"))
        .where("rows > 1 or _own").select("anchor", (F.col("mixed") | F.col("_own")).alias("mixed")))
    shared = stored(runs.join(anchors, "anchor").drop("own"), "substrings")
    span = ["doc_id", "text_key", "at", (F.col("at") + F.col("n") + SPAN - 1).alias("end")]
    mixed = shared.where("mixed")
    contents = stored(mixed.groupBy(*like).agg(F.count(F.lit(1)).alias("rows"), F.min_by(
        F.struct("doc_id", "text_key", "at"), F.xxhash64("doc_id", "text_key", "at")).alias("first")), "substrings")
    alike = mixed.join(contents.where("rows > 1").select(*like), like)
    sorted_ = _sort_runs(_cut_out(docs, contents.select("first.*", "n", "anchor")))
    return stored(shared.where("not mixed").select(*span).union(alike.select(*span)).union(sorted_), "substrings")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and ``kept``, the bytes left.

    Every byte covered by a SPAN-byte string that also starts anywhere else in the table, the same
    text included, is removed; what repeats is judged on the texts as given. ``n_spans`` counts
    the maximal stretches removed. ``kept`` is binary, as a cut may part a character. Null
    and short texts lose nothing. Rows that repeat an id and its text remove each other's text;
    a null id is an id like any other.
    """
    docs = docs.select(wrapped_id(), "text")
    spans = (repeated_spans(docs).groupBy("doc_id", "text_key")
             .agg(F.collect_set(F.struct("at", "end")).alias("spans")))
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_key"), whole_text().alias("text"))
    joined = keyed.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, bounds in text_batches(batch, 1, CHUNK_BYTES):
                lists = part.column(2)
                sizes = lists.value_lengths().fill_null(0).to_numpy()
                own, first = lists.flatten(), np.repeat(bounds[:-1], sizes)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, first + own.field("at").to_numpy(), 1)
                np.add.at(depth, first + own.field("end").to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    kept = data[a:b][~gone[a:b]].tobytes()
                    rows.append((b - a, b - a - len(kept), len(true_runs(gone[a:b])[0]),
                                 hashlib.sha256(kept).hexdigest(), kept))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    number = F.lit(0).cast("bigint")
    schema = docs.select("doc_id", *(number.alias(c) for c in names[1:4]), F.lit("").alias(names[4]),
                         F.lit(b"").alias(names[5])).schema
    return joined.mapInArrow(each, schema).select("doc_id.doc_id", *names[1:])
