"""Near duplicates by SimHash, compared as vertical bit planes.

Fingerprints within three bits of each other agree on at least two of five
blocks, so each fingerprint is filed under its ten pairs of blocks and compared
only with those filed alike. There, 64 fingerprints share a machine word for
each bit plane: one pass over the planes counts the distances of a fingerprint
to 64 others at once, in carry-save counters, and drops a word as soon as all 64
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components
from ratewise.llm.texts import whole_text
from ratewise.session import ship_package, stored

#: Words in a shingle, and the most differing bits of linked fingerprints.
SHINGLE_WORDS = 3
RADIUS = 3

#: First bit and width of the five blocks of a fingerprint.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))

#: Comparisons of one fingerprint with one word that are held in memory at once.
PAIRS_AT_ONCE = 1 << 18

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed integer.

    Each bit is 1 if it is set in over half of the XXH64 hashes (seed 42) of the
    text's shingles, repeats included. ASCII letters are lower-cased and words end at
    ASCII white space. A text of fewer words is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends[:len(last) - 1] + 1])
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(last), 65536):
        spans = zip(first[at:at + 65536].tolist(), last[at:at + 65536].tolist())
        hashes = np.frombuffer(b"".join([digest(plain[a:b], 42) for a, b in spans]), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` for every row; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", F.encode(whole_text(), "UTF-8").alias("text")).mapInArrow(
        each, docs.select("doc_id", F.lit(0).cast("bigint").alias("fp")).schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 x words: bit i of word w in plane b is bit b of value 64 * w + i. ``len(values)`` is a multiple of 64."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lanes = np.ascontiguousarray(bits.reshape(-1, 64, 64).transpose(2, 0, 1))
    return np.packbits(lanes, axis=2, bitorder="little").view("<u8").reshape(64, -1)


def near_lanes(planes: np.ndarray, queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (query, word) pair, the lanes of the word within RADIUS bits of the query.

    Returns the pairs left after abandoning, as positions in ``queries``, and their lane masks.
    """
    left = np.arange(len(queries))
    ones = np.zeros(len(queries), np.uint64)
    twos, over = ones.copy(), ones.copy()
    for b in range(0, 64, 2):
        # A full adder takes two planes of differences into the counter of ones;
        # its carry goes to the twos, and from there a distance over 3 overflows for good.
        d1 = planes[b][words] ^ (-((queries >> np.uint64(b)) & np.uint64(1)).astype(np.int64)).view(np.uint64)
        d2 = planes[b + 1][words] ^ (-((queries >> np.uint64(b + 1)) & np.uint64(1)).astype(np.int64)).view(np.uint64)
        half = ones ^ d1
        carry = (ones & d1) | (half & d2)
        ones = half ^ d2
        over |= twos & carry
        twos ^= carry
        if b % 8 == 6:
            open_ = over != _ALL
            if not open_.all():
                left, queries, words = left[open_], queries[open_], words[open_]
                ones, twos, over = ones[open_], twos[open_], over[open_]
            if not len(left):
                break
    return left, ~over


def link_buckets(keys: np.ndarray, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket lying within RADIUS of each other.

    ``keys`` are sorted and name the buckets. Each fingerprint is linked to at most one
    other of its bucket, the first of its connected group, never to all its neighbours.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    shared = np.repeat(sizes > 1, sizes)
    fps, starts, sizes = fps[shared].view(np.uint64), None, sizes[sizes > 1]
    if not len(fps):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Lay the buckets out so that each begins with a fresh word of 64 lanes.
    n_words = -(-sizes // 64)
    word_at = np.cumsum(n_words) - n_words
    row_at = np.cumsum(sizes) - sizes
    inside = np.arange(len(fps)) - np.repeat(row_at, sizes)
    lane_of = np.repeat(word_at * 64, sizes) + inside
    row_of = np.full(int(n_words.sum()) * 64, -1)
    row_of[lane_of] = np.arange(len(fps))
    values = np.zeros(len(row_of), np.uint64)
    values[lane_of] = fps
    planes = bit_planes(values)
    # A row meets the words up to its own: every pair of a bucket once.
    meets = inside // 64 + 1
    label = np.arange(len(fps))
    upto = np.cumsum(meets)
    at = 0
    while at < len(fps):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        rows = np.repeat(np.arange(at, end), meets[at:end])
        step = np.arange(len(rows)) - np.repeat(np.cumsum(meets[at:end]) - meets[at:end], meets[at:end])
        words = np.repeat(word_at, sizes)[rows] + step
        pairs, masks = near_lanes(planes, fps[rows], words)
        lanes = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, lane = np.nonzero(lanes)
        a, b = rows[pairs[pair]], row_of[words[pairs[pair]] * 64 + lane]
        real = (b >= 0) & (b < a)
        label = _joined(label, a[real], b[real])
        at = end
    moved = label != np.arange(len(fps))
    return fps[moved].view(np.int64), fps[label[moved]].view(np.int64)


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of a[i] and b[i] for all i; a label is the first row of its group."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up
    return label


def near_links(fps: DataFrame) -> DataFrame:
    """``a, b``: links between distinct fingerprints ``fp`` that connect all within RADIUS bits."""
    ship_package(fps.sparkSession)
    block = [F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1)) for at, width in BLOCKS]
    keys = [F.shiftleft(F.shiftleft(block[i], 13).bitwiseOR(block[j]), 4).bitwiseOR(F.lit(n))
            for n, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    filed = fps.select("fp", F.explode(F.array(*keys)).alias("key"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def linked(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in link_buckets(k, f)], ["a", "b"])

        for batch in batches:
            keys = np.r_[keys, batch.column(0).to_numpy(zero_copy_only=False)]
            fps = np.r_[fps, batch.column(1).to_numpy(zero_copy_only=False)]
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last bucket may go on
            if whole:
                yield linked(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
        if len(keys):
            yield linked(keys, fps)

    return (filed.select("key", "fp").repartition("key").sortWithinPartitions("key")
            .mapInArrow(each, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Copies share a
    fingerprint and are compared once, whatever their number. Null and empty texts have
    fingerprint 0 and link like others; a row with a null ``doc_id`` gets the id of
    its group's smallest known one. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash")
    nodes = connected_components(near_links(distinct.select("fp")))
    # Fingerprints without a link are components of their own.
    grouped = distinct.join(nodes.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(grouped.join(least, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
