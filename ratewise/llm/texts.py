"""Helpers shared by the text operators: stored tables, Arrow text buffers and token hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts are hashed in pieces of at most this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def wrapped_id() -> F.Column:
    """``doc_id`` in a struct. Joins match equal structs even if the id in them is null."""
    return F.struct("doc_id").alias("doc_id")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a null-free Arrow text column, and where each value starts and ends.

    The bytes are a view of the Arrow buffer, not a copy.
    """
    wide = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, wide, len(column) + 1 + column.offset)[column.offset:].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class RollingHash:
    """Polynomial hashes of any substring, from prefix sums modulo 2^64.

    The hash of bytes [a, b) is the difference of two prefix sums, shifted back
    by the inverse power of ``a``, so equal strings hash alike wherever they stand.
    """

    BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2^64

    def __init__(self, longest: int = CHUNK_BYTES):
        self._grow(longest)

    def _grow(self, n: int) -> None:
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.full(n + 1, self.BASE, np.uint64)) * np.uint64(pow(self.BASE, -1, 1 << 64))
            back = pow(self.BASE, -1, 1 << 64)
            self.inverses = np.cumprod(np.full(n + 1, back, np.uint64)) * np.uint64(self.BASE)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.powers):
            self._grow(len(data))
        sums = np.empty(len(data) + 1, np.uint64)
        sums[0] = 0
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((sums[ends] - sums[starts]) * self.inverses[starts])


#: Per byte: 0 white space and controls, 1 letters, digits and non-ASCII, 2 other signs.
_KIND = np.full(256, 2, np.uint8)
_KIND[:33] = 0
_KIND[127] = 0
_KIND[128:] = 1
for _a, _b in (("0", "9"), ("A", "Z"), ("a", "z")):
    _KIND[ord(_a):ord(_b) + 1] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _chunks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut positions at white space, so that no chunk is much longer than CHUNK_BYTES."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_KIND[data[end - 4096:end]] == 0)
            end = end - 4096 + int(spaces[-1]) + 1 if len(spaces) else end
        yield at, end
        at = end


class TokenHasher:
    """Hashes of the tokens of texts: runs of letters and digits, and runs of other signs.

    ASCII letters are lower-cased. A token is never looked up or kept as a string.
    A run of over a megabyte without white space may be cut into several tokens.
    """

    def __init__(self):
        self.rolling = RollingHash()

    def _runs(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per chunk: its first byte, its bytes and their prefix sums, and where its tokens start and end in it."""
        for a, b in _chunks(data):
            part = data[a:b]
            kind = _KIND[part]
            edge = np.empty(len(part) + 1, bool)
            edge[0] = edge[-1] = True
            np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
            inner = bounds[np.searchsorted(bounds, a):np.searchsorted(bounds, b)] - a
            edge[inner] = True
            cuts = np.flatnonzero(edge)
            starts, ends = cuts[:-1], cuts[1:]
            word = kind[starts] > 0
            yield a, part, self.rolling.prefixes(_LOWER[part]), starts[word], ends[word]

    def tokens(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token hashes of all texts in turn, and the byte at which each token starts."""
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for a, _, sums, starts, ends in self._runs(data, bounds):
            hashes.append(self.rolling.between(sums, starts, ends))
            places.append(starts + a)
        return np.concatenate(hashes), np.concatenate(places)

    def tokens_and_beginnings(self, data: np.ndarray, bounds: np.ndarray, n: int
                              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``tokens``, and the hash of each token's first ``n`` characters.

        A token of at most ``n`` characters is its own beginning, with the same hash.
        """
        hashes, places, beginnings = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for a, part, sums, starts, ends in self._runs(data, bounds):
            characters = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
            after = np.minimum(np.searchsorted(characters, starts) + n, len(characters) - 1)
            hashes.append(self.rolling.between(sums, starts, ends))
            places.append(starts + a)
            beginnings.append(self.rolling.between(sums, starts, np.minimum(characters[after], ends)))
        return np.concatenate(hashes), np.concatenate(places), np.concatenate(beginnings)


def ngram_features(tokens: np.ndarray, owners: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single tokens and token pairs as (owner, feature) arrays, repeats included.

    ``owners`` names the text (or sentence) of each token; pairs never cross owners.
    A token followed by itself is one feature whatever the token, so that
    stuttering text is recognised in any vocabulary.
    """
    shift = np.uint64(64 - bits)
    both = owners[1:] == owners[:-1]
    left, right = tokens[:-1][both], tokens[1:][both]
    pairs = _mixed(left * np.uint64(3) + right)
    pairs[left == right] = np.uint64(0x5851F42D4C957F2D)
    return (np.concatenate([owners, owners[1:][both]]),
            (np.concatenate([tokens, pairs]) >> shift).astype(np.int64))


def distinct_features(owners: np.ndarray, features: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each (owner, feature) once, ordered by owner and feature."""
    keys = np.unique((owners.astype(np.int64) << bits) | features)
    return keys >> bits, keys & ((1 << bits) - 1)
