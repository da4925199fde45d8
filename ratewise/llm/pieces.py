"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

The text is first normalised with the character map compiled into the model: at each
place the longest listed prefix is replaced, and the source of every byte written is
recorded. The lengths of the pieces then lead back through that record to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ratewise.llm.labelled import text_batches
from ratewise.llm.texts import CHUNK_BYTES, whole_text
from ratewise.session import ship_package

SPACE = "▁"  # how the models write a space
_SPACE = SPACE.encode()

#: Encoded words remembered by each Python worker.
REMEMBERED = 400_000


class CharacterMap:
    """A compiled character map: a double-array trie of prefixes, each with its replacement."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.texts = compiled[4 + size:]

    @staticmethod
    def _base(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest listed prefix of ``data[at:]``."""
        if not self.units:
            return None
        found, node = None, self._base(self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._base(unit)
            if unit & 0x100:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, text = found
        return length, self.texts[text:self.texts.index(b"\0", text)]

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The replaced text, and for each of its bytes the byte of ``data`` it comes from."""
        if not self.units:
            return data, np.arange(len(data))
        out, source, at = bytearray(), [], 0
        while at < len(data):
            size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            size, new = self.longest(data, at) or (size, data[at:at + size])
            out += new
            # A character left as it is keeps its bytes apart; a replacement points at its source's start.
            source += range(at, at + size) if new == data[at:at + size] else [at] * len(new)
            at += size
        return bytes(out), np.array(source, np.int64)


class PieceEncoder:
    """Ids and byte offsets of whole texts, as the library encodes them without sampling."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.end_id = self.library.eos_id()
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type == kinds.CONTROL
                                 else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # If no piece holds a space after another character, no merge crosses the start of a
        # word, so words can be encoded apart and remembered.
        self.by_word = (not self.map.units and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
                        and not self.rules.remove_extra_whitespaces and proto.trainer_spec.byte_fallback
                        and not proto.trainer_spec.treat_whitespace_as_suffix
                        and proto.trainer_spec.model_type == proto.trainer_spec.BPE
                        and not any(p.type == kinds.USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in proto.pieces))
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Encode the words not yet known, in one call."""
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        new = sorted(words - self.known.keys())
        # The library writes a word's first space itself, but nothing for an empty text.
        found = self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1)
        for word, ids in zip(new, found):
            self.known[word] = np.array(ids or [self.library.piece_to_id(SPACE)], np.int32).tobytes()

    def normalised(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The text as the model reads it, and the source byte of each of its bytes and of its end."""
        plain, source = self.map.apply(data)
        ends = len(data)
        if self.rules.remove_extra_whitespaces:
            space = np.frombuffer(plain, np.uint8) == 32
            keep = ~space | ~np.r_[True, space[:-1]]
            while len(keep) and keep.any() and space[last := int(np.flatnonzero(keep)[-1])]:
                keep[last] = False
            plain, source = np.frombuffer(plain, np.uint8)[keep].tobytes(), source[keep]
        if not plain:
            return b"", np.array([ends])
        if self.rules.add_dummy_prefix:
            plain, source = b" " + plain, np.r_[source[0], source]
        if self.rules.escape_whitespaces:
            source = np.repeat(source, np.where(np.frombuffer(plain, np.uint8) == 32, len(_SPACE), 1))
            plain = plain.replace(b" ", _SPACE)
        return plain, np.r_[source, ends]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text: ids with an end id last, and the byte of the text at which each piece starts.

        A piece ends where the next one starts. Several pieces start alike if one character was
        replaced by more than one piece; the end id starts at the end of the text.
        """
        if self.by_word:
            words = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
            self._learn(set().union(*words))
            coded = [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]
            sizes = [self.lengths[ids] for ids in coded]
        else:
            found = [self.library.encode(t, return_type="proto").pieces for t in texts]
            coded = [np.array([p.id for p in pieces], np.int32) for pieces in found]
            sizes = [np.array([1 if self.library.is_byte(p.id) else len(p.piece.encode()) for p in pieces], np.int64)
                     for pieces in found]
        return [(np.r_[ids, np.int32(self.end_id)], self._places(t, n)) for t, ids, n in zip(texts, coded, sizes)]

    def _places(self, text: str, sizes: np.ndarray) -> np.ndarray:
        read, source = self.normalised(text.encode())
        return source[np.minimum(np.r_[0, np.cumsum(sizes)].astype(np.int64), len(read))]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that they share the words it knows."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row: ``doc_id, ids, starts`` and ``decoded``, the text that the ids decode to.

    ``ids`` ends with the end id; ``starts`` has the first byte of each piece in the text.
    A null text counts as empty and has the end id only. ``model_file`` must exist on every
    executor. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for batch in batches:
            for part, _, _ in text_batches(batch, 1, CHUNK_BYTES):
                found = encoder.encode(part.column(1).to_pylist())
                cuts = pa.array(np.cumsum([0, *(len(i) for i, _ in found)]), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(x).astype(np.int32))) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *lists, pa.array([encoder.decode(i) for i, _ in found], pa.string())],
                    ["doc_id", "ids", "starts", "decoded"])

    numbers = F.lit(None).cast(T.ArrayType(T.IntegerType()))
    schema = docs.select("doc_id", numbers.alias("ids"), numbers.alias("starts"),
                         F.lit(None).cast("string").alias("decoded")).schema
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(each, schema)
