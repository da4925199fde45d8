"""Token counts of a text's sections, from one encoding of the whole text.

Encoding sections one by one would count tokens that the whole text does not have. Here each
text is encoded once, the tokens' spans are joined with the sections' spans, and a
token that crosses a boundary is allotted by a stated rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.labelled import text_batches
from ratewise.llm.texts import CHUNK_BYTES, whole_text
from ratewise.session import ship_package

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of white space in a row from which on splitting the text needs another way.
LONG_SPACE = 10_000


class TokenSpans:
    """Byte-level tokens of whole texts with the bytes they cover."""

    def __init__(self, ranks_file: str):
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.texts = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the bytes at which the tokens start, with the end of the text last."""
        if len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            # The library's own splitting overflows its stack here, so the text is split before it.
            ids = [i for word in regex.findall(SPLIT, text) for i in self.words.encode_ordinary(word)]
        else:
            ids = self.texts.encode_ordinary(text)
        ids = np.array(ids, np.int64)
        return ids, np.r_[0, np.cumsum(self.lengths[ids])].astype(np.int64)


def paragraph_starts(data: np.ndarray) -> np.ndarray:
    """First byte of every line that is not blank; blank lines belong to the paragraph before them."""
    if not len(data):
        return np.zeros(0, np.int64)
    lines = np.r_[0, np.flatnonzero(data[:-1] == 10) + 1]
    lines = lines[data[lines] != 10]
    return np.r_[0, lines[lines > 0]]


def allot(starts: np.ndarray, sections: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether the token crosses into a later section.

    ``first`` gives a token to the section of its first byte; ``most`` to the section that
    holds most of its bytes, the earliest of equals.
    """
    begin, end = starts[:-1], starts[1:]
    first = np.searchsorted(sections, begin, "right") - 1
    last = np.searchsorted(sections, end - 1, "right") - 1
    crossing = last > first
    owner = first.copy()
    if rule == "most":
        bounds = np.r_[sections, starts[-1]]
        for i in np.flatnonzero(crossing):
            own = np.arange(first[i], last[i] + 1)
            shares = np.minimum(bounds[own + 1], end[i]) - np.maximum(bounds[own], begin[i])
            owner[i] = own[np.argmax(shares)]
    elif rule != "first":
        raise ValueError(f"unknown rule {rule!r}")
    return owner, crossing


def section_tokens(docs: DataFrame, ranks_file: str, rule: str = "first") -> DataFrame:
    """One row per paragraph: ``doc_id, section, start_char, n_chars, n_tokens, n_crossing``.

    The tokens of a document's sections add up to those of the whole text. ``n_crossing`` counts
    the section's tokens that also cover bytes of another one. Null and empty texts give one
    row with section 0 and zeros. ``ranks_file`` must exist on every executor.
    """
    ship_package(docs.sparkSession)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = TokenSpans(ranks_file)
        for batch in batches:
            for part, data, bounds in text_batches(batch, 1, CHUNK_BYTES):
                rows, columns = [], [[] for _ in range(5)]
                for i, text in enumerate(part.column(1).to_pylist()):
                    own = data[bounds[i]:bounds[i + 1]]
                    sections = paragraph_starts(own) if text else np.zeros(1, np.int64)
                    owner, crossing = allot(spans.encode(text)[1], sections, rule)
                    chars = np.r_[0, np.cumsum((own & 0xC0) != 0x80)][np.r_[sections, len(own)]]
                    n = len(sections)
                    rows.append(np.full(n, i))
                    for column, values in zip(columns, (np.arange(n), chars[:-1], np.diff(chars), np.bincount(
                            owner, minlength=n), np.bincount(owner[crossing], minlength=n))):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))),
                     *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)], names)

    names = ["doc_id", "section", "start_char", "n_chars", "n_tokens", "n_crossing"]
    schema = docs.select("doc_id", *(F.lit(0).cast("bigint").alias(c) for c in names[1:])).schema
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(each, schema)
