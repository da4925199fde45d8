"""Web archives of separately compressed records that share a dictionary.

Each archive begins with a skippable frame that holds a Zstandard dictionary built from
the records, so that readers need nothing else and every record can be read alone.
Pages with equal content are stored once; the others refer to the stored one.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import fresh_run_dir, ship_package, stored

#: Shorter payloads are always stored whole: referring to another would save nothing.
LEAST_SHARED_BYTES = 100

#: Archives are closed once they hold this many compressed bytes.
ARCHIVE_BYTES = 16 << 20

#: The dictionary is built from the beginnings of at most this many records.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 16_000, 64 << 10

#: Marks the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D

_SCHEMA = ("page_id bigint, url string, payload string, payload_bytes bigint, payload_digest string, "
           "record_type string, refers_to bigint")


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One archive record; without a payload it is a revisit of the record ``refers_to``.

    Line ends and percent signs in the address are percent-encoded.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    block = http + (payload or b"")
    head = [f"WARC-Type: {'response' if payload is not None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[%\r\n]", lambda m: f"%{ord(m[0]):02X}", url))
    head.append(f"WARC-Payload-Digest: sha256:{digest}")
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """``page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to`` of a record.

    A stored payload must match its digest.
    """
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, body = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(body), hashlib.sha256(body).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    if url is not None:
        url = re.sub(r"%(25|0D|0A)", lambda m: chr(int(m[1], 16)), url)
    ids = [re.search(r"\d+|-\d+", fields.get(name, "")) for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(m[0]) if m else None for m in ids)
    return page_id, url, body.decode() if whole else None, size, digest, fields["WARC-Type"], refers_to


def build_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for records like the samples; empty if they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def open_archive(data: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    mark, size = struct.unpack_from("<II", data)
    if mark != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    known = data[8:8 + size]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known) if known else None)
    rest = memoryview(data)[8 + size:]
    while rest:
        frame = reader.decompressobj()
        yield frame.decompress(rest)
        rest = rest[len(rest) - len(frame.unused_data):] if frame.unused_data else b""


def planned_records(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, size, digest, refers_to``: payload is null where a page revisits another.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES, the smallest ``page_id`` keeps its own.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("size"),
                        F.sha2(payload, 256).alias("digest"))
    # Stored, so that Spark can send a short list to all pages, or split the copies of one common page.
    first = stored(rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest", "size")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1").drop("_rows"),
                   "archives")
    other = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (rows.join(first, ["digest", "size"], "left")
            .select("page_id", "url", F.when(~other, F.col("payload")).alias("payload"), "size", "digest",
                    F.when(other, F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``folder``; returns ``file, n_records, n_bytes``.

    ``folder`` is a path or address that all executors can write to. Every attempt of a task
    writes files of its own; only those listed in the result count. ``date`` is the records'
    capture time, by default now. A null html is an empty payload.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_ROWS)
    html = F.substring(F.coalesce("html", F.lit("")), 1, SAMPLE_BYTES).alias("html")
    drawn = pages.join(F.broadcast(ids.distinct()), "page_id").select("page_id", "url", html).limit(SAMPLE_ROWS).collect()
    samples = [record(r.page_id, r.url, body := r.html.encode(), len(body), hashlib.sha256(body).hexdigest(), None, date)
               for r in drawn]
    known = build_dictionary(samples)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(known) if known else None)
        frames, size = [], 0

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known)
                out.write(b"".join(frames))
            return pa.RecordBatch.from_pydict({"file": [name], "n_records": [len(frames)], "n_bytes": [8 + len(known) + size]})

        for batch in batches:
            for i in range(len(batch)):
                page_id, url, payload, n, digest, refers_to = (c[i].as_py() for c in batch.columns)
                frames.append(packer.compress(record(
                    page_id, url, None if payload is None else payload.encode(), n, digest, refers_to, date)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    frames, size = [], 0
        if frames:
            yield close()

    return stored(planned_records(pages).mapInArrow(each, "file string, n_records bigint, n_bytes bigint"), "archives")


def read_archives(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The records of the archives that ``files`` lists by name: ``page_id, url, payload,
    payload_bytes, payload_digest, record_type, refers_to``. Payloads of revisits are null."""
    ship_package(spark)
    if files.isEmpty():
        return spark.createDataFrame([], _SCHEMA)
    found = (spark.read.format("binaryFile").load(folder)
             .withColumn("file", F.element_at(F.split("path", "/"), -1)).join(files.select("file"), "file", "left_semi"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for data in open_archive(content.as_py()):
                    rows.append(parse_record(data))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    names = [part.split()[0] for part in _SCHEMA.split(", ")]
    kinds = [pa.int64() if part.endswith("bigint") else pa.string() for part in _SCHEMA.split(", ")]
    return found.select("content").mapInArrow(each, _SCHEMA)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages as archives to the shared work folder and read them back."""
    folder = fresh_run_dir(pages.sparkSession, "archives")
    return read_archives(pages.sparkSession, folder, write_archives(pages, folder))
