"""WARC archives of pages, written and read in chunks.

Every page becomes a ``response`` record, or a ``revisit`` of the first page
with the same payload. Payloads pass through the compressor and the digest in
chunks. Reading gives a table of chunks, one row per record and chunk number
with the payload's length and digest so far, so no record is ever held whole
and a long one is many small rows.

Each task writes one file under a name of its own and reports it; only files of
tasks that succeeded are listed, so lost and repeated tasks leave no records
behind. Files go through Arrow's file systems (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType

from eventflow.llm.frames import fields, stored

CHUNK_BYTES = 1 << 18
RESPONSE, REVISIT = "response", "revisit"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _chunks(payload: memoryview, size: int = CHUNK_BYTES) -> Iterator[memoryview]:
    for start in range(0, len(payload), size):
        yield payload[start : start + size]


def _payloads(column: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of each text, without copying them; empty for a null."""
    for value in column.cast(pa.large_binary()):
        yield memoryview(value.as_buffer() or b"") if value.is_valid else memoryview(b"")


DIGESTS = fields(page_id=LongType(), payload_digest=StringType())


def payload_digests(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """The base32 SHA-1 of each page's payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [_base32(hashlib.sha1(payload).digest()) for payload in _payloads(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string())], names=DIGESTS.names)

    return pages.select(F.col(page_id).cast("long").alias("page_id"), html).mapInArrow(run, DIGESTS)


FILES = fields(file=StringType(), records=LongType())


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page under ``folder``; returns the files and their record counts."""
    spark = pages.sparkSession
    digests = stored(spark, payload_digests(pages, page_id, html), "digests")
    repeated = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    # One map per page, as rows may repeat an id with another payload.
    revisits = (
        digests.join(repeated, "payload_digest")
        .where("page_id <> first_page")
        .groupBy(F.col("page_id").alias("revisit_id"))
        .agg(F.map_from_entries(F.collect_set(F.struct("payload_digest", "first_page"))).alias("firsts"))
    )
    named = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    records = named.join(revisits, F.col("id") == F.col("revisit_id"), "left").select("id", "url", "html", "firsts")
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        system, base = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            while batch is not None:
                ids, urls, firsts = (batch.column(i).to_pylist() for i in (0, 1, 3))
                for page, address, first, payload in zip(ids, urls, firsts, _payloads(batch.column(2)), strict=True):
                    _write_record(out, page, address, dict(first or ()), payload, when)
                count += len(batch)
                batch = next(batches, None)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], names=FILES.names)

    return stored(spark, records.mapInArrow(run, FILES), "files")


def _write_record(out, page: int | None, url: str | None, firsts: dict[str, int], payload: memoryview, when: str) -> None:
    """One record as a gzip member of its own."""
    hashed = hashlib.sha1()
    for chunk in _chunks(payload):
        hashed.update(chunk)
    digest = _base32(hashed.digest())
    first = firsts.get(digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": RESPONSE if first is None else REVISIT,
        "WARC-Record-ID": f"<{_RECORD}{'' if page is None else page}>",
        "WARC-Date": when,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if first is None else f"<{_RECORD}{first}>",
        "WARC-Profile": None if first is None else _SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (len(payload) if first is None else 0),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    packer = zlib.compressobj(wbits=31)
    out.write(packer.compress(head.encode() + b"\r\n" + http))
    if first is None:
        for chunk in _chunks(payload):
            out.write(packer.compress(chunk))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


class _Unpacked:
    """The bytes of a gzip file of many members, a little at a time."""

    def __init__(self, file):
        self.file, self.packed, self.ready, self.member = file, b"", bytearray(), zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.member.eof:
            self.packed, self.member = self.member.unused_data or self.packed, zlib.decompressobj(31)
        elif self.member.unconsumed_tail:
            self.packed = self.member.unconsumed_tail
        if not self.packed:
            self.packed = self.file.read(CHUNK_BYTES)
        if not self.packed:
            return False
        packed, self.packed = self.packed, b""
        self.ready += self.member.decompress(packed, CHUNK_BYTES)
        return True

    def head(self) -> dict[str, str] | None:
        """The next header block, names in lower case; None at the end of the file."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return None
        lines = self.ready[:end].decode("utf-8", "replace").split("\r\n")
        del self.ready[: end + 4]
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}

    def body(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes in chunks."""
        while length:
            while len(self.ready) < min(length, CHUNK_BYTES):
                if not self._more():
                    raise EOFError("a record ends early")
            chunk = bytes(self.ready[: min(length, CHUNK_BYTES)])
            del self.ready[: len(chunk)]
            length -= len(chunk)
            yield chunk


CHUNKS = fields(
    page_id=LongType(),
    chunk=LongType(),
    last=BooleanType(),
    payload_bytes=LongType(),
    payload_digest=StringType(),
    record_type=StringType(),
    refers_to=LongType(),
    data=BinaryType(),
)


def _page(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(_RECORD)
    return int(number) if number else None


def _record_chunks(source: _Unpacked, with_data: bool) -> Iterator[tuple]:
    while (head := source.head()) is not None:
        http = source.head()
        page, kind, digest = _page(head["warc-record-id"]), head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
        length = int(http["content-length"])
        if kind == REVISIT:
            yield page, 0, True, length, digest, kind, _page(head["warc-refers-to"]), None
        else:
            hashed, done = hashlib.sha1(), 0
            for number, chunk in enumerate(source.body(length) if length else [b""]):
                hashed.update(chunk)
                done += len(chunk)
                yield page, number, done == length, done, _base32(hashed.copy().digest()), kind, None, chunk if with_data else None
            if _base32(hashed.digest()) != digest:
                raise ValueError(f"the payload of page {page} differs from its digest")
        for _ in source.body(4):
            pass


def read_archive(spark: SparkSession, folder: str, files: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the listed files.

    One row per record and chunk: ``page_id``, ``chunk`` (from 0), ``last``,
    the payload's length and digest up to and with this chunk, the record's
    type, the page a revisit refers to, and the chunk's ``data`` (null without
    ``with_data``). A revisit is one row with the full payload's length and
    digest and no data.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{base}/{name}", compression=None) as file:
                    for row in _record_chunks(_Unpacked(file), with_data):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if len(rows) >= 5000 or held >= 16 * CHUNK_BYTES:
                            yield as_batch(rows)
                            rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=CHUNKS.names)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(run, CHUNKS)


def record_summaries(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk."""
    return chunks.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
