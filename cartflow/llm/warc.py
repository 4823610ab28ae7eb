"""WARC archives: writing them, and rewriting whole-file gzip streams so that each record can be read alone.

Archives compressed as one gzip stream must be inflated from the start to reach any record. The
normaliser inflates such a file once, writes every record as a gzip member of its own and lists the
members' offsets in a sidecar index. All files go through Spark's own readers and writers, so they may
lie in any store the cluster reaches, and a lost task leaves no half-written file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.joins import sized_join

BREAK = b"\r\n\r\n"
#: Each member ends with the record's size, whose last byte is 0 below 16 MB; see :func:`_member`.
MEMBER_END = b"\0"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def digest(payload: bytes) -> str:
    """The payload's SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: object) -> bytes:
    return b"<urn:uuid:%s>" % str(uuid.uuid5(uuid.NAMESPACE_URL, f"page:{key}")).encode()


def _record(key: object, url: str | None, payload: bytes, original: object, date: str) -> bytes:
    """One record without the break that ends it."""
    head = HTTP_HEAD % len(payload)
    block = head + (payload if original is None else b"")
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    fields = [
        b"WARC/1.1", b"WARC-Type: " + (b"response" if original is None else b"revisit"), b"WARC-Record-ID: " + _record_id(key),
        b"WARC-Date: " + date.encode(), b"WARC-Target-URI: " + target.encode(), b"WARC-Payload-Digest: sha1:" + digest(payload).encode(),
        b"X-Page-ID: " + (b"" if key is None else str(key).encode()), b"Content-Type: application/http; msgtype=response",
    ]
    if original is not None:
        fields += [
            b"WARC-Refers-To: " + _record_id(original), b"X-Refers-To-Page-ID: " + str(original).encode(),
            b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return b"\r\n".join([*fields, b"Content-Length: %d" % len(block)]) + BREAK + block


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
                   least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a WARC record for each page into gzip files below ``path``, one stream each.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is written in
    full; the others refer to it. A null payload is empty. Rows that repeat the largest id are all written
    in full, as are rows with a null id if no row of their payload has one. Other columns are ignored; an
    empty table writes no record.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.sha2("payload", 256))
    originals = rows.filter(F.length("payload") >= least_bytes).groupBy("sha").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    # Payloads that occur once need no partner, so only repeated ones are joined.
    joined = sized_join(rows, originals.filter("n > 1").select("sha", "original"), "sha", "left")
    joined = joined.withColumn("original", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [_record(*row, date) for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "original")), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = joined.select("id", "url", "payload", "original").mapInArrow(run, "record binary")
    # The text writer adds the break after each record and compresses the file as one stream.
    records.select(F.col("record").cast("string")).write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(path)


def _records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Put the records of one stream together from the pieces between its breaks.

    A block that ends in a line break runs into the record's own break, which then ends within the next
    piece; what follows it there is the next record's header.
    """
    pieces, rest = iter(pieces), b""
    while (head := rest or next(pieces, None)) is not None:
        rest = b""
        if not head.strip():
            continue
        if not head.startswith(b"WARC/"):
            raise ValueError("an archive has a record without a header")
        size = next(int(f.partition(b":")[2]) for f in head.split(b"\r\n") if f.lower().startswith(b"content-length:"))
        block, length = [], -len(BREAK)
        while length < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("an archive ends within a record")
            block.append(piece)
            length += len(piece) + len(BREAK)
        data = BREAK.join(block)
        rest = data[size:].lstrip(b"\r\n")
        yield head + BREAK + data[:size]


def _member(record: bytes) -> bytes:
    """The record as a gzip member that ends with a zero byte; an empty member follows where it would not."""
    data = gzip.compress(record + BREAK, 6, mtime=0)
    return data if data.endswith(MEMBER_END) else data + gzip.compress(b"", mtime=0)


def _fields(record: bytes) -> tuple[dict[bytes, bytes], bytes]:
    """A record's header fields and its block."""
    head, _, block = record.partition(BREAK)
    return dict(f.split(b": ", 1) for f in head.split(b"\r\n")[1:] if b": " in f), block


def _batches(rows: Iterable[dict], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about ``size`` bytes of binary data."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += sum(len(v) for v in row.values() if isinstance(v, bytes)) + 100
        if total >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_WRITTEN = pa.schema([("part", pa.string()), ("archive", pa.string()), ("number", pa.int64()), ("value", pa.binary())])


def _normalise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each archive and their index entries; a task reads whole files, one after another."""

    def written() -> Iterator[dict]:
        pieces = (x for b in batches for x in zip(b.column("archive").to_pylist(), b.column("piece").to_pylist(), strict=True))
        for archive, own in itertools.groupby(pieces, key=lambda x: x[0]):
            offset = 0
            for number, record in enumerate(_records(piece for _, piece in own)):
                fields, data = _fields(record)[0], _member(record)
                entry = {"offset": offset, "length": len(data), "record_id": fields.get(b"WARC-Record-ID", b"").decode(),
                         "type": fields.get(b"WARC-Type", b"").decode(), "url": fields.get(b"WARC-Target-URI", b"").decode()}
                # The writer adds the zero byte that ends each member, and one after each entry.
                yield {"part": "members", "archive": archive, "number": number, "value": data[:-1]}
                yield {"part": "index", "archive": archive, "number": number, "value": json.dumps(entry).encode()}
                offset += len(data)

    return _batches(written(), _WRITTEN)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the gzip archives in ``source`` with one member for each record, and index them.

    Each input file becomes one file in ``target/part=members/archive=<its name>`` and a sidecar in
    ``target/part=index``, which :func:`read_index` reads. A file is inflated once, as a stream, and both
    are written in the same pass. An archive that ends within a record fails.
    """
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    # Compressed files are not split, so the pieces of one arrive in order.
    pieces = spark.read.option("lineSep", BREAK.decode()).text(source).select(name.alias("archive"), F.col("value").cast("binary").alias("piece"))
    written = pieces.mapInArrow(_normalise, "part string, archive string, number long, value binary")
    ordered = written.sortWithinPartitions("part", "archive", "number").select("part", "archive", F.col("value").cast("string"))
    ordered.write.option("lineSep", MEMBER_END.decode()).partitionBy("part", "archive").text(target)


def read_index(spark: SparkSession, target: str) -> DataFrame:
    """Where each record is: ``offset``, ``length``, ``record_id``, ``type``, ``url`` and ``archive``."""
    entry = "offset long, length long, record_id string, type string, url string, part string, archive string"
    return spark.read.schema(entry).option("lineSep", MEMBER_END.decode()).json(target).filter("part = 'index'").drop("part")


def inflate_members(data: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of each gzip member of ``data``; empty members are passed over."""
    at, view = 0, memoryview(data)
    while at < len(view):
        stream, out = zlib.decompressobj(31), []
        while not stream.eof:
            if at >= len(view):
                raise ValueError("an archive ends within a member")
            out.append(stream.decompress(view[at : at + step]))
            at += min(step, len(view) - at)
        at -= len(stream.unused_data)
        if content := b"".join(out):
            yield content


_PAGES = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(value: bytes | None) -> int | None:
        return int(value) if value else None

    def pages() -> Iterator[dict]:
        for content in (c.as_py() for b in batches for c in b.column("content")):
            for record in inflate_members(content):
                fields, block = _fields(record[: -len(BREAK)])
                yield {"page_id": number(fields.get(b"X-Page-ID")), "record_type": fields[b"WARC-Type"].decode(),
                       "payload_digest": fields[b"WARC-Payload-Digest"].decode().partition(":")[2],
                       "refers_to": number(fields.get(b"X-Refers-To-Page-ID")), "payload": block.partition(BREAK)[2]}

    return _batches(pages(), _PAGES)


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """All records of normalised archives: ``page_id``, ``record_type``, ``payload_digest``, ``refers_to``, ``payload``.

    A revisit's payload is empty; that of the page it refers to is its own. Page ids are whole numbers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(target)
    return files.filter(F.contains("path", F.lit("/part=members/"))).select("content").mapInArrow(_read, "page_id long, record_type string, payload_digest string, refers_to long, payload binary")
