"""Web pages as WARC records in ZIP packages, and reading them back by byte range.

A package is a ZIP file whose members are stored uncompressed: the WARC file
(one gzip member per record) and an index with each record's offset and length.
The reader parses the ZIP's central directory, with its ZIP64 form for large
files, locates both members and reads record ranges straight from the package;
nothing is extracted.  Pages with equal payloads share one ``response`` record;
the others become ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.storage import open_filesystem, shared_folder, written
from fleetspark.sources.tables import read_table

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
RANGE_BYTES = 32 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Member:
    """A stored member of a ZIP package: the bytes ``start : start + size`` of the file."""

    name: str
    start: int
    size: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace saturated 32-bit values by their 64-bit forms from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            field = at + 4
            for i, v in enumerate(values):
                if v == 0xFFFFFFFF:
                    values[i] = struct.unpack_from("<Q", extra, field)[0]
                    field += 8
            break
        at += 4 + size
    return values


def zip_members(source) -> dict[str, Member]:
    """The members of an open ZIP file by name; compressed members are an error, as they have no ranges."""
    size = source.size()
    tail_size = min(size, 65557)
    tail = source.read_at(tail_size, size - tail_size)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end-of-central-directory record")
    n, length, start = struct.unpack_from("<H", tail, at + 10)[0], *struct.unpack_from("<II", tail, at + 12)
    if n == 0xFFFF or 0xFFFFFFFF in (length, start):
        locator = source.read_at(20, size - tail_size + at - 20)
        record = source.read_at(56, struct.unpack_from("<Q", locator, 8)[0])
        n, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = source.read_at(length, start), 0, {}
    for _ in range(n):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, header = _wide(extra, [full, packed, header])
        if method:
            raise ValueError(f"{name} is compressed; ranges can only be read from stored members")
        name_size, local_extra = struct.unpack("<HH", source.read_at(4, header + 26))
        members[name] = Member(name, header + 30 + name_size + local_extra, full)
        at += 46 + len(name.encode()) + extra_size + comment_size
    return members


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One WARC record; ``first`` names the page whose record holds the payload, None for this one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
             f"WARC-Target-URI: {' '.join((url or '').split())}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}", *([f"X-Page-ID: {page_id}"] if page_id is not None else [])]
    if first is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_record_id(first)}", f"X-Refers-To-Page-ID: {first}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """The upper-case base32 SHA-1 that WARC files carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _package(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, inner = open_filesystem(folder)
        filesystem.create_dir(inner, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with filesystem.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                for batch in batches:
                    for row in batch.to_pylist():
                        payload = (row["html"] or "").encode()
                        record = gzip.compress(_record(row["page_id"], row["url"], payload, payload_digest(payload),
                                                       row["first"]), 6, mtime=0)
                        member.write(record)
                        index.append(json.dumps({"url": row["url"], "offset": at, "length": len(record)}))
                        at += len(record)
            package.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"], pa.string()),
                                          pa.array([len(index)], pa.int64())], ["path", "n_records"])
    return write


def write_web_archives(pages: DataFrame) -> DataFrame:
    """Write every page as a WARC record into ZIP packages, one per task: ``path`` and ``n_records``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A null page is an empty payload.  Of equal payloads the smallest
    ``page_id`` is the response; rows that repeat it are responses too.  Rows
    without a ``page_id`` refer to it if there is one.
    """
    pages = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("_sha"))
    repeated = written(pages.groupBy("_sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                       .filter("n > 1").select("_sha", "first"), "repeated-payloads")
    marked = pages.join(repeated, "_sha", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("first"))
    folder = shared_folder(pages.sparkSession, "web-archives")
    return written(marked.mapInArrow(_package(folder), "path string, n_records long"), "web-archive-list")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of whole records, about RANGE_BYTES each, as byte ranges of their package."""
    for batch in batches:
        out = {"path": [], "start": [], "size": []}
        for path in batch.column("path").to_pylist():
            filesystem, inner = open_filesystem(path)
            with filesystem.open_input_file(inner) as source:
                members = zip_members(source)
                index = members[INDEX_MEMBER]
                lines = source.read_at(index.size, index.start).splitlines()
            begin = end = 0
            for entry in map(json.loads, lines):
                end = entry["offset"] + entry["length"]
                if end - begin >= RANGE_BYTES:
                    out["path"].append(path), out["start"].append(members[WARC_MEMBER].start + begin)
                    out["size"].append(end - begin)
                    begin = end
            if end > begin:
                out["path"].append(path), out["start"].append(members[WARC_MEMBER].start + begin)
                out["size"].append(end - begin)
        yield pa.RecordBatch.from_pydict(out, pa.schema([("path", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _parsed(raw: bytes) -> dict:
    """The fields of one WARC record; a response whose payload doesn't match its digest is an error."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['warc-record-id']}: its payload has another digest")
    number = lambda name: int(fields[name]) if name in fields else None
    return {"page_id": number("x-page-id"), "url": fields["warc-target-uri"], "payload_digest": digest,
            "payload_bytes": int(_fields(http)["content-length"]), "record_type": fields["warc-type"],
            "refers_to": number("x-refers-to-page-id"), "payload": payload if response else None}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())])


def gzip_members(data: bytes) -> Iterator[bytes]:
    """The decompressed members of concatenated gzip data, one after another."""
    view, at = memoryview(data), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof and at < len(view):
            piece = view[at:at + 65536]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(parts)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for span in batch.to_pylist():
            filesystem, inner = open_filesystem(span["path"])
            with filesystem.open_input_file(inner) as source:
                data = source.read_at(span["size"], span["start"])
            rows, held = [], 0
            for record in gzip_members(data):
                rows.append(_parsed(record))
                held += rows[-1]["payload_bytes"]
                if held > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_web_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in ``path``: page, payload size and digest, type, target and payload.

    ``payload`` is null for revisits.  Packages without records give no rows.
    """
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism,
                int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    spans = written(packages.select("path").mapInArrow(_ranges, "path string, start long, size long"), "record-ranges")
    return spans.repartition(tasks, "path", "start").mapInArrow(
        _records, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawled pages written to web archives and read back, one row per page without its payload."""
    archives = write_web_archives(read_table(spark, tables_dir, "pages"))
    return read_web_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
