"""Web archives packaged as ZIP files: WARC records with an index, written and read in place.

A package holds one WARC file and its index as stored (uncompressed) members, so every
record can be read by its byte range without unpacking anything.  Records are compressed
one by one.  The reader parses the ZIP end records and central directory itself, ZIP64
included, finds the members, and hands out ranges of records to tasks.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .columns import attach, stored

RECORDS_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.jsonl"
# Neighbouring records are handed to a task in ranges of about this many bytes.
RANGE_BYTES = 8 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if "://" not in path else fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the record ``refers_to`` without the payload."""
    block = HTTP_HEAD + (b"" if refers_to else payload)
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)), ("X-Payload-Length", str(len(payload))),
              ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~ ")))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and block of each compressed record in ``data``."""
    while data:
        unpacker = zlib.decompressobj(31)
        record = unpacker.decompress(data)
        data = unpacker.unused_data
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[:int(fields["Content-Length"])]


@dataclass(frozen=True)
class Member:
    """A file in a ZIP archive: where its directory entry says it lies."""

    name: str
    method: int
    header_offset: int
    size: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Where the content starts, behind the local header with its own variable fields."""
        header = file.read_at(30, self.header_offset)
        if header[:4] != b"PK\x03\x04":
            raise ValueError(f"no local header for {self.name}")
        return self.header_offset + 30 + sum(struct.unpack("<HH", header[26:30]))


def read_directory(file: pa.NativeFile) -> list[Member]:
    """The members that the central directory lists; only that part of the archive is read."""
    total = file.size()
    tail_at = max(0, total - 22 - 65535)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end record")
    count, size, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail[max(0, end - 20):end]
    if locator[:4] == b"PK\x06\x07":
        end64 = file.read_at(56, struct.unpack("<Q", locator[8:16])[0])
        if end64[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 end record")
        count, size, offset = struct.unpack("<QQQ", end64[32:56])
    entries, at, members = file.read_at(size, offset), 0, []
    for _ in range(count):
        if entries[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack("<H", entries[at + 10:at + 12])
        packed, plain = struct.unpack("<II", entries[at + 20:at + 28])
        name_size, extra_size, comment_size = struct.unpack("<HHH", entries[at + 28:at + 34])
        header, = struct.unpack("<I", entries[at + 42:at + 46])
        name = entries[at + 46:at + 46 + name_size].decode()
        extra = entries[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = [v for v, in struct.iter_unpack("<Q", extra[4:4 + length - length % 8])]
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + length:]
        members.append(Member(name, method, header, packed))
        at += 46 + name_size + extra_size + comment_size
    return members


def write_packages(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write ``pages`` as packages under ``folder``, one per task, and return their paths as ``path``.

    Among pages with equal payloads the one with the smallest key is a response and the
    others are revisits of it; rows that repeat that key are responses too.  A null payload
    is empty.  Only packages that a finished task reports count: what a lost task left
    behind is never read.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    copies = rows.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    marked = attach(rows, stored(copies, "payloads"), "digest", "rows", F.xxhash64("key")).drop("digest")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.zip"
        index: list[str] = []
        offset = 0
        with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(RECORDS_MEMBER, "w", force_zip64=True) as member:
                for batch in batches:
                    for key_, url_, payload_, first in zip(*(c.to_pylist() for c in batch.columns)):
                        refers_to = None if first is None or first == key_ else f"urn:page:{first}"
                        record = warc_record(f"urn:page:{key_}", url_, payload_.encode(), refers_to, date)
                        member.write(record)
                        index.append(json.dumps({"record": key_, "offset": offset, "length": len(record)}))
                        offset += len(record)
            with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
                member.write("\n".join(index).encode())
        if index:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return stored(marked.select("key", "url", "payload", "first").mapInArrow(write, "path string"), "packages")


def record_ranges(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path``, ``offset`` and ``length`` of runs of whole records, from each package's directory and index."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                members = {m.name: m for m in read_directory(file)}
                records, index = members[RECORDS_MEMBER], members[INDEX_MEMBER]
                if records.method or index.method:
                    raise ValueError(f"{path}: members must be stored, not compressed")
                base = records.data_offset(file)
                lines = file.read_at(index.size, index.data_offset(file)).splitlines()
            ranges: list[list[int]] = []
            for entry in map(json.loads, lines):
                if not ranges or ranges[-1][1] >= range_bytes:
                    ranges.append([base + entry["offset"], 0])
                ranges[-1][1] += entry["length"]
            if ranges:
                offsets, lengths = zip(*ranges)
                yield pa.RecordBatch.from_pydict({"path": [path] * len(ranges), "offset": offsets, "length": lengths})

    return packages.select("path").mapInArrow(locate, "path string, offset bigint, length bigint")


def read_packages(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the packages at ``path``.

    ``record_id``, ``record_type``, ``url``, ``payload_bytes`` and ``payload_digest`` (both of
    the full payload, also for revisits), ``refers_to`` (null for responses) and ``payload``
    (null for revisits).  No packages give no records.
    """
    names = ["record_id", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset, length in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                data = file.read_at(length, offset)
            rows = []
            for head, block in parse_records(data):
                kind = head["WARC-Type"]
                body = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                digest = payload_digest(body) if body is not None else None
                if digest and "sha1:" + digest != head["WARC-Payload-Digest"]:
                    raise ValueError(f"{path}: payload of {head['WARC-Record-ID']} doesn't match its digest")
                rows.append((head["WARC-Record-ID"][1:-1], kind, head.get("WARC-Target-URI"),
                             int(head["X-Payload-Length"]) if body is None else len(body),
                             head["WARC-Payload-Digest"][5:], head.get("WARC-Refers-To", "")[1:-1] or None, body))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # Spark sees only the short rows that name the ranges, so the number of tasks is given.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = record_ranges(packages, range_bytes).repartition(tasks, F.xxhash64("path", "offset"))
    return ranges.mapInArrow(read, "record_id string, record_type string, url string, payload_bytes bigint, "
                                   "payload_digest string, refers_to string, payload binary")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for packages in the shared job folder."""
    return new_work_dir(pages.sparkSession, "packages")
