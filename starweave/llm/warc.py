"""WARC archives as a Spark data source, and archiving of pages with revisit records.

``spark.read.format("warc").load(folder)`` plans one partition per archive file.
Filters on record_type, record_id and url are pushed into the reader, which parses
a record's headers first and skips the payload of unwanted records. Every written
record is a gzip member that tells its own compressed length, so skipping is a
seek; members of other writers are read through.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from starweave.workspace import fresh_dir

SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
ARROW = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                   for n in COLUMNS])
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 4_000_000


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field holds the length of the compressed data and what follows it."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHQ", 12, b"SL", 8, len(body)) + body


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record: the payload for a response, only the HTTP headers for a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"" if row["record_type"] != "revisit" else b"")
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": row["url"], "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": PROFILE if row["record_type"] == "revisit" else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    # A line break inside a value would end the header.
    lines = [f"{k}: {re.sub(r'[\r\n]', ' ', str(v))}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}


def read_records(file: io.BufferedReader, wanted) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record whose headers ``wanted`` accepts."""
    while start := file.peek(2)[:2]:
        if start != b"\x1f\x8b":  # not compressed
            head = b""
            while not head.endswith(b"\r\n\r\n") and (line := file.readline()):
                head = (head + line).lstrip(b"\r\n")
            if not head:
                return
            headers = _headers(head)
            length = int(headers.get("content-length", 0))
            if wanted(headers):
                yield headers, file.read(length)
            else:
                file.seek(length, 1)
            continue
        fixed, at = file.read(24), file.tell()
        if len(fixed) == 24 and fixed[3] == 4 and fixed[10:16] == struct.pack("<H2sH", 12, b"SL", 8):
            unpack, (length,) = zlib.decompressobj(-15), struct.unpack("<Q", fixed[16:])
        else:
            file.seek(at - len(fixed))
            at, length, unpack = at - len(fixed), None, zlib.decompressobj(31)
        data, accepted, headers = b"", None, {}
        parts = []
        while not unpack.eof and (chunk := file.read(16384)):
            parts.append(unpack.decompress(chunk))
            if accepted is None and b"\r\n\r\n" in (data := b"".join(parts)):
                headers = _headers(data[:data.index(b"\r\n\r\n")])
                accepted = wanted(headers)
                if not accepted and length is not None:
                    break
        file.seek(at + length if length is not None else file.tell() - len(unpack.unused_data))
        if accepted:
            data = b"".join(parts)
            begin = data.index(b"\r\n\r\n") + 4
            yield headers, data[begin:begin + int(headers.get("content-length", 0))]


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri"}

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.allowed: list[tuple[str, set[str]]] = []

    def pushFilters(self, filters: list[Filter]):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in self.HEADERS:
                values = f.value if isinstance(f, In) else [f.value]
                self.allowed.append((self.HEADERS[f.attribute[0]], set(values)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(root, recursive=False))
        return [Archive(f.path) for f in found if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def wanted(self, headers: dict[str, str]) -> bool:
        return all((v := headers.get(name)) is not None and v.strip("<>") in values for name, values in self.allowed)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 18) as file:
            for headers, block in read_records(file, self.wanted):
                rows.append(self.row(headers, block))
                held += len(block)
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    def row(self, headers: dict[str, str], block: bytes) -> dict:
        """The record's columns; the payload of a response is checked against its digest."""
        http, _, payload = block.partition(b"\r\n\r\n")
        is_http = headers.get("content-type", "").startswith("application/http")
        payload, kind = payload if is_http else block, headers.get("warc-type")
        size = int(_headers(http).get("content-length", len(payload))) if is_http else len(payload)
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        digest = base64.b32decode(digest).hex() if algorithm == "sha1" else None
        if kind == "response" and digest is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {headers.get('warc-record-id')} does not match its digest")
        strip = lambda name: headers[name].strip("<>") if name in headers else None
        return dict(zip(COLUMNS, (strip("warc-record-id"), kind, headers.get("warc-target-uri"),
                                  strip("warc-refers-to"), digest, size,
                                  payload if self.payload and kind != "revisit" else None)))


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, written aside and moved into place when all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{root}/_writing")
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/_writing/{name}", compression=None) as out:
            for batch in iterator:
                for at in range(0, len(batch), 256):
                    for row in batch.slice(at, 256).to_pylist():
                        out.write(_member(record_bytes(row, self.date)))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            system.move(f"{root}/_writing/{message.name}", f"{root}/{message.name}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            system.delete_file(f"{root}/_writing/{message.name}")


class WarcDataSource(DataSource):
    """Options: ``payload`` (false leaves payloads out of the rows) and ``date`` (of written records)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added, never replaced")
        return WarcWriter(dict(self.options))


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to this session, with filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Rows to write for pages (page_id, url, html), repeated payloads as revisits.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is the response and the others, also those without a page_id,
    refer to it. Rows that share this page_id, and copies of which none has one, are all
    responses. A null html is an empty payload; a null url leaves its header out.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id"), F.col("url"), payload.alias("payload"),
                        F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = (rows.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("same"))
                .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    revisit = F.coalesce(F.col("latest") != F.col("page_id"), F.col("latest").isNotNull())
    return rows.join(repeated, F.col("payload_digest") == F.col("same"), "left").select(
        name(F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "url",
        F.when(revisit, name(F.col("latest"))).alias("refers_to"), "payload_digest", "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list the records read back from them."""
    register_warc(spark)
    path = fresh_dir(spark, "archives")
    archive_records(spark.read.parquet(f"{base_dir}/pages.parquet")).write.format("warc").mode("append").save(path)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return spark.read.format("warc").option("payload", "false").load(path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))
