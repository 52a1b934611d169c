"""Web archives (WARC 1.1): one gzip member per record, written and read by many tasks.

A payload that several pages share is stored once; the other pages' records are
revisits that refer to it. The reader goes through an archive front to back in
constant memory: it inflates one member at a time, takes as many bytes as the
record's Content-Length says, and checks the digests of what it has read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.files import open_input, open_output, spread_files
from riskframe.sources.sinks import write_stage

CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30


class Record(NamedTuple):
    """Header fields in lower case, HTTP header fields in lower case, and the payload (empty for a revisit)."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    """SHA-1 as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    digest = sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "") or f"urn:page:{page_id}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", address),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def read_records(file) -> Iterator[Record]:
    """The records of an archive opened for reading; ValueError where it is cut short or a digest is wrong."""
    waiting = file.read(CHUNK)
    while waiting:
        member, data, needed = zlib.decompressobj(31), bytearray(), None
        fields: dict[str, str] = {}
        start = 0
        while not member.eof:
            if not waiting:
                raise ValueError("archive ends inside a record")
            data += member.decompress(waiting)
            waiting = member.unused_data or file.read(CHUNK)
            if needed is None and (end := data.find(b"\r\n\r\n")) >= 0:
                fields, start = _fields(bytes(data[:end])), end + 4
                needed = start + int(fields["content-length"])
        if needed is None or len(data) != needed + 4:
            raise ValueError("record length differs from its Content-Length")
        block = bytes(data[start:needed])
        head, _, payload = block.partition(b"\r\n\r\n")
        if fields["warc-block-digest"] != f"sha1:{sha1_base32(block)}":
            raise ValueError(f"wrong block digest in {fields['warc-record-id']}")
        if fields["warc-type"] == "response" and fields["warc-payload-digest"] != f"sha1:{sha1_base32(payload)}":
            raise ValueError(f"wrong payload digest in {fields['warc-record-id']}")
        yield Record(fields, _fields(head), payload)


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; return (path, records).

    The payload is the html in UTF-8, empty for null. Of equal payloads of at least
    ``revisit_bytes`` bytes, the largest page_id's is the response that the others
    revisit. Pages may lack a page_id; without any, equal payloads are all responses. A task that runs again writes new files; only the files in the returned
    table count. An empty table gives no archives.
    """
    whole = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    keyed = whole.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (keyed.where(F.length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    rows = keyed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.expr("nullif(response, page_id)").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, count, size = "", None, 0, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if file is None:
                    path, count, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = open_output(path)
                data = record_bytes(*row)
                file.write(data)
                count, size = count + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    file.close()
                    file = None
                    yield pa.record_batch([[path], [count]], ["path", "records"])
        if file:
            file.close()
            yield pa.record_batch([[path], [count]], ["path", "records"])
    return write_stage(rows.mapInArrow(run, "path string, records long"), "archives")[0]


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in ``archives`` (path).

    page_id, url, payload_bytes and payload_digest (both of the full payload, for
    revisits too), record_type, refers_to and html (null for revisits).
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def number(name: str | None) -> int | None:
        digits = (name or "").rpartition(":")[2].rstrip(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                with open_input(path) as file:
                    for fields, http, payload in read_records(file):
                        kind = fields["warc-type"]
                        rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"],
                                     int(http["content-length"]), fields["warc-payload-digest"].partition(":")[2], kind,
                                     number(fields.get("warc-refers-to")),
                                     payload.decode() if kind == "response" else None))
                        size += len(payload)
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    return spread_files(archives.select("path")).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, html string")
