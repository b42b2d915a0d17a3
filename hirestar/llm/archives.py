"""Conversion of legacy ARC web archives to WARC, and WARC reading and writing.

An ARC file starts with a record that names its version and the fields of all
header lines; a declared length follows each header line.  The converter reads
both versions and makes up what WARC wants besides: record identifiers, ISO
timestamps, record types and digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Fields of a header line in each version of the format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}

RECORDS = ("record_id string, type string, uri string, date string, ip string, header binary, "
           "payload binary, payload_bytes long, digest string, refers_to string")


@dataclass
class Record:
    """One capture: ``header`` is the protocol's own header, ``payload`` the rest."""

    record_id: str
    type: str
    uri: str
    date: str
    ip: str | None
    header: bytes
    payload: bytes | None
    payload_bytes: int
    digest: str | None
    refers_to: str | None = None


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(digits: str) -> str:
    """An ARC date of 14 digits, or fewer, as WARC writes it."""
    full = (digits + "00000101000000"[len(digits):])[:14]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, rest = block.partition(b"\r\n\r\n")
    return (head + gap, rest) if gap else (block, b"")


def read_arc(name: str, content: bytes) -> Iterator[Record]:
    """The records of one ARC file, plain or gzipped.

    The record that describes the file becomes ``warcinfo``, captures over HTTP
    ``response``, and others ``resource``.  A header line whose number of fields
    fits neither version, or a length beyond the end, raises ``ValueError``.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, None
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        parts = content[at:stop].decode("utf-8", "replace").rstrip("\r").split(" ")
        if fields is None:  # the description of the file is in the short form or the long one
            version = int(content[stop + 1:content.find(b"\n", stop + 1)].split()[0])
            fields = ARC_FIELDS[version]
        own = fields if len(parts) == len(fields) else ARC_FIELDS[1]
        if len(parts) != len(own):
            raise ValueError(f"{name}: unreadable header line at byte {at}")
        line = dict(zip(own, parts))
        end = stop + 1 + int(line["length"])
        if end > len(content):
            raise ValueError(f"{name}: the record at byte {at} is cut off")
        block = content[stop + 1:end]
        head, payload = _split_http(block)
        kind = ("warcinfo" if line["url"].startswith("filedesc:") else
                "response" if head else "resource")
        yield Record(f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>", kind, line["url"],
                     iso_date(line["date"]), line["ip"], head, payload, len(payload),
                     sha1_base32(payload))
        at = end


def convert_arcs(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The WARC records of ARC files, one row each.

    ``archives`` has ``path`` and ``content``, as Spark's ``binaryFile`` source
    gives them.  Without ``payloads`` that column is null, which saves moving
    them where only digests are needed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                yield from _batches(read_arc(name.as_py(), content.as_py()), payloads)

    return archives.select("path", "content").mapInArrow(run, RECORDS)


def _batches(records: Iterator[Record], payloads: bool = True) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        if not payloads:
            record.payload = None
        rows.append(vars(record))
        size += len(record.payload or b"")
        if size > 8 << 20:
            yield pa.RecordBatch.from_pylist(rows, schema=_schema())
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema=_schema())


def _schema() -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in
                      (column.split(" ") for column in RECORDS.split(", "))])


def find_revisits(records: DataFrame, order: Column, least_bytes: int = 0) -> DataFrame:
    """``record_id, original``: responses whose payload another response of a
    smaller ``order`` also has.  Payloads under ``least_bytes`` are left alone."""
    some = (records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
            .select("digest", "record_id", order.alias("order")))
    first = some.groupBy("digest").agg(F.min(F.struct("order", "record_id")).alias("first"))
    return (some.join(first, "digest").where("record_id <> first.record_id")
            .select("record_id", F.col("first.record_id").alias("original")))


def write_warc(records: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write records as gzipped WARC files of at most ``records_per_file``.

    Records with ``refers_to`` become revisits, which keep the protocol's header
    and the digest but not the payload.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.coalesce("payload", F.lit(b""))))
    http = F.length("header") > 0
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        line("Content-Type", F.when(http, F.lit("application/http; msgtype=response"))
             .otherwise(F.lit("application/octet-stream"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # The text writer ends each row with the last byte of the record's end.
    value = F.concat(head.cast("binary"), block, F.lit(b"\r\n\r")).cast("string")
    (records.select(value.alias("value")).write.option("lineSep", "\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_warc(stream) -> Iterator[Record]:
    """The records of an open WARC file, by their declared lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        head, payload = _split_http(stream.read(length))
        revisit, size = fields["warc-type"] == "revisit", len(payload)
        if revisit:  # the length of a payload that isn't repeated stands in its own header
            told = re.search(rb"(?i)\ncontent-length: *(\d+)", head)
            size = int(told[1]) if told else 0
        yield Record(fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri", ""),
                     fields["warc-date"], fields.get("warc-ip-address"), head,
                     None if revisit else payload, size,
                     fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                     fields.get("warc-refers-to"))


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, gzipped or not.

    A response's ``digest`` is computed from the payload that was read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                stream = io.BufferedReader(pa.BufferReader(data))
                if stream.peek(2)[:2] == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                yield from _batches(map(_checked, parse_warc(stream)), payloads)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)


def _checked(record: Record) -> Record:
    if record.payload is not None:
        record.digest = sha1_base32(record.payload)
    return record
