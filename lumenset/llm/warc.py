"""WARC archives: written by Spark, read back with recovery after damage.

Pages with equal payloads are stored once: the one with the largest id is a response record, the others
are revisit records that refer to it. Every record is a gzip member of its own, followed by a member
with the line breaks that end a record, so a file unpacks to a plain WARC file.

The reader takes gzip and plain archives, also with all records in one member. When a member doesn't unpack, a header can't be read, a
record ends too early or a payload doesn't match its digest, the reader looks for the next valid member
or version line, goes on from there, and reports the bytes in between as a gap with the reason. Whole
records that a broken member holds before its damage are read. An
archive file is handled by one task, so the writer starts a new file after `RECORDS_PER_FILE` records.

Null pages have an empty payload. Pages without an id are always responses. Rows that repeat an id and
a payload are all stored, and an id may have several payloads.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenset.session import new_output_dir, ship_package, stored

RECORDS_PER_FILE = 10_000
RECORD_ID = "urn:page:"
MIN_REVISIT_BYTES = 0

_END = b"\r\n\r\n"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r\n")
_START = re.compile(_VERSION.pattern + b"|" + re.escape(_MEMBER))
_STEP = 1 << 16

RECORD = (
    "file string, offset long, length long, problem string, record_type string, record_id string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)
_FIELDS = [part.split()[0] for part in RECORD.split(", ")]


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A record without the line breaks at its end; a revisit if it refers to another page."""
    digest = payload_digest(payload)
    name = digest if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{name}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or f"{RECORD_ID}{name}"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files into the new folder ``path``."""
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    digests = stored(
        pages.where((F.octet_length(payload) >= min_revisit_bytes) & F.col("page_id").isNotNull()).select("page_id", F.unhex(F.sha1(payload)).alias("digest")),
        "payload-digests",
    )
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True)
            made = [_member(record(page, url, (html or "").encode(), to)) for page, url, html, to in rows]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    # The text writer puts down each row's bytes as they are, and the separator after each.
    rows = pages.select("page_id", "url", "html", F.unhex(F.sha1(payload)).alias("digest")).join(stored(revisits, "revisits"), ["page_id", "digest"], "left")
    members = rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    separated = members.write.option("lineSep", _member(_END).decode("latin-1")).option("encoding", "ISO-8859-1")
    separated.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _parse(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at``, and where it ends. Raises ValueError when it is damaged."""
    if not (version := _VERSION.match(data, at)):
        raise ValueError("no version line")
    if (end := data.find(_END, at)) < 0:
        raise ValueError("header has no end")
    head = _headers(data[version.end() : end])
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(head["content-length"])
    if stop > len(data):
        raise ValueError("record ends too early")
    payload = block = data[start:stop]
    length = len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(_END)
        length = int(_headers(http).get("content-length", len(payload)))
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        length = len(payload)
        if digest and digest != payload_digest(payload):
            raise ValueError("payload doesn't match its digest")
    found = {
        "record_type": kind, "record_id": head.get("warc-record-id", "").strip("<>"), "target_uri": head.get("warc-target-uri"),
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None, "payload_digest": digest, "payload_bytes": length, "payload": payload,
    }
    return found, stop


def _records(data: bytes) -> Iterator[dict]:
    """Records and gaps of plain WARC data, with ``offset`` and ``length``."""
    at, lost, why = 0, None, ""
    while at < len(data):
        if data[at] in b"\r\n" and lost is None:
            at += 1
            continue
        try:
            found, stop = _parse(data, at)
        except ValueError as problem:
            if lost is None:
                lost, why = at, str(problem)
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "problem": why}
            lost = None
        yield found | {"offset": at, "length": stop - at}
        at = stop
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "problem": why}


def _before_damage(data: bytes, at: int) -> bytes:
    """What the broken gzip member at ``at`` unpacks to before its error."""
    unpacker, parts, step = zlib.decompressobj(31), [], _STEP
    while at < len(data) and step:
        ahead = unpacker.copy()
        try:
            parts.append(ahead.decompress(data[at : at + step]))
        except zlib.error:
            step //= 2
            continue
        unpacker, at = ahead, at + step
    return b"".join(parts)


def _unpack(data: bytes, start: int) -> tuple[bytes, int, str]:
    """The contents of the gzip member at ``start``, where it ends, and what is wrong with it.

    A broken member counts up to the end of its last whole record.
    """
    unpacker, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof:
            if at >= len(data):
                raise zlib.error("member ends too early")
            chunk = data[at : at + _STEP]
            parts.append(unpacker.decompress(chunk))
            at += len(chunk) - len(unpacker.unused_data)
    except zlib.error as problem:
        plain = _before_damage(data, start)
        whole = max((r["offset"] + r["length"] for r in _records(plain) if "problem" not in r), default=0)
        if not whole:
            return b"", start, str(problem)
        unpacker = zlib.decompressobj(31)
        unpacker.decompress(data[start:], whole)
        return plain[:whole], len(data) - len(unpacker.unconsumed_tail), str(problem)
    return b"".join(parts), at, ""


def _read(data: bytes, at: int) -> tuple[Iterator[dict], int, str]:
    """What the record or gzip member at ``at`` holds, where that ends, and why it can't be read on from there."""
    if not data.startswith(_MEMBER, at):
        try:
            found, stop = _parse(data, at)
        except ValueError as problem:
            return iter(()), at, str(problem)
        return iter([found]), stop, ""
    plain, stop, problem = _unpack(data, at)
    records = _records(plain)
    first = next(records, None)
    if first and "problem" in first and first["offset"] + first["length"] == len(plain):
        return iter(()), at, first["problem"]  # a member without any record, such as a packed payload
    return chain([first] if first else [], records), stop, problem


def salvage(data: bytes) -> Iterator[dict]:
    """All records of an archive file that can be read, and the gaps between them."""
    at, lost, why = 0, None, ""
    while at < len(data):
        if data[at] in b"\r\n" and lost is None:
            at += 1
            continue
        records, stop, problem = _read(data, at)
        if stop > at:
            if lost is not None:
                yield {"offset": lost, "length": at - lost, "problem": why}
                lost = None
            for found in records:
                yield found | {"offset": at, "length": stop - at}
        if problem:
            if lost is None:
                lost, why = stop, problem
            following = _START.search(data, max(stop, at + 1))
            at = following.start() if following else len(data)
        else:
            at = stop
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "problem": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``; a gap has a ``problem`` and no record type."""
    ship_package(spark)
    fields = [f for f in _FIELDS if payloads or f != "payload"]
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            like = pa.schema([(f, pa.binary() if f == "payload" else pa.int64() if f in ("offset", "length", "payload_bytes") else pa.string()) for f in fields])
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                held, size = [], 0
                for found in salvage(data.as_py()):
                    held.append({"file": name} | {k: v for k, v in found.items() if k in fields})
                    size += 200 + len(found.get("payload") or b"") * payloads
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, like)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, like)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """What the archives of ``pages`` say about each page, after writing and reading them."""
    path = new_output_dir(pages.sparkSession, "warc")
    write_archives(pages, path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, f"^{RECORD_ID}(-?[0-9]+)$", 1).try_cast("long")

    records = read_archives(pages.sparkSession, path, payloads=False).where("record_type is not null")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
