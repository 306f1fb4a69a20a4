"""Write and read web archives in the Zstandard form of WARC.

An archive starts with a skippable frame that holds the compression dictionary; after it each
record is a frame of its own, so a reader can decode any record alone.  Writing goes through
Spark's text sink, with an empty skippable frame as its line separator: the files are valid
Zstandard streams, reach any store that Spark can write to, and are committed like any other
output when tasks are repeated.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.session import written

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame.  Its eight bytes are plain ASCII, which a line separator must be.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: The dictionary is trained on so many pages of at most so many bytes.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 32_768, 65_536
#: An archive ends with the record that brings it to this size; readers hold one archive at a time.
ARCHIVE_BYTES = 48_000_000
#: Payloads from this size on are stored once.
SHARED_BYTES = 1000

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload binary, "
    "payload_bytes long, payload_digest string, problem string"
)


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if there are too few."""
    fitting = pages.where(F.octet_length(html_col).between(1, SAMPLE_BYTES)).select(F.col(html_col).cast("binary"))
    sample = [bytes(r[0]) for r in fitting.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    # Characters that would end or split a header line are percent-encoded.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:x-page:{page_id}")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each page to archives in the new folder ``path``.

    Every archive is a file with a dictionary of its own, of bounded size but for a single huge page.

    Of pages with equal html of at least 1000 bytes the one with the largest id is stored whole
    and the others refer to it; smaller ones are all stored.  Null html is an empty payload, a
    null url is replaced by the record's id, and pages without an id are stored under the id
    None.  Repeated rows give repeated records.  Further columns are ignored.
    """
    chosen = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    shared = written(
        chosen.where(F.col("size") >= SHARED_BYTES).groupBy("digest", "size")
        .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "shared-payloads",
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")
    rows = chosen.join(shared, ["digest", "size"], "left").select("id", "url", "payload", refers_to)
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, html_col))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary.value
        compressor = zstandard.ZstdCompressor(
            level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(words) if words else None
        )
        head = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words if words else b""
        out, size = [head], 0
        for batch in batches:
            for page in zip(*batch.columns):
                frame = compressor.compress(page_record(*(x.as_py() for x in page), date))
                out.append(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(out)], pa.binary())], names=["archive"])
                    out, size = [head], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(out)], pa.binary())], names=["archive"])

    archived = rows.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    # One row is one whole archive, and each gets a file to itself.
    archived.write.option("maxRecordsPerFile", 1).option("lineSep", SEPARATOR).option("compression", "none").text(path)


def archive_records(data: bytes) -> Iterator[bytes | str]:
    """The records of one archive in order, or what is wrong where a frame can't be read."""
    view, at, words = memoryview(data), 0, None
    while at < len(view):
        if at + 8 > len(view):
            yield "the archive ends inside a frame header"
            return
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_FRAMES:
            content = bytes(view[at + 8 : at + 8 + size])
            if len(content) < size:
                yield "the archive ends inside a skippable frame"
                return
            if at == 0 and magic == DICTIONARY_FRAME:
                if content[:4] == zstandard.FRAME_HEADER:
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                words = zstandard.ZstdCompressionDict(content)
            at += 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=words).decompressobj()
        parts = []
        try:
            while not frame.eof and at < len(view):
                part = view[at : at + 65_536]
                parts.append(frame.decompress(part))
                at += len(part) - len(frame.unused_data)
        except zstandard.ZstdError as e:
            yield f"a frame can't be decoded: {e}"
            return
        yield b"".join(parts) if frame.eof else "the archive ends inside a record"


def parse_record(record: bytes) -> dict:
    """Fields of a record, checked: version, needed headers, block length and payload digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
    }
    missing = [k for k in ("warc-record-id", "warc-type", "warc-date", "content-length") if k not in fields]
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": "missing " + ", ".join(missing)}
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": "the block's length differs from Content-Length"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if out["record_type"] == "revisit":
        size, sha1 = int(length[1]) if length else None, base64.b32decode(digest).hex() if digest else None
        return out | {"payload_bytes": size, "payload_digest": sha1}
    sha1 = hashlib.sha1(payload)
    if length and int(length[1]) != len(payload):
        return out | {"problem": "the payload's length differs from its HTTP header"}
    if digest and base64.b32encode(sha1.digest()).decode() != digest:
        return out | {"problem": "the payload differs from its digest"}
    return out | {"payload": payload, "payload_bytes": len(payload), "payload_digest": sha1.hexdigest()}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: record_id, record_type, target_uri, refers_to,
    payload, payload_bytes, payload_digest (hexadecimal SHA-1) and problem.

    A revisit has no payload, but the size and digest of the one it refers to.  A record that
    fails a check has its ``problem`` named and no payload; what follows a frame that can't be
    decoded is lost and reported as one such row.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string()),
        ])
        for batch in batches:
            for content in batch.column(0):
                out, size = [], 0
                for record in archive_records(content.as_py()):
                    out.append({"problem": record} if isinstance(record, str) else parse_record(record))
                    size += len(record)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_FIELDS)
