"""Writes web pages to WARC archives and reads archives in parallel, several tasks to a file."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.llm.shared import open_store
from chatsift.session import new_run_folder, written

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One gzip member: a response record, or a revisit without the payload that page ``first`` holds."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    fields = [
        ("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
        *([("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127)))))] if url else []),
        *([] if first is None else [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", REVISIT)]),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"), ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one WARC file for each task with pages into ``folder``; returns path and bytes of each file.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest
    page_id holds the payload, and the others refer to it. A null html is an empty payload, a null
    url leaves out the address; page_id must be unique and not null. A task that runs again
    writes another file; only the files that are returned count. An empty table writes none.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha", F.sha1("payload"))
    sums = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    repeated = written(spark, sums.where("n > 1").select("sha", "first"), "payloads")
    rows = rows.join(repeated, "sha", "left").withColumn("first", F.when(F.col("first") != F.col("page_id"), F.col("first")))

    def write(batches):
        store, base = open_store(folder)
        path, out, size = None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(base, recursive=True)
                    path = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                size += out.write(record(row["page_id"], row["url"], row["payload"], row["first"], date))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "bytes": size}])

    return written(spark, rows.select("page_id", "url", "payload", "first").mapInArrow(write, "path string, bytes long"), "archives")


class Window:
    """A file's bytes from one offset on, read piece by piece."""

    def __init__(self, stream, size: int, start: int):
        self.stream, self.size, self.start, self.data = stream, size, start, b""

    def upto(self, end: int) -> bytes:
        """The bytes from ``start`` to at least ``end``, or to the end of the file."""
        while self.start + len(self.data) < min(end, self.size):
            self.stream.seek(self.start + len(self.data))
            if not (more := self.stream.read(READ_BYTES)):
                self.size = self.start + len(self.data)  # the file is shorter than stated
            self.data += more
        return self.data

    def skip(self, to: int) -> None:
        self.data, self.start = self.data[to - self.start :], to


def is_record(window: Window) -> bool:
    """Whether a gzip member with a WARC header begins at the window's start."""
    try:
        return zlib.decompressobj(wbits=31).decompress(window.upto(window.start + 4096)[:4096], 8).startswith(b"WARC/1.")
    except zlib.error:
        return False


def member(window: Window) -> bytes:
    """The member at the window's start, unpacked; the window moves to its end."""
    unpacker, parts, at = zlib.decompressobj(wbits=31), [], window.start
    while not unpacker.eof:
        if not (data := window.upto(at + 1)[at - window.start :]):
            raise EOFError(f"the record at byte {window.start} is cut short")
        parts.append(unpacker.decompress(data))
        at += len(data) - len(unpacker.unused_data)
        if not unpacker.eof:
            window.skip(at)
    window.skip(at)
    return b"".join(parts)


def own_records(stream, size: int, start: int, end: int):
    """Unpacked records that begin at byte ``start`` or later and before ``end``.

    A task cannot know where records begin, so it looks for gzip's first bytes and
    takes them for a record only if a WARC header unpacks from there. From the first
    record on, each begins where the last ended; the last may reach beyond ``end``.
    """
    window = Window(stream, size, start)
    while window.start < min(end, size):
        if is_record(window):
            yield member(window)
            continue
        data = window.upto(window.start + READ_BYTES)
        magic = data.find(MAGIC, 1)
        window.skip(window.start + (magic if magic > 0 else max(1, len(data) - len(MAGIC) + 1)))


def parsed(data: bytes) -> dict:
    """The fields of one unpacked record; the payload is null for a revisit.

    The payload of an HTTP message is its body, that of any other record its whole block. ``sha1`` is the payload's digest if the record states a
    SHA-1 one that covers these very bytes, else null.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, v in re.findall(r"([^:\r\n]+): *([^\r\n]*)", head.decode("utf-8", "replace"))}
    http, payload = b"", rest[: int(fields["content-length"])]
    if fields.get("content-type", "").lower().startswith("application/http") or fields["warc-type"] in ("response", "revisit") and payload.startswith(b"HTTP/"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    stated = re.fullmatch(r"(?i)sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", ""))
    recoded = re.search(rb"(?i)\r\ntransfer-encoding:", http) or "warc-truncated" in fields
    length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"), "payload_digest": stated[1].upper() if stated else fields.get("warc-payload-digest"),
        "sha1": stated[1].upper() if stated and not recoded else None,
        "payload_bytes": int(length[1]) if length else len(payload), "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the WARC files (path, bytes) in ``files``; each task reads one range of bytes of a file.

    Files must hold one gzip member for each record, as WARC asks. Records of all types are read: warcinfo, requests and metadata as well as
    pages, with or without a digest. A record that is cut short or whose payload does not match the SHA-1 digest that it states is an error.
    No files give no rows.
    """
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    number = max(1, ranges.count())
    kinds = spark.createDataFrame([], RECORDS).schema

    def read(batches):
        schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in kinds])
        for batch in batches:
            for part in batch.to_pylist():
                store, path = open_store(part["path"])
                rows, held = [], 0
                with store.open_input_file(path) as stream:
                    for data in own_records(stream, part["bytes"], part["start"], part["start"] + range_bytes):
                        row = parsed(data)
                        sha1 = row.pop("sha1")
                        if row["payload"] is not None and sha1 and digest_of(row["payload"]) != sha1:
                            raise ValueError(f"{row['record_id']} in {part['path']} does not match its digest")
                        rows.append(row)
                        held += len(data)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(number, "path", "start").mapInArrow(read, kinds)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` to archives in the shared folder and reads them back, with page_id and the page referred to."""
    spark = pages.sparkSession
    records = read_archives(spark, write_archives(pages, new_run_folder(spark, "warc")))
    number = lambda c: F.nullif(F.regexp_extract(c, r"urn:page:(-?\d+)", 1), F.lit("")).cast("long")
    return records.withColumn("page_id", number("record_id")).withColumn("refers_to", number("refers_to"))
