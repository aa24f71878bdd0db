"""Web archives (WARC 1.1) with one Zstandard dictionary for all records of a file.

A dictionary is trained on a sample of the records.  Every archive begins with
it, in a skippable frame, and each record is a compressed frame of its own, as
the WARC-Zstandard convention asks.  Spark's text writer commits the files, so
any storage that Spark writes to will do and a lost task leaves nothing
behind: each frame is a line, and the line separator is an empty skippable
frame, which decompressors pass over.

Of pages with equal payloads the one with the smallest id is archived in full;
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.shingles import slices

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Records that the dictionary is trained on, the bytes taken of each, and its size.
SAMPLE_RECORDS = 1_000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
LEVEL = 3
#: What is archived of a page, as an SQL expression.
PAYLOAD = "encode(coalesce(html, ''), 'UTF-8')"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    """A version 8 UUID that holds the page id, so that a repeated task writes the same ids."""
    bits = page_id & ((1 << 64) - 1)
    return f"<urn:uuid:{uuid.UUID(int=(bits >> 62) << 64 | 8 << 76 | 2 << 62 | bits & ((1 << 62) - 1))}>"


def page_of(name: str) -> int:
    """The page id in a record id."""
    number = uuid.UUID(name[len("<urn:uuid:") : -1]).int
    bits = (number >> 64 & 3) << 62 | number & ((1 << 62) - 1)
    return bits - (1 << 64) if bits >> 63 else bits


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with the payload, or a revisit with the HTTP header only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url or "urn:unknown")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[3:3] = [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from about ``SAMPLE_RECORDS`` pages, spread over all of them; empty without any text."""
    step = max(1, pages.count() // SAMPLE_RECORDS)
    sample = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES).alias("html"))
    records = [record(r.page_id or 0, r.url, (r.html or "").encode(), None, "2024-01-01T00:00:00Z") for r in sample.limit(4 * SAMPLE_RECORDS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records to train on
        return b"".join(records)[:DICTIONARY_BYTES]


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of payloads that a page with a smaller id has, too; payloads don't leave the scan."""
    payload = F.expr(PAYLOAD)
    prints = pages.filter("page_id is not null").select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")).filter(F.col("size") >= least)
    first = prints.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    return prints.join(first, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str | None = None, least_revisit: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) under a new folder ``path``.

    A null page is an empty payload.  Payloads under ``least_revisit`` bytes are
    always archived in full.  Rows without an id are left out, since records are
    named by it; rows that repeat an id give a record each.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").filter("page_id is not null")
    dictionary = train_dictionary(pages)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches):
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        pack = zstandard.ZstdCompressor(level=LEVEL, **options)
        opened = not dictionary
        for batch in batches:
            for part in slices(batch, "html"):
                out = [] if opened else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
                opened = True
                for row in part.to_pylist():
                    out.append(pack.compress(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    digested = pages.withColumn("digest", F.sha1(F.expr(PAYLOAD)))  # a repeated id can have several payloads
    rows = digested.join(_revisits(pages, least_revisit), ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    written = rows.mapInArrow(frames, "value binary").select(F.col("value").cast("string").alias("value"))
    written.write.mode("errorifexists").option("lineSep", EMPTY_FRAME).text(path)
    _name_archives(spark, path)


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files just written their proper ending."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for file in store.listStatus(folder):
        name = file.getPath().getName()
        if name.endswith(".txt"):
            store.rename(file.getPath(), hadoop.Path(folder, name[: -len(".txt")] + ".warc.zst"))


def records_of(archive: bytes):
    """``(headers, block)`` of every record of an archive, one at a time."""
    source, options = io.BytesIO(archive), {}
    magic, size = struct.unpack("<II", archive[:8]) if len(archive) >= 8 else (0, 0)
    if magic == DICTIONARY_MAGIC:
        options = {"dict_data": zstandard.ZstdCompressionDict(archive[8 : 8 + size])}
        source.seek(8 + size)
    lines = io.BufferedReader(zstandard.ZstdDecompressor(**options).stream_reader(source, read_across_frames=True), 1 << 20)
    while version := lines.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := lines.readline().strip()):
            key, _, value = line.decode().partition(":")
            headers[key.strip().lower()] = value.strip()
        block = lines.read(int(headers["content-length"]))
        lines.read(4)
        yield headers, block


_READ = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``.

    ``payload`` is null for revisits, whose size comes from their HTTP header.  A
    payload that does not match its digest raises an error.
    """

    def run(batches):
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for headers, block in records_of(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    full = headers["warc-type"] == "response"
                    if full and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    size = len(payload) if full else int(http.lower().rpartition(b"content-length:")[2])
                    refers = headers.get("warc-refers-to")
                    rows.append((page_of(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], digest, size, refers and page_of(refers), payload if full else None))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)
    return files.select("content").mapInArrow(run, _READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [f.split()[0] for f in _READ.split(", ")])
