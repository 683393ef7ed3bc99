"""WARC archives in which equal payloads are stored once and revisited by all other captures.

Headers alone decide: digests are grouped to find each payload's original, and captures
that repeat it become revisit records.  Archives are written by Spark's text writer, with
the blank lines that end a record as the line separator, so they land on any file system
that Spark writes to and a lost task leaves no partial file.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strandline.session import scratch_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, intact boolean")


def find_revisits(captures: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``copy`` and ``original`` to captures (key, uri, payload).

    ``original`` is the smallest key with an equal payload of at least ``min_bytes``, set on
    all captures that are to revisit it and null on responses.  Null payloads are empty.
    Rows that repeat key and payload are numbered by ``copy``; the first is the capture, the
    others revisit it.  Captures without a key are responses.
    """
    payload = F.coalesce("payload", F.lit(""))
    captures = (captures.select(F.col("key").cast("long").alias("key"), "uri", payload.alias("payload"))
                .withColumn("payload_digest", F.sha2("payload", 256))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    headers = captures.where((F.col("payload_bytes") >= min_bytes) & F.col("key").isNotNull())
    originals = (headers.groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").select("payload_digest", "first"))
    marks = headers.select("key", "payload_digest").distinct().join(originals, "payload_digest")
    same = W.partitionBy("key", "payload_digest").orderBy("uri")
    return (captures.withColumn("copy", F.row_number().over(same)).join(marks, ["key", "payload_digest"], "left")
            .withColumn("original", F.when((F.col("first") != F.col("key")) | (F.col("copy") > 1), F.col("first")))
            .drop("first"))


def record_uri(key: Column, copy: Column) -> Column:
    """A record's identity, the same on every run: a UUID made of the capture's key, payload and copy number."""
    h = F.md5(F.concat_ws("/", F.coalesce(key.cast("string"), F.lit("")), F.col("payload_digest"), copy.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("urn:uuid:"), F.concat_ws("-", *parts))


def write_archives(records: DataFrame, path: str, date: str, records_per_file: int = 5_000) -> None:
    """Write captures marked by ``find_revisits`` as compressed WARC files with fresh headers.

    ``date`` is the capture time that all records state.  A revisit holds the response's HTTP
    header, with the length of the full payload, and no payload.  Control characters and
    spaces in an address are left out.
    """
    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(END))

    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}"),
                    header("Content-Length", F.col("payload_bytes").cast("string")), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("")), r"[\x00-\x20]", "")
    missing = F.lit("")
    value = F.concat(
        F.lit(f"WARC/1.1{END}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<"), record_uri(F.col("key"), F.col("copy")), F.lit(">"))),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", uri),
        F.coalesce(header("X-Capture-Key", F.col("key").cast("string")), missing),
        F.when(revisit, F.concat(
            header("WARC-Refers-To", F.concat(F.lit("<"), record_uri(F.col("original"), F.lit(1)), F.lit(">"))),
            header("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(missing),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        header("Content-Length", F.octet_length("block").cast("string")), F.lit(END), F.col("block"))
    (records.withColumn("block", block).select(value.alias("value"))
     .write.option("lineSep", END * 2).option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record, found by the stated lengths."""
    data = memoryview(zlib.decompressobj(31).decompress(content) if content[:2] == b"\x1f\x8b" else content)
    at = 0

    def fields(lines: list[bytes]) -> dict[str, str]:
        return {k.decode("latin-1").lower(): v.decode("utf-8", "replace").strip()
                for k, _, v in (line.partition(b":") for line in lines)}

    while at < len(data):
        end = _find(data, at)
        head = fields(bytes(data[at:end]).split(b"\r\n")[1:])
        start, stop = end + 4, end + 4 + int(head["content-length"])
        inner = _find(data, start)
        yield head, fields(bytes(data[start:inner]).split(b"\r\n")[1:]), data[inner + 4:stop]
        at = stop + 4


def _find(data: memoryview, at: int, step: int = 4096) -> int:
    """Position of the blank line that ends a header."""
    size = step
    while True:
        found = bytes(data[at:at + size]).find(b"\r\n\r\n")
        if found >= 0:
            return at + found
        if at + size >= len(data):
            raise ValueError("an archive ends inside a header")
        size *= 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: its header, whether its payload is intact, and ``key`` if it states one."""
    names = [c.split()[0] for c in RECORD.split(", ")] + ["key"]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for head, http, payload in parse_archive(content.as_py()):
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    revisit = head["warc-type"] == "revisit"
                    intact = revisit or hashlib.sha256(payload).hexdigest() == digest
                    size = int(http["content-length"]) if revisit else len(payload)
                    key = head.get("x-capture-key")
                    rows.append((head["warc-record-id"].strip("<>"), head["warc-type"], head["warc-target-uri"],
                                 head.get("warc-refers-to", "").strip("<>") or None, digest, size, intact,
                                 None if key is None else int(key)))
                kinds = [pa.string()] * 5 + [pa.int64(), pa.bool_(), pa.int64()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(records, f"{RECORD}, key long")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original_key``, the key of the response that each revisit record refers to."""
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("key").alias("original_key"))
    return records.join(responses, "refers_to", "left")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, and read the archives back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    captures = pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    path = scratch_dir(spark, "warc")
    write_archives(find_revisits(captures), f"{path}/archives", date="2026-01-01T00:00:00Z")
    return (resolve_revisits(read_archives(spark, f"{path}/archives"))
            .select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("original_key").alias("refers_to"), F.col("target_uri").alias("url"), "record_id", "intact"))
