"""Content-addressed web archive: payloads stored once by digest, exact record headers apart.

An archive is a folder with two tables. ``payloads`` holds each distinct payload once,
compressed, under its SHA-256. ``headers`` holds the exact head of every WARC record
(WARC fields and HTTP head) with the digest of its payload. Original records come back
by joining the two; each payload is hashed again on reading, so damage is an error and
never a wrong record.

Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the
largest id is the response and the others are revisits that refer to it. Smaller
payloads are always responses (still stored once).

Defined cases: a null payload is empty; a null address gives an empty target; a record
without an id is never referred to. Repeated rows give repeated records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import saved
from cardguard.session import work_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REVISIT_BYTES = 1000


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    for rows in batches:
        payloads = [x.as_py() or b"" for x in rows["payload"]]
        yield pa.RecordBatch.from_arrays(
            [rows["id"], rows["url"], pa.array([hashlib.sha256(p).hexdigest() for p in payloads]),
             pa.array([hashlib.sha1(p).hexdigest() for p in payloads]), pa.array([len(p) for p in payloads], pa.int64()),
             pa.array([pack.compress(p) for p in payloads], pa.binary())],
            ["id", "url", "digest", "sha1", "bytes", "packed"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for rows in batches:
        payloads = [unpack.decompress(x.as_py()) for x in rows["packed"]]
        for digest, payload in zip(rows["digest"], payloads):
            if hashlib.sha256(payload).hexdigest() != digest.as_py():
                raise ValueError(f"the stored payload {digest} does not match its digest")
        yield pa.RecordBatch.from_arrays([rows["id"], rows["head"], pa.array(payloads, pa.binary())],
                                         ["id", "head", "payload"])


def write_archive(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Archive ``records (id, url, payload binary)`` under the new folder ``path``."""
    kind = records.schema["id"].dataType.simpleString()
    packed = records.select("id", "url", "payload").mapInArrow(
        _packed, f"id {kind}, url string, digest string, sha1 string, bytes long, packed binary")
    packed = saved(packed, "incoming")
    packed.select("digest", "packed").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")

    heads = packed.select("id", "url", "digest", "sha1", "bytes")
    shared = (heads.where(F.col("bytes") >= revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    name = lambda column: F.concat(F.lit("<urn:record:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    url = F.coalesce(F.regexp_replace("url", r"[\r\n]", " "), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    size = F.octet_length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")), line("WARC-Target-URI", url), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("sha1")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", name("first")))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"), line("Content-Length", size.cast("string")),
        F.lit("\r\n"), http)
    heads.join(shared, "digest", "left").select("id", "digest", head.alias("head")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(id, head, payload)`` of every record; a revisit comes with the payload that it refers to."""
    heads, payloads = spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")
    kind = heads.schema["id"].dataType.simpleString()
    return heads.join(payloads, "digest").select("id", "head", "digest", "packed").mapInArrow(
        _unpacked, f"id {kind}, head string, payload binary")


def field(head, name: str):
    """The value of a WARC field in a record's head, or null."""
    value = F.regexp_extract(head, rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.when(value != "", value)


def record_bytes():
    """The whole record as a WARC file holds it, from the columns of :func:`read_archive`."""
    body = F.when(field(F.col("head"), "WARC-Type") == "revisit", F.encode(F.lit(""), "UTF-8")).otherwise(F.col("payload"))
    return F.concat(F.encode("head", "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def archived_pages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive the ``pages`` table, read the archive back and report each record."""
    path = path or work_path(spark, "archive", unique=True)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archive(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    head = F.col("head")
    refers = F.regexp_extract(F.coalesce(field(head, "WARC-Refers-To"), F.lit("")), r"^<urn:record:(.+)>$", 1)
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), field(head, "WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"))
