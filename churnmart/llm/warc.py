"""Deduplicated web archives: revisit records in place of repeated payloads."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnmart.llm.frames import read_table, spread_lookup
from churnmart.session import materialize, scratch_path

#: Responses shorter than this many bytes are stored again: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
#: Payload bytes for which one archive file is planned, and records it holds at most; a file is read back whole.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 16 << 20, 10_000
#: A record is compressed in parts below this size, so that the length that ends each part has a zero as its last byte.
MEMBER_BYTES = (1 << 24) - 1
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "target_uri string, warc_date string")


def resolve_revisits(headers: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Which records repeat an earlier response.

    ``headers`` has page_id, digest and bytes of each record. Only these
    narrow rows are shuffled, by digest. Returns page_id, digest and refers_to
    (the largest page_id with that payload) of each record to store as a
    revisit, once for repeated rows.
    """
    large = headers.where(F.col("bytes") >= least_bytes)
    originals = (large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
                 .where(F.col("copies") > 1))
    found = spread_lookup(large.select("page_id", "digest"), originals, "digest", "copies", headers.count())
    return found.where(F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct()


def write_archives(pages: DataFrame, path: str, captured_at: str | None = None,
                   least_bytes: int = LEAST_REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC 1.1 record a row of ``pages`` (page_id, url, html) under ``path``.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the
    largest page_id is stored as the response; the others become revisits with
    fresh headers that name it. Every row that holds that largest page_id is a
    response, so verbatim repeated rows of it stay. A null html is an empty
    payload; a null page_id sorts before all others; a null url is an empty
    one. Each record is compressed by itself, as readers of such archives
    expect, and files hold about ``archive_bytes`` of payload.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), body.alias("html"),
                        F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).cast("long").alias("bytes"))
    headers = materialize(rows.select("page_id", "digest", "bytes"), "warc-headers")
    total = headers.agg(F.sum("bytes")).first()[0] or 0
    files = max(spark.sparkContext.defaultParallelism, -(-total // archive_bytes))
    record = F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    revisits = resolve_revisits(headers, least_bytes).select(record.alias("revisit"), "refers_to")
    # The one shuffle of payloads deals them to the files and meets the small table of revisits.
    dealt = rows.withColumn("record", record).repartition(files, "record")
    dealt = dealt.join(revisits, dealt["record"] == revisits["revisit"], "left")
    date = captured_at or spark.range(1).select(
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")).first()[0]
    is_revisit = F.col("revisit").isNotNull()
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(RECORD_END))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "html"))
    text = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "record", F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), uri,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.when(is_revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"),
                                    F.lit(":"), "digest", F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(RECORD_END), block)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([compress_record(record.as_buffer())[:-1] for record in batch.column(0)], pa.binary())], ["value"])

    records = dealt.select(F.concat(text, F.lit(RECORD_END)).cast("binary").alias("value")).mapInArrow(compressed, "value binary")
    # The text writer stores bytes as they are; its line end is the zero that ends each compressed record.
    records.select(F.col("value").cast("string")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def compress_record(record: bytes | pa.Buffer) -> bytes:
    """One record in gzip format; its last byte is always zero."""
    data = memoryview(record)
    return b"".join(gzip.compress(data[i:i + MEMBER_BYTES], 6, mtime=0) for i in range(0, len(data), MEMBER_BYTES))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive file, as RECORD_FIELDS plus the payload (None for revisits)."""
    # A reader goes through many compressed records in one pass; gzip.decompress would copy the rest for each.
    at, data = 0, gzip.GzipFile(fileobj=io.BytesIO(data)).read()
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        start, length = head_end + 4, int(head["Content-Length"])
        body = data.index(b"\r\n\r\n", start) + 4
        number = lambda name: re.match(r"<urn:page:(-?\d*):", head.get(name, "<urn:page::"))[1]
        page, refers = number("WARC-Record-ID"), number("WARC-Refers-To")
        if head["WARC-Type"] == "revisit":
            size = int(re.search(rb"Content-Length: (\d+)", data[start:body])[1])
            payload, digest = None, head["WARC-Payload-Digest"].removeprefix("sha1:")
        else:
            payload = data[body:start + length]
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            if "sha1:" + digest != head["WARC-Payload-Digest"]:
                raise ValueError(f"record {head['WARC-Record-ID']}: the payload does not match its digest")
        yield (int(page) if page else None, size, digest, head["WARC-Type"], int(refers) if refers else None,
               head["WARC-Target-URI"], head["WARC-Date"], payload)
        at = start + length + 4


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records under ``path``, one row each; with ``payloads``, the stored bytes as column payload."""
    fields = RECORD_FIELDS + ", payload binary" * payloads
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in fields.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = [r[:len(names)] for r in parse_archive(content.as_py())]
                columns = list(zip(*found)) if found else [[]] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, fields)


def archive_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive the table ``pages`` without repeated payloads and list the records as read back."""
    path = out or scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return read_archives(spark, path)
