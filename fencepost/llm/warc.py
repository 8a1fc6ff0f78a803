"""WARC archives of web pages: writing captures, and reading them back as rows.

Each capture is a transaction of three records: the request, the response (or,
for a payload already archived, a revisit of it) and metadata.  The request and
the metadata name the response in ``WARC-Concurrent-To``.  Reading splits the
archives by ``Content-Length`` and joins the records of a transaction through
that identifier into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.expressions import bind
from fencepost.session import run_folder

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one archive file, at most: a file is read by a single task.
RECORDS_PER_FILE = 30_000

RECORD = pa.schema([
    ("record_type", pa.string()), ("record_id", pa.string()), ("concurrent_to", pa.string()),
    ("target_uri", pa.string()), ("captured_at", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_DDL = ("record_type string, record_id string, concurrent_to string, target_uri string, captured_at string, "
              "payload_bytes bigint, payload_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each 5 hexadecimal digits give 4 letters."""
    def letters(digest: Column) -> Column:
        parts = (F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8))
        return F.concat(*[F.substring(F.lit(BASE32), F.shiftright(part, shift).bitwiseAND(31) + 1, F.lit(1))
                          for part in parts for shift in (15, 10, 5, 0)])
    return bind(F.sha1(payload), letters)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, payload_digest, original``: which page's payload each page repeats.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest ``page_id`` is the original; ``original`` is null for it and for
    shorter payloads.
    """
    payloads = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"))
    digested = payloads.withColumn("payload_digest", base32_sha1(F.col("payload").cast("binary")))
    # Only digests that occur twice can have revisits; their rows alone carry weight in the join.
    originals = (digested.where(F.octet_length("payload") >= least_bytes)
                 .groupBy(F.col("payload_digest").alias("shared_digest"))
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    return (digested.join(originals, F.col("payload_digest") == F.col("shared_digest"), "left")
            .select("page_id", "url", "payload", "payload_digest",
                    F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original")).alias("original")))


def write_archives(marked: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write each row of ``mark_revisits`` as a transaction of three WARC/1.1 records.

    Archives are gzip files below ``folder``, written by Spark's text writer, so
    they can lie in any store and a lost executor's files are written anew.
    """
    end = "\r\n"
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    revisit = F.col("original").isNotNull()

    def record(kind, number, headers, block):
        return F.concat(F.lit(f"WARC/1.1{end}WARC-Type: "), kind, F.lit(f"{end}WARC-Record-ID: <urn:uuid:"), F.col("capture"),
                        F.lit(f"-{number}>{end}WARC-Date: {captured_at}{end}WARC-Target-URI: "), uri, F.lit(end), headers,
                        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(end + end), block)

    concurrent = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("capture"), F.lit(f"-0>{end}"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{end}Content-Type: text/html; charset=utf-8{end}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(end + end))
    answer = record(
        F.when(revisit, "revisit").otherwise("response"), 0,
        F.concat(F.lit(f"Content-Type: application/http; msgtype=response{end}WARC-Payload-Digest: sha1:"),
                 F.col("payload_digest"), F.lit(end),
                 F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}{end}").otherwise("")),
        F.when(revisit, http).otherwise(F.concat(http, F.col("payload"))))
    request = record(
        F.lit("request"), 1, F.concat(concurrent, F.lit(f"Content-Type: application/http; msgtype=request{end}")),
        F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{end}{end}")))
    metadata = record(
        F.lit("metadata"), 2, F.concat(concurrent, F.lit(f"Content-Type: application/json{end}")),
        F.to_json(F.struct("page_id", "url", F.col("original").alias("refers_to"))))
    (marked.withColumn("capture", F.uuid())
     .select(F.explode(F.array(request, answer, metadata)).alias("value"))
     .write.option("lineSep", end + end).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def split_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, read one at a time by their ``Content-Length``."""
    while first := archive.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while (line := archive.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        kind = headers["warc-type"]
        row = {"record_type": kind, "record_id": headers["warc-record-id"], "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "captured_at": headers["warc-date"]}
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                row |= {"payload": payload, "payload_bytes": len(payload),
                        "payload_digest": b32encode(hashlib.sha1(payload).digest()).decode()}
            else:  # the payload is in another record; its length is in the HTTP headers kept here
                http = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
                row |= {"payload_bytes": int(http[b"content-length"]),
                        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:")}
        else:
            row["payload"] = block
        yield row


def read_records(spark: SparkSession, folder: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """One row per WARC record of the gzip archives below ``folder``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for row in split_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if held > batch_bytes or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata`` structs.

    Records belong together through ``concurrent_to``.  A response without a
    request or metadata keeps a null there; either of them without its response
    is left out.
    """
    fields = F.struct("record_id", "target_uri", "captured_at", "payload")
    answers = records.where("record_type IN ('response', 'revisit')").select(
        "record_id", F.struct("record_type", "record_id", "target_uri", "captured_at", "payload_bytes", "payload_digest", "payload").alias("response"))
    requests = records.where("record_type = 'request'").select(F.col("concurrent_to").alias("record_id"), fields.alias("request"))
    metadata = records.where("record_type = 'metadata'").select(F.col("concurrent_to").alias("record_id"), fields.alias("metadata"))
    return answers.join(requests, "record_id", "left").join(metadata, "record_id", "left").drop("record_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and tell how each page was stored."""
    folder = run_folder(spark, "warc")
    write_archives(mark_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    told = F.from_json(F.col("metadata.payload").cast("string"), "page_id bigint, url string, refers_to bigint")
    return (assemble_captures(read_records(spark, folder))
            .select(told.alias("told"), "response.payload_bytes", "response.payload_digest", "response.record_type")
            .select("told.page_id", "payload_bytes", "payload_digest", "record_type", "told.refers_to"))
