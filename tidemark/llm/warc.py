"""Web captures as WARC archives: written, read back and assembled per capture.

Each page gives three records, tied together by WARC-Concurrent-To: the request,
the response (or a revisit, where an identical payload is already stored) and a
metadata record with the page's id. The archives are gzipped WARC/1.1 files.
Reading parses the records by their stated lengths and joins the three kinds
into one nested row per capture.

Null html is an empty payload; a null url is written as ``about:blank``. Rows
that share a page id (or have none) are captures of their own. Of equal payloads
the one with the largest page id is stored. An empty table gives empty archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.worktables import written
from tidemark.session import new_run_folder
from tidemark.sources.tables import read_table

#: Records per archive file.
RECORDS_PER_FILE = 3000
#: Payloads that a task unpacks at a time.
BATCH_BYTES = 16 << 20
DATE = "2025-01-01T00:00:00Z"

_END = "\r\n\r\n"


def payload_digest(data: bytes) -> str:
    """Base32 SHA-1, as WARC-Payload-Digest carries it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _with_digest(pages: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [payload_digest(v.as_buffer()) for v in batch.column(2).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string())], [*batch.schema.names, "digest"])

    plain = pages.select(F.col("page_id").cast("long"), F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return plain.mapInArrow(run, "page_id long, url string, html string, digest string")


def _record(kind: str, record_id, block, content_type: str, **fields) -> F.Column:
    """One record as text, without the blank lines that end it."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {DATE}\r\nContent-Type: {content_type}")]
    for name, value in {"WARC_Record_ID": record_id, **fields}.items():
        lines.append(F.concat(F.lit(f"\r\n{name.replace('_', '-')}: "), value))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` rows as WARC files below ``folder``.

    Payloads of at least ``least_bytes`` are stored once; later rows revisit them.
    """
    # Written first, so that the rows' numbers hold for every later use.
    rows = written(_with_digest(pages).withColumn("copy", F.monotonically_increasing_id()), "captures")
    # One row per payload, combined before the shuffle: the largest page id keeps it.
    stored = rows.groupBy("digest").agg(F.max(F.struct("page_id", "copy")).alias("keeper"))
    rows = rows.join(stored, "digest")
    name = lambda kind, page, copy: F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(":"), copy.cast("string"), F.lit(">"))
    own, keeper = name("response", F.col("page_id"), F.col("copy")), name("response", F.col("keeper.page_id"), F.col("keeper.copy"))
    url, digest = F.regexp_replace("url", r"[\r\n]", "%0A"), F.concat(F.lit("sha1:"), F.col("digest"))
    http = "application/http; msgtype="
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END), F.col("html"))
    response = _record("response", own, answer, http + "response", WARC_Target_URI=url, WARC_Payload_Digest=digest)
    revisit = _record("revisit", own, F.lit("HTTP/1.1 200 OK" + _END), http + "response", WARC_Target_URI=url, WARC_Payload_Digest=digest, WARC_Refers_To=keeper, WARC_Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    request = _record("request", name("request", F.col("page_id"), F.col("copy")), F.concat(F.lit("GET "), url, F.lit(" HTTP/1.1" + _END)), http + "request", WARC_Target_URI=url, WARC_Concurrent_To=own)
    fields = F.concat(F.lit("page_id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\npayload_bytes: "), F.octet_length("html").cast("string"))
    metadata = _record("metadata", name("metadata", F.col("page_id"), F.col("copy")), fields, "application/warc-fields", WARC_Target_URI=url, WARC_Concurrent_To=own)
    repeated = (F.octet_length("html") >= least_bytes) & ~F.struct("page_id", "copy").eqNullSafe(F.col("keeper"))
    records = rows.select(F.explode(F.array(request, F.when(repeated, revisit).otherwise(response), metadata)).alias("value"))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record, read one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record before byte {archive.tell()}")
        header = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode().partition(":")
            header[name.lower()] = value.strip()
        yield header, archive.read(int(header["content-length"]))
        archive.read(len(_END))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder: kind, record_id, concurrent_to, refers_to, target_uri, digest, payload, payload_digest.

    ``digest`` is what the header says, ``payload_digest`` that of the payload found. A
    task holds a compressed archive and about ``BATCH_BYTES`` of payloads, or one payload.
    """
    schema = "kind string, record_id string, concurrent_to string, refers_to string, target_uri string, digest string, payload binary, payload_digest string"
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [*[pa.string()] * 6, pa.binary(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    for header, block in parse_records(archive):
                        http = header["content-type"].startswith("application/http")
                        payload = block[block.index(b"\r\n\r\n") + 4 :] if http else block
                        if rows and (size + len(payload) > BATCH_BYTES or len(rows) == 500):
                            yield batch_of(rows)
                            rows, size = [], 0
                        fields = (header.get(f"warc-{k}") for k in ("concurrent-to", "refers-to", "target-uri", "payload-digest"))
                        rows.append((header["warc-type"], header["warc-record-id"], *fields, payload, payload_digest(payload)))
                        size += len(payload)
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(run, schema)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: capture_id and the nested request, response and metadata.

    Records find their capture by the response they are concurrent to. A capture
    that lacks its request or metadata has null there.
    """
    part = F.struct("record_id", "target_uri", "payload")
    answers = records.where("kind IN ('response', 'revisit')").select(F.col("record_id").alias("capture_id"), F.struct("kind", "record_id", "target_uri", "digest", "refers_to", "payload", "payload_digest").alias("response"))
    for kind in ("request", "metadata"):
        others = records.where(F.col("kind") == kind).select(F.col("concurrent_to").alias("capture_id"), part.alias(kind))
        answers = answers.join(others, "capture_id", "left")
    return answers.select("capture_id", "request", "response", "metadata")


def described(captures: DataFrame) -> DataFrame:
    """Page, payload and kind of each capture, by the payloads found in the archives.

    A revisit has the payload of the response that it refers to.
    """
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"(?m)^page_id: (-?\d*)", 1).try_cast("long")
    own = captures.select(page.alias("page_id"), "capture_id", F.col("response.kind").alias("record_type"), F.col("response.refers_to").alias("stored_id"), F.octet_length("response.payload").cast("long").alias("bytes"), F.col("response.payload_digest").alias("digest"))
    own = written(own, "capture-payloads")
    stored = own.where("record_type = 'response'").select(F.col("capture_id").alias("stored_id"), F.col("bytes").alias("stored_bytes"), F.col("digest").alias("stored_digest"))
    revisit = F.col("record_type") == "revisit"
    return own.join(stored, "stored_id", "left").select(
        "page_id",
        F.when(revisit, F.col("stored_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("stored_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        F.regexp_extract("stored_id", r":(-?\d+):\d+>$", 1).try_cast("long").alias("refers_to"),
    )


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, the
    page whose response a revisit repeats.
    """
    folder = new_run_folder(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return described(assemble(read_records(spark, folder)))
