"""Web archives (WARC): writing captures as records, reading archives, and assembling transactions.

A capture is a request, a response (or a revisit, where the payload equals an earlier one) and a metadata record.
Records of a capture name each other through WARC-Concurrent-To, and reading joins them again into one nested row.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.session import read_table, run_dir, ship_package

#: Shorter payloads are stored each time; a revisit record would not save anything.
LEAST_SHARED = 100
RECORDS_PER_FILE = 6_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = "record_id string, record_type string, target_uri string, concurrent_to string, payload_digest string, " \
    "payload_bytes long, fields string, payload binary"


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without its closing line breaks; headers that are null are left out."""
    lines = [F.lit("WARC/1.1")] + [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, fetched: dt.datetime | None = None) -> None:
    """Write three records per row of ``pages(page_id, url, html)`` as gzip archives into ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least ``LEAST_SHARED`` bytes, the
    rows with the smallest page_id (null last) are stored as responses and the others as revisits. Line breaks and
    other control characters in a url are percent-encoded; a null url has no target header. Repeated rows are written
    each time.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    firsts = (
        rows.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("alike"))
        .where("alike > 1")
        .drop("alike")
        .withColumn("shared", F.lit(True))
    )
    rows = rows.join(firsts, "digest", "left")
    revisit = F.col("shared").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    at = F.lit((fetched or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    target = F.col("url")
    for code in (*range(32), 127):
        target = F.replace(target, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    rows = rows.withColumns({"revisit": revisit, "capture": F.uuid(), "target": target})

    def name(part: str) -> Column:
        return F.concat(F.lit("<urn:uuid:"), F.col("capture"), F.lit(f"{part}>"))

    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    request = _record(
        [
            ("WARC-Type", F.lit("request")), ("WARC-Record-ID", name("#request")), ("WARC-Date", at),
            ("WARC-Target-URI", F.col("target")), ("WARC-Concurrent-To", name("")),
            ("Content-Type", F.lit("application/http; msgtype=request")),
        ],
        F.concat(F.lit("GET "), F.coalesce("target", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    response = _record(
        [
            ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), ("WARC-Record-ID", name("")),
            ("WARC-Date", at), ("WARC-Target-URI", F.col("target")),
            ("WARC-Profile", F.when(F.col("revisit"), REVISIT_PROFILE)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html"))),
    )
    metadata = _record(
        [
            ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", name("#metadata")), ("WARC-Date", at),
            ("WARC-Concurrent-To", name("")), ("Content-Type", F.lit("application/warc-fields")),
        ],
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
    )
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _inflated(content: bytes) -> bytes:
    """The archive's bytes; gzip files may have one member for each record or one for all."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data.lstrip(b"\0")
    return b"".join(parts)


def records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record, cut by its Content-Length."""
    data = _inflated(content)
    at = data.find(b"WARC/")
    while at >= 0:
        head = data.find(b"\r\n\r\n", at)
        if head < 0:
            raise ValueError("an archive ends within the headers of a record")
        lines = re.sub(r"\r\n[ \t]+", " ", data[at:head].decode("utf-8", "replace")).split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head + 4 + int(headers["content-length"])
        if end > len(data):
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, data[head + 4 : end]
        at = data.find(b"WARC/", end)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "concurrent_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("fields", pa.string()), ("payload", pa.binary())]
    )
    for batch in batches:
        for content in batch.column("content"):
            rows: list[dict] = []
            held = 0
            for headers, block in records_in(content.as_py()):
                kind = headers.get("warc-type")
                payload = block.partition(b"\r\n\r\n")[2] if kind in ("request", "response", "revisit") else None
                full = kind == "response"
                rows.append(
                    {
                        "record_id": headers.get("warc-record-id"),
                        "record_type": kind,
                        "target_uri": headers.get("warc-target-uri"),
                        "concurrent_to": headers.get("warc-concurrent-to"),
                        "payload_digest": hashlib.sha256(payload).hexdigest()
                        if full
                        else headers.get("warc-payload-digest", "").rpartition(":")[2] or None,
                        "payload_bytes": len(payload) if full else None,
                        "fields": block.decode("utf-8", "replace") if kind == "metadata" else None,
                        "payload": payload,
                    }
                )
                held += len(block)
                if held > 8_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``, plain or gzip. A file is read by one task and must be below 2 GB.

    ``payload_digest`` (SHA-256 in hex) and ``payload_bytes`` of responses are taken from what was read; a revisit has
    the digest from its header and no size of its own. A record that is cut short is an error.
    """
    ship_package(spark)
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` with the nested ``request``, ``response`` and ``metadata`` records.

    The response may be a revisit. Records that name none concurrent to them stand for their own capture; parts that a
    capture lacks are null.
    """
    parts = {
        "request": F.col("record_type") == "request",
        "response": F.col("record_type").isin("response", "revisit"),
        "metadata": F.col("record_type") == "metadata",
    }
    names = [name for name in records.columns if name != "concurrent_to"]
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        *[
            F.first(F.when(is_part, F.col(name)), ignorenulls=True).alias(f"{part}_{name}")
            for part, is_part in parts.items()
            for name in names
        ]
    )
    return joined.select(
        "capture_id",
        *[
            F.when(F.col(f"{part}_record_id").isNotNull(), F.struct(*[F.col(f"{part}_{n}").alias(n) for n in names])).alias(part)
            for part in parts
        ],
    )


def page_payloads(found: DataFrame) -> DataFrame:
    """Page id, payload size and digest of each capture; revisits take the size from the response they repeat."""
    page = F.regexp_extract("metadata.fields", r"page-id: (-?\d+)", 1)
    rows = written(
        found.select(
            F.when(page != "", page.cast("long")).alias("page_id"),
            F.col("response.payload_bytes").alias("payload_bytes"),
            F.col("response.payload_digest").alias("payload_digest"),
            F.col("response.record_type").alias("record_type"),
        ),
        "archive-captures",
    )
    stored = (
        rows.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("stored_bytes"))
    )
    repeats = rows.where("record_type = 'revisit'").join(stored, "payload_digest", "left")
    return rows.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        repeats.withColumn("payload_bytes", F.col("stored_bytes")).drop("stored_bytes")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report the payload of each capture."""
    folder = run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_records(spark, folder).drop("payload")  # its size and digest are enough here
    found = page_payloads(captures(records))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
