"""Archives: round trips with payloads that look like records, revisits, and archives of other makers."""

import gzip
import hashlib

from strata.llm.archives import captures, page_payloads, read_records, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def test_round_trip(spark, scratch):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "é" * 100
    rows = [
        (4, "http://a/x\r\nWARC-Type: metadata", tricky, "clash"), (2, "http://b/", tricky, None), (9, None, tricky, None),
        (5, "http://a/", "short", None), (6, "http://a/", "short", None), (7, "http://a/", None, None), (7, "http://a/", None, None),
        (None, "http://c/", tricky, None), (8, "http://d/", "z" * 300_000, None),
    ]
    folder = scratch + "/archives"
    write_archives(spark.createDataFrame(rows, SCHEMA), folder)
    records = read_records(spark, folder)
    assert records.count() == 27
    nested = captures(records)
    stored = {r.response.payload for r in nested.collect() if r.response.record_type == "response"}
    assert stored == {b"short", b"", tricky.encode(), b"z" * 300_000}
    found = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.refers_to) for r in page_payloads(nested).collect()), key=str)
    assert found == sorted(
        (
            (i or 0, len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest(), 2 if html == tricky and i != 2 else None)
            for i, _, html, _ in rows
        ),
        key=str,
    )


def test_archive_with_a_gzip_member_for_each_record(spark, tmp_path):
    def record(kind, name, more, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    response = record("response", "r1", "", b"HTTP/1.1 200 OK\r\n\r\nbody")
    request = record("request", "q1", "WARC-Concurrent-To: <r1>\r\n", b"GET / HTTP/1.1\r\n\r\n")
    (tmp_path / "one.warc.gz").write_bytes(response + request + record("warcinfo", "i1", "", b"software: made up"))
    found = {r.capture_id: r for r in captures(read_records(spark, str(tmp_path))).collect()}
    assert found["<r1>"].response.payload == b"body"
    assert found["<r1>"].request.record_id == "<q1>"
    assert found["<r1>"].metadata is None and found["<i1>"].response is None


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), scratch + "/none")
    assert captures(read_records(spark, scratch + "/none")).count() == 0
