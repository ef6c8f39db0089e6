"""Web archives as other tools write them, made up for the test."""

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from wayfarer.llm import warc


def record(kind, name, block, *fields):
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *fields, f"Content-Length: {len(block)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def test_requests_are_found_in_both_directions(spark, tmp_path):
    answer = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        record("warcinfo", "info", b"software: none\r\n"),
        record("response", "a", answer + b"first", "WARC-Concurrent-To: <a-request>", "WARC-Concurrent-To: <a-notes>"),
        record("response", "b", answer + b"second"),
        record("response", "c", answer),
        record("request", "a-request", b"GET /a"),
        record("metadata", "a-notes", b"about: a"),
        record("request", "bc-request", b"GET /b", "WARC-Concurrent-To: <b>", "warc-concurrent-to:<c>"),
        record("request", "lost", b"GET /lost", "WARC-Concurrent-To: <nothing>"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:5])))
    (tmp_path / "in" / "2.warc").write_bytes(b"".join(records[5:]))
    read = warc.read_records(spark, str(tmp_path / "in"))

    def requests(**options):
        return {r.record_id: (bytes(r.payload), r.request and r.request.record_id, r.metadata and bytes(r.metadata.block))
                for r in warc.assemble_captures(read, **options).collect()}

    assert requests(named_by_response=True) == {
        "<a>": (b"first", "<a-request>", b"about: a"), "<b>": (b"second", "<bc-request>", None), "<c>": (b"", "<bc-request>", None)}
    assert requests()["<a>"] == (b"first", None, None)


def test_archived_pages_equal_a_plain_rewrite(spark, tmp_path):
    texts = ["<p>one</p>", None, "", "<p>one</p>", "é½\r\n\r\nWARC/1.1\r\n", "x" * 70_000, "<p>one</p>", ""]
    pages = spark.createDataFrame([(9 - i, "http://example.com/%d" % i, t, "r") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string, record_id string")
    warc.write_archives(pages, str(tmp_path / "out"), archive_bytes=3 << 20)
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path / "out")))
    got = {r.page: (r.record_type, r.payload_bytes, r.payload_digest, r.target_uri)
           for r in captures.withColumn("page", warc.page_id(F.col("metadata"))).collect()}
    expected, seen = {}, set()
    for page, url, html, _ in sorted(map(tuple, pages.collect())):
        body = (html or "").encode()
        expected[page] = ("revisit" if body in seen else "response", len(body), warc_digest(body), url)
        seen.add(body)
    assert got == expected

    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.assemble_captures(warc.read_records(spark, str(tmp_path / "none"))).count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SIZE_CLASSES", (10, 100))
    sizes = [0, 1, 9, 10, 11, 60, 99, 100, 101, 5_000, 10, 5_000, 0]
    pages = spark.createDataFrame([(i, None, chr(97 + i % 10) * n) for i, n in enumerate(sizes)],
                                  "page_id long, url string, html string").coalesce(1)
    path = str(tmp_path / "out")
    warc.write_archives(pages, path, archive_bytes=200)
    records = warc.read_records(spark, path).where("type in ('response', 'revisit')")
    assert sorted(r.payload_bytes for r in records.collect()) == sorted(sizes)
    for file in (tmp_path / "out").rglob("*.gz"):
        held = [r.payload_bytes for r in warc.read_records(spark, str(file)).where("type = 'response'").collect()]
        assert sum(held) <= 200 or len(held) == 1


def warc_digest(body):
    return base64.b32encode(hashlib.sha1(body).digest()).decode()
