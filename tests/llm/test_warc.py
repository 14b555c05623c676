"""An exact round trip through archive files cut at awkward places."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from sensorlake.llm import warc as W

SCHEMA = "page_id long, url string, html string, digest string"


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        keep = first.get(html or "")
        again = len(data) >= 100 and keep is not None and keep != page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", keep if again else None))
    return sorted(map(str, out))


def shown(df):
    return sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in df.collect())


@pytest.mark.parametrize("split_bytes", [700, W.SPLIT_BYTES])
def test_round_trip(spark, sf001, split_bytes):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").limit(120).collect()]
    rows += [(5000, "http://x/é\r\nWARC-Type: no", rows[3][2]), (5001, None, None), (5002, "", ""), (5003, "u", "é" * 50), (4999, "u", "é" * 50),
             (5003, "u", "é" * 50), (None, "u", "é" * 50), (5004, "u", "short"), (5005, "u", "short"), (5006, "u", "\r\n\r\n" * 40_000)]
    files = W.write_archive(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), W.run_folder(spark, "warc-test"))
    got = W.read_archive(files, split_bytes)
    assert shown(got) == expected(rows)
    kept = {r.page_id: bytes(r.payload).decode() for r in got.where("record_type = 'response'").collect()}
    assert all(kept[page] == (html or "") for page, _, html in rows if page in kept)


def test_magic_numbers_inside_records_are_no_records():
    """Made-up payloads that hold gzip data and its magic number."""
    members = [W._record(i, "u", W.MAGIC * 50 + gzip.compress(b"other") + bytes([i]), None, "") for i in range(20)]
    data = b"".join(members)
    for width in (1, 37, len(data)):
        file = io.BytesIO(data)
        got = [r for at in range(0, len(data), width) for r in W.records(file, at, at + width)]
        assert got == [gzip.decompress(m) for m in members]


def test_archives_of_other_writers(spark, tmp_path):
    """A made-up crawl: records about it, HTTP headers without a length, other digests and names in other cases."""
    def record(fields, block):
        head = "".join(f"{k}: {v}\r\n" for k, v in [*fields.items(), ("Content-Length", len(block))])
        return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")

    http = {"Content-Type": "application/http; msgtype=response"}
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join([
        record({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:0>", "Content-Type": "application/warc-fields"}, b"software: made-up\r\n"),
        record({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "<http://a.example/>",
                "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        record({"warc-type": "response", "WARC-Record-ID": "<urn:uuid:2>", "WARC-Target-URI": "http://a.example/",
                "WARC-Payload-Digest": "sha1:ABC", **http}, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>caf\xe9</p>"),
        record({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:3>", "WARC-Refers-To": "<urn:uuid:2>",
                "WARC-Target-URI": "http://b.example/", **http}, b"HTTP/1.1 200 OK\r\n\r\n"),
        record({"WARC-Type": "resource", "WARC-Record-ID": "<urn:uuid:4>", "WARC-Target-URI": "file:///x", "Content-Type": "text/plain"}, b"a\r\n\r\nb")]))
    for split_bytes in (100, W.SPLIT_BYTES):
        got = W.read_archive(W.archive_files(spark, str(tmp_path)), split_bytes).orderBy("record_id").collect()
        assert [(r.record_type, r.url, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload), r.refers_to_id) for r in got] == [
            ("warcinfo", None, 19, None, b"software: made-up\r\n", None), ("request", "http://a.example/", 0, None, b"", None),
            ("response", "http://a.example/", 11, "sha1:ABC", b"<p>caf\xe9</p>", None),
            ("revisit", "http://b.example/", None, None, None, "urn:uuid:2"), ("resource", "file:///x", 6, None, b"a\r\n\r\nb", None)]
        assert all(r.page_id is None and r.refers_to is None for r in got)


def test_empty_table(spark):
    assert W.archived(spark.createDataFrame([], SCHEMA)).collect() == []
