import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from playlake.llm import warc

# Made-up pages: one holds text that looks like a record, one is longer than a segment.
PAGES = [(0, "http://a.example/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example/ x", None), (3, "u", ""),
         (4, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 40), (5, "u", "ü" * 3000), (6, "u", "ü" * 3000), (7, "u", "z")]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_back(spark, path):
    return warc.read_payloads(warc.reassemble(warc.read_records(spark, path)))


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").select(
        "page_id", "url", F.col("html").cast("binary").alias("payload"))
    warc.write_archives(warc.find_revisits(pages), f"{tmp_path}/w", segment_bytes=1000, chunk_bytes=301)
    got = {r.record_id: r for r in read_back(spark, f"{tmp_path}/w").collect()}
    assert len(got) == len(PAGES)
    first = {}
    for page_id, url, html in PAGES:
        data, r = (html or "").encode(), got[f"urn:page:{page_id}"]
        assert r.payload_length == len(data) and r.payload_digest == digest(data) and r.complete
        if data in first:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{first[data]}", None)
        else:
            first[data] = page_id
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)


def test_short_payloads_are_not_revisited(spark):
    pages = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abcd"), (4, "u", b"abcd")],
                                  "page_id long, url string, payload binary")
    got = dict(warc.find_revisits(pages, least_bytes=3).select("page_id", "refers_to").collect())
    assert got == {1: None, 2: None, 3: None, 4: "urn:page:3"}


def test_missing_and_repeated_segments(spark):
    part = lambda n, block, total=None, origin="a": (f"{origin}{n}" if n > 1 else origin, n, origin if n > 1 else None, total, block)
    rows = [part(2, b"ef", 6), part(1, b"abcd"), part(1, b"abcd"),                      # whole, one part twice
            part(1, b"ab", origin="b"), part(3, b"ef", 6, "b"),                          # the second is missing
            part(1, b"ab", origin="c"), part(2, b"cd", 9, "c")]                          # shorter than stated
    records = spark.createDataFrame(rows, "record_id string, segment int, origin_id string, total_length long, block binary") \
        .select("*", *[F.lit(None).cast("string").alias(c) for c in ("record_type", "target_uri", "refers_to", "payload_digest")])
    got = {r.record_id: (bytes(r.block), r.complete) for r in warc.reassemble(records).collect()}
    assert got == {"a": (b"abcdef", True), "b": (b"abef", False), "c": (b"abcd", False)}


def test_chunked_framing_and_damage():
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.decode_http(http + b"3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n") == (13, b"abc0123456789")
    assert warc.decode_http(b"HTTP/1.1 200 OK\r\n\r\nplain") == (5, b"plain")
    with pytest.raises(ValueError):
        warc.decode_http(http + b"9\r\nabc")
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 9\r\n\r\nabc"
    with pytest.raises(ValueError):
        list(warc.parse_records(gzip.compress(record)))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    assert warc.find_revisits(pages).count() == 0


def test_wrong_digest(spark):
    block = b"HTTP/1.1 200 OK\r\n\r\nabc"
    rows = [("a", digest(b"abc"), block, True), ("b", digest(b"abd"), block, True)]
    records = spark.createDataFrame(rows, "record_id string, payload_digest string, block binary, complete boolean") \
        .select("*", *[F.lit(None).cast("string").alias(c) for c in ("record_type", "target_uri", "refers_to")])
    got = {r.record_id: (r.complete, r.payload_length) for r in warc.read_payloads(records).collect()}
    assert got == {"a": (True, 3), "b": (False, None)}
