"""Web archives (WARC 1.1): write pages, read records back whole.

Long records are written in segments, and payloads in chunked transfer
coding, as crawlers store them.  Reading parses every archive file in a task
of its own, groups the segments of a record by the id of its first one,
orders them by segment number, checks the stated total length and undoes the
transfer coding.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm.stored import stored

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
DIGEST = "sha1:"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "segment int, origin_id string, total_length long, block binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits make four letters."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.concat(*[
        F.translate(F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0"), digits, letters)
        for at in range(1, 41, 5)])


# ---------------------------------------------------------------- writing

def _chunked(payload: bytes, chunk: int) -> bytes:
    pieces = [payload[i:i + chunk] for i in range(0, len(payload), chunk)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces) + b"0\r\n\r\n"


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    """One record without its last line end, which the text writer adds."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n%b\r\n" % (len(block), block)


def page_records(row: dict, segment_bytes: int, chunk_bytes: int) -> Iterator[bytes]:
    """The archive records of one page: a response in one or more segments, or
    a revisit that holds only the HTTP header."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Payload-Length: %d\r\n" % len(payload)
            + b"Transfer-Encoding: chunked\r\n\r\n")
    block = http if revisit else http + _chunked(payload, chunk_bytes)
    uri = None if row["url"] is None else "".join(row["url"].split())
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{row['record_id']}>"),
            ("WARC-Target-URI", uri), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", DIGEST + row["payload_digest"])]
    if revisit:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<{row['refers_to']}>")]
    if len(block) <= segment_bytes:
        yield _record(head, block)
        return
    yield _record([*head, ("WARC-Segment-Number", 1)], block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), start=2):
        last = at + segment_bytes >= len(block)
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{row['record_id']}:{number}>"),
                       ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Segment-Origin-ID", f"<{row['record_id']}>"),
                       ("WARC-Segment-Number", number), ("WARC-Segment-Total-Length", len(block) if last else None)],
                      block[at:at + segment_bytes])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 20, chunk_bytes: int = 16 << 10,
                   records_per_file: int = 10_000) -> None:
    """Write ``pages`` (record_id, url, payload binary, payload_digest,
    refers_to) as gzip-compressed archive files under ``path``.

    A row with ``refers_to`` becomes a revisit record without payload.  Null
    payloads are empty, null urls are left out, white space in urls is dropped.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                records = [r for row in rows for r in page_records(row, segment_bytes, chunk_bytes)]
                yield pa.record_batch([pa.array(records, pa.binary())], names=["value"])

    columns = ["record_id", "url", "payload", "payload_digest", "refers_to"]
    pages.select(*columns).mapInArrow(write, "value binary") \
        .select(F.col("value").cast("string")) \
        .write.option("lineSep", "\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(path)


# ---------------------------------------------------------------- reading

def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive file, in order, each taken by its stated length."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(END, at)
        if end < 0:
            raise ValueError("an archive ends inside a record header")
        fields = {}
        for line in data[at:end].decode().split("\r\n")[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        start, length = end + len(END), int(fields["content-length"])
        if start + length > len(data):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        at = start + length
        bare = {k: v.strip("<>") for k, v in fields.items()}
        total = fields.get("warc-segment-total-length")
        yield {"record_id": bare.get("warc-record-id"), "record_type": fields.get("warc-type"),
               "target_uri": bare.get("warc-target-uri"), "refers_to": bare.get("warc-refers-to"),
               "payload_digest": (fields.get("warc-payload-digest") or "").removeprefix(DIGEST) or None,
               "segment": int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
               "origin_id": bare.get("warc-segment-origin-id"), "total_length": int(total) if total else None,
               "block": data[start:at]}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files under ``path``, segments apart.  A
    task holds one file at a time, so files should stay well below its memory."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("segment", pa.int32()),
                        ("origin_id", pa.string()), ("total_length", pa.int64()), ("block", pa.binary())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in parse_records(archive.as_py()):
                    rows.append(record)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per record: segments joined in order, with ``complete`` telling
    whether all of them are there.

    Segments carry the record id of their first one.  A record is complete if
    its segments are numbered from 1 without a gap, the last one states the
    total length, and the joined block has it.  A segment delivered twice
    counts once.  Only segmented records are shuffled.
    """
    head = ["record_type", "target_uri", "refers_to", "payload_digest"]
    whole = records.filter(F.col("segment").isNull()) \
        .select("record_id", *head, "block", F.lit(True).alias("complete"))
    parts = records.filter(F.col("segment").isNotNull()) \
        .withColumn("record_id", F.coalesce("origin_id", "record_id"))
    joined = parts.groupBy("record_id").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in head],
        F.max("total_length").alias("total"),
        F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("parts"))
    # Concatenating strings keeps the bytes as they are.
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    gapless = (F.element_at("parts", 1)["segment"] == 1) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    joined = joined.withColumn("block", block).select(
        "record_id", *head, "block",
        F.coalesce(gapless & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("complete"))
    return whole.unionByName(joined)


def decode_http(block: bytes) -> tuple[int | None, bytes | None]:
    """Payload length and payload of an HTTP message, chunked framing undone.
    A message without a body keeps the length that its header states."""
    head, _, body = block.partition(END)
    fields = {}
    for line in head.decode("latin-1").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    if not body:
        stated = fields.get("x-payload-length", fields.get("content-length"))
        return (int(stated) if stated else None), None
    if fields.get("transfer-encoding", "").lower() != "chunked":
        return len(body), body
    pieces, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        length = int(body[at:line_end].split(b";")[0], 16)
        if not length:
            break
        pieces.append(body[line_end + 2:line_end + 2 + length])
        if len(pieces[-1]) != length:
            raise ValueError("a chunk is cut off")
        at = line_end + 2 + length + 2
    payload = b"".join(pieces)
    return len(payload), payload


def read_payloads(records: DataFrame) -> DataFrame:
    """Reassembled records with ``payload_length`` and ``payload`` (null for a
    revisit) in place of their block.  An incomplete record has a null payload,
    and a record whose payload does not have the stated digest is incomplete."""
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *head, digests, blocks, complete = batch.columns
            decoded, whole = [], []
            for digest, block, ok in zip(digests.to_pylist(), blocks, complete.to_pylist()):
                length, payload = decode_http(block.as_py()) if ok else (None, None)
                if payload is not None and digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    ok, length, payload = False, None, None
                decoded.append((length, payload))
                whole.append(ok)
            yield pa.record_batch([*head, digests, pa.array(whole), pa.array([n for n, _ in decoded], pa.int64()),
                                   pa.array([p for _, p in decoded], pa.binary())],
                                  names=[*batch.schema.names[:-2], "complete", "payload_length", "payload"])

    head = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    schema = ", ".join(f"{c} string" for c in head)
    return records.select(*head, "block", "complete").mapInArrow(
        decode, f"{schema}, complete boolean, payload_length long, payload binary")


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, payload) with ``record_id``, ``payload_digest`` and
    ``refers_to``: of equal payloads of ``least_bytes`` or more, all but the one
    with the smallest page id refer to that one."""
    digest = base32_sha1(F.coalesce("payload", F.lit(b"")))
    long_enough = F.coalesce(F.octet_length("payload"), F.lit(0)) >= least_bytes
    known = pages.withColumn("payload_digest", digest)
    # One row per payload that repeats; pages need not move to meet few of them.
    copied = stored(known.filter(long_enough).groupBy("payload_digest").agg(
        F.min("page_id").alias("__first"), F.count(F.lit(1)).alias("__n")).filter("__n > 1").drop("__n"), "copied-payloads")
    return known.join(copied, "payload_digest", "left") \
        .withColumn("refers_to", F.when(long_enough & (F.col("page_id") != F.col("__first")),
                                        F.concat(F.lit("urn:page:"), "__first"))) \
        .withColumn("record_id", F.concat(F.lit("urn:page:"), "page_id")).drop("__first")
