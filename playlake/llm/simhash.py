"""Near-duplicate documents by SimHash fingerprints and covering masks.

Two fingerprints that differ in at most ``radius`` bits agree under at least
one of 2^(radius+1) - 1 bit masks.  Each bit gets a nonzero vector of
radius+1 zeros and ones; the mask of a nonzero vector v keeps the bits whose
vector has an odd product with v.  The vectors of ``radius`` differing bits
cannot span the whole space, so some v has an even product with all of them,
and its mask drops exactly bits that include the differing ones.  No pair
within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrowtext import utf8_texts
from playlake.llm.components import connected_components, join_groups, local_stars
from playlake.llm.stored import stored
from playlake.session import shared_root

SEED = 42
BITS = 64
DEPTH = 3  # levels of masks; below the last one at most a few bits are free


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles, repeats included.  ASCII letters
    are lower-cased; a shorter text is one shingle, one without words is 0."""
    found = text.lower().split()
    if not found:
        return 0
    joined = memoryview(b" ".join(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(found) - words + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) per document."""
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes(), words) for t in utf8_texts(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hash_texts, f"doc_id {kind}, fingerprint long")


# ---------------------------------------------------------------- masks

def covering_masks(free: int, radius: int) -> list[int]:
    """The masks over the set bits of ``free``, for differences of ``radius`` bits."""
    vectors = range(1, 1 << (radius + 1))
    bits = [b for b in range(BITS) if free >> b & 1]
    return [sum(1 << b for i, b in enumerate(bits) if (vectors[i % len(vectors)] & v).bit_count() & 1)
            for v in vectors]


def mask_levels(radius: int, depth: int) -> list[list[int]]:
    """Masks by level.  Each mask of a level is followed, one level down, by
    those that add a cover of the bits it leaves free."""
    levels = [covering_masks((1 << BITS) - 1, radius)]
    while len(levels) < depth:
        levels.append([m | more for m in levels[-1] for more in covering_masks(~m & (1 << BITS) - 1, radius)])
    return levels


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def buckets(prints: DataFrame, radius: int, most: int) -> DataFrame:
    """Distinct fingerprints by ``table`` and ``bucket``; each pair within
    ``radius`` bits shares one.

    A bucket of over ``most`` fingerprints is divided by the masks of the next
    level, which cover the bits still free, so it loses no pair.  After the
    last level a bucket holds at most 2^free fingerprints, a few hundred.
    """
    levels = mask_levels(radius, DEPTH)
    tables = len(levels[0])
    level = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bucket"))
        for t, m in enumerate(levels[0])])).alias("at")).select("fingerprint", "at.*")
    whole = []
    for masks in levels[1:]:
        crowded = level.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")) \
            .filter(F.col("n") > most).drop("n").checkpoint()
        if crowded.isEmpty():
            break
        whole.append(level.join(crowded, ["table", "bucket"], "left_anti").select("fingerprint", "table", "bucket"))
        masks = F.array(*[F.lit(signed(m)) for m in masks])
        first = F.col("table") * tables
        level = level.join(crowded, ["table", "bucket"], "left_semi") \
            .select("fingerprint", F.explode(F.sequence(first, first + tables - 1)).alias("table")) \
            .withColumn("bucket", F.col("fingerprint").bitwiseAND(F.get(masks, F.col("table"))))
        # The tables of each level have numbers of their own.
    for depth, part in enumerate(whole):
        whole[depth] = part.withColumn("level", F.lit(depth))
    out = level.withColumn("level", F.lit(len(whole)))
    for part in whole:
        out = out.unionByName(part)
    return out


def close_links(members: DataFrame, radius: int) -> DataFrame:
    """Links (node, root) that join all fingerprints connected inside a bucket.

    Each task sorts its buckets and compares every fingerprint with the k-th
    next one of its bucket, for k = 1, 2, … as long as a bucket goes on.  It
    returns one link per connected fingerprint, not one per close pair.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 2), np.int64)
        for batch in batches:
            new = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows = np.concatenate((rest, new))
            # The last bucket may go on in the next batch.
            cut = np.flatnonzero(rows[1:, 0] != rows[:-1, 0])
            cut = int(cut[-1]) + 1 if len(cut) else 0
            yield from link(rows[:cut])
            rest = rows[cut:]
        yield from link(rest)

    def link(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket, bits = rows[:, 0], rows[:, 1]
        left, right = [], []
        at, step = np.arange(len(rows)), 1
        while len(at := at[at + step < len(rows)]) and len(at := at[bucket[at] == bucket[at + step]]):
            close = at[np.bitwise_count(bits[at].view(np.uint64) ^ bits[at + step].view(np.uint64)) <= radius]
            left.append(close)
            right.append(close + step)
            step += 1
        if left:
            node, root = local_stars(len(rows), np.concatenate(left), np.concatenate(right))
            yield pa.record_batch([pa.array(bits[node]), pa.array(bits[root])], names=["node", "root"])

    # Buckets are told apart by a hash of their key; two that share one are
    # merely compared with each other, too.
    keyed = members.select(F.xxhash64("level", "table", "bucket").alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint") \
        .mapInArrow(compare, "node long, root long").filter("node != root").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, most: int = 1024) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest doc id that can be reached over links.
    Equal fingerprints are merged before any comparison.  A null text has no
    words.  A document without id counts, but never names a component unless
    all of its group lack one.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("documents"))
    links = close_links(buckets(distinct.select("fingerprint"), radius, most), radius)
    roots = connected_components(links)  # only fingerprints that have a link
    linked = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    groups = linked.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("documents").alias("size"), F.count(F.lit(1)).alias("members"))
    # A document alone in its group needs no other's id.
    named = join_groups(linked.select("root", "fingerprint"), groups.filter("size > 1"), "root", "members") \
        .select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id.
    Rows without an id stay."""
    groups = near_duplicates(docs, **options)
    # Stored, so that Spark knows how few ids these may be and moves them, not the texts.
    dropped = stored(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
