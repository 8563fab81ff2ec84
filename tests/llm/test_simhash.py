import random

import pytest
import xxhash
from pyspark.sql import functions as F

from playlake.llm import simhash
from playlake.llm.components import connected_components, join_groups


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_documents_against_all_pairs(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(200)]
    docs = [None, "", "One", "one", "TWO words", "É a b c", "é a b c"]
    for _ in range(25):
        base = [rnd.choice(vocabulary) for _ in range(rnd.randint(150, 400))]
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            docs.append("  ".join(copy))
    rows = list(enumerate(docs))
    rnd.shuffle(rows)
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in rows}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = groups_of(links, ids)
    assert len(set(want.values())) < len(ids) - 20
    got = simhash.near_duplicates(frame).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.keep_one_of_each(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == set(want.values())


@pytest.mark.parametrize("most", [2, 1000])
def test_masks_miss_no_pair(spark, most):
    rnd = random.Random(7)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rnd.getrandbits(64)
        for _ in range(20):
            flipped = base
            for _ in range(rnd.randint(0, 5)):
                flipped ^= 1 << rnd.randrange(64)
            prints.add(flipped)
    signed = {simhash.signed(p): p for p in prints}
    frame = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    links = simhash.close_links(simhash.buckets(frame, 3, most), 3)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = groups_of([(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3], signed)
    assert {n: got.get(n, n) for n in signed} == want


@pytest.mark.parametrize("task_links", [10, 1000])
def test_components_of_a_long_chain(spark, task_links):
    links = spark.range(300).select(F.col("id").alias("node"), (F.col("id") + 1).alias("root"))
    got = connected_components(links, task_links).collect()
    assert {r.node for r in got} == set(range(1, 301)) and {r.root for r in got} == {0}


@pytest.mark.parametrize("busiest", [1, 2, 1000])
def test_groups_join_alike_however_many_are_busy(spark, busiest):
    rows = spark.range(60).select(F.when(F.col("id") < 40, 0).otherwise(F.col("id") % 4).alias("key"), "id")
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("id").alias("first")).filter("key < 3")
    got = {(r.key, r.id, r.first) for r in join_groups(rows, groups, "key", "members", busiest).collect()}
    first = {0: 0, 1: 41, 2: 42}
    assert got == {(k, i, first[k]) for i in range(60) if (k := 0 if i < 40 else i % 4) < 3}


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
