import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from playlake.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, shard string"


def make_docs(spark, count=1500):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice("abcde") * rnd.randint(1, 9) for _ in range(rnd.randint(0, 60))) for _ in range(count)]
    for i in range(0, count, 3):
        texts[i] = "the same words in a third of all rows"
    texts[7] = None
    rows = [(i, t, None if i % 50 == 1 else "big" if i % 3 == 0 else f"s{i % 5}", "clash") for i, t in enumerate(texts)]
    rows.append((None, "no id", "s1", None))
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_shards_hold_near_equal_bytes(spark):
    rows, docs = make_docs(spark)
    got = sharding.shard_documents(docs, shards=6).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    share = sum(size.values()) / 6
    assert set(size) == set(range(6)) and all(abs(s - share) < 0.02 * share + 600 for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only a group that outgrows a shard is cut.
    assert [t for t, s in where.items() if len(s) > 1] in ([], ["the same words in a third of all rows"])


def test_slots_are_gapless_when_a_shard_has_several_parts(spark):
    _, docs = make_docs(spark)
    got = sharding.shard_rows(docs, F.lit(10), F.col("text"), F.col("doc_id"), shards=4, part_bytes=500).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == 1501 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_splitters_of_one_key_and_of_nothing(spark):
    same = spark.createDataFrame([(1, "x")] * 50, "doc_id long, text string")
    assert sharding.shard_documents(same, 4).select("shard").distinct().count() == 1
    assert sharding.shard_documents(same.limit(0), 4).count() == 0


def expected_targets(sizes, weights, most):
    """Share by weight, cut off at the limits, and share the excess again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        open_ = [s for s in order if target[s] < most * sizes[s] - 1e-9]
        unit = rest / sum(weight[s] for s in open_)
        rest = 0.0
        for s in open_:
            new = target[s] + unit * weight[s]
            rest += max(0.0, new - most * sizes[s])
            target[s] = min(new, most * sizes[s])
    return target


def test_mix_meets_its_targets(spark):
    rows, docs = make_docs(spark)
    plan = lambda: mixing.plan_mix(docs, F.col("source"), mixing.word_count(F.col("text")), F.col("doc_id"))
    got = plan().collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r.size == len((r.text or "").split())
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    target = expected_targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 130 for s in sizes)  # two long documents
    assert sorted(map(str, got)) == sorted(map(str, plan().collect()))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_mix_of_many_parts_and_of_nothing(spark):
    _, docs = make_docs(spark)
    parts = mixing.plan_mix(docs, F.col("source"), F.lit(1), F.col("doc_id"), part_rows=100)
    sums = parts.groupBy("source").agg(F.first("target").alias("t"), F.sum("copies").alias("n")).collect()
    assert all(abs(r.t - r.n) <= 1 for r in sums)
    assert mixing.mix_documents(docs.limit(0)).count() == 0
