"""Find benchmark passages in training documents with suffix arrays.

The documents of a partition are taken in blocks.  Each block gets a suffix
array over its words; every suffix of every benchmark item is binary-searched
in it, which gives the suffix's longest verbatim match and all places where
its first ``window`` words occur.  Documents are neither shuffled nor sent
anywhere; only the benchmark travels, in parts of bounded size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrowtext import row_blocks, utf8_texts

# Letters A-Z become lower case, all other ASCII but letters and digits a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


@dataclass
class Passages:
    """A part of the benchmark: its words as codes from 1, and the suffixes to look up."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray    # all items' words, a 0 after each item
    start: np.ndarray    # first word of each suffix in ``codes``
    needed: np.ndarray   # words that must match: the window, or a shorter item's length
    item: np.ndarray     # index into ``names``
    names: list[str]
    longest: int         # words of the longest item


def passages_of(items: list[tuple[str, bytes]], window: int) -> Passages:
    vocabulary: dict[bytes, int] = {}
    codes, start, needed, item, names, longest = [], [], [], [], [], 0
    for name, text in items:
        words = words_of(text)
        if not words:
            continue
        suffixes = max(1, len(words) - window + 1)
        start += range(len(codes), len(codes) + suffixes)
        needed += [min(window, len(words))] * suffixes
        item += [len(names)] * suffixes
        codes += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words] + [0]
        names.append(name)
        longest = max(longest, len(words))
    return Passages(vocabulary, *(np.array(x, np.int64) for x in (codes, start, needed, item)), names, longest)


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes in order of their first ``depth`` codes.

    Suffixes that begin with 0 are left out, as no passage begins there.
    Ranks by the first w codes give the order by 2w codes; only suffixes that
    still share their rank are sorted again.
    """
    bits = int(codes.max(initial=0)).bit_length() or 1
    width = max(1, 62 // bits)
    padded = np.concatenate((codes, np.zeros(width, np.int64)))
    key = np.zeros(len(codes), np.int64)
    for i in range(width):  # the first codes fit into one number
        key = key << bits | padded[i:i + len(codes)]
    order = np.flatnonzero(codes)
    order = order[np.argsort(key[order])]
    slots, rank = np.arange(len(order)), np.zeros(len(codes), np.int64)
    key = key[order]
    while True:
        first = np.append(True, key[1:] != key[:-1])[:len(key)]
        rank[order[slots]] = slots[np.flatnonzero(first)[np.cumsum(first) - 1]] + 1 if len(slots) else 0
        shared = ~(first & np.append(first[1:], True)[:len(first)])
        slots = slots[shared]
        if width >= depth or not len(slots):
            return order
        at = order[slots]
        then = at + width
        key = rank[at] * (len(codes) + 1) + np.where(then < len(codes), rank[np.minimum(then, len(codes) - 1)], 0)
        new = np.argsort(key)
        order[slots], key = at[new], key[new]
        width *= 2


def search(codes: np.ndarray, suffixes: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Binary-search every passage suffix, one more word at a time.

    Returns per suffix its longest match in words, and the range of
    ``suffixes`` whose first ``needed`` words match (empty if none).
    """
    count = len(passages.start)
    low, high = np.zeros(count, np.int64), np.full(count, len(suffixes))
    length, found_low, found_high = (np.zeros(count, np.int64) for _ in range(3))
    alive, depth = np.arange(count), 0
    while len(alive):
        wanted = passages.codes[passages.start[alive] + depth]
        alive, wanted = alive[wanted > 0], wanted[wanted > 0]  # the item ends here
        bounds = []
        for edge in (wanted, wanted + 1):  # first suffix with at least this word
            a, b = low[alive], high[alive]
            while len(open_ := np.flatnonzero(a < b)):
                middle = (a[open_] + b[open_]) // 2
                at = suffixes[middle] + depth
                less = np.where(at < len(codes), codes[np.minimum(at, len(codes) - 1)], 0) < edge[open_]
                a[open_[less]] = middle[less] + 1
                b[open_[~less]] = middle[~less]
            bounds.append(a)
        match = bounds[0] < bounds[1]
        alive = alive[match]
        low[alive], high[alive] = bounds[0][match], bounds[1][match]
        depth += 1
        length[alive] = depth
        full = alive[passages.needed[alive] == depth]
        found_low[full], found_high[full] = low[full], high[full]
    return length, found_low, found_high


@dataclass
class Matches:
    """Per document of a block: word count, words inside a passage, items met,
    and the longest match (words, item name, position of its first word)."""

    words: np.ndarray
    hit: np.ndarray
    items: list[set[str]]
    longest: list[tuple[int, str | None, int | None]]


def match_block(texts: list[bytes], parts: Iterable[Passages]) -> Matches:
    split = [words_of(t) for t in texts]
    words = np.array([len(w) for w in split], np.int64)
    begins = np.concatenate(([0], np.cumsum(words + 1)))  # a 0 between documents
    hit = np.zeros(begins[-1], bool)
    items: list[set[str]] = [set() for _ in texts]
    longest: list[tuple[int, str | None, int | None]] = [(0, None, None)] * len(texts)
    for passages in parts:
        codes = np.zeros(begins[-1], np.int64)
        for at, found in zip(begins, split):
            codes[at:at + len(found)] = np.fromiter(map(passages.vocabulary.get, found, repeat(0)), np.int64, len(found))
        suffixes = suffix_array(codes, passages.longest)
        _, low, high = search(codes, suffixes, passages)
        met = np.repeat(np.arange(len(low)), high - low)
        place = suffixes[np.arange(len(met)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[met]]
        if not len(met):
            continue
        edges = np.zeros(len(codes) + 1, np.int64)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + passages.needed[met], -1)
        hit |= np.cumsum(edges[:-1]) > 0
        # How far each occurrence goes on beyond the words needed.
        length, going = passages.needed[met], np.arange(len(met))
        while len(going):
            mine, theirs = place[going] + length[going], passages.start[met[going]] + length[going]
            same = (codes[mine] == passages.codes[theirs]) & (codes[mine] > 0)
            going = going[same]
            length[going] += 1
        doc = np.searchsorted(begins, place, side="right") - 1
        for d, i in np.unique(np.column_stack((doc, passages.item[met])), axis=0).tolist():
            items[d].add(passages.names[i])
        best = np.lexsort((place, -length, doc))
        for o in best[np.append(True, np.diff(doc[best]) > 0)].tolist():
            if length[o] > longest[doc[o]][0]:
                longest[doc[o]] = (int(length[o]), passages.names[passages.item[met[o]]], int(place[o] - begins[doc[o]]))
    sums = np.concatenate(([0], np.cumsum(hit)))
    return Matches(words, sums[begins[:-1] + words] - sums[begins[:-1]], items, longest)


def share_benchmark(benchmark: DataFrame, window: int, part_bytes: int) -> list[Broadcast]:
    """The benchmark as broadcast parts of about ``part_bytes`` of text each.
    They hold pickled :class:`Passages`, which brings the class along."""
    texts = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / part_bytes))
    part = F.pmod(F.xxhash64("text"), F.lit(count))
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(cloudpickle.dumps(passages_of(
        [(r.name, bytes(r.text)) for r in texts.filter(part == i).collect()], window))) for i in range(count)]


def _scan(docs: DataFrame, benchmark: DataFrame, schema: str | object, give: Callable, window: int,
          block_bytes: int, part_bytes: int) -> DataFrame:
    parts = share_benchmark(benchmark, window, part_bytes)
    text_at = docs.columns.index("text")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of several parts, only one at a time is in memory.
        only = [pickle.loads(parts[0].value)] if len(parts) == 1 else None
        for batch in batches:
            texts = utf8_texts(batch.column(text_at))
            for start, stop in row_blocks(texts, block_bytes):
                found = match_block(texts[start:stop].to_pylist(), only or (pickle.loads(p.value) for p in parts))
                yield give(batch.slice(start, stop - start), found)

    return docs.mapInArrow(scan, schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20,
                  part_bytes: int = 16 << 20) -> DataFrame:
    """What each document (doc_id, text) shares with the benchmark (item_id, text).

    ``n_words``; ``n_hit``, its words inside any occurrence of ``window``
    consecutive item words (or of a whole shorter item); ``items``, the sorted
    ids of the items met; ``match_words``, ``match_item`` and ``match_at``, the
    length, item and first word of its longest verbatim match of at least that
    much.  A null text or one without words meets nothing.  Repeated rows are
    reported one by one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def report(rows: pa.RecordBatch, found: Matches) -> pa.RecordBatch:
        length, item, at = zip(*found.longest)
        return pa.record_batch(
            [rows.column(0), pa.array(found.words), pa.array(found.hit), pa.array([sorted(i) for i in found.items], pa.list_(pa.string())),
             pa.array(length, pa.int64()), pa.array(item, pa.string()), pa.array(at, pa.int64())],
            names=["doc_id", "n_words", "n_hit", "items", "match_words", "match_item", "match_at"])

    return _scan(docs.select("doc_id", "text"), benchmark,
                 f"doc_id {kind}, n_words long, n_hit long, items array<string>, match_words long, match_item string, match_at long",
                 report, window, block_bytes, part_bytes)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20,
                        part_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` without the documents in which a benchmark passage occurs."""
    def clean(rows: pa.RecordBatch, found: Matches) -> pa.RecordBatch:
        return rows.filter(pa.array(found.hit == 0))

    return _scan(docs, benchmark, docs.schema, clean, window, block_bytes, part_bytes)
