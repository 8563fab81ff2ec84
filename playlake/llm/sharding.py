"""Shards of near-equal size by histogram sort.

Every row gets a 63-bit sort key.  Exact byte counts below candidate key
boundaries decide where the shards are cut: a first pass counts the bytes of
4,096 equal key ranges, and each later pass looks only into the ranges in
which a boundary is still too far from its target.  Only then are the rows
exchanged, once, and numbered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 63
ROUND_BITS = 12
TIE_BITS = 23


def sort_key(group: Column, tie: Column) -> Column:
    """A non-negative long: 40 bits of the group's hash, then 23 bits of the
    tie's.  Rows of one group are neighbours, and a group that outgrows a
    shard can still be cut between its ties."""
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 24), TIE_BITS)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(tie), 64 - TIE_BITS))


def find_splitters(keyed: DataFrame, key: str, size: str, shards: int, tolerance: float) -> tuple[list[int], int]:
    """The ``shards - 1`` keys at which the shards begin, and all bytes.

    ``tolerance`` is the accepted distance of a cut from its target, as a
    share of one shard.  Each pass brings at most 4,096 counts per open cut
    to the driver, however many rows there are.
    """
    total, found = 0, {}
    open_cuts: dict[int, list[int]] = {}  # parent key range -> cuts that fall into it
    below = {0: 0}  # bytes below each open key range
    bits = 0
    while bits < KEY_BITS:
        step = min(ROUND_BITS, KEY_BITS - bits)
        parent = F.shiftright(F.col(key), KEY_BITS - bits) if bits else F.lit(0).cast("long")
        rows = keyed.filter(parent.isin(list(open_cuts))) if bits else keyed
        bits += step
        counts = rows.groupBy(F.shiftright(F.col(key), KEY_BITS - bits).alias("cell")) \
            .agg(F.sum(size).alias("bytes")).collect()
        cells: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counts):
            cells.setdefault(row.cell >> step, []).append((row.cell, row.bytes))
        if bits == step:
            total = sum(row.bytes for row in counts)
            open_cuts = {0: list(range(1, shards))} if counts else {}
        inner: dict[int, list[int]] = {}
        inner_below: dict[int, int] = {}
        for range_, cuts in open_cuts.items():
            edges, sums = [range_ << step], [below[range_]]
            for cell, size_ in cells[range_]:
                edges.append(cell + 1)
                sums.append(sums[-1] + size_)
            for cut in cuts:
                target = total * cut / shards
                best = min(range(len(edges)), key=lambda i: abs(sums[i] - target))
                if abs(sums[best] - target) <= tolerance * total / shards or bits == KEY_BITS:
                    found[cut] = edges[best] << (KEY_BITS - bits)
                else:
                    over = next(i for i in range(1, len(edges)) if sums[i] > target)
                    inner.setdefault(edges[over] - 1, []).append(cut)
                    inner_below[edges[over] - 1] = sums[over - 1]
        open_cuts, below = inner, inner_below
        if not open_cuts:
            break
    return sorted(min(k, (1 << KEY_BITS) - 1) for k in found.values()), total


def shard_rows(rows: DataFrame, size: Column, group: Column, tie: Column, shards: int = 24,
               tolerance: float = 0.01, part_bytes: int = 256 << 20) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0
    in each shard); the shards' sums of ``size`` are near equal.

    Rows of one ``group`` share a shard wherever a cut within ``tolerance``
    allows it; a larger group is cut between its ``tie`` values.  A shard of
    more than ``part_bytes`` is numbered by several tasks, each of which takes
    the rows of some tie hashes and sorts them by key.

    Null groups and ties hash like any other value.  Rows equal in group and
    tie stay together.  Input columns named ``shard`` or ``slot`` are
    replaced; an empty table stays empty.
    """
    keyed = rows.withColumns({"__key": sort_key(group, tie), "__size": size.cast("long")})
    splitters, total = find_splitters(keyed.select("__key", "__size"), "__key", "__size", shards, tolerance)
    parts = max(1, math.ceil(total / shards / part_bytes))
    cuts = F.array(*[F.lit(s) for s in splitters]).cast("array<bigint>")
    placed = keyed.withColumns({
        "shard": F.size(F.filter(cuts, lambda s: s <= F.col("__key"))),
        "__part": F.pmod(F.xxhash64(F.lit("part"), tie), F.lit(parts)).cast("int")})
    part = Window.partitionBy("shard", "__part")
    slotted = placed.withColumn("slot", (F.row_number().over(part.orderBy("__key")) - 1).cast("long"))
    if parts > 1:
        counts = placed.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__rows"))
        earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.select("shard", "__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
        slotted = slotted.join(starts, ["shard", "__part"]).withColumn("slot", F.col("slot") + F.col("__start"))
    return slotted.select(*[c for c in rows.columns if c not in ("shard", "slot")], "shard", "slot")


def document_bytes(text: Column) -> Column:
    """A document's stored size: its UTF-8 bytes (none for a null) and 8 for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """All documents with their shard and slot; equal texts are one group."""
    return shard_rows(docs, document_bytes(F.col("text")), F.col("text"), F.col("doc_id"), shards)
