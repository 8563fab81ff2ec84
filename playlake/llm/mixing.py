"""Mix sources to target weights by systematic sampling.

A document's expected number of copies is its source's target over its
source's size.  The expected copies are summed along each source's documents,
one random offset is added, and a document is emitted once for every whole
number that the running sum crosses.  Documents are taken in order of size,
so each stretch of the sum covers documents of like size and the words taken
stay close to the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import shared_root

OFFSET_STEPS = 1 << 20  # offsets are multiples of 1/OFFSET_STEPS, which adds up exactly in a double


def word_count(text: Column) -> Column:
    """Number of runs free of ASCII white space; none for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source (``__src``, ``source_size``): ``target`` and ``__rate``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by them.  No target exceeds ``most`` times its
    source's size: what is cut off goes to the others by weight, again and
    again.  That ends with every source at its limit or at one common level
    per unit of weight; the level is the largest of the shares reached when
    the sources leave in the order in which they hit their limits.
    """
    in_order = Window.orderBy("__src")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * most).cast("double")
    leaving = Window.orderBy(F.col("__limit") / F.col("__weight"), "__src")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("__limit").over(leaving.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = left / F.sum("__weight").over(leaving.rowsBetween(0, Window.unboundedFollowing))
    return sizes.withColumns({"__weight": weight, "__limit": limit}).withColumn("__share", share) \
        .withColumn("target", F.least("__limit", F.col("__weight") * F.max("__share").over(everything))) \
        .withColumn("__rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .select("__src", "source_size", "target", "__rate")


def plan_mix(rows: DataFrame, source: Column, size: Column, tie: Column, weights: Sequence[float] = (5, 2, 1),
             most: float = 3.0, seed: int = 0, part_rows: int = 1_000_000) -> DataFrame:
    """``rows`` with ``size``, ``source_size``, ``target`` and ``copies`` (int).

    ``copies`` is how often the mix takes the row: its source's rate rounded
    down or up, at most ``most`` rounded up.  The same rows, ``tie`` values and
    ``seed`` give the same copies.  A source is cut into bands, one for each
    doubling of the size, and those into parts by the hash of ``tie``, so that
    no task numbers more than about ``part_rows`` rows together.

    A null source is a source of its own.  Sizes of null count as 0, and a
    source without any size is not taken.  Input columns with the names of the
    four results are replaced; an empty table stays empty.
    """
    parts = max(1, math.ceil(rows.count() / part_rows))
    band = F.floor(F.log2(F.col("__size") + F.lit(1))).cast("int")
    placed = rows.withColumns({
        # null sorts after every name
        "__src": F.coalesce(F.concat(F.lit("a"), source.cast("string")), F.lit("b")),
        "__size": F.coalesce(size, F.lit(0)).cast("long"), "__tie": F.xxhash64(tie)}) \
        .withColumns({"__band": band, "__part": F.pmod("__tie", F.lit(parts)).cast("int")})
    # Stored: two parts of the plan use them, and sizes may be costly to tell.
    shared_root(rows.sparkSession)
    cells = placed.groupBy("__src", "__band", "__part").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("__size").alias("__words")).checkpoint()
    targets = source_targets(cells.groupBy("__src").agg(F.sum("__words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("__src").orderBy("__band", "__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.withColumn("__start", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))) \
        .join(targets, "__src").select("__src", "__band", "__part", "__start", "source_size", "target", "__rate")
    inside = Window.partitionBy("__src", "__band", "__part").orderBy("__size", "__tie")
    offset = F.pmod(F.xxhash64("__src", F.lit(seed)), F.lit(OFFSET_STEPS)) / OFFSET_STEPS
    rank = F.col("__start") + F.col("__rank")
    copies = F.floor(F.col("__rate") * rank + offset) - F.floor(F.col("__rate") * (rank - 1) + offset)
    results = ("size", "source_size", "target", "copies")
    kept = [c for c in rows.columns if c not in results]
    return placed.withColumn("__rank", F.row_number().over(inside)) \
        .select(*kept, "__src", "__band", "__part", "__size", "__rank") \
        .join(starts, ["__src", "__band", "__part"]) \
        .select(*kept, F.col("__size").alias("size"), "source_size", "target", copies.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document of ``docs`` as often as the mix takes it,
    with the columns of ``docs``.  Options as in :func:`plan_mix`."""
    packed = docs.select(F.struct(*docs.columns).alias("__doc"))
    text, source, tie = (F.col(f"__doc.{c}") for c in ("text", "source", "doc_id"))
    planned = plan_mix(packed, source, word_count(text), tie, **options)
    return planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("__doc.*")
