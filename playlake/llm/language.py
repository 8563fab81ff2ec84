"""Language identification by fusing several kinds of evidence.

For each language a document's score is the sum of the log likelihood of its
text (byte trigrams), of the language its markup declares, of its address
suffix, and the log prior of its host.  Host priors come from one grouped
aggregation of the other evidence, smoothed towards the host's domain, that
towards its suffix, and that towards the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.llm.arrowtext import row_blocks, utf8_texts
from playlake.llm.stored import stored
from playlake.session import shared_root

UNKNOWN = "und"
CELLS = 1 << 16  # hashed trigrams
BLOCK_BYTES = 1 << 20

# Country suffixes of web addresses with one main written language.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "cl": "es", "pe": "es",
    "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl",
    "pl": "pl", "ru": "ru", "jp": "ja", "kr": "ko", "cn": "zh", "se": "sv", "dk": "da", "fi": "fi", "tr": "tr",
}


@dataclass
class TextModel:
    """Log likelihood of each hashed trigram (rows) in each language (columns).
    The last column is the unknown language, in which all trigrams are as likely."""

    languages: list[str]
    weights: np.ndarray


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """Cell of the trigram at each byte but the last two; ASCII letters count
    as lower case, digits as one and the same."""
    plain = np.arange(256, dtype=np.uint32)
    plain[65:91] += 32
    plain[48:58] = 48
    b = plain[data]
    return (b[:-2] * np.uint32(40503) + b[1:-1] * np.uint32(2654435) + b[2:] * np.uint32(97)) % np.uint32(CELLS - 15)


def stated_language(label: Column) -> Column:
    """The language that a label such as ``fr-CA`` states, null if it states none."""
    label = F.lower(F.trim(label))
    language = F.coalesce(F.nullif(F.regexp_extract(label, "^[a-z]+", 0), F.lit("")), F.nullif(label, F.lit("")))
    return F.nullif(language, F.lit(UNKNOWN))


def fit_text_model(labelled: DataFrame, texts: int = 1000, most_languages: int = 200, smoothing: float = 0.02) -> TextModel:
    """Fit trigram likelihoods on ``text`` and ``lang``.

    The model holds the ``most_languages`` labels with the most texts, so that
    stray labels cannot swell it; a document with another label can still be
    given that one.  Each language is fitted on all its distinct texts or, if
    there are more than twice ``texts``, on about ``texts`` to twice as many,
    picked by their hash.  Tasks count the trigrams; the driver gets 256 KB
    per language.
    """
    known = labelled.select(stated_language(F.col("lang")).alias("lang"), "text", F.xxhash64("text").alias("hash")) \
        .filter("lang IS NOT NULL AND text <> ''")
    found = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")) \
        .orderBy(F.desc("texts"), "lang").limit(most_languages).collect()
    if not found:
        return TextModel([UNKNOWN], np.full((CELLS, 1), -math.log(CELLS), np.float32))
    one_in = F.create_map(*[F.lit(x) for r in found for x in (r.lang, max(1, r.texts // texts))])

    def count(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, cells = None, np.zeros(CELLS, np.int64)
        for batch in group:
            lang = batch["lang"][0].as_py()
            for text in utf8_texts(batch["text"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at in range(0, len(data) - 2, BLOCK_BYTES):
                    cells += np.bincount(trigram_cells(data[at:at + BLOCK_BYTES + 2]), minlength=CELLS)
        yield pa.record_batch({"lang": [lang], "cells": [cells.astype(np.uint32).tobytes()]})

    counted = known.filter(F.pmod("hash", F.element_at(one_in, F.col("lang"))) == 0) \
        .dropDuplicates(["lang", "hash"]) \
        .groupBy("lang").applyInArrow(count, "lang string, cells binary").collect()
    cells = {r.lang: np.frombuffer(r.cells, np.uint32) for r in counted}
    languages = sorted(r.lang for r in found)
    counts = np.full((CELLS, len(languages) + 1), smoothing)
    for k, name in enumerate(languages):
        counts[:, k] += cells.get(name, 0)
    counts[:, -1] = 1.0
    return TextModel([*languages, UNKNOWN], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def text_scores(texts: pa.Array, model: TextModel, evidence: int) -> np.ndarray:
    """Log likelihood per text and language over the whole text.  Neighbouring
    trigrams depend on each other, so a text of more than ``evidence`` of them
    counts as that many of its average."""
    out = np.zeros((len(texts), len(model.languages)), np.float64)
    for start, stop in row_blocks(texts, BLOCK_BYTES):
        part = texts[start:stop]
        size = np.array([len(t.as_buffer()) for t in part], np.int64)
        ends = np.cumsum(size)
        data = np.frombuffer(b"".join(t.as_buffer() for t in part), np.uint8)
        for at in range(0, len(data) - 2, BLOCK_BYTES):  # one long text takes several turns
            cells = trigram_cells(data[at:at + BLOCK_BYTES + 2])
            places = np.arange(at, at + len(cells))
            doc = np.repeat(np.arange(len(size)), np.diff(np.clip(ends, at, at + len(cells)), prepend=at))
            inside = places + 2 < ends[doc]  # not across two texts
            cells, doc = cells[inside], doc[inside]
            for k in range(len(model.languages)):
                out[start:stop, k] += np.bincount(doc, model.weights[cells, k], len(size))
        out[start:stop] *= np.minimum(1, evidence / np.maximum(1, size - 2))[:, None]
    return out


def _log_odds(matches: Column, known: Column, languages: int, trust: float) -> Column:
    """log P(stated | language): ``trust`` if it is the stated one, the rest
    shared by the others; nothing stated says nothing."""
    other = math.log((1 - trust) / max(1, languages - 1))
    return F.when(~known | known.isNull(), 0.0).when(matches, math.log(trust)).otherwise(other)


def with_evidence(docs: DataFrame, model: TextModel, declared: str | None, address: str | None, host: str | None,
                  trust_declared: float, trust_suffix: float, evidence: int) -> DataFrame:
    """``docs`` packed as ``__doc`` with the log likelihoods ``__score`` of all
    evidence but the host, the levels of the host: ``__host``, ``__domain``, ``__suffix``, and
    the declared language if the model lacks it: ``__other``.  Such a declaration speaks for
    the unknown language."""
    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        values = text_scores(utf8_texts(texts), model, evidence)
        width = values.shape[1]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * width, pa.int32()), pa.array(values.ravel()))

    doc = docs.select(F.struct(*docs.columns).alias("__doc"))
    column = lambda name: F.col("__doc").getField(name) if name else F.lit(None).cast("string")
    # Documents without a host share the host "".
    name = F.lower(F.coalesce(column(host), F.try_parse_url(column(address), F.lit("HOST")), F.lit("")))
    labels = F.split(name, r"\.")
    suffix = F.when(F.size(labels) > 1, F.element_at(labels, -1)).otherwise("")
    stated = stated_language(column(declared))
    by_suffix = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    languages = F.array(*[F.lit(x) for x in model.languages])
    count = len(model.languages)
    # Not deterministic, as far as Spark knows: else it may score a text once per use.
    return doc.withColumn("__text", score.asNondeterministic()(column("text"))).withColumns({
        "__host": name, "__domain": F.when(F.size(labels) > 1, F.concat_ws(".", F.slice(labels, -2, 2))).otherwise(""),
        "__suffix": suffix, "__other": F.when(~F.array_contains(languages, stated), stated),
        "__stated": F.when(F.array_contains(languages, stated), stated).when(stated.isNotNull(), UNKNOWN),
        "__country": F.element_at(by_suffix, suffix)}) \
        .withColumn("__score", F.transform(languages, lambda x, i: F.get("__text", i)
                    + _log_odds(x == F.col("__stated"), F.col("__stated").isNotNull(), count, trust_declared)
                    + _log_odds(x == F.col("__country"), F.array_contains(languages, F.col("__country")), count, trust_suffix))) \
        .drop("__text", "__stated", "__country")


def _posterior(scores: Column, prior: Column) -> Column:
    """Normalised probabilities from log likelihoods and prior probabilities."""
    joint = F.zip_with(scores, prior, lambda s, p: s + F.log(p))
    top = F.array_max(joint)
    powers = F.transform(joint, lambda j: F.exp(j - top))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def host_priors(scored: DataFrame, languages: int, strength: float) -> DataFrame:
    """Prior probabilities (``__prior``) per ``__host``, ``__domain`` and ``__suffix``.

    Each level's mean posterior counts with its number of documents, the level
    above with ``strength`` documents.  Documents are summed up by host before
    they are shuffled, so a host that holds a third of them is no burden.
    """
    def smoothed(above: Column) -> Column:
        documents = sum((F.col(f"s{i}") for i in range(1, languages)), F.col("s0"))
        return F.array(*[(F.col(f"s{i}") + strength * F.get(above, F.lit(i))) / (documents + strength)
                         for i in range(languages)])

    flat = F.array_repeat(F.lit(1.0 / languages), languages)
    shares = scored.select("__host", "__domain", "__suffix", _posterior(F.col("__score"), flat).alias("p"))
    hosts = shares.groupBy("__host", "__domain", "__suffix").agg(
        *[F.sum(F.get("p", F.lit(i))).alias(f"s{i}") for i in range(languages)]).checkpoint()
    sums = [F.sum(f"s{i}").alias(f"s{i}") for i in range(languages)]
    corpus = [s or 0.0 for s in hosts.agg(*sums).first()]
    top = F.array(*[F.lit((s + 1) / (sum(corpus) + languages)) for s in corpus])
    suffixes = hosts.groupBy("__suffix").agg(*sums).select("__suffix", smoothed(top).alias("__above"))
    domains = hosts.groupBy("__suffix", "__domain").agg(*sums).join(suffixes, "__suffix") \
        .select("__suffix", "__domain", smoothed(F.col("__above")).alias("__above"))
    return hosts.join(domains, ["__suffix", "__domain"]) \
        .select("__host", "__domain", "__suffix", smoothed(F.col("__above")).alias("__prior"))


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: TextModel, declared: str | None = None, address: str | None = None,
             host: str | None = None, trust_declared: float = 0.9, trust_suffix: float = 0.7,
             strength: float = 20.0, evidence: int = 300) -> DataFrame:
    """``docs`` with ``language`` and ``probability``.

    ``declared``, ``address`` (a URL) and ``host`` name columns of ``docs``;
    a null in them is no evidence.  Where no language of the model explains the
    text better than chance, ``language`` is the declared one if the model
    lacks it, else ``und``.  It is ``und`` as well for a null text or one without letters.  Input columns named ``language``
    or ``probability`` are replaced.  An empty table stays empty.
    """
    scored = with_evidence(docs, model, declared, address, host, trust_declared, trust_suffix, evidence)
    shared_root(docs.sparkSession)
    # Stored, so that documents need not move to meet the priors of few hosts.
    priors = stored(host_priors(scored, len(model.languages), strength).select("__host", "__prior"), "host-priors")
    languages = F.array(*[F.lit(x) for x in model.languages])
    best = F.array_max(F.zip_with("__posterior", languages, lambda p, x: F.struct(p.alias("p"), x.alias("x"))))
    has_letters = _has_letters(F.col("__doc.text"))
    found = F.coalesce(F.when(F.col("__best.x") == UNKNOWN, F.col("__other")), F.col("__best.x"))
    kept = [c for c in docs.columns if c not in ("language", "probability")]
    return scored.join(priors, "__host") \
        .withColumn("__posterior", _posterior(F.col("__score"), F.col("__prior"))).withColumn("__best", best) \
        .select(*[F.col("__doc").getField(c).alias(c) for c in kept],
                F.when(has_letters, found).otherwise(UNKNOWN).alias("language"),
                F.when(has_letters, F.col("__best.p")).otherwise(1.0).alias("probability"))


def is_identified(model: TextModel) -> Column:
    """Whether the language of a row of ``identify`` was told.  A model without
    any language tells none, so no text with letters is turned down by it."""
    return F.col("language") != UNKNOWN if len(model.languages) > 1 else _has_letters(F.col("text"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` whose language can be told; declared languages and sources are
    the evidence beside the text.  All columns stay as they are."""
    model = fit_text_model(docs)
    rows = docs.select(F.struct(*docs.columns).alias("__row"), "text", "lang", "source")
    return identify(rows, model, declared="lang", host="source").filter(is_identified(model)).select("__row.*")
