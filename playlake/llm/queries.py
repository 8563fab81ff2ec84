"""Corpus jobs: each applies one operation to a whole input table.

``root`` holds one Parquet table per input: ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url, html), ``conversations`` (conv_id,
turn, role, text), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id,
embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (chat, codebooks, decontaminate, html_text, language, licenses, mixing, nearest, products, sharding,
                          simhash, warc)
from playlake.llm.components import join_groups
from playlake.llm.stored import stored
from playlake.llm.vectors import finite_vectors
from playlake.session import new_work_dir
from playlake.sources.tables import read_table


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, a repeated payload once, and report every record as read back."""
    pages = read_table(spark, root, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    path = f"{new_work_dir(spark, 'archive')}/pages"
    warc.write_archives(warc.find_revisits(pages), path)
    records = warc.read_payloads(warc.reassemble(warc.read_records(spark, path)))
    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri", "complete")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Assign all documents to 24 shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", sharding.document_bytes(F.col("text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    return sharding.shard_rows(rows, F.col("size"), F.col("text_hash"), F.col("doc_id")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Repair and render all conversations."""
    return chat.repair_conversations(read_table(spark, root, "conversations"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with the benchmark, in windows of ten words."""
    found = decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "match_words", "match_item", "match_at")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License statements in all documents."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents by their fingerprints."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    docs = read_table(spark, root, "documents")
    rows = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.plan_mix(rows, F.col("source"), F.col("words"), F.col("doc_id")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = nearest.usable(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    found = nearest.search(vectors, vectors.filter(F.col("id") % 100 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def whole_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``label`` and the embedding in steps of 1/256, as whole numbers."""
    rows = finite_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    return rows.withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double")))


def largest_embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one."""
    vectors = whole_embeddings(spark, root)
    found = products.largest_products(vectors, vectors.filter(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("product").cast("long").alias("score"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A code of sixteen bytes for every embedding, and what it loses, also per label."""
    rows, books = codebooks.compress(whole_embeddings(spark, root))
    digest = F.sha2(F.lit(",".join(str(int(x)) for x in books.ravel())), 256)
    coded = stored(rows.select(F.col("id").alias("vec_id"), F.coalesce(F.col("label").cast("string"), F.lit("none")).alias("group"),
                               F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
                               "error"), "codes")
    groups = coded.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("members"))
    return join_groups(coded, groups, "group", "members").select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", html_text.extract_text.asNondeterministic()("html").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, and whether a language was told."""
    docs = read_table(spark, root, "documents")
    model = language.fit_text_model(docs)
    found = language.identify(docs, model, declared="lang", host="source")
    return found.select("doc_id", "language", "probability", language.is_identified(model).alias("kept"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page's main text, from the text, the language its
    markup declares, and its address."""
    pages = read_table(spark, root, "pages").select(
        "page_id", "url", F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1).alias("lang"),
        html_text.extract_text.asNondeterministic()("html").alias("text"))
    texts = stored(pages.withColumn("lang", F.nullif("lang", F.lit(""))), "page-texts")
    found = language.identify(texts, language.fit_text_model(texts), declared="lang", address="url")
    return found.select("page_id", "url", F.col("lang").alias("declared"), "language", "probability")
