"""The corpus operators applied to whole tables, one function for each report.

Every function takes ``(spark, tables_dir)``. Reports on texts give one row
for each document; nulls count as empty texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.credential_scan import BASE, scan_credentials
from estatelens.llm.curve_packing import pack_documents
from estatelens.llm.hash_ring import assign_shards
from estatelens.llm.license_scan import scan_licenses
from estatelens.llm.line_quality import line_quality
from estatelens.llm.main_text import extract_main_text
from estatelens.llm.mixture import mix_sources
from estatelens.llm.ngram_join import near_duplicates
from estatelens.llm.norm_topk import top_products
from estatelens.llm.piece_counts import count_pieces
from estatelens.llm.repeated_passages import repeated_passages
from estatelens.llm.staging import staged
from estatelens.llm.vector_codes import compress_vectors
from estatelens.sources.tables import read_table

SHARDS, SEQUENCE, END_ID, NEIGHBOURS = 16, 4096, 2, 20


def word_vocabulary(folder: str | None = None) -> str:
    """The word-piece tokenizer file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, and how many of them look live.

    A source owns one repository for each language it publishes in.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = scan_credentials(docs.select("doc_id", "text", "source", "lang"), "text", F.struct("source", "lang"), F.col("source"))
    base = F.filter("spans", lambda x: x["kind"].isin(BASE))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select(
        "document.doc_id", *[count(k).alias(f"n_{k}") for k in BASE], F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda x: x["live"])).cast("bigint").alias("n_live"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"), "text", "source", ["doc_id"])
    return mix.select("document.doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with row counts that differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("content"))  # texts themselves are not shuffled
    return assign_shards(docs, "doc_id", "content", SHARDS).select(
        "document.doc_id", "document.size", "document.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = pack_documents(docs, "text", ["doc_id"], word_vocabulary(tokenizer_dir), END_ID, SEQUENCE)
    return pieces.select("document.doc_id", "start", F.col("n").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", line_quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def scaled_vector(vector: Column, factor: int) -> Column:
    """Components times ``factor``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of highest product with every twentieth vector.

    Components are scaled by 64 and rounded down; vectors with a component
    that is null or not finite are left out.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)))
    return top_products(vectors, "vec_id", scaled, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def document_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", count_pieces(F.col("text"), word_vocabulary(tokenizer_dir)).alias("c")).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document in passages that occur more than once."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"), "text", ["doc_id"])
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("document.doc_id", "n_bytes", covered.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, and what is lost by it.

    Components are scaled by 1024 and rounded down; vectors with a component
    that is null or not finite are left out. ``label_error`` sums the error of
    all embeddings of a label, nulls together.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    coded, codebooks = compress_vectors(vectors.select("vec_id", "label", "embedding").select(
        "vec_id", "label", scaled_vector(F.col("embedding"), 1024).alias("vector")), F.col("vector"), "vec_id")
    listed = hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()
    coded = staged(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(listed).alias("codebooks_sha256"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: places of known phrases, and labels."""
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    return found.select(
        "document.doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
