"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written and read again as the next one's ``docs``. All but the last return
the columns of the documents.

Documents without text or words don't pass the first stage. Of repeated rows one
stays. Without documents every stage returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.credential_scan import masked, scan_credentials
from estatelens.llm.curve_packing import pack_documents
from estatelens.llm.line_quality import kept_texts
from estatelens.llm.mixture import mix_sources
from estatelens.llm.ngram_join import near_duplicates
from estatelens.llm.queries import END_ID, SEQUENCE, word_vocabulary
from estatelens.llm.staging import staged
from estatelens.sources.tables import read_table


def _documents(rows: DataFrame, like: DataFrame, text: Column | None = None) -> DataFrame:
    """The struct ``document`` of ``rows`` as columns, with a new text if given."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("bigint")}
    return rows.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in like.columns])


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failed lines, and documents that fail as a whole."""
    judged = docs.select(F.struct("*").alias("document"), kept_texts(docs["text"]).alias("judged"))
    return _documents(judged.where("judged.kept"), docs, F.col("judged.text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near duplicates."""
    key = F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("content"))
    found = near_duplicates(docs.select(key.alias("key"), "text"), "key", "text")
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = first.select(F.col("doc_id.content").alias("content"), F.col("doc_id.id").alias("id"), "rows")
    rows = docs.select(F.struct("*").alias("document"), key.alias("key"))
    kept = rows.join(first, (F.col("key.content") == first["content"]) & F.col("key.id").eqNullSafe(first["id"]))
    repeated = kept.where("rows > 1").dropDuplicates(["key"])
    return _documents(kept.where("rows = 1").select("document").unionByName(repeated.select("document")), docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every credential that the scan reports."""
    found = scan_credentials(docs, "text", F.struct(docs["source"], docs["lang"]), docs["source"])
    return _documents(found, docs, masked(F.col("document.text"), F.col("spans")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come to their targets.

    A document occurs as often as the mix takes its words. A fraction of a
    time is one more time with that chance, drawn from the document's hash.
    """
    mix = mix_sources(docs, "text", "source", docs.columns)
    times = F.floor(F.col("taken") / F.col("size") + F.pmod(F.xxhash64("key"), F.lit(10**6)) / 10**6).cast("int")
    repeated = mix.where("taken > 0").withColumn("times", times).where("times > 0")
    return _documents(repeated.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of fixed length."""
    return pack_documents(docs, "text", ["doc_id", "source"], word_vocabulary(), END_ID, SEQUENCE).select(
        "document.*", "sequence_id", "offset", "start", F.col("n").alias("length"), "doc_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("credentials", mask_credentials),
    ("source mixture", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents of ``tables_dir`` on."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir))
    return docs
