"""Streaming ingest of landed sold files and feed pages, and running KPIs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from estatelens.fields import SOLD_FIELDS
from estatelens.functions import parse_date, parse_number, year_month
from estatelens.sinks.writers import read_or_none, replace_partition
from estatelens.sources import feed, manifest

BATCH_COLUMN = "_batch"


def append_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Add a micro-batch to the landed state at ``path``, partitioned ``by`` columns.

    The batch's own partitions replace those of an earlier attempt.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH_COLUMN).parquet(path))


def landed(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The landed state at ``path``, or None before its first batch.

    The schema keeps partition columns of their own type.
    """
    state = read_or_none(spark, path)
    return None if state is None else spark.read.schema(schema).parquet(path)


# Running monthly KPIs of closed residential sales.

def monthly_kpi_stream(rows: DataFrame) -> DataFrame:
    """Running sales count and close-price total per close month.

    No watermark: the state holds one row per calendar month, so it stays
    small, and a row arriving late for an old month still updates it.
    """
    d = parse_date("CloseDate")
    return (rows.filter((F.col("PropertyType") == "Residential") & (F.col("MlsStatus") == "Closed"))
            .withColumn("close_yrmo", year_month(d)).filter(F.col("close_yrmo").isNotNull())
            .groupBy("close_yrmo")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum(parse_number("ClosePrice")), F.lit(0.0)).alias("total_close_price")))


def start_monthly_kpis(spark: SparkSession, rows_dir: str, schema, out_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Stream sold rows from ``rows_dir`` and keep ``out_path`` equal to the
    running totals (rewritten whole each batch; the totals are per month)."""
    rows = spark.readStream.schema(schema).parquet(rows_dir)

    def write(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(out_path)

    w = (monthly_kpi_stream(rows).writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint).foreachBatch(write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# Landed sold files into the combined residential sold table.

def rebuild_sold_months(files: DataFrame, rows: DataFrame | None, out_path: str, touched_files: list[int]) -> DataFrame:
    """Rewrite the month partitions of the files a batch touched.

    ``files`` is all that has landed so far. The preferred file of a month is
    chosen over these, and its rows replace those of the month at once, also when
    none have arrived or none are residential. Only the rows of chosen files are
    read, as ``rows`` is partitioned by file. Returns the months still missing
    from the expected range.
    """
    files = files.dropDuplicates(["file_id"])
    selected = manifest.select_monthly_files(files).filter(F.col("dataset") == "sold")
    touched = manifest.file_manifest(files).filter(F.col("file_id").isin(touched_files)).select("month").distinct()
    chosen = {r["file_id"]: r["month"] for r in selected.join(touched, "month").select("file_id", "month").collect()}
    if rows is not None and chosen:
        month = F.create_map(*[F.lit(x) for pair in chosen.items() for x in pair])[F.col("file_id")]
        homes = rows.filter(F.col("file_id").isin(list(chosen)) & (F.col("PropertyType") == "Residential")).withColumn("month", month)
        columns = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in SOLD_FIELDS]
        out = homes.select(*columns, "file_id", "month")
        filled = {r["month"] for r in homes.select("month").distinct().collect()}
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(out_path))
        for emptied in set(chosen.values()) - filled:
            replace_partition(out.filter(F.lit(False)), out_path, month=emptied)
    return manifest.missing_months(selected).filter(F.col("dataset") == "sold")


def start_sold_file_ingest(spark: SparkSession, files_dir: str, rows_dir: str, files_schema, rows_schema,
                           state_dir: str, out_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Ingest landed manifest rows and extract rows as two streams.

    Each stream adds its micro-batch to the landed state and then rebuilds the
    affected month partitions of ``out_path``; the missing months after each
    update go to ``<state_dir>/missing_months``.
    """
    paths = {kind: posixpath.join(state_dir, kind) for kind in ("files", "rows")}

    def on_batch(kind):
        def run(batch: DataFrame, batch_id: int):
            append_batch(batch, paths[kind], batch_id, *["file_id"] * (kind == "rows"))
            touched = [r["file_id"] for r in batch.select("file_id").distinct().collect()]
            if (files := landed(spark, paths["files"], files_schema)) is not None:
                missing = rebuild_sold_months(files, landed(spark, paths["rows"], rows_schema), out_path, touched)
                missing.write.mode("overwrite").parquet(posixpath.join(state_dir, "missing_months"))
        return run

    qs = []
    for kind, src, schema in (("files", files_dir, files_schema), ("rows", rows_dir, rows_schema)):
        stream = spark.readStream.schema(schema).parquet(src)
        q = (stream.writeStream.option("checkpointLocation", posixpath.join(checkpoint, kind))
             .foreachBatch(on_batch(kind)).trigger(availableNow=True).start())
        q.awaitTermination()
        qs.append(q)
    return qs


# Landed feed pages into monthly extract partitions.

FEED_COLUMNS = ["dataset"] + SOLD_FIELDS + ["month"]


def rebuild_feed_months(pages: DataFrame, touched: list, out_path: str, quarantine_path: str) -> None:
    """Recompute the (dataset, month) partitions a batch touched from all
    landed pages of those months; only the latest run of a month counts.

    ``pages`` is partitioned by both, so other months are not read.
    """
    for ds, month in touched:
        mine = pages.filter((F.col("dataset") == ds) & (F.col("request_month") == month)).dropDuplicates(["page_id"])
        rows = feed.extract_month(mine, ds, month)
        cols = [F.lit(ds).alias("dataset")] + [
            F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in SOLD_FIELDS]
        replace_partition(rows.select(*cols, "month"), out_path, dataset=ds, month=month)
        feed.unparseable_pages(mine).write.mode("overwrite").parquet(
            posixpath.join(quarantine_path, f"dataset={ds}", f"month={month}"))


def start_feed_ingest(spark: SparkSession, pages_dir: str, schema, state_dir: str, out_path: str,
                      checkpoint: str) -> StreamingQuery:
    """Stream landed feed pages into partitions (dataset, month)."""
    pages_path = posixpath.join(state_dir, "pages")
    quarantine = posixpath.join(state_dir, "quarantine")

    def run(batch: DataFrame, batch_id: int):
        append_batch(batch, pages_path, batch_id, "dataset", "request_month")
        touched = [(r["dataset"], r["request_month"])
                   for r in batch.select("dataset", "request_month").distinct().collect()]
        rebuild_feed_months(landed(spark, pages_path, schema), touched, out_path, quarantine)

    stream = spark.readStream.schema(schema).parquet(pages_dir)
    q = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q
