"""Stage jobs that write their tables.

Each job writes one stage table under an output folder (by default a folder
under the session's ``spark.checkpoint.dir``), gathers its checks while the
rows are written (``DataFrame.observe``) and returns a ``JobResult``: the
written table read back, which cuts the lineage for the next stage, and the
job's reports as small DataFrames or numbers.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.fields import (CLEANING_FLAGS, DATASET_FIELDS, DATE_FIELDS, KEY_MEASURES, REPEAT_SUFFIX,
                               REPEATED_FIELDS)
from estatelens.functions import not_missing, parse_date
from estatelens.operators import history, outliers, profiling, quality, rates
from estatelens.operators.combine import residential_filter
from estatelens.plans.chain import ENRICH_DATE, Chain
from estatelens.sinks.writers import (new_version, newest_version, read_or_none, replace_partition, source_folder,
                                      work_folder, write_version)
from estatelens.sources import csv_files, feed, manifest
from estatelens.sources.tables import Tables

STAGE_NAMES = {"listing": "listings", "sold": "sold"}


@dataclass
class JobResult:
    table: DataFrame
    path: str
    reports: dict = field(default_factory=dict)


def _out(spark, out_dir, name):
    return posixpath.join(out_dir, name) if out_dir else work_folder(spark, name)


def run_combine(spark: SparkSession, tables_dir: str, dataset: str, out_dir: str | None = None) -> JobResult:
    """Combine the chosen monthly files, keep residential rows and write a new
    version of ``<out>/<dataset>_combined``.

    Reports: expected months without a file, rows per chosen file with the
    union total, and rows before, after and removed by the filter. Fails when
    no file is chosen or the layout has no PropertyType column.
    """
    ch = Chain(spark, tables_dir, dataset)
    comb = ch.combined
    if "PropertyType" not in comb.layout:
        raise KeyError(f"PropertyType column not found in {dataset} files")
    path = _out(spark, out_dir, f"{STAGE_NAMES[dataset]}_combined")
    per_file = comb.union.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    audit = profiling.filter_audit(comb.union, F.col("PropertyType") == "Residential").first()
    table, written = write_version(ch.residential, path)
    reports = {
        "missing_months": manifest.missing_months(comb.selected).filter(F.col("dataset") == dataset),
        "rows_per_file": per_file,
        "rows_before_filter": audit["rows_before"],
        "rows_after_filter": audit["rows_after"],
        "rows_removed": audit["rows_removed"],
        "rows_written": written["rows"],
    }
    return JobResult(table, path, reports)


def run_combine_csv(spark: SparkSession, landing_dir: str, dataset: str, out_dir: str | None = None) -> JobResult:
    """Combine the monthly CSV files of one dataset into one residential table.

    Chooses one file per month below ``landing_dir`` and writes a new version
    of ``<out>/<dataset>_combined_csv`` for dashboards: headed CSV, with missing
    values empty and all other text unchanged. Reports expected months without
    a file and the chosen files. Fails when no file is chosen or none has a
    PropertyType column.
    """
    landed = csv_files.landed_csv_files(spark, landing_dir, dataset)
    selected = manifest.select_monthly_files(landed)
    known = DATASET_FIELDS[dataset] + [f"{c}{REPEAT_SUFFIX}" for c in REPEATED_FIELDS]
    selection = manifest.collect_selection(selected, dataset, known)
    if not selection.files:
        raise FileNotFoundError(f"no monthly {dataset} file in {landing_dir}")
    if "PropertyType" not in selection.layout:
        raise KeyError(f"PropertyType column not found in {dataset} files")
    chosen = set(selection.file_ids)
    files = [f.asDict() for f in landed.select("file_id", "header", "crlf").collect() if f["file_id"] in chosen]
    rows = residential_filter(csv_files.union_csv_files(spark, files, selection.layout))
    path = _out(spark, out_dir, f"{STAGE_NAMES[dataset]}_combined_csv")
    table = csv_files.write_csv(rows, new_version(path))
    missing = manifest.missing_months(selected).filter(F.col("dataset") == dataset)
    return JobResult(table, path, {"missing_months": missing, "files": selection.files})


def run_validate(spark: SparkSession, dataset: str, combined_dir: str | None = None,
                 out_dir: str | None = None) -> JobResult:
    """Profile a combined table and write its validated copy.

    Reads the unfiltered combined table when one exists (and then applies the
    residential filter), else the filtered one, and reports which it used.
    Property types are those before the filter.
    """
    base = combined_dir or work_folder(spark, "")
    stage = STAGE_NAMES[dataset]
    raw = newest_version(spark, posixpath.join(base, f"{stage}_combined_raw"))
    used_unfiltered = raw is not None
    source = raw or newest_version(spark, posixpath.join(base, f"{stage}_combined"))
    if source is None:
        raise FileNotFoundError(f"no combined {dataset} table in {base}")
    df = spark.read.parquet(source)
    property_types = profiling.distinct_values(df, "PropertyType")
    audit = profiling.filter_audit(df, F.col("PropertyType") == "Residential").first()
    if used_unfiltered:
        df = df.filter(F.col("PropertyType") == "Residential")
    path = _out(spark, out_dir, f"{stage}_validated")
    table, _ = write_version(df, path)
    reports = {"used_unfiltered": used_unfiltered,
               "property_types": property_types,
               "missing_report": profiling.missing_value_report(table),
               "numeric_distribution": profiling.numeric_distribution(table, KEY_MEASURES),
               "rows_before_filter": audit["rows_before"], "rows_after_filter": audit["rows_after"]}
    return JobResult(table, path, reports)


def run_enrich(spark: SparkSession, tables_dir: str, dataset: str, combined: DataFrame,
               out_dir: str | None = None) -> JobResult:
    """Add the monthly mortgage rate and write ``<out>/<dataset>_with_rates``;
    reports the rows left without a rate."""
    t = Tables(spark, tables_dir)
    monthly = rates.monthly_rate_mean(rates.weekly_rate_series(t["weekly_rates"]))
    enriched = rates.enrich_with_rates(combined, monthly, ENRICH_DATE[dataset])
    path = _out(spark, out_dir, f"{STAGE_NAMES[dataset]}_with_rates")
    table, m = write_version(enriched, path, {"null_rate_rows": F.count_if(F.col("rate_30yr_fixed").isNull())})
    return JobResult(table, path,
                     {"rows": m["rows"], "null_rate_rows": m["null_rate_rows"]})


def run_clean(spark: SparkSession, dataset: str, enriched: DataFrame, out_dir: str | None = None) -> JobResult:
    """Drop repeated columns, type dates, add the flags and write
    ``<out>/<dataset>_cleaned``. Reports parse failures per date column (on
    the text as it reached this stage), the true count per flag and the row
    counts in and out."""
    failures = {f: F.count_if(not_missing(f) & parse_date(f).isNull())
                for f in DATE_FIELDS if dict(enriched.dtypes).get(f) == "string"}
    cleaned = quality.clean(enriched, drop_repeats=True)
    rows_in = enriched.count()
    path = _out(spark, out_dir, f"{STAGE_NAMES[dataset]}_cleaned")
    observe = {f"flag:{k}": F.count_if(F.col(k)) for k in CLEANING_FLAGS}
    fail_counts = enriched.agg(*[c.alias(k) for k, c in failures.items()]).first() if failures else {}
    table, m = write_version(cleaned, path, observe)
    reports = {"rows_in": rows_in, "rows_out": m["rows"],
               "date_parse_failures": {k: fail_counts[k] for k in failures},
               "flag_counts": {k.split(":", 1)[1]: v for k, v in m.items() if k.startswith("flag:")}}
    if reports["rows_in"] != reports["rows_out"]:
        raise AssertionError("cleaning changed the row count")
    return JobResult(table, path, reports)


def run_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> dict[str, JobResult]:
    """Write the sold tables that dashboards read: ``sold_metrics``, then
    ``sold_flagged`` with outlier flags and ``sold_clean`` without flagged rows.

    Fences and flags read the written metrics, so districts are joined once.
    """
    def write(name: str, df: DataFrame) -> JobResult:
        path = _out(spark, out_dir, name)
        table, m = write_version(df, path)
        return JobResult(table, path, {"rows": m["rows"]})

    metrics = write("sold_metrics", Chain(spark, tables_dir, "sold").metrics)
    fences = outliers.collect_fences(outliers.iqr_fences(metrics.table))
    flagged = write("sold_flagged", outliers.add_outlier_flags(metrics.table, fences))
    return {"metrics": metrics, "flagged": flagged, "clean": write("sold_clean", outliers.clean_subset(flagged.table))}


def run_extract_month(spark: SparkSession, pages: DataFrame, dataset: str, month: str,
                      out_dir: str | None = None) -> JobResult:
    """Turn one month's feed pages into that month's extract partition.

    The records become partition ``month=<month>`` of
    ``<out>/<dataset>_feed_extract`` and unparseable pages that of
    ``<out>/<dataset>_quarantine``, also when there are none; other months stay.
    """
    mine = pages.filter((F.col("dataset") == dataset) & (F.col("request_month") == month))
    base = out_dir or work_folder(spark, "")
    bad = feed.unparseable_pages(mine)
    replace_partition(bad, posixpath.join(base, f"{dataset}_quarantine"), month=month)
    rows = feed.extract_month(mine, dataset, month)
    path = posixpath.join(base, f"{dataset}_feed_extract")
    written = replace_partition(rows, path, month=month)
    table = spark.read.schema(rows.schema).parquet(path).filter(F.col("month") == month)
    return JobResult(table, path, {"records_exported": written})


def run_latest_state(spark: SparkSession, tables_dir: str, incoming: DataFrame,
                     state_dir: str | None = None) -> JobResult:
    """Upsert each listing's newest landed version into a current-state table.

    The state is stored as ``version=N`` partitions; a run reads the newest
    version, merges the incoming rows by ListingKey keeping the later-landed
    row (the stored row wins ties, so a rerun changes nothing) and appends
    version N+1. ``max_by`` is a combinable aggregate, so hot keys reduce
    map-side.
    """
    path = state_dir or source_folder(spark, "latest_listing_state", tables_dir)
    cols = incoming.columns
    current = read_or_none(spark, path)
    version = 0
    if current is not None:
        version = current.agg(F.max("version")).first()[0] or 0
        stored = current.filter(F.col("version") == version).select(*cols)
        both = stored.withColumn("_stored", F.lit(1)).unionByName(incoming.withColumn("_stored", F.lit(0)))
        merged = (both.groupBy("ListingKey")
                  .agg(F.max_by(F.struct(*[c for c in cols if c != "ListingKey"]),
                                F.struct("landed_at", "_stored")).alias("_r"))
                  .select("ListingKey", "_r.*"))
    else:
        merged = incoming
    merged.withColumn("version", F.lit(version + 1)).write.mode("append").partitionBy("version").parquet(path)
    table = spark.read.parquet(path).filter(F.col("version") == version + 1).drop("version")
    return JobResult(table, path, {"version": version + 1})


def run_listing_history(spark: SparkSession, rows: DataFrame, out_dir: str | None = None, merge: bool = True) -> JobResult:
    """Merge landed listing rows into the history of status and asking price.

    ``rows`` has ListingKey, landed_at, MlsStatus and list_price. Every observed
    state is kept in ``<out>/listing_states``, from which ``<out>/listing_history``
    is written anew, so files may be merged in any order and more than once.
    Without ``merge`` the history starts afresh with ``rows``.
    """
    states_path, path = _out(spark, out_dir, "listing_states"), _out(spark, out_dir, "listing_history")
    states = history.observed_states(rows)
    if merge and (known := newest_version(spark, states_path)):
        states = history.observed_states(states.unionByName(spark.read.parquet(known)))
    states, _ = write_version(states, states_path)
    table, m = write_version(history.state_intervals(states), path)
    return JobResult(table, path, {"rows": m["rows"]})
