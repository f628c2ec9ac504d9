"""One function per report or table, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is the folder holding the landed Parquet tables
(``extract_files``, ``listing_extract``, ``sold_extract``, ``feed_pages``,
``weekly_rates``, ``school_districts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.fields import (CLEANING_FLAGS, DATE_FIELDS, EXTRACT_TABLES, KEY_MEASURES,
                               LISTING_FIELDS)
from estatelens.functions import file_month, parse_number, pct
from estatelens.functions.measures import drop_typed, measure
from estatelens.operators import comparables, homes, market, outliers, price_index, profiling, rates, segments, spatial, waiting
from estatelens.operators.quality import flag_counts
from estatelens.operators.quantiles import grouped_medians
from estatelens.operators.rates import monthly_rate_mean as _monthly_rate_mean
from estatelens.operators.rates import weekly_rate_series as _weekly_rate_series
from estatelens.plans import jobs
from estatelens.plans.chain import ENRICH_DATE, Chain, listing_chain, sold_chain
from estatelens.sources import manifest
from estatelens.sources.districts import district_boundaries as _district_boundaries
from estatelens.sources.tables import Tables, read_table

DATASETS = ("listing", "sold")


def _chains(spark, tables_dir) -> dict[str, Chain]:
    return {"listing": listing_chain(spark, tables_dir), "sold": sold_chain(spark, tables_dir)}


def _union_by_dataset(frames: dict[str, DataFrame]) -> DataFrame:
    out = None
    for ds, df in frames.items():
        df = df.select(F.lit(ds).alias("dataset"), *df.columns)
        out = df if out is None else out.unionByName(df)
    return out


# Manifest and combine reports.

def monthly_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one file per dataset and month that the combine jobs read."""
    sel = manifest.select_monthly_files(read_table(spark, tables_dir, "extract_files"))
    return sel.select("dataset", "month", "file_id", "file_name", "is_filled", "dropped_columns",
                      F.col("width").cast("int").alias("width"))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected months 202401-202605 with no chosen file, per dataset."""
    sel = manifest.select_monthly_files(read_table(spark, tables_dir, "extract_files"))
    return manifest.missing_months(sel)


def union_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per chosen file; per dataset they sum to the union's row count."""
    t = Tables(spark, tables_dir)
    sel = manifest.select_monthly_files(t["extract_files"])
    parts = []
    for ds in DATASETS:
        ch = Chain(spark, tables_dir, ds)
        counts = ch.combined.union.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
        files = sel.filter(F.col("dataset") == ds).select("dataset", "file_id", "file_name", "month")
        parts.append(files.join(counts, "file_id", "left"))
    out = parts[0].unionByName(parts[1])
    return out.select("dataset", "file_id", "file_name", "month",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chosen file, each combined-layout column missing from its header."""
    sel = manifest.select_monthly_files(read_table(spark, tables_dir, "extract_files"))
    layout = sel.groupBy("dataset").agg(
        F.array_distinct(F.flatten(F.collect_list("kept_header"))).alias("layout"))
    j = sel.join(layout, "dataset")
    return j.select("dataset", "file_id", "file_name",
                    F.explode(F.array_except("layout", "kept_header")).alias("column"))


def residential_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before, after and removed by the residential filter per dataset."""
    frames = {ds: profiling.filter_audit(ch.union, F.col("PropertyType") == "Residential")
              for ds, ch in _chains(spark, tables_dir).items()}
    return _union_by_dataset(frames)


def distinct_property_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PropertyType text (null included) in the chosen files, with rows."""
    frames = {ds: profiling.distinct_values(ch.union, "PropertyType")
              for ds, ch in _chains(spark, tables_dir).items()}
    return _union_by_dataset(frames)


def combine_listing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the combined residential listing table."""
    return jobs.run_combine(spark, tables_dir, "listing").table


def combine_sold_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the combined residential sold table."""
    return jobs.run_combine(spark, tables_dir, "sold").table


# Raw profiles.

def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and missing-value tokens per column of the raw extract tables."""
    frames = {}
    for ds in DATASETS:
        df = read_table(spark, tables_dir, EXTRACT_TABLES[ds])
        frames[ds] = profiling.null_counts(df, [c for c in df.columns if c != "file_id"])
    return _union_by_dataset(frames)


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present and unparseable date values per dataset and date column."""
    frames = {ds: profiling.date_parse_failures(ch.residential, DATE_FIELDS)
              for ds, ch in _chains(spark, tables_dir).items()}
    return _union_by_dataset(frames)


def numeric_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of ClosePrice, LivingArea and DaysOnMarket in combined sales."""
    return profiling.numeric_distribution(sold_chain(spark, tables_dir).residential, KEY_MEASURES)


def _validate(spark, tables_dir, dataset):
    comb = jobs.run_combine(spark, tables_dir, dataset)
    base = comb.path.rsplit("/", 1)[0]
    return jobs.run_validate(spark, dataset, combined_dir=base, out_dir=base).reports["missing_report"]


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value report of the combined listing table; writes the validated copy."""
    return _validate(spark, tables_dir, "listing")


def validate_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value report of the combined sold table; writes the validated copy."""
    return _validate(spark, tables_dir, "sold")


# Rates.

def weekly_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weekly_rate_series(read_table(spark, tables_dir, "weekly_rates"))


def monthly_rate_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _monthly_rate_mean(_weekly_rate_series(read_table(spark, tables_dir, "weekly_rates")))


def _enriched_job(spark, tables_dir, dataset):
    comb = jobs.run_combine(spark, tables_dir, dataset)
    base = comb.path.rsplit("/", 1)[0]
    return jobs.run_enrich(spark, tables_dir, dataset, comb.table, base)


def enrich_sold_with_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return combined sales with the CloseDate month's mortgage rate."""
    return _enriched_job(spark, tables_dir, "sold").table


def enrich_listings_with_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return combined listings with the listing month's mortgage rate."""
    return _enriched_job(spark, tables_dir, "listing").table


def preview(spark: SparkSession, tables_dir: str, rows: int = 5) -> DataFrame:
    """A few rows of each enriched table, for a quick look at the join."""
    return _union_by_dataset({ds: ch.enriched.select(F.col(ENRICH_DATE[ds]).alias("date"), "year_month", "rate_30yr_fixed").limit(rows)
                              for ds, ch in _chains(spark, tables_dir).items()})


def rate_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows without a rate, and their months, per dataset."""
    frames = {}
    for ds, ch in _chains(spark, tables_dir).items():
        e = ch.enriched
        no_rate = F.col("rate_30yr_fixed").isNull()
        frames[ds] = e.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(no_rate).alias("null_rate_rows"),
            F.sort_array(F.collect_set(F.when(no_rate, F.col("year_month")))).alias("null_rate_months"))
    return _union_by_dataset(frames)


# Cleaning.

def _cleaned_job(spark, tables_dir, dataset):
    enr = _enriched_job(spark, tables_dir, dataset)
    return jobs.run_clean(spark, dataset, enr.table, enr.path.rsplit("/", 1)[0])


def clean_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the cleaned sold table (typed dates, eleven flags)."""
    return _cleaned_job(spark, tables_dir, "sold").table


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the cleaned listing table (typed dates, eleven flags)."""
    return _cleaned_job(spark, tables_dir, "listing").table


def cleaning_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True count per data-quality flag of the cleaned tables."""
    chains = _chains(spark, tables_dir)
    lst = flag_counts(chains["listing"].cleaned, CLEANING_FLAGS)
    sold = flag_counts(chains["sold"].cleaned, CLEANING_FLAGS)
    inv = flag_counts(outliers.add_invalid_flag(chains["sold"].metrics_typed), ["invalid_flag"])
    return _union_by_dataset({"listing": lst, "sold": sold}).unionByName(
        inv.select(F.lit("sold").alias("dataset"), *inv.columns))


# Districts and spatial join.

def district_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _district_boundaries(read_table(spark, tables_dir, "school_districts"))


def _points(spark, tables_dir) -> tuple[DataFrame, Chain]:
    ch = sold_chain(spark, tables_dir)
    pts = ch.residential.select("ListingKey", parse_number("Longitude").alias("Longitude"),
                                parse_number("Latitude").alias("Latitude"))
    return spatial.assign_districts(pts, ch.boundaries, lon="Longitude", lat="Latitude",
                                    index=ch.district_index), ch


def point_in_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each combined sold row with every unified district strictly containing it."""
    assigned, _ = _points(spark, tables_dir)
    return spatial.explode_matches(assigned).select(
        "ListingKey", "Latitude", "Longitude", "feature_id", "SchoolDistrictName")


def district_overlap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold points strictly inside more than one unified district."""
    assigned, _ = _points(spark, tables_dir)
    return (assigned.filter(F.size("district_matches") >= 2)
            .select("ListingKey", "Latitude", "Longitude",
                    F.size("district_matches").cast("int").alias("districts"),
                    F.sort_array(F.transform("district_matches", lambda m: m["feature_id"]))
                    .alias("feature_ids")))


def unmatched_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed sold points in no unified district, with the likely reason."""
    assigned, _ = _points(spark, tables_dir)
    lat, lon = F.col("Latitude"), F.col("Longitude")
    reason = (F.when((lat == 0) | (lon == 0), "zero").when(lon > 0, "positive_longitude")
              .when(F.col("on_district_boundary"), "on_boundary").otherwise("outside"))
    return (assigned.filter(lat.isNotNull() & lon.isNotNull() & (F.size("district_matches") == 0))
            .select("ListingKey", "Latitude", "Longitude", reason.alias("reason")))


def spatial_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts loaded and kept; sold rows with coordinates and with a match."""
    assigned, ch = _points(spark, tables_dir)
    rows = assigned.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).alias("rows_with_coordinates"),
        F.count_if(F.size("district_matches") > 0).alias("rows_matched"))
    r = rows.first()
    loaded = ch.tables["school_districts"].count()
    kept = ch.boundaries.count()
    return spark.createDataFrame(
        [(loaded, kept, r["rows_total"], r["rows_with_coordinates"], r["rows_matched"])],
        "districts_loaded bigint, districts_kept bigint, rows_total bigint, "
        "rows_with_coordinates bigint, rows_matched bigint")


# Metrics, segments, outliers.

def sold_metrics_with_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned sales with price ratios, calendar parts, day counts and district."""
    return sold_chain(spark, tables_dir).metrics


def sold_outlier_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metrics row with invalid and outlier flags; the clean table is
    the rows with neither flag."""
    return sold_chain(spark, tables_dir).flagged


def sold_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the metrics, flagged and clean sold tables and return the clean one."""
    return jobs.run_metrics(spark, tables_dir)["clean"].table


def segment_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales summary per (PropertyType, PropertySubType), flagged rows included."""
    return segments.segment_by_type(sold_chain(spark, tables_dir).metrics_typed)


def segment_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties ranked by median sale price, flagged rows included."""
    return segments.segment_by_county(sold_chain(spark, tables_dir).metrics_typed)


def approx_segment_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County segments with sketch-based medians for very large inputs."""
    return segments.segment_by_county(sold_chain(spark, tables_dir).metrics_typed, exact=False)


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sold_chain(spark, tables_dir).fences


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fences, rows outside them and their share of all rows, per measure."""
    ch = sold_chain(spark, tables_dir)
    flags = [f"{f}_outlier_flag" for f in KEY_MEASURES]
    counts = flag_counts(ch.flagged_typed, flags).withColumn(
        "field", F.regexp_replace("flag", "_outlier_flag$", ""))
    return (ch.fences.join(counts, "field")
            .select("field", "lower", "upper", F.col("true_count").alias("flagged"),
                    pct(F.col("true_count"), F.col("rows")).alias("pct_of_rows")))


def before_after_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by the clean split and each measure's median before and after."""
    ch = sold_chain(spark, tables_dir)
    keep = ~F.col("invalid_flag") & ~F.col("any_outlier_flag")
    ft = ch.flagged_typed
    values = {f: measure(ft, f) for f in KEY_MEASURES}
    found = grouped_medians(ft, [], {
        **{f"before_{f}": v for f, v in values.items()}, **{f"after_{f}": F.when(keep, v) for f, v in values.items()},
        "kept": F.when(keep, F.lit(0.0))})
    long = found.select(F.col("rows").alias("rows_before"), F.col("kept_n").alias("rows_after"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"before_{f}").alias("median_before"),
                 F.col(f"after_{f}").alias("median_after")) for f in KEY_MEASURES])))
    removed = F.col("rows_before") - F.col("rows_after")
    change = F.when(F.col("median_before") != 0,
                    pct(F.col("median_after") - F.col("median_before"), F.col("median_before")))
    return long.select("field", "rows_before", "rows_after", removed.alias("rows_removed"),
                       pct(removed, F.col("rows_before")).alias("pct_removed"),
                       "median_before", "median_after", change.alias("pct_change"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns entering and leaving each stage of the sold chain."""
    ch = sold_chain(spark, tables_dir)
    n = {}
    n["union"] = ch.union.agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col("PropertyType") == "Residential").alias("r")).first()
    enriched_rows, cleaned_rows = ch.enriched.count(), ch.cleaned.count()
    metrics_rows = ch.metrics_typed.count()
    clean_rows = ch.clean_split.count()
    union_rows, comb_rows = n["union"]["n"], n["union"]["r"]
    w = {"union": len(ch.union.columns), "combined": len(ch.residential.columns),
         "enriched": len(ch.enriched.columns), "cleaned": len(ch.cleaned.columns),
         "metrics": len(ch.metrics.columns), "clean": len(drop_typed(ch.clean_split).columns)}
    rows = [("combine", union_rows, comb_rows, w["union"], w["combined"]),
            ("enrich", comb_rows, enriched_rows, w["combined"], w["enriched"]),
            ("clean", enriched_rows, cleaned_rows, w["enriched"], w["cleaned"]),
            ("metrics", cleaned_rows, metrics_rows, w["cleaned"], w["metrics"]),
            ("outliers", metrics_rows, clean_rows, w["metrics"], w["clean"])]
    return spark.createDataFrame(rows, "stage string, rows_in bigint, rows_out bigint, "
                                       "columns_in int, columns_out int")


# Market reports over the clean sales.

def monthly_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = sold_chain(spark, tables_dir)
    return market.monthly_market_summary(ch.clean_split, ch.monthly_rates)


def county_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.county_month_trend(sold_chain(spark, tables_dir).clean_split)


def district_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.district_price_summary(sold_chain(spark, tables_dir).clean_split)


def office_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.office_sales_share(sold_chain(spark, tables_dir).clean_split)


def top_offices_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.top_offices_by_volume(sold_chain(spark, tables_dir).clean_split)


def postal_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.postal_code_summary(sold_chain(spark, tables_dir).clean_split)


def approx_postal_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.approx_postal_percentiles(sold_chain(spark, tables_dir).clean_split)


def price_reduction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.price_reduction_summary(sold_chain(spark, tables_dir).clean_split)


def quality_adjusted_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price level of a home of equal size and county; 2024-01 is 100."""
    return price_index.quality_adjusted_price_index(sold_chain(spark, tables_dir).clean_split)


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest recent sales of the same kind for every active home."""
    ch = listing_chain(spark, tables_dir)
    homes = comparables.active_homes(_landed(ch.combined.union, ch.tables))
    return comparables.comparable_sales(homes, comparables.past_sales(sold_chain(spark, tables_dir).clean_split))


def time_to_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until half of a county's homes find a buyer, homes still waiting included."""
    ch = listing_chain(spark, tables_dir)
    return waiting.time_to_contract(_landed(ch.combined.union, ch.tables))


def listing_supply_vs_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = _chains(spark, tables_dir)
    return market.listing_supply_vs_sales(ch["listing"].residential, ch["sold"].residential)


def list_to_sale_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    ch = _chains(spark, tables_dir)
    return market.list_to_sale_outcome(ch["listing"].residential, ch["sold"].residential)


def _rows_with_file_month(ch: Chain) -> DataFrame:
    months = F.create_map(*[x for f in ch.combined.selection.files
                            for x in (F.lit(f["file_id"]), F.lit(f["month"]))])
    return ch.combined.union.withColumn("month", F.element_at(months, F.col("file_id")))


def listing_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status shares per listing file month of the combined residential listings."""
    ch = listing_chain(spark, tables_dir)
    rows = _rows_with_file_month(ch).filter(F.col("PropertyType") == "Residential")
    return market.listing_status_mix(rows)


def approx_distinct_listings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and sketch-estimated distinct ListingKey per dataset and file month."""
    frames = {}
    for ds, ch in _chains(spark, tables_dir).items():
        frames[ds] = (_rows_with_file_month(ch).groupBy("month")
                      .agg(F.count(F.lit(1)).alias("rows"),
                           F.approx_count_distinct("ListingKey", 0.01).alias("approx_keys")))
    return _union_by_dataset(frames)


# Keys and copies.

def _file_months(t: Tables) -> DataFrame:
    return t["extract_files"].select("file_id", file_month("file_name").alias("month"))


def _landed(rows: DataFrame, t: Tables) -> DataFrame:
    """Extract rows with the time their file landed; rows of no known file go."""
    return rows.join(F.broadcast(t["extract_files"].select("file_id", "landed_at")), "file_id")


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the history of status and asking price over all landed listing files."""
    t = Tables(spark, tables_dir)
    rows = _landed(t["listing_extract"], t).select("ListingKey", "landed_at", "MlsStatus", parse_number("ListPrice").alias("list_price"))
    return jobs.run_listing_history(spark, rows, merge=False).table


def home_market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every home from its first listing to its sale, relistings included."""
    ch = _chains(spark, tables_dir)
    return homes.home_market_history(ch["listing"].residential, ch["sold"].residential)


# Feed pages.


FEED_MONTH = "202605"


def extract_listing_month(spark: SparkSession, tables_dir: str, month: str = FEED_MONTH) -> DataFrame:
    """Replace one month's listing extract partition from the feed pages."""
    pages = read_table(spark, tables_dir, "feed_pages")
    return jobs.run_extract_month(spark, pages, "listing", month).table


def extract_sold_month(spark: SparkSession, tables_dir: str, month: str = FEED_MONTH) -> DataFrame:
    """Replace one month's sold extract partition from the feed pages."""
    pages = read_table(spark, tables_dir, "feed_pages")
    return jobs.run_extract_month(spark, pages, "sold", month).table


# Valuation.
