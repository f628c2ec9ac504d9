"""Market summaries over clean residential sales and listings.

Grouped reports aggregate first and touch the aggregated rows afterwards
(windows, joins), so a hot county or office is reduced map-side before any
shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import floor_days_between, parse_date, parse_number, pct, year_month
from estatelens.functions.measures import measure
from estatelens.operators.quantiles import grouped_medians
from estatelens.operators.segments import segment_summary


def monthly_market_summary(clean: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    g = grouped_medians(clean.filter(F.col("close_yrmo").isNotNull()), ["close_yrmo"], {
        "median_close_price": measure(clean, "ClosePrice"),
        "median_price_per_sqft": F.col("price_per_sqft"),
        "median_days_on_market": measure(clean, "DaysOnMarket"),
    }).select("close_yrmo", F.col("rows").alias("sales"), "median_close_price", "median_price_per_sqft", "median_days_on_market")
    r = monthly_rates.withColumnRenamed("year_month", "close_yrmo")
    return g.join(F.broadcast(r), "close_yrmo", "left")


def county_month_trend(clean: DataFrame) -> DataFrame:
    """Median sale price per county and month with the change from the
    previous calendar month (null when that month has no sales)."""
    keys = ["CountyOrParish", "close_yrmo"]
    g = grouped_medians(clean.dropna(subset=keys), keys, {"median_close_price": measure(clean, "ClosePrice")}).select(
        *keys, F.col("rows").alias("sales"), "median_close_price")
    w = Window.partitionBy("CountyOrParish").orderBy("close_yrmo")
    prev_key = F.date_format(F.add_months(F.to_date("close_yrmo", "yyyy-MM"), -1), "yyyy-MM")
    prev = F.when(F.lag("close_yrmo").over(w) == prev_key, F.lag("median_close_price").over(w))
    out = g.withColumn("prev_median", prev)
    change = F.when(F.col("prev_median") != 0, pct(F.col("median_close_price") - F.col("prev_median"),
                                                     F.col("prev_median")))
    return out.withColumn("mom_change_pct", change)


def district_price_summary(clean: DataFrame) -> DataFrame:
    return segment_summary(clean, ["SchoolDistrictName"])


def office_volumes(clean: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.col("ListOfficeName").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (clean.filter(cond).groupBy(*keys, "ListOfficeName")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum(measure(clean, "ClosePrice")), F.lit(0.0)).alias("volume")))


def office_sales_share(clean: DataFrame) -> DataFrame:
    """Offices with sales, volume and share of the total volume.

    The total is a single number, read back before the share is computed.
    """
    v = office_volumes(clean, [])
    total = v.agg(F.sum("volume").alias("t")).first()["t"]
    share = pct(F.col("volume"), F.lit(total).cast("double")) if total else F.lit(None).cast("double")
    return v.withColumn("volume_share_pct", share)


def top_offices_by_volume(clean: DataFrame, k: int = 5) -> DataFrame:
    v = office_volumes(clean, ["CountyOrParish"])
    w = Window.partitionBy("CountyOrParish").orderBy(F.desc("volume"), F.asc("ListOfficeName"))
    return (v.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("CountyOrParish", "rank", "ListOfficeName", "sales", "volume"))


def postal_code_summary(clean: DataFrame) -> DataFrame:
    pc = F.trim(F.col("PostalCode"))
    rows = clean.withColumn("PostalCode", pc).filter(F.col("PostalCode").rlike("^[0-9]{5}$"))
    return grouped_medians(rows, ["PostalCode"], {
        "median_close_price": measure(clean, "ClosePrice"), "median_price_per_sqft": F.col("price_per_sqft"),
    }).select("PostalCode", F.col("rows").alias("sales"), "median_close_price", "median_price_per_sqft")


def approx_postal_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p10, p50, p90 of sale price per postal code from a bounded-size sketch."""
    pc = F.trim(F.col("PostalCode"))
    price = measure(clean, "ClosePrice")
    q = F.percentile_approx(price, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    return (clean.withColumn("_pc", pc).filter(F.col("_pc").rlike("^[0-9]{5}$"))
            .groupBy(F.col("_pc").alias("PostalCode"))
            .agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
            .select("PostalCode", "sales", *[F.col("_q")[i].cast("double").alias(n)
                                             for i, n in enumerate(["p10", "p50", "p90"])]))


def price_reduction_summary(clean: DataFrame) -> DataFrame:
    lp, olp = measure(clean, "ListPrice"), measure(clean, "OriginalListPrice")
    both = F.coalesce((lp > 0) & (olp > 0), F.lit(False))
    reduced = both & F.coalesce(lp < olp, F.lit(False))
    cut = F.when(reduced, 100.0 * (olp - lp) / olp)
    found = grouped_medians(clean.filter(F.col("CountyOrParish").isNotNull()), ["CountyOrParish"],
                            {"median_cut_pct": cut, "priced": F.when(both, F.lit(0.0))})
    sales, reduced = F.col("priced_n"), F.col("median_cut_pct_n")
    return found.select("CountyOrParish", sales.alias("sales"), reduced.alias("reduced"), pct(reduced, sales).alias("reduced_pct"), "median_cut_pct")


def listing_supply_vs_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct new listings and closed sales per county and month."""
    new = (listings.select("CountyOrParish", year_month(parse_date("ListingContractDate")).alias("month"),
                           "ListingKey")
           .filter(F.col("CountyOrParish").isNotNull() & F.col("month").isNotNull())
           .groupBy("CountyOrParish", "month").agg(F.count_distinct("ListingKey").alias("new_listings")))
    closed = (sales.filter(F.col("MlsStatus") == "Closed")
              .select("CountyOrParish", year_month(parse_date("CloseDate")).alias("month"), "ListingKey")
              .filter(F.col("CountyOrParish").isNotNull() & F.col("month").isNotNull())
              .groupBy("CountyOrParish", "month").agg(F.count_distinct("ListingKey").alias("closed_sales")))
    j = new.join(closed, ["CountyOrParish", "month"], "full")
    j = j.fillna(0, ["new_listings", "closed_sales"])
    return j.withColumn("sales_per_listing",
                        F.when(F.col("new_listings") != 0,
                               F.col("closed_sales").cast("double") / F.col("new_listings")))


def list_to_sale_outcome(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every listing key with its first listing date and its latest closed sale."""
    lst = listings.groupBy("ListingKey").agg(
        F.min(parse_date("ListingContractDate")).alias("listed_date"))
    s = (sales.filter(F.col("MlsStatus") == "Closed")
         .select("ListingKey", parse_date("CloseDate").alias("cd"), parse_number("ClosePrice").alias("cp"))
         .filter(F.col("cd").isNotNull())
         .groupBy("ListingKey").agg(F.max(F.struct("cd", "cp")).alias("m")))
    j = lst.join(s, "ListingKey", "left")
    return j.select("ListingKey", "listed_date", F.col("m").isNotNull().alias("sold"),
                    F.col("m.cd").alias("close_date"), F.col("m.cp").alias("close_price"),
                    floor_days_between(F.col("listed_date"), F.col("m.cd")).alias("days_to_close"))


def listing_status_mix(rows_with_month: DataFrame) -> DataFrame:
    g = rows_with_month.groupBy("month", "MlsStatus").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ListingKey").alias("keys"))
    month_rows = F.sum("rows").over(Window.partitionBy("month"))
    return g.withColumn("share_pct", pct(F.col("rows"), month_rows))

