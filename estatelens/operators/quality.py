"""Data-quality flags of the cleaning stage.

Flags are added, never acted on: every row stays. A comparison with a missing
value is false, so no flag is ever null, and a flag whose input columns are
absent is constant false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.fields import CLEANING_FLAGS, DATE_FIELDS, REPEAT_SUFFIX
from estatelens.functions import lit_false_if_absent, parse_date, parse_number


def drop_repeated_columns(df: DataFrame, suffix: str = REPEAT_SUFFIX) -> DataFrame:
    """Drop every column whose name ends in the repeat suffix, without
    comparing its values to the first copy."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def type_dates(df: DataFrame, fields=DATE_FIELDS) -> DataFrame:
    """Parse the date fields that are still text; typed ones are kept."""
    out = df
    types = dict(df.dtypes)
    for f in fields:
        if f in types and types[f] == "string":
            out = out.withColumn(f, parse_date(f))
    return out


def numeric_flags(df: DataFrame) -> dict:
    cols = df.columns

    def num(c):
        return parse_number(c)

    return {
        "invalid_close_price_flag": lit_false_if_absent(cols, ["ClosePrice"], lambda: num("ClosePrice") <= 0),
        "invalid_living_area_flag": lit_false_if_absent(cols, ["LivingArea"], lambda: num("LivingArea") <= 0),
        "invalid_dom_flag": lit_false_if_absent(cols, ["DaysOnMarket"], lambda: num("DaysOnMarket") < 0),
        "invalid_bedrooms_flag": lit_false_if_absent(cols, ["BedroomsTotal"], lambda: num("BedroomsTotal") < 0),
        "invalid_bathrooms_flag": lit_false_if_absent(
            cols, ["BathroomsTotalInteger"], lambda: num("BathroomsTotalInteger") < 0),
    }


def timeline_flags(df: DataFrame) -> dict:
    cols = df.columns
    lst, pur, clo = F.col("ListingContractDate"), F.col("PurchaseContractDate"), F.col("CloseDate")
    listing_after = lit_false_if_absent(cols, ["ListingContractDate", "CloseDate"], lambda: lst > clo)
    purchase_after = lit_false_if_absent(cols, ["PurchaseContractDate", "CloseDate"], lambda: pur > clo)
    negative = lit_false_if_absent(
        cols, ["ListingContractDate", "PurchaseContractDate", "CloseDate"],
        lambda: F.coalesce(lst > clo, F.lit(False)) | F.coalesce(pur > clo, F.lit(False))
        | F.coalesce(lst > pur, F.lit(False)))
    return {"listing_after_close_flag": listing_after,
            "purchase_after_close_flag": purchase_after,
            "negative_timeline_flag": negative}


def coordinate_flags(df: DataFrame) -> dict:
    cols = df.columns
    need = ["Latitude", "Longitude"]
    lat, lon = parse_number("Latitude"), parse_number("Longitude")
    return {
        "missing_coords_flag": lit_false_if_absent(cols, need, lambda: lat.isNull() | lon.isNull()),
        "zero_coords_flag": lit_false_if_absent(
            cols, need, lambda: F.coalesce(lat == 0, F.lit(False)) | F.coalesce(lon == 0, F.lit(False))),
        "positive_longitude_flag": lit_false_if_absent(cols, need, lambda: lon > 0),
    }


def add_cleaning_flags(df: DataFrame) -> DataFrame:
    """Add the eleven flags of ``CLEANING_FLAGS`` (dates must already be typed)."""
    flags = {**numeric_flags(df), **timeline_flags(df), **coordinate_flags(df)}
    return df.withColumns({k: flags[k] for k in CLEANING_FLAGS})


def clean(enriched: DataFrame, drop_repeats: bool = True) -> DataFrame:
    """Cleaning stage: drop repeated columns, type the dates, add the flags."""
    df = drop_repeated_columns(enriched) if drop_repeats else enriched
    return add_cleaning_flags(type_dates(df))


def flag_counts(df: DataFrame, flags) -> DataFrame:
    """True count per flag and the row count, in one aggregate pass.

    Columns: flag, true_count, rows.
    """
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f)).alias(f) for f in flags]
    wide = df.agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.col(f).cast("bigint").alias("true_count"))
        for f in flags]))
    return wide.select(stacked, F.col("rows").cast("bigint").alias("rows"))
