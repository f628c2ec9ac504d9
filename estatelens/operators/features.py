"""Sale metrics and the district assignment of the sold chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import floor_days_between, parse_date, safe_ratio, year_month
from estatelens.functions.measures import measure, with_typed_measures
from estatelens.functions import parse_number
from estatelens.operators import spatial

METRIC_COLUMNS = ["price_ratio", "price_per_sqft", "close_year", "close_month", "close_yrmo",
                  "listing_to_contract_days", "contract_to_close_days"]


def _ts(df: DataFrame, c: str):
    return F.col(c) if dict(df.dtypes).get(c) != "string" else parse_date(c)


def engineer_metrics(df: DataFrame, on_zero: str = "inf") -> DataFrame:
    """Add price ratios, calendar parts of CloseDate and day counts.

    price_ratio = ClosePrice / OriginalListPrice (also the close-to-original
    list ratio); price_per_sqft = ClosePrice / LivingArea; division follows
    ``safe_ratio``. Day counts are floored whole days and may be negative.
    """
    df = with_typed_measures(df)
    close = _ts(df, "CloseDate")
    listed = _ts(df, "ListingContractDate")
    purchase = _ts(df, "PurchaseContractDate")
    price = measure(df, "ClosePrice")
    return df.withColumns({
        "price_ratio": safe_ratio(price, measure(df, "OriginalListPrice"), on_zero),
        "price_per_sqft": safe_ratio(price, measure(df, "LivingArea"), on_zero),
        "close_year": F.year(close),
        "close_month": F.month(close),
        "close_yrmo": year_month(close),
        "listing_to_contract_days": floor_days_between(listed, purchase),
        "contract_to_close_days": floor_days_between(purchase, close),
    })


def with_districts(df: DataFrame, boundaries: DataFrame, keep_ids: bool = False, **kw) -> DataFrame:
    """Attach SchoolDistrictName by point-in-polygon, one row per match.

    Rows without a usable point, or in no district, keep one row with a
    null name. Rows sharing a ListingKey get only their own matches.
    """
    pts = df.withColumns({"_lon": parse_number("Longitude"), "_lat": parse_number("Latitude")})
    out = spatial.explode_matches(spatial.assign_districts(pts, boundaries, **kw))
    drop = ["_lon", "_lat", "district_matches", "on_district_boundary"]
    if not keep_ids:
        drop.append("feature_id")
    return out.drop(*drop)
