"""Reports that run over a whole folder of tables, on a few rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from estatelens.fields import LISTING_FIELDS, SOLD_FIELDS
from estatelens.plans import queries as q

HOME = {"PropertyType": "Residential", "CountyOrParish": "A", "MlsStatus": "Closed"}


def row(fields, file_id, **values):
    given = {**HOME, **values}
    return (file_id, *[given.get(c) for c in fields])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two months of made-up sales and listings, with rates for one of them."""
    root = str(tmp_path_factory.mktemp("tables"))
    put = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    text = lambda fields: "file_id long, " + ", ".join(f"{c} string" for c in fields)
    landed = dt.datetime(2024, 3, 1)
    put("extract_files", [(1, "sold", "S_202401.csv", SOLD_FIELDS, landed), (2, "sold", "S_202402.csv", SOLD_FIELDS, landed),
                          (3, "listing", "L_202401.csv", LISTING_FIELDS, landed), (4, "sold", "S_202402_filled.csv", SOLD_FIELDS, landed)],
        "file_id long, dataset string, file_name string, header array<string>, landed_at timestamp")
    sale = lambda file_id, key, **v: row(SOLD_FIELDS, file_id, **{
        "ListingKey": key, "CloseDate": "2024-01-20", "PurchaseContractDate": "2024-01-10", "ListingContractDate": "2024-01-01",
        "ClosePrice": "100", "LivingArea": "10", "DaysOnMarket": "9", "OriginalListPrice": "100", "ListPrice": "100", **v})
    put("sold_extract", [
        sale(1, "a"), sale(1, "a"), sale(1, "b", ClosePrice="110", ListPrice="90"), sale(1, "c", ClosePrice="0", DaysOnMarket="NA"),
        sale(2, "d", CloseDate="2024-02-03", ClosePrice="220", OriginalListPrice="200", ListPrice="150"),
        sale(2, "e", CloseDate="2024-02-04T01:00", PurchaseContractDate="2024-02-03T23:00", ClosePrice="90000"),
        sale(2, "f", CloseDate=None, PropertyType="Land"), sale(4, "a", City="never chosen")], text(SOLD_FIELDS))
    listing = lambda key, **v: row(LISTING_FIELDS, 3, ListingKey=key, **{"ListingContractDate": "2024-01-01", **v})
    put("listing_extract", [listing("a"), listing("d", ListingContractDate="2024-02-01"), listing("x", Latitude="n/a", Longitude="5")], text(LISTING_FIELDS))
    put("weekly_rates", [("2024-01-04", "6.0"), ("2024-01-11", "7.0"), ("2024-01-18", ".")], "observation_date string, rate_30yr string")
    put("school_districts", [(1, "D", "Unified", "1", None, '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]]]}')],
        "feature_id long, DistrictName string, DistrictType string, DistrictCode string, crs string, geometry string")
    return root


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_rates(spark, tables):
    assert found(q.rate_join_coverage(spark, tables)) == [("listing", 3, 1, ["2024-02"]), ("sold", 6, 2, ["2024-02"])]
    assert found(q.enrich_sold_with_rates(spark, tables), "ListingKey", "year_month", "rate_30yr_fixed")[:3] == [
        ("a", "2024-01", 6.5), ("a", "2024-01", 6.5), ("b", "2024-01", 6.5)]


def test_flags_and_outliers(spark, tables):
    flags = {r["flag"]: r["true_count"] for r in q.cleaning_flag_counts(spark, tables).where("dataset = 'sold'").collect()}
    assert flags["invalid_close_price_flag"] == 1 == flags["invalid_flag"] and flags["missing_coords_flag"] == 6
    # Prices 0, 100, 100, 110, 220, 90000: quartiles 100 and 192.5.
    outliers = {r["field"]: r for r in q.outlier_summary(spark, tables).collect()}
    assert (outliers["ClosePrice"]["lower"], outliers["ClosePrice"]["upper"], outliers["ClosePrice"]["flagged"]) == (-38.75, 331.25, 1)
    before = {r["field"]: r for r in q.before_after_comparison(spark, tables).collect()}["ClosePrice"]
    assert (before["rows_before"], before["rows_after"], before["median_before"], before["median_after"]) == (6, 4, 105.0, 105.0)


def test_market(spark, tables):
    assert found(q.county_month_trend(spark, tables)) == [("A", "2024-01", 3, 100.0, None, None), ("A", "2024-02", 1, 220.0, 100.0, 120.0)]
    assert found(q.price_reduction_summary(spark, tables)) == [("A", 4, 2, 50.0, 17.5)]
    assert [r[:3] for r in found(q.list_to_sale_outcome(spark, tables), "ListingKey", "sold", "days_to_close")] == [("a", True, 19), ("d", True, 2), ("x", True, None)][:2] + [("x", False, None)]
    days = found(q.sold_metrics_with_districts(spark, tables), "ListingKey", "listing_to_contract_days", "contract_to_close_days")
    assert days[-2:] == [("d", 9, 24), ("e", 33, 0)]
