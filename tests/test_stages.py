"""Hand-built cases for combine, outliers, profiles, feed pages and jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from estatelens.operators import outliers, profiling, quality, segments
from estatelens.operators.combine import combine_months
from estatelens.plans import jobs
from estatelens.sinks.writers import expired_versions, newest_version, write_version
from estatelens.sources.manifest import select_monthly_files
from estatelens.sources.tables import Tables


def write_tables(spark, root, files, rows_by_file, table="sold_extract"):
    ts = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(fid, "sold", name, header, ts) for fid, name, header in files],
                          "file_id long, dataset string, file_name string, header array<string>, "
                          "landed_at timestamp").write.parquet(os.path.join(root, "extract_files.parquet"))
    cols = ["a", "b", "c", "a_1", "PropertyType", "FillBatch", "FillNote"]
    data = [(fid, *[r.get(c) for c in cols]) for fid, rs in rows_by_file.items() for r in rs]
    spark.createDataFrame(data, "file_id long, " + ", ".join(f"{c} string" for c in cols)) \
        .write.parquet(os.path.join(root, f"{table}.parquet"))


def test_selection_and_layout(spark, scratch):
    files = [(1, "S_202312.csv", ["a", "b", "PropertyType"]),
             (2, "S_202401.csv", ["a", "b", "PropertyType"]),
             (3, "S_202401_filled.csv", ["b", "a", "c", "PropertyType", "FillBatch", "FillNote"]),
             (4, "S_202403_filled.csv", ["b", "a", "c", "PropertyType", "a", "FillBatch", "FillNote"]),
             (5, "S_202403 (1).csv", ["a", "b", "PropertyType"])]
    rows = {1: [{"a": "x", "PropertyType": "Residential"}],
            2: [{"a": "1", "b": "2", "PropertyType": "Residential"}] * 2 + [{"a": "9", "PropertyType": None}],
            3: [{"a": "no", "PropertyType": "Residential"}],
            4: [{"a": "3", "b": "4", "c": "5", "a_1": "6", "PropertyType": "Residential", "FillBatch": "f"}],
            5: [{"a": "z", "PropertyType": "Residential"}]}
    write_tables(spark, scratch, files, rows)
    sel = select_monthly_files(Tables(spark, scratch)["extract_files"], "202401", "202403")
    assert sorted((r["month"], r["file_id"]) for r in sel.collect()) == [("202401", 2), ("202403", 4)]
    comb = combine_months(Tables(spark, scratch), "sold", "202401", "202403")
    assert comb.layout == ["a", "b", "c", "a_1", "PropertyType"]
    res = comb.residential().collect()
    assert len(res) == 3
    assert sorted((r["a"], r["c"], r["a_1"]) for r in res) == [("1", None, None), ("1", None, None), ("3", "5", "6")]
    dropped = quality.drop_repeated_columns(comb.table())
    assert "a_1" not in dropped.columns and "a" in dropped.columns


def test_fences_and_clean_split(spark):
    prices = ["0", "100", "200", "300", "400", "500", "600", "700", "5000", None]
    df = spark.createDataFrame([(p, "1000", "5") for p in prices], "ClosePrice string, LivingArea string, DaysOnMarket string")
    fences = outliers.collect_fences(outliers.iqr_fences(df))
    assert fences["ClosePrice"] == (-400.0, 1200.0)
    flagged = outliers.add_outlier_flags(df, fences)
    assert flagged.filter("ClosePrice_outlier_flag").count() == 1
    assert flagged.filter("invalid_flag").count() == 1
    assert outliers.clean_subset(flagged).count() == 8
    on_fence = spark.createDataFrame([(p if p != "5000" else "1200", "1000", "5") for p in prices],
                                     "ClosePrice string, LivingArea string, DaysOnMarket string")
    f2 = outliers.collect_fences(outliers.iqr_fences(on_fence))
    assert outliers.add_outlier_flags(on_fence, f2).filter("ClosePrice_outlier_flag").count() == 0


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in ["1", "2", "3", "10"]], "ClosePrice string")
    r = profiling.numeric_distribution(df, ["ClosePrice"]).first()
    assert (r["p25"], r["median"], r["p75"], r["mean"]) == (1.75, 2.5, 4.75, 4.0)
    assert abs(r["p99"] - 9.79) < 1e-9


def test_missing_threshold_after_rounding(spark):
    rows = [(None if i < 90 else "x", None if i < 91 else "y") for i in range(100)]
    rep = {r["column"]: r for r in profiling.missing_value_report(
        spark.createDataFrame(rows, "a string, b string")).collect()}
    assert rep["a"]["null_pct"] == 90.0 and not rep["a"]["above_threshold"]
    assert rep["b"]["null_pct"] == 91.0 and rep["b"]["above_threshold"]


def test_segment_null_key_and_null_prices(spark):
    df = spark.createDataFrame([(None, "1", 1.0, 1.0, "1"), ("A", None, None, None, "2"), ("B", "5", 2.0, 1.0, "3")],
                               "CountyOrParish string, ClosePrice string, price_per_sqft double, "
                               "price_ratio double, DaysOnMarket string")
    out = segments.segment_by_county(df).collect()
    assert [r["CountyOrParish"] for r in out] == ["B", "A"]
    assert out[1]["count"] == 0 and out[1]["median_close_price"] is None


def test_cleaning_flags_never_null(spark):
    df = spark.createDataFrame([("0", None, "2024-01-05", "2024-01-04", None, None, "0", "-118")],
                               "ClosePrice string, LivingArea string, ListingContractDate string, "
                               "CloseDate string, PurchaseContractDate string, DaysOnMarket string, "
                               "Latitude string, Longitude string")
    r = quality.clean(df).first()
    assert r["invalid_close_price_flag"] and not r["invalid_living_area_flag"]
    assert r["listing_after_close_flag"] and r["negative_timeline_flag"] and not r["purchase_after_close_flag"]
    assert r["zero_coords_flag"] and not r["missing_coords_flag"] and not r["positive_longitude_flag"]
    assert r["invalid_bedrooms_flag"] is False


def pages_df(spark):
    # Feed pages made up for the test: a good page, a page cut off mid-text,
    # a rerun page and a throttled error reply.
    rec = lambda k, d: {"ListingKey": k, "MlsStatus": "Closed", "CloseDate": d, "ClosePrice": 500000,
                        "ViewYN": True, "PoolPrivateYN": None, "ListAgentEmail": "made-up@example.invalid"}
    good = json.dumps({"value": [rec("1", "2026-05-03"), rec("2", "2026-06-01"), rec("3", "2026-05-31")],
                       "@odata.nextLink": "n"})
    rerun = json.dumps({"value": [rec("1", "2026-05-03")]})
    rows = [(1, "sold", "202605", 1, 1, 200, "n", good),
            (2, "sold", "202605", 1, 2, 200, None, good[:40]),
            (3, "sold", "202605", 2, 1, 200, None, rerun),
            (4, "sold", "202605", 2, 0, 429, None, json.dumps({"error": {"code": "429"}}))]
    return spark.createDataFrame(rows, "page_id long, dataset string, request_month string, run_no int, "
                                       "page_no int, http_status int, next_link string, body string")


def test_extract_month_latest_run_only(spark, scratch):
    p = pages_df(spark)
    first = jobs.run_extract_month(spark, p.filter("run_no = 1"), "sold", "202605", scratch)
    assert sorted(r["ListingKey"] for r in first.table.collect()) == ["1", "3"]
    assert first.table.first()["ViewYN"] == "True"
    spark.createDataFrame([("x", "202604")], "ListingKey string, month string") \
        .write.mode("append").partitionBy("month").parquet(os.path.join(scratch, "sold_feed_extract"))
    final = jobs.run_extract_month(spark, p, "sold", "202605", scratch).table.collect()
    assert [r["ListingKey"] for r in final] == ["1"]
    again = jobs.run_extract_month(spark, p, "sold", "202605", scratch).table.collect()
    assert again == final
    other = spark.read.parquet(os.path.join(scratch, "sold_feed_extract")).filter("month = '202604'")
    assert other.count() == 1
    quarantined = spark.read.parquet(os.path.join(scratch, "sold_quarantine"))
    assert {r["page_id"] for r in quarantined.collect()} == {2}


def test_month_without_records_replaces_the_old_one(spark, scratch):
    p = pages_df(spark)
    assert jobs.run_extract_month(spark, p, "sold", "202605", scratch).reports["records_exported"] == 1
    empty = jobs.run_extract_month(spark, p.filter("page_id = 4"), "sold", "202605", scratch)
    assert empty.table.count() == 0 and empty.reports["records_exported"] == 0
    for _ in range(2):
        jobs.run_extract_month(spark, p, "sold", "202605", scratch)
    assert spark.read.parquet(os.path.join(scratch, "sold_quarantine")).count() == 1


def test_held_result_survives_a_rerun_and_types_precede_the_filter(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    write_tables(spark, tables, [(1, "S_202401.csv", ["a", "PropertyType"])],
                 {1: [{"a": "1", "PropertyType": "Residential"}, {"a": "2", "PropertyType": "Land"}, {"a": "3"}]})
    held = jobs.run_combine(spark, tables, "sold", out).table
    jobs.run_combine(spark, tables, "sold", out)
    assert [r["a"] for r in held.collect()] == ["1"]
    raw = spark.read.parquet(os.path.join(tables, "sold_extract.parquet")).select("a", "PropertyType")
    write_version(raw, os.path.join(out, "sold_combined_raw"))
    checked = jobs.run_validate(spark, "sold", out, out)
    assert {r["PropertyType"] for r in checked.reports["property_types"].collect()} == {"Residential", "Land", None}
    assert checked.table.count() == 1


def test_state_of_one_source_leaves_another_alone(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = lambda *keys: spark.createDataFrame([(k, ts, "x") for k in keys], "ListingKey string, landed_at timestamp, v string")
    name = uuid.uuid4().hex
    assert jobs.run_latest_state(spark, f"/{name}/a", rows("1", "2", "3")).table.count() == 3
    for _ in range(2):
        assert jobs.run_latest_state(spark, f"/{name}/b", rows("9")).table.count() == 1


def test_replaced_versions_expire(spark, scratch):
    path = os.path.join(scratch, "table")
    for n in range(3):
        write_version(spark.range(n), path)
    os.makedirs(os.path.join(path, "v99999999999999999999"))  # a write that never ended
    assert spark.read.parquet(newest_version(spark, path)).count() == 2
    old = expired_versions(spark, path, 0)
    assert [spark.read.parquet(p).count() for p in old] == [0, 1]
    assert expired_versions(spark, path, 1) == [] == expired_versions(spark, os.path.join(scratch, "none"), 0)
