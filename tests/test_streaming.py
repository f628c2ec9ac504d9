"""Streaming ingest: restarts, months whose preferred file changes, and what a batch reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from estatelens.fields import SOLD_FIELDS
from estatelens.streaming import ingest

FILES = "file_id long, dataset string, file_name string, header array<string>, landed_at timestamp"
ROWS = "file_id long, ListingKey string, PropertyType string, FillBatch string"


def schema(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def test_preferred_file_empties_its_month(spark, scratch):
    """A regular file without rows replaces the refill that came before it."""
    steps = [([(1, "S_202401_filled.csv"), (2, "S_202402.csv")], [(1, "old", "Residential", "f"), (2, "b", "Residential", None), (2, "b", "Residential", None)]),
             ([(3, "S_202401.csv")], []),
             ([(4, "S_202403.csv")], [(4, "land", "Land", None)]),
             ([], [(3, "late", "Residential", None)])]
    want = [["b", "b", "old"], ["b", "b"], ["b", "b"], ["b", "b", "late"]]
    for (files, rows), keys in zip(steps, want):
        if files:
            spark.createDataFrame([(i, "sold", n, ["ListingKey", "PropertyType"], dt.datetime(2024, 1, i)) for i, n in files], FILES).write.mode("append").parquet(f"{scratch}/files")
        spark.createDataFrame(rows, ROWS).write.mode("append").parquet(f"{scratch}/rows")
        for _ in range(2):  # a restart without anything new changes nothing
            ingest.start_sold_file_ingest(spark, f"{scratch}/files", f"{scratch}/rows", schema(spark, FILES), schema(spark, ROWS),
                                          f"{scratch}/state", f"{scratch}/out", f"{scratch}/checkpoint")
        got = spark.read.parquet(f"{scratch}/out")
        assert sorted(r["ListingKey"] for r in got.collect()) == keys
    assert set(SOLD_FIELDS) <= set(got.columns)
    missing = {r["month"] for r in spark.read.parquet(f"{scratch}/state/missing_months").collect()}
    assert "202404" in missing and not missing & {"202401", "202402", "202403"}


def test_batches_read_only_their_months(spark, scratch):
    pages = spark.createDataFrame([(1, "sold", "202605", "a"), (2, "listing", "202604", "b")], "page_id long, dataset string, request_month string, body string")
    for attempt in range(2):
        ingest.append_batch(pages, f"{scratch}/pages", 7, "dataset", "request_month")
    state = ingest.landed(spark, f"{scratch}/pages", pages.schema)
    assert state.count() == 2 and dict(state.dtypes)["request_month"] == "string"
    mine = state.filter((F.col("dataset") == "sold") & (F.col("request_month") == "202605"))
    plan = mine._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dataset" in plan and "request_month" in plan.split("PartitionFilters")[1]
    assert ingest.landed(spark, f"{scratch}/nothing", pages.schema) is None
