"""Homes followed over keys and addresses."""

from __future__ import annotations

import datetime as dt
import random

from estatelens.operators.homes import home_ids, home_market_history

ROWS = ("ListingKey string, UnparsedAddress string, ListingContractDate string, OriginalListPrice string, MlsStatus string, "
        "CloseDate string, ClosePrice string")


def test_long_chains_and_crowds(spark, scratch):
    rng = random.Random(1)
    links = [(f"k{i:03}", f"a{j}") for i in range(60) for j in (i, i + 1)]  # one chain of 60 keys
    links += [(f"m{i:03}", "crowd") for i in range(200)] + [("z", None), ("a", "a60"), ("a", "a60")]
    rng.shuffle(links)
    got = {r["ListingKey"]: r["home"] for r in home_ids(spark.createDataFrame(links, "ListingKey string, address string"), scratch).collect()}
    assert got == {f"k{i:03}": "a" for i in range(60)} | {f"m{i:03}": "m000" for i in range(200)} | {"z": "z", "a": "a"}


def test_history(spark, scratch):
    listings = [("k2", " 1 Main  St", "2024-03-01", "90", "Active", None, None), ("k1", "1 MAIN st", "2024-01-01", "100", "Expired", None, None),
                ("k1", "1 MAIN st", "2024-01-01", "-5", "Expired", None, None), ("n1", "n/a", "2024-01-01", "inf", "Active", None, None),
                ("n2", "N/A", None, "5", "Active", None, None)]
    sales = [("k3", "1 Main St", "2024-03-01", "80", "Closed", "2024-04-01", "75"), ("k3", "1 Main St", "2024-03-01", "80", "Closed", "2024-04-01", "80"),
             ("k3", "1 Main St", None, None, "Closed", "2023-04-01", "1"), ("k3", "1 Main St", None, None, "Pending", "2024-02-01", "2"),
             ("n2", None, None, None, "Closed", "2024-04-01", "75")]
    found = home_market_history(spark.createDataFrame(listings, ROWS), spark.createDataFrame(sales, ROWS), scratch)
    assert {tuple(r) for r in found.collect()} == {
        ("k1", 3, dt.datetime(2024, 1, 1), 100.0, dt.datetime(2024, 4, 1), 80.0, 91, -20.0),
        ("n1", 1, dt.datetime(2024, 1, 1), None, None, None, None, None), ("n2", 1, None, None, None, None, None, None)}
