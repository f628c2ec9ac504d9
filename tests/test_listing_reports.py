"""Histories, waiting times, checks and the price index on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from estatelens.operators.price_index import quality_adjusted_price_index
from estatelens.operators.waiting import time_to_contract
from estatelens.plans import jobs


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


STATES = "ListingKey string, landed_at timestamp, MlsStatus string, list_price double"


def test_history_in_any_order(spark, scratch):
    """Merging file by file, backwards and again, gives what one run gives."""
    rng = random.Random(2)
    rows = [(f"k{rng.randint(0, 8)}", day(rng.randint(0, 9)), rng.choice(("Active", "Closed")), rng.choice((None, 1.0, 2.0))) for _ in range(120)]
    files = [[r for r in rows if r[1] == day(n)] for n in (9, 3, 3, 0, 1, 8, 7, 6, 5, 4, 2)]
    whole = jobs.run_listing_history(spark, spark.createDataFrame(rows, STATES), f"{scratch}/a").table
    for part in files:
        merged = jobs.run_listing_history(spark, spark.createDataFrame(part, STATES), f"{scratch}/b").table
    want = []
    for key in sorted({r[0] for r in rows}):
        states = {}
        for _, t, s, p in (r for r in rows if r[0] == key):
            states[t] = max(states.get(t, ("", -1)), (s, -1 if p is None else p))
        runs = [(t, s) for (t, s), before in zip(sorted(states.items()), [None, *[s for _, s in sorted(states.items())]]) if s != before]
        want += [(key, t, runs[i + 1][0] if i + 1 < len(runs) else None, s, None if p < 0 else p) for i, (t, (s, p)) in enumerate(runs)]
    order = lambda table: sorted(map(tuple, table.collect()), key=lambda r: (r[0], r[1]))
    assert order(whole) == order(merged) == want


def test_waiting_homes_count(spark):
    """Of five homes two sell on day 10 and one on day 30; the others still wait or gave up."""
    home = lambda key, sold=None, status="Active", changed=None, county="A", landed=40, kind="Residential": (
        key, day(landed), kind, status, county, sold and str(day(sold).date()), changed and str(day(changed).date()), "2024-01-01")
    rows = [home("a", 10), home("b", 10), home("c", 30), home("d"), home("e", None, "Expired", 20), home("x", kind="Land"),
            home("f", county="B"), home("g", 5, county="B"), home("h", county="B"), home("i", 2, county="C"), home("j", county=None),
            home("a", None, landed=1), home("k", None, "Canceled", None), home("b", 10)]
    df = spark.createDataFrame(rows, "ListingKey string, landed_at timestamp, PropertyType string, MlsStatus string, CountyOrParish string, "
                                     "PurchaseContractDate string, ContractStatusChangeDate string, ListingContractDate string")
    # A: 3/5 wait after day 10; of the two left on day 30 one sells, which leaves 0.3.
    assert {tuple(r) for r in time_to_contract(df).collect()} == {("A", 5, 3, 30), ("B", 3, 1, None), ("C", 1, 1, 2)}


def dense_index(rows, base="2024-01"):
    """The same least squares with a column for every county and month."""
    counties, months = (sorted({r[k] for r in rows}) for k in (0, 1))
    x = np.array([[np.log(a), *[c == k for k in counties], *[m == k for k in months]] for c, m, a, _ in rows], float)
    effects = np.linalg.lstsq(x, np.log([p for *_, p in rows]), rcond=None)[0][1 + len(counties):]
    space = np.linalg.pinv(x) @ x
    out = {}
    for i, month in enumerate(months):
        want = np.zeros(x.shape[1])
        want[1 + len(counties) + i] += 1
        want[1 + len(counties) + months.index(base)] -= 1
        out[month] = 100 * np.exp(effects[i] - effects[months.index(base)]) if np.allclose(want @ space, want) else None
    return out


@pytest.mark.parametrize("areas", ["free", "by month", "constant"])
def test_index_equals_dense_least_squares(spark, areas):
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        month = rng.randint(1, 8)
        county = rng.choice("abc" if month < 5 else "de" if month < 8 else "f")
        area = {"free": rng.uniform(500, 4000), "by month": 1000.0 * (1 + month // 3), "constant": 900.0}[areas]
        rows.append((county, f"2024-0{month}", area, area * rng.uniform(200, 300) * month))
    df = spark.createDataFrame([(c, m, str(a), str(p)) for c, m, a, p in rows] + [("a", None, "1", "1"), (None, "2024-02", "1", "1")],
                               "CountyOrParish string, close_yrmo string, LivingArea string, ClosePrice string")
    got = {r["close_yrmo"]: r["price_index"] for r in quality_adjusted_price_index(df).collect()}
    want = dense_index(rows)
    assert got.keys() == want.keys() and got["2024-06"] is None
    assert all(got[m] == want[m] if want[m] is None else got[m] == pytest.approx(want[m], rel=1e-9) for m in want)
    assert all(r["price_index"] is None for r in quality_adjusted_price_index(df, "1999-01").collect())
    assert quality_adjusted_price_index(df.where(F.lit(False))).count() == 0
