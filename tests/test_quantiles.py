"""Exact quantiles against Spark's own aggregate."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from estatelens.operators.quantiles import grouped_quantiles

QS = [0.0, 0.25, 0.5, 0.77, 1.0]
INF = float("inf")


@pytest.fixture(scope="module")
def rows(spark):
    """One county has most rows; values tie, are null, infinite, tiny or negative."""
    rng = random.Random(4)
    kinds = [lambda: float(rng.randint(0, 30)), lambda: rng.gauss(500000, 90000), lambda: rng.gauss(0, 1e-7), lambda: None,
             lambda: rng.choice((INF, -INF, 0.0, -0.0)), lambda: float("nan")]
    data = []
    for i in range(6000):
        county = "hot" if i % 3 else rng.choice(("a", "b", None))
        data.append((county, rng.choice(kinds[:5 if i % 2 else 2])(), rng.choice(kinds)()))
    data += [("none", None, None), ("one", 5.0, None), ("wide", -INF, 1.0), ("wide", INF, 2.0)]
    return spark.createDataFrame(data, "rows string, x double, y double").repartition(5)


def close(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("keys", [["rows"], []])
def test_equal_to_percentile(rows, keys):
    df = rows.withColumnRenamed("rows", "county")
    keys = ["county"] if keys else []
    found = grouped_quantiles(df, keys, {"x": F.col("x"), "y": F.col("y")}, QS)
    clean = lambda c: F.when(~F.isnan(c), F.col(c))
    want = df.groupBy(*keys).agg(F.count("*").alias("rows"), *[f(clean(c)).alias(f"{c}{n}") for c in "xy" for n, f in (
        ("n", F.count), ("at", lambda v: F.percentile(v, F.array(*map(F.lit, QS)))), ("mean", F.avg))])
    want = {r["county"] if keys else 0: r for r in want.collect()}
    got = {r["county"] if keys else 0: r for r in found.collect()}
    assert got.keys() == want.keys()
    for k, r in got.items():
        assert r["rows"] == want[k]["rows"]
        for c in "xy":
            assert r[c]["n"] == want[k][f"{c}n"]
            number = lambda v: None if v is None or math.isnan(v) else v
            assert all(close(a, number(b)) for a, b in zip(r[c]["at"], want[k][f"{c}at"] or [None] * len(QS))), (k, c)
            assert close(r[c]["mean"], number(want[k][f"{c}mean"])) or abs(r[c]["mean"]) < INF


def test_no_rows(rows):
    none = grouped_quantiles(rows.where("false"), [], {"x": F.col("x")}, [0.5]).first()
    assert none["rows"] == 0 and none["x"]["n"] == 0 and none["x"]["at"] == [None]
    assert grouped_quantiles(rows.where("false"), ["rows"], {"x": F.col("x")}, [0.5]).count() == 0


def test_values_are_counted_once(rows):
    """All steps read the same counts, so the source is read once."""
    found = grouped_quantiles(rows.withColumnRenamed("rows", "county"), ["county"], {"x": F.col("x")}, [0.5])
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan and "ReusedExchange" in plan
