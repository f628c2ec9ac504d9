"""A price index that a changed mix of sales doesn't move.

Least squares explain the logarithm of a price by that of the living area, an
effect of the county and one of the month. Spark reduces all sales to sums by
county and month and takes the counties out of the equations. What is left has
one unknown a month, few enough to be solved at once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.measures import measure

#: Share of the areas' spread below which months and counties explain all of it.
COLLINEAR = 1e-10


def _connected(links: np.ndarray) -> np.ndarray:
    """The first month that each month shares counties with, directly or through others."""
    label = np.arange(len(links))
    while True:
        least = np.where(links, label, len(links)).min(axis=1, initial=len(links))
        least = np.minimum(least, label)
        if (least == label).all():
            return label
        label = least


def month_effects(sales: DataFrame) -> tuple[list[str], list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Months, their sales, effects, first connected month and tie to the areas.

    ``sales`` has county, month, ``x`` and ``y``. Two effects can be compared if
    their months are connected and equally tied: where months and counties
    explain all areas, the data can't tell a month's effect from that of its areas.
    """
    cells = sales.groupBy("county", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
        (F.var_pop("x") * F.count(F.lit(1))).alias("xx"), (F.covar_pop("x", "y") * F.count(F.lit(1))).alias("xy"))
    county = Window.partitionBy("county")
    total = F.sum("n").over(county)
    cells = cells.withColumns({"total": total, **{d: F.col(c) - F.sum(F.col("n") * F.col(c)).over(county) / total for d, c in (("dx", "x"), ("dy", "y"))}})
    n, dx, dy = F.col("n"), F.col("dx"), F.col("dy")
    sums = cells.groupBy("month").agg(
        F.sum("n").alias("n"), F.sum(n * dx).alias("x"), F.sum(n * dy).alias("y"),
        F.sum(F.col("xx") + n * dx * dx).alias("xx"), F.sum(F.col("xy") + n * dx * dy).alias("xy")).orderBy("month").collect()
    months = [r["month"] for r in sums]
    if not months:
        return [], [], np.zeros(0), np.zeros(0, int), np.zeros(0)
    others = cells.select("county", F.col("month").alias("other"), F.col("n").alias("m"))
    pairs = cells.select("county", "month", "n", "total").join(others, "county").groupBy("month", "other").agg(
        F.sum(F.col("n") * F.col("m") / F.col("total")).alias("w")).collect()  # at most months squared
    at = {m: i for i, m in enumerate(months)}
    shared = np.zeros((len(months), len(months)))
    for r in pairs:
        shared[at[r["month"]], at[r["other"]]] = r["w"]
    first = _connected(shared > 0)
    free = np.flatnonzero(first != np.arange(len(months)))  # a first month's effect is 0
    table = {c: np.array([r[c] for r in sums], float) for c in ("n", "x", "y", "xx", "xy")}
    equations = (np.diag(table["n"]) - shared)[np.ix_(free, free)]
    by_area, effects = np.zeros(len(months)), np.zeros(len(months))
    if len(free):
        by_area[free], effects[free] = np.linalg.solve(equations, np.stack((table["x"][free], table["y"][free]), axis=1)).T
    spread = table["xx"].sum()
    left = spread - by_area @ table["x"]
    if left > COLLINEAR * spread:
        effects -= by_area * (table["xy"].sum() - by_area @ table["y"]) / left
        by_area[:] = 0
    return months, table["n"].astype(int).tolist(), effects, first, by_area


def quality_adjusted_price_index(clean: DataFrame, base: str = "2024-01") -> DataFrame:
    """Sales and index of each ``close_yrmo``, 100 in the ``base`` month.

    Null where the data doesn't tell a month's level from that of the base month.
    """
    price, area = measure(clean, "ClosePrice"), measure(clean, "LivingArea")
    sales = clean.select(F.col("CountyOrParish").alias("county"), F.col("close_yrmo").alias("month"), F.ln(area).alias("x"), F.ln(price).alias("y"))
    months, counts, effects, first, tie = month_effects(sales.dropna())
    rows = []
    for i, month in enumerate(months):
        b = months.index(base) if base in months else None
        known = b is not None and first[i] == first[b] and abs(tie[i] - tie[b]) <= COLLINEAR ** 0.5
        rows.append((month, counts[i], float(100 * np.exp(effects[i] - effects[b])) if known else None))
    return clean.sparkSession.createDataFrame(rows, "close_yrmo string, sales bigint, price_index double")
