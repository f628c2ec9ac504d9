"""Exact quantiles of groups of any size.

``percentile`` keeps every distinct value of a group in the memory of one task.
Here equal values are counted first, whatever group they are in. Counts of
narrow value ranges, some thousands a group, tell which ranges hold the wanted
ranks. Only the values of those ranges are sorted, each range on its own, and
Spark may spill them. The plan is the same at every size.
"""

from __future__ import annotations

from functools import reduce
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import nan_to_null

#: Value ranges for each unit of a value's logarithm.
RANGES = 4096


def _range_of(v: Column) -> Column:
    """Number of the range that holds ``v``; it never falls as ``v`` grows."""
    return F.signum(v) * F.rint(F.log1p(F.abs(v)) * RANGES)


def grouped_quantiles(df: DataFrame, keys: list[str], measures: dict[str, Column], quantiles: list[float]) -> DataFrame:
    """Per group: ``rows`` and, for each measure, a struct of ``n``, ``mean`` and ``at``.

    ``n`` counts values that are neither null nor NaN, and ``at`` holds their
    quantiles, interpolated linearly as by ``percentile``; null without values
    or between two opposite infinities. Without ``keys``, the whole table is one
    group. Null keys form a group of their own.
    """
    names, ks = list(measures), range(len(quantiles))
    key = [f"_k{i}" for i in range(len(keys))]
    cells = df.select(*[F.col(k).alias(a) for k, a in zip(keys, key)], F.inline(F.array(*[
        F.struct(F.lit(i).alias("_m"), nan_to_null(measures[c].cast("double")).alias("_v")) for i, c in enumerate(names)])))
    counts = cells.groupBy(*key, "_m", "_v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_r", _range_of(F.col("_v")))

    filled = F.when(F.col("_r").isNotNull(), F.col("_n"))
    ranges = counts.groupBy(*key, "_m", "_r").agg(F.sum(filled).alias("_n"))
    group = Window.partitionBy(*key, "_m")
    ranges = ranges.withColumns({"_upto": F.sum("_n").over(group.orderBy(F.col("_r").asc_nulls_last())), "_all": F.sum("_n").over(group)})

    def rank(q: float, side) -> Column:
        return side((F.col("_all") - 1) * F.lit(float(q)))

    def within(q: float, side, first: Column, end: Column) -> Column:
        return (rank(q, side) >= first) & (rank(q, side) < end)

    wanted = reduce(operator.or_, [within(q, side, F.col("_upto") - F.col("_n"), F.col("_upto")) for q in quantiles for side in (F.floor, F.ceil)])
    place = [*key, "_m", "_r"]
    wanted = ranges.where(wanted).select(*[F.col(c).alias(f"_of{c}") for c in place], (F.col("_upto") - F.col("_n")).alias("_before"), "_all")

    inside = counts.join(wanted, reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"_of{c}")) for c in place]))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*place).orderBy("_v"))
    found = inside.withColumn("_upto", upto).select(*key, "_m", *[
        F.when(within(q, side, F.col("_upto") - F.col("_n"), F.col("_upto")), F.col("_v")).alias(f"_{name}{k}")
        for k, q in enumerate(quantiles) for name, side in (("low", F.floor), ("high", F.ceil))])

    both = counts.select(*key, "_m", "_v", "_n").unionByName(found, allowMissingColumns=True)
    aggs = [F.sum(F.when(F.col("_m") == 0, F.col("_n"))).alias("_rows")]
    for i in range(len(names)):
        mine = lambda c: F.when(F.col("_m") == i, c)
        aggs += [F.sum(mine(F.when(F.col("_v").isNotNull(), F.col("_n")))).alias(f"_n{i}"), F.sum(mine(F.col("_v") * F.col("_n"))).alias(f"_sum{i}")]
        aggs += [F.max(mine(F.col(f"_{name}{k}"))).alias(f"_{name}{k}_{i}") for k in ks for name in ("low", "high")]

    def result(i: int) -> Column:
        n = F.coalesce(F.col(f"_n{i}"), F.lit(0))

        def value(k: int) -> Column:
            low, high, at = F.col(f"_low{k}_{i}"), F.col(f"_high{k}_{i}"), (n - 1) * F.lit(float(quantiles[k]))
            return F.when(low == high, low).otherwise(nan_to_null((F.ceil(at) - at) * low + (at - F.floor(at)) * high))

        return F.struct(n.alias("n"), nan_to_null(F.try_divide(F.col(f"_sum{i}"), n)).alias("mean"), F.array(*[value(k) for k in ks]).alias("at"))

    return both.groupBy(*key).agg(*aggs).select(
        *[F.col(a).alias(k) for k, a in zip(keys, key)], F.coalesce("_rows", F.lit(0)).alias("rows"),
        *[result(i).alias(c) for i, c in enumerate(names)])


def grouped_medians(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """Per group: ``rows`` and, for each measure, its median and ``<name>_n`` values."""
    found = grouped_quantiles(df, keys, measures, [0.5])
    return found.select(*keys, "rows", *[F.col(c)["at"][0].alias(c) for c in measures], *[F.col(c)["n"].alias(f"{c}_n") for c in measures])
