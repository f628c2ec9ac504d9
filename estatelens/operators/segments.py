"""Market segment summaries with exact or approximate medians.

Exact medians come from distributed ranks (``grouped_medians``), so a county
that holds most sales is no burden to a single task. The approximate form
keeps a bounded sketch for each group and reads its input in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import nan_to_null
from estatelens.functions.measures import measure
from estatelens.operators.quantiles import grouped_medians

APPROX_ACCURACY = 10000


def approx_median(c: Column, accuracy: int = APPROX_ACCURACY) -> Column:
    return nan_to_null(F.percentile_approx(c, F.lit(0.5), accuracy).cast("double"))


def segment_summary(metrics: DataFrame, keys: list[str], exact: bool = True) -> DataFrame:
    """Rows with non-null ``keys`` by group: count of non-null ClosePrice and four medians."""
    measures = {
        "median_close_price": measure(metrics, "ClosePrice"),
        "median_price_per_sqft": F.col("price_per_sqft"),
        "median_days_on_market": measure(metrics, "DaysOnMarket"),
        "median_price_ratio": F.col("price_ratio"),
    }
    rows = metrics.dropna(subset=keys)
    if not exact:
        return rows.groupBy(*keys).agg(F.count(measures["median_close_price"]).alias("count"),
                                       *[approx_median(v).alias(c) for c, v in measures.items()])
    return grouped_medians(rows, keys, measures).select(*keys, F.col("median_close_price_n").alias("count"), *measures)


def segment_by_type(metrics: DataFrame, exact: bool = True) -> DataFrame:
    return segment_summary(metrics, ["PropertyType", "PropertySubType"], exact)


def segment_by_county(metrics: DataFrame, exact: bool = True) -> DataFrame:
    """Counties ranked by median sale price, nulls last, then by name."""
    return (segment_summary(metrics, ["CountyOrParish"], exact)
            .orderBy(F.desc_nulls_last("median_close_price"), F.asc("CountyOrParish")))
