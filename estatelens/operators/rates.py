"""Weekly mortgage rates, their monthly means and the rate enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import parse_calendar_date, parse_date, parse_number, year_month


def weekly_rate_series(weekly_rates: DataFrame) -> DataFrame:
    """One typed row per weekly row: ``date`` (date) and ``rate_30yr_fixed``.

    The first column is the observation date and the second the rate, taken
    by position; ``.`` and other unparseable rates are null.
    """
    date_col, rate_col = weekly_rates.columns[:2]
    d = F.col(date_col)
    return weekly_rates.select(
        F.when(F.trim(d).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               parse_calendar_date(F.trim(d))).alias("date"),
        parse_number(rate_col).alias("rate_30yr_fixed"))


def monthly_rate_mean(series: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null weekly rates per calendar month.

    The result has at most one row per calendar month, so it is bounded by
    the span of the series and safe to broadcast.
    """
    return (series.filter(F.col("date").isNotNull() & F.col("rate_30yr_fixed").isNotNull())
            .groupBy(year_month("date").alias("year_month"))
            .agg(F.avg("rate_30yr_fixed").alias("rate_30yr_fixed")))


def enrich_with_rates(df: DataFrame, monthly: DataFrame, date_column: str) -> DataFrame:
    """Replace ``date_column`` by its parsed timestamp, add ``year_month`` and
    the month's mean ``rate_30yr_fixed`` (null when the month has none).

    A left join on the month key: the monthly table has one row per month, so
    the row count never changes. It is broadcast because it holds at most one
    row per calendar month.
    """
    if date_column not in df.columns:
        raise KeyError(f"{date_column} column not found")
    typed = (df.withColumn(date_column, parse_date(date_column))
             .withColumn("year_month", year_month(date_column)))
    return typed.join(F.broadcast(monthly), "year_month", "left").select(
        *df.columns, "year_month", "rate_30yr_fixed")
