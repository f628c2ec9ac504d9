"""The listing and sold chains as lazy DataFrames.

    extract files ─ select ─ combine ─ residential ─ enrich ─ clean
                                                  (sold) └ metrics + districts ─ outlier flags ─ clean split

Nothing here runs an action except two tiny ones while planning: collecting
the chosen-file manifest (one row per file, for the column layout) and the
outlier fences (two numbers per measure). Each stage is a narrow projection of
the previous one, so Catalyst prunes every column a report does not use down
to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from estatelens.functions.measures import drop_typed
from estatelens.operators import combine as combine_ops
from estatelens.operators import features, outliers, quality, rates, spatial
from estatelens.sources.districts import district_boundaries
from estatelens.sources.tables import Tables

ENRICH_DATE = {"sold": "CloseDate", "listing": "ListingContractDate"}


class Chain:
    """The stages of one dataset (``listing`` or ``sold``) over a table folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, dataset: str):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.dataset = dataset

    @cached_property
    def combined(self) -> combine_ops.Combined:
        return combine_ops.combine_months(self.tables, self.dataset)

    @cached_property
    def union(self) -> DataFrame:
        """Chosen-file rows on the combined layout, before the residential filter."""
        return self.combined.table()

    @cached_property
    def residential(self) -> DataFrame:
        return self.combined.residential()

    @cached_property
    def monthly_rates(self) -> DataFrame:
        return rates.monthly_rate_mean(rates.weekly_rate_series(self.tables["weekly_rates"]))

    @cached_property
    def enriched(self) -> DataFrame:
        return rates.enrich_with_rates(self.residential, self.monthly_rates, ENRICH_DATE[self.dataset])

    @cached_property
    def cleaned(self) -> DataFrame:
        return quality.clean(self.enriched, drop_repeats=True)

    # Sold-only stages.

    @cached_property
    def boundaries(self) -> DataFrame:
        return district_boundaries(self.tables["school_districts"])

    @cached_property
    def district_index(self):
        return spatial.prepared_index(self.boundaries)

    @cached_property
    def metrics_typed(self) -> DataFrame:
        """``metrics`` plus hidden parsed measures for the later stages."""
        return features.with_districts(features.engineer_metrics(self.cleaned), self.boundaries,
                                       index=self.district_index)

    @cached_property
    def metrics(self) -> DataFrame:
        """Cleaned sales with metrics and SchoolDistrictName, one row per match."""
        return drop_typed(self.metrics_typed)

    @cached_property
    def fences(self) -> DataFrame:
        return outliers.iqr_fences(self.metrics_typed)

    @cached_property
    def fence_values(self) -> dict:
        return outliers.collect_fences(self.fences)

    @cached_property
    def flagged_typed(self) -> DataFrame:
        return outliers.add_outlier_flags(self.metrics_typed, self.fence_values)

    @cached_property
    def flagged(self) -> DataFrame:
        """All metrics rows with invalid and outlier flags."""
        return drop_typed(self.flagged_typed)

    @cached_property
    def clean_split(self) -> DataFrame:
        """Rows with neither an invalid nor an outlier flag (typed measures kept)."""
        return outliers.clean_subset(self.flagged_typed)



def sold_chain(spark: SparkSession, tables_dir: str) -> Chain:
    return Chain(spark, tables_dir, "sold")


def listing_chain(spark: SparkSession, tables_dir: str) -> Chain:
    return Chain(spark, tables_dir, "listing")
