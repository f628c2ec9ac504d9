"""estatelens: Spark jobs for residential property listing and sale data.

The package turns landed monthly extract files, listing-service feed pages, a
weekly mortgage rate series and school-district polygons into combined,
enriched, cleaned and feature-engineered tables, and into the market and
data-quality reports built on them. Every function composes DataFrames; only
the jobs in ``estatelens.plans.jobs`` and ``estatelens.streaming`` write.
"""

__all__ = ["fields"]
