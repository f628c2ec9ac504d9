"""Typed measures carried alongside text columns.

Stages that compare or aggregate a numeric field parse it once into a hidden
``_n_<field>`` column; later operators read that column instead of parsing
the text again, and public tables drop it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from estatelens.functions.parsing import parse_number

TYPED_PREFIX = "_n_"
TYPED_MEASURES = ["ClosePrice", "OriginalListPrice", "LivingArea", "DaysOnMarket", "ListPrice"]


def typed_name(field: str) -> str:
    return f"{TYPED_PREFIX}{field}"


def with_typed_measures(df: DataFrame, fields=TYPED_MEASURES) -> DataFrame:
    """Add ``_n_<field>`` for each listed field present as text."""
    return df.withColumns({typed_name(f): parse_number(f) for f in fields
                           if f in df.columns and typed_name(f) not in df.columns})


def measure(df: DataFrame, field: str) -> Column:
    """The parsed value of ``field``: its typed column when present."""
    t = typed_name(field)
    return df[t] if t in df.columns else parse_number(field)


def drop_typed(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(TYPED_PREFIX)])
