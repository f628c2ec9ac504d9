"""Combine the chosen monthly files of a dataset into one table.

Rows of the chosen files are projected onto the combined layout (the union by
name of their headers); a column a file lacks is null in its rows, repeated
rows are kept and values stay the text as stored. The residential filter then
keeps rows whose PropertyType is exactly ``Residential``.

The file filter is an ``IN`` list on ``file_id`` pushed to the Parquet scan,
so combining is a single narrow stage with no shuffle; beyond
``MAX_INLINE_FILES`` chosen files it becomes a semi join against the manifest
and the optimizer picks the strategy from table sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.fields import EXTRACT_TABLES, START_MONTH, END_MONTH
from estatelens.sources.manifest import (SelectedFiles, collect_selection,
                                         select_monthly_files)
from estatelens.sources.tables import Tables

MAX_INLINE_FILES = 5000
RESIDENTIAL = "Residential"


@dataclass
class Combined:
    """The union of a dataset's chosen files and what it is made of."""

    dataset: str
    union: DataFrame          # chosen-file rows on the combined layout, with file_id
    selection: SelectedFiles
    selected: DataFrame       # manifest rows of the chosen files (all datasets)

    @property
    def layout(self) -> list[str]:
        return self.selection.layout

    def table(self) -> DataFrame:
        """The union on the layout columns only (no file_id)."""
        return self.union.select(*self.layout)

    def residential(self) -> DataFrame:
        """The combined residential table."""
        return residential_filter(self.table())


def residential_filter(df: DataFrame, column: str = "PropertyType",
                       value: str = RESIDENTIAL) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly; null is dropped."""
    if column not in df.columns:
        raise KeyError(f"{column} column not found")
    return df.filter(F.col(column) == value)


def rows_of_files(extract: DataFrame, selected: DataFrame, selection: SelectedFiles) -> DataFrame:
    if len(selection.file_ids) <= MAX_INLINE_FILES:
        return extract.filter(F.col("file_id").isin(selection.file_ids))
    ids = selected.filter(F.col("dataset") == selection.dataset).select("file_id")
    return extract.join(ids, "file_id", "left_semi")


def combine_months(tables: Tables, dataset: str, start_month: str = START_MONTH,
                   end_month: str = END_MONTH) -> Combined:
    """Build the combined (not yet residential-filtered) table of ``dataset``.

    Raises ``FileNotFoundError`` when no file is chosen.
    """
    extract = tables[EXTRACT_TABLES[dataset]]
    selected = select_monthly_files(tables["extract_files"], start_month, end_month)
    selection = collect_selection(selected, dataset, extract.columns)
    if not selection.file_ids:
        raise FileNotFoundError(f"no {dataset} file selected for {start_month}-{end_month}")
    rows = rows_of_files(extract, selected, selection)
    cols = [F.col("file_id")] + [
        F.col(c) if c in extract.columns else F.lit(None).cast("string").alias(c)
        for c in selection.layout]
    return Combined(dataset, rows.select(*cols), selection, selected)
