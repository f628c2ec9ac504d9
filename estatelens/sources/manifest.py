"""Monthly file selection and the combined column layout.

Each landed file belongs to a month given by the last six digits of its name.
Per dataset and month one file is read: a regular file beats a ``_filled``
refill, and between equals the smaller name wins. Refilled files carry two
trailing columns that are not part of the layout.

The manifest has one row per landed file, so it is tiny next to the extract
rows; the layout (column names) is needed to build the plan and is the only
thing collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.fields import END_MONTH, REPEAT_SUFFIX, START_MONTH
from estatelens.functions import file_month, is_filled_file, month_sequence


#: The trailing columns of refilled files.
FILL_COLUMNS = ["FillBatch", "FillNote"]


def file_manifest(extract_files: DataFrame) -> DataFrame:
    """Every landed file with its month, refill marker and trimmed header."""
    filled = is_filled_file("file_name")
    n = F.size("header")
    return (extract_files
            .withColumn("month", file_month("file_name"))
            .withColumn("is_filled", filled)
            .withColumn("dropped_columns",
                        F.when(filled & (n >= 2), F.slice("header", -2, 2))
                        .when(filled, F.col("header"))
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("kept_header",
                        F.when(filled, F.slice("header", 1, F.greatest(n - 2, F.lit(0))))
                        .otherwise(F.col("header"))))


def select_monthly_files(extract_files: DataFrame, start_month: str = START_MONTH,
                         end_month: str = END_MONTH) -> DataFrame:
    """One chosen file per dataset and month in the inclusive range.

    Columns: dataset, month, file_id, file_name, is_filled, dropped_columns,
    width (header length after the trim), kept_header, landed_at.
    """
    m = file_manifest(extract_files)
    in_range = (F.length("month") == 6) & F.col("month").between(start_month, end_month)
    w = Window.partitionBy("dataset", "month").orderBy("is_filled", "file_name", "file_id")
    return (m.filter(in_range)
            .withColumn("_rank", F.row_number().over(w))
            .filter("_rank = 1")
            .select("dataset", "month", "file_id", "file_name", "is_filled",
                    "dropped_columns", F.size("kept_header").alias("width"),
                    "kept_header", "landed_at"))


def expected_months(start_month: str = START_MONTH, end_month: str = END_MONTH,
                    spark=None, datasets=("listing", "sold")) -> DataFrame:
    """Every (dataset, YYYYMM) of the inclusive range."""
    base = spark.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"))
    return base.select("dataset", F.explode(month_sequence(start_month, end_month)).alias("month"))


def missing_months(selected: DataFrame, start_month: str = START_MONTH,
                   end_month: str = END_MONTH) -> DataFrame:
    """Expected (dataset, month) pairs with no selected file."""
    spark = selected.sparkSession
    exp = expected_months(start_month, end_month, spark)
    return exp.join(selected.select("dataset", "month"), ["dataset", "month"], "left_anti")


def header_columns(header: list[str]) -> list[str]:
    """Column names a header maps to: a name's second slot is ``X_1``."""
    seen: dict[str, int] = {}
    out = []
    for name in header:
        k = seen.get(name, 0)
        out.append(name if k == 0 else f"{name}{REPEAT_SUFFIX}" if k == 1 else f"{name}_{k}")
        seen[name] = k + 1
    return out


@dataclass(frozen=True)
class SelectedFiles:
    """The chosen files of one dataset and the combined layout they give."""

    dataset: str
    file_ids: list[int]
    layout: list[str]
    files: list[dict]


def collect_selection(selected: DataFrame, dataset: str,
                      table_columns: list[str]) -> SelectedFiles:
    """Collect the (small) chosen-file manifest of one dataset.

    ``layout`` is the union by name of the chosen files' trimmed headers,
    ordered as the extract table stores its columns.
    """
    rows = (selected.filter(F.col("dataset") == dataset)
            .select("file_id", "file_name", "month", "kept_header")
            .orderBy("month").collect())
    names: set[str] = set()
    files = []
    for r in rows:
        cols = header_columns(list(r["kept_header"] or []))
        names.update(cols)
        files.append({"file_id": r["file_id"], "file_name": r["file_name"],
                      "month": r["month"], "columns": cols})
    ordered = [c for c in table_columns if c in names]
    ordered += sorted(names.difference(table_columns))
    return SelectedFiles(dataset, [r["file_id"] for r in rows], ordered, files)
