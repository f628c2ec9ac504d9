"""Monthly CSV files read, combined and written for dashboards."""

from __future__ import annotations

import csv
import os

import pytest

from estatelens.plans import jobs
from estatelens.sources import csv_files
from estatelens.sources.csv_files import read_csv_files, write_csv

ODD = ['a, "b"', "line\nbreak", "cr\r\nlf", "  outer  ", "007", "é", 'ends\\', '"', "\\", "a\rb", "#x", "'", "\ttab"]


def land(folder, name, header, rows, **kw):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        csv.writer(f, **kw).writerows([header, *rows])


def test_combined_months(spark, scratch):
    home = "Residential"
    land(f"{scratch}/in/1", "Sold {a} 202401.csv", ["ListingKey", "City", "PropertyType"], [[f"k{i}", v, home] for i, v in enumerate(ODD)])
    land(f"{scratch}/in/2", "Sold_202402.csv", ["PropertyType", "City", "ListingKey", "City"], [[home, "x", "a", "y"], [home, "x", "a", "y"], ["Land", "x", "b", ""]], lineterminator="\n")
    land(f"{scratch}/in/3", "Sold_202402_filled.csv", ["PropertyType", "ListingKey", "FillBatch", "FillNote"], [[home, "never", "1", "2"]])
    land(f"{scratch}/in/4", "Sold_202403_filled.csv", ["PropertyType", "ListingKey", "City", "FillBatch", "FillNote"], [[home, "c", " n/a ", "1", "2"], [home, "d", "", "1", "2"]])
    land(f"{scratch}/in/5", "Sold_202404 (1).csv", ["PropertyType"], [[home]])
    result = jobs.run_combine_csv(spark, f"{scratch}/in", "sold", f"{scratch}/out")
    assert result.table.columns == ["ListingKey", "PropertyType", "City", "City_1"]
    want = [(f"k{i}", home, v, None) for i, v in enumerate(ODD)] + [("a", home, "x", "y")] * 2 + [("c", home, None, None), ("d", home, None, None)]
    assert sorted(map(tuple, result.table.collect())) == sorted(want)
    missing = {r["month"] for r in result.reports["missing_months"].collect()}
    assert "202404" in missing and not missing & {"202401", "202402", "202403"}


def test_other_readers_see_the_same(spark, scratch):
    """The files written for dashboards are plain CSV."""
    rows = [(str(i), v) for i, v in enumerate(ODD)] + [("x", None)]
    back = write_csv(spark.createDataFrame(rows, "id string, v string").coalesce(1), f"{scratch}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    part, = [f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]
    with open(f"{scratch}/csv/{part}", newline="", encoding="utf-8") as f:
        assert [tuple(r) for r in csv.reader(f)] == [("id", "v"), *[(a, b or "") for a, b in rows]]


def test_missing_files_and_columns(spark, scratch):
    land(scratch, "Sold_202312.csv", ["PropertyType"], [["Residential"]])
    with pytest.raises(FileNotFoundError):
        jobs.run_combine_csv(spark, scratch, "sold", f"{scratch}/out")
    land(scratch, "Sold_202401.csv", ["City"], [["x"]])
    with pytest.raises(KeyError):
        jobs.run_combine_csv(spark, scratch, "sold", f"{scratch}/out")
    assert read_csv_files(spark, [f"{scratch}/Sold_202401.csv"], ["City"]).count() == 1


def test_written_text_comes_back(spark, scratch, monkeypatch):
    """Also text that means a missing value elsewhere, and from parts that were split."""
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    rows = [("1", "NA"), ("2", " null "), ("3", " "), ("4", None), ("5", "x")]
    back = csv_files.write_csv(spark.createDataFrame(rows, "id string, v string").coalesce(1), f"{scratch}/csv")
    assert sorted(map(tuple, back.collect())) == rows
    assert len([f for f in os.listdir(f"{scratch}/csv") if f.endswith(".csv")]) == 3
