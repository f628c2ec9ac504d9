"""Monthly extract files as CSV, read and written without loss.

A file's first line names its columns; a name may come twice. Files with the
same header are read in one scan. Fields may hold commas, quotes (doubled),
line breaks and outer spaces. As a quoted field may hold line breaks, a file is
read by one task; different files are read side by side.
"""

from __future__ import annotations

import csv
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import is_missing
from estatelens.sources.manifest import header_columns

#: Quotes are doubled, spaces kept, and empty fields null.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}

#: Most rows in one written file.
ROWS_PER_FILE = 250_000

MANIFEST = "dataset string, file_id string, file_name string, header array<string>, crlf boolean, landed_at timestamp"


def read_header(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """The column names in a file's first record, none for an empty file, and
    whether its lines end in a carriage return."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(target)
    try:
        lines = jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\n")
        text = lines.next() if lines.hasNext() else ""
        while text.count('"') % 2 and lines.hasNext():  # a name with a line break
            text += "\n" + lines.next()
    finally:
        stream.close()
    return next(csv.reader([text.removeprefix("\ufeff").removesuffix("\r")]), []), text.endswith("\r")


def landed_csv_files(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """One row per CSV file anywhere below ``folder``, with its header.

    The path serves as ``file_id``. Only names, times and headers reach the driver.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
              .load(folder).select("path", "modificationTime").collect())
    rows = [(dataset, r["path"], posixpath.basename(r["path"]), *read_header(spark, r["path"]), r["modificationTime"]) for r in listed]
    return spark.createDataFrame(rows, MANIFEST)


def _text_of_files(spark: SparkSession, paths: list[str], columns: list[str]) -> DataFrame:
    """All fields as they stand in the files; empty ones are null."""
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
    literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(literal, multiLine=True)


def read_csv_files(spark: SparkSession, paths: list[str], columns: list[str], crlf: bool = False) -> DataFrame:
    """Rows of files that share a header, as text; missing values are null.

    With ``crlf``, the carriage return that ends a line is no part of its last field.
    """
    rows = _text_of_files(spark, paths, columns)
    if crlf and columns:
        rows = rows.withColumn(columns[-1], F.regexp_replace(rows[f"`{columns[-1]}`"], "\r\\z", ""))
    return rows.select(*[F.when(~is_missing(rows[f"`{c}`"]), rows[f"`{c}`"]).alias(c) for c in columns])


def union_csv_files(spark: SparkSession, files: list[dict], layout: list[str]) -> DataFrame:
    """Rows of all ``files`` (``file_id``, ``header`` and ``crlf``) on the columns of ``layout``.

    One scan for each distinct header. Columns come by name, whatever their
    order in a file; those a file lacks are null and those beyond the layout go.
    """
    by_header: dict[tuple, list[str]] = {}
    for f in files:
        by_header.setdefault((tuple(f["header"]), f["crlf"]), []).append(f["file_id"])
    union = None
    for (header, crlf), paths in by_header.items():
        columns = header_columns(list(header))
        rows = read_csv_files(spark, paths, columns, crlf).select(
            *[F.col(f"`{c}`") if c in columns else F.lit(None).cast("string").alias(c) for c in layout])
        union = rows if union is None else union.unionByName(rows)
    return union


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as headed CSV files in ``folder`` and read them back.

    All text is quoted, so that every value comes back as it was. Long parts are
    split, as one task reads a whole file.
    """
    df.write.options(**CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)
    return _text_of_files(df.sparkSession, [folder], df.columns)
