"""Credentials in texts, told from copied examples by who else holds them.

Candidate values are hashed and counted over the whole corpus by distinct
repositories and owners. A value that many owners hold is an example that
people copy; one that a single owner holds looks live. Assignments, access
keys and long hex strings are always reported. Other opaque strings are too
common for that, so they are reported only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.staging import staged

#: Most owners and repositories that hold a value which still looks live.
MAX_OWNERS, MAX_REPOSITORIES = 1, 3

#: Kind, pattern, group of the value, least characters, and what these are counted on.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]{24,})", 1, 24),
    ("opaque", r"(?<![\w+-])((?=[\w+-]*[0-9])(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]{24,})", 1, 24),
]
BASE = [k for k, *_ in KINDS if k != "opaque"]
_EMPTY = "array<struct<start:int,kind:int,end:int,value:bigint>>"


def _matches(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one kind, in code points: what stands between the matches and
    the matches themselves add up to the positions."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"),
                        F.xxhash64(x["value"]).alias("value"))
        good = F.length(x["value"]) >= least
        return F.struct(end.alias("at"), F.when(good, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_EMPTY).alias("spans"))
    found = F.aggregate(parts, start, step)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_EMPTY))


def candidates(text: Column) -> Column:
    """All candidate spans of a text by start, then kind; none for a null."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, i, *rest) for i, (_, *rest) in enumerate(KINDS)]))


def ownership(found: DataFrame) -> DataFrame:
    """Whether each candidate value looks live, from rows of value, repository
    and owner. A null repository or owner counts as one of its own."""
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    held = found.select("value", name("repository").alias("repository"), name("owner").alias("owner")).distinct()
    return held.groupBy("value").agg(
        ((F.count_distinct("owner") <= MAX_OWNERS) & (F.count_distinct("repository") <= MAX_REPOSITORIES)).alias("live"))


def scan_credentials(docs: DataFrame, text: str, repository: Column, owner: Column) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, with its ``spans``.

    A span has start and end (code points, end exclusive), kind and ``live``.
    Rows with null or empty texts have no spans. Repeated rows are scanned
    alike, and count once for their repository and owner. Only rows that hold
    a candidate are written and joined; the others pass straight through.
    """
    rows = docs.select(F.struct("*").alias("document"), candidates(docs[text]).alias("found"),
                       repository.alias("repository"), owner.alias("owner"))
    none = "array<struct<start:int,kind:string,end:int,live:boolean>>"
    clean = rows.where(F.size("found") == 0).select("document", F.array().cast(none).alias("spans"))
    suspects = staged(rows.where(F.size("found") > 0).withColumn("row", F.monotonically_increasing_id()))
    spans = suspects.select("row", "repository", "owner", F.explode("found").alias("span")).select(
        "row", "repository", "owner", "span", F.col("span.value").alias("value"))
    kinds = F.array(*[F.lit(k) for k, *_ in KINDS])
    judged = (spans.join(ownership(spans), "value")
              .where(F.col("live") | (F.col("span.kind") < len(BASE)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.start", "span.kind", "span.end", "live"))).alias("spans")))
    named = F.transform("spans", lambda x: F.struct(
        x["start"].alias("start"), kinds[x["kind"]].alias("kind"), x["end"].alias("end"), x["live"].alias("live")))
    return clean.unionByName(
        suspects.select("row", "document").join(judged, "row", "left")
        .select("document", F.coalesce(named, F.array().cast(none)).alias("spans")))


def masked(text: Column, spans: Column, mask: str = "[credential]") -> Column:
    """The text with each span replaced; spans that overlap give one mask."""
    def step(acc: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= acc["at"], F.concat(F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(mask)))
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"),
                        F.concat(acc["out"], F.coalesce(gap, F.lit(""))).alias("out"))

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step)
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
