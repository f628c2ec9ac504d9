"""The stages from documents to packed sequences, on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from estatelens.llm.line_quality import judge, kept_texts, line_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    good = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(30)]
    near = good[0].split()
    near[30] = "edited"
    return good + [good[1], " ".join(near), "Log in | Sign up\n" + good[2], "too short", "", None, good[3].replace(" ", " ### ") + " ###"]


def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [r for r in rows if r[0] == 4], SCHEMA)


def test_stages_before_packing(spark, texts):
    kept = pipeline.keep_good_lines(spark, docs(spark, texts), "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(rows) == set(range(33)) and kept.count() == 34
    assert rows[32]["text"] == texts[2] and rows[32]["n_chars"] == len(texts[2])
    single = pipeline.keep_one_of_near_duplicates(spark, kept, "")
    assert sorted(r["doc_id"] for r in single.collect()) == list(range(30))
    assert single.columns == kept.columns


def test_whole_run(spark, texts, scratch):
    docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    packed = pipeline.run(spark, scratch)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert sizes and all(r["n"] == r["end"] <= 4096 for r in sizes)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} <= set(range(30))


def test_no_documents(spark, scratch):
    docs(spark, []).where("false").write.parquet(f"{scratch}/documents.parquet")
    assert pipeline.run(spark, scratch).count() == 0


def test_white_space_and_ordinary_sentences(spark, texts):
    """Spaces never change a verdict, and words that notices use are no notice."""
    bad = texts[-1]
    cases = [bad, bad + "\n" + " " * 4000, texts[0], texts[0] + "\n" + " " * 4000]
    assert judge(pa.array(cases)).field("kept").to_pylist() == [False, False, True, True]
    rows = spark.createDataFrame([(c,) for c in cases], "text string").select(line_quality(F.col("text")).alias("q"))
    assert [r["q"]["kept"] for r in rows.collect()] == [False, False, True, True]
    said = "We log in the forest every winter.\nShe wrote a privacy policy for the school and nobody read more than a line."
    row = spark.createDataFrame([(said + "\nLog in | Read more\n© 2024 All rights reserved.",)], "text string").select(kept_texts(F.col("text")).alias("k")).first()
    assert row["k"]["kept"] and row["k"]["text"] == said
