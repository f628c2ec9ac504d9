"""Vector codes against plain loops over all parts and entries."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, v array<bigint>, row string, code int, vector int"


def expected(rows: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing everything with everything."""
    ids = sorted(rows)
    cut = lambda v, k: [int(x) for x in np.split(np.array(v), parts)[k]]
    codes, error, books = {i: [] for i in ids}, dict.fromkeys(ids, 0), []
    for k in range(parts):
        mine = {i: cut(rows[i], k) for i in ids}
        book = [mine[i] for i in ids[:entries]]
        gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        for turn in range(rounds + 1):
            near = {i: min(range(len(book)), key=lambda e: (gap(mine[i], book[e]), e)) for i in ids}
            if turn == rounds:
                break
            for e in range(len(book)):
                if got := [mine[i] for i in ids if near[i] == e]:
                    book[e] = [sum(x) // len(got) for x in zip(*got)]
        for i in ids:
            codes[i].append(near[i])
            error[i] += gap(mine[i], book[near[i]])
        books.append(book)
    return {i: (bytes(codes[i]), error[i]) for i in ids}, books


@pytest.mark.parametrize("spread, entries", [(3, 20), (400, 7), (1 << 25, 16)])
def test_codes(spark, spread, entries):
    """Small spreads give many ties; large ones need more than doubles hold."""
    rng = random.Random(spread)
    centre = [[rng.randint(-spread, spread) for _ in range(6)] for _ in range(9)]
    rows = {i: [x + rng.randint(-2, 2) for x in rng.choice(centre)] for i in range(600)}
    rows |= {i: rows[i - 1] for i in range(5, 600, 40)}
    df = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows.items()] + [(1000, None, "x", 1, 2), (-4, None, None, None, None)], SCHEMA)
    found, books = compress_vectors(df.repartition(3), F.col("v"), "vec_id", 2, entries, 4)
    want, want_books = expected(rows, 2, entries, 4)
    assert {r["row"]["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()} == want
    assert [b.tolist() for b in books] == want_books


def test_few_rows(spark):
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA), F.col("v"), "vec_id")
    assert empty.collect() == [] and [len(b) for b in books] == [0] * 4
    same = spark.createDataFrame([(1, [1, 2, 3, 4], "x", 1, 2)] * 2 + [(None, [1, 2, 3, 5], "x", 1, 2)], SCHEMA)
    found, books = compress_vectors(same, F.col("v"), "vec_id")
    assert sorted((bytes(r["code"]), r["error"]) for r in found.collect()) == [(bytes(4), 0)] * 2 + [(bytes([0, 0, 0, 2]), 0)]


def test_unequal_lengths_end_the_job(spark):
    rows = spark.createDataFrame([(1, [1, 2, 3, 4], "x", 1, 2), (2, [1, 2], "x", 1, 2)], SCHEMA)
    with pytest.raises(Exception, match="components"):
        compress_vectors(rows, F.col("v"), "vec_id")
