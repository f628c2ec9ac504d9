"""Operators that compare rows with each other, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from estatelens.llm import ngram_join
from estatelens.llm.components import connected_components
from estatelens.llm.credential_scan import masked, scan_credentials
from estatelens.llm.curve_packing import pack_documents
from estatelens.llm.hash_ring import assign_shards
from estatelens.llm.mixture import draw_slots, mix_sources
from estatelens.llm.ngram_join import near_duplicates
from estatelens.llm.norm_topk import top_products
from estatelens.llm.queries import word_vocabulary
from estatelens.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id long, text string, source string, size string, row string, shard int"


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(120))
    rows = [" ".join(word() for _ in range(rng.randint(20, 150))) for _ in range(40)]
    base = [word() for _ in range(150)]
    for i in range(60):  # a group in which not all pairs are similar, and some rows are similar to none
        copy = base[:]
        for k in rng.sample(range(150), rng.choice((0, 2, 4, 14))):
            copy[k] = f"edit{i}"
        rows.append(" ".join(copy))
    rows += [f"{rows[0]} {passage}", f"{passage} {rows[1]}", rows[2], rows[2].upper(), "a" * 900, "one two", "one two", "", "  ", None, None]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", 3) for i, t in texts.items()], SCHEMA)


def near_duplicate_groups(texts):
    """Size of each text's set of n-grams and its group, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and label[a] != label[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((label[a], label[b]))
                label = {i: x if c == y else c for i, c in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(docs, texts):
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert got == near_duplicate_groups(texts)


def test_map_rules_out_most_rows_and_no_key(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    keys = rows.where("id % 50 = 0").select("key")
    passed = {r["id"] for r in rows.where(ngram_join.maybe_among(keys, F.col("key"))).collect()}
    assert passed >= set(range(0, 20_000, 50)) and len(passed) < 420
    assert rows.where(ngram_join.maybe_among(keys.limit(0), F.col("key"))).isEmpty()


def test_near_duplicates_over_many_units(docs, texts, monkeypatch):
    """Groups cut into many units, and rows that keep to their own homes, lose no link."""
    monkeypatch.setattr(ngram_join, "UNIT", 700)
    monkeypatch.setattr(ngram_join, "HUBS", 1)
    monkeypatch.setattr(ngram_join, "SPREADS", 0)
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, "doc_id", "text").collect()}
    assert got == near_duplicate_groups(texts)


def test_first_look_finds_every_similar_pair():
    """Rows at the bound share as many n-grams of smallest hash as asked for."""
    rng = random.Random(3)
    for n in range(1, 160):
        for m in range(ngram_join.least_overlap(n), n + 1):
            both = next(k for k in range(m + 1) if 100 * k >= 75 * (n + m - k))
            values = rng.sample(range(10**6), n + m - both)
            a, b = sorted(values[:n]), sorted(values[n - both:])
            (x, need_a), (y, need_b) = ngram_join.first_look(n), ngram_join.first_look(m)
            assert len(set(a[:x]) & set(b[:y])) >= max(need_a, need_b)


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    found = Counter(d[p:p + 400] for d in data.values() for p in range(len(d) - 399))
    got = {r[0]: r[1:] for r in repeated_passages(docs, "text", ["doc_id"]).select("document.doc_id", "spans", "kept_sha256").collect()}
    assert len(got) == len(texts)
    for i, d in data.items():
        gone = {q for p in range(len(d) - 399) if found[d[p:p + 400]] > 1 for q in range(p, p + 400)}
        assert {q for s in got[i][0] for q in range(s["start"], s["end"])} == gone
        assert got[i][1] == hashlib.sha256(bytes(b for q, b in enumerate(d) if q not in gone)).hexdigest()


def test_passage_in_most_texts_is_never_gathered(spark):
    """No task takes a whole group, and a long run of one character stays small."""
    rng = random.Random(7)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(500))
    rows = [f"{rng.random()} {passage} {rng.random()}" for _ in range(300)] + ["-" * 200_000, "=-" * 1000]
    found = repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "text", ["doc_id"])
    assert "FlatMapGroups" not in found._jdf.queryExecution().toString()
    spans = {r[0]: [tuple(s) for s in r[1]] for r in found.select("document.doc_id", "spans").collect()}
    for i, row in enumerate(rows[:300]):
        begin = row.index(passage)
        assert len(spans[i]) == 1 and begin - 16 <= spans[i][0][0] <= begin and begin + 500 <= spans[i][0][1] <= begin + 516
    assert spans[300] == [(0, 200_000)] and spans[301] == [(0, 2000)]


def test_first_look_misses_no_shared_ngram(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(ngram_join, "COLUMN_BLOCK", 5000)  # several blocks of columns
    sets = ngram_join.shingle_sets(pa.array(list(texts.values()), pa.string()))
    first = {i: x[:ngram_join.first_look(len(x))[0]].tolist() for i, x in zip(texts, sets)}
    rows = Counter(gram for grams in first.values() for gram in grams)
    shared = {i: sum(rows[gram] > 1 for gram in grams) for i, grams in first.items()}
    for parts in (1, 7):
        found = ngram_join.shared_first_grams(docs.repartition(parts, "doc_id").select(F.col("doc_id").alias("content"), "text"))
        assert {r["content"]: r["shared"] for r in found.collect()} == {i: n for i, n in shared.items() if n}


def test_mixture_meets_its_targets(docs, texts):
    mix = mix_sources(docs, "text", "source", ["doc_id", "size"])
    rows = mix.select("document.doc_id", "size", "source_size", "target", "taken").collect()
    sizes = {i: len((t or "").split()) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
    assert abs(sum(target for _, target in taken) - sum(sizes.values())) < 1e-6
    assert all(abs(n - target) <= 0.15 * target + 128 for (_, target), n in taken.items())
    assert sorted(mix.select("document.doc_id", "taken").collect()) == sorted((r["doc_id"], r["taken"]) for r in rows)


def test_mixture_shards_draw_multinomial_counts(spark):
    sources = spark.createDataFrame([("a", 1, 640_000, 640_000.0, 10_000), ("b", 2, 640_000, 1_280_000.0, 10_000), (None, 3, 6_400_000, 5_760_000.0, 100_000)],
                                    "source string, rank int, source_size long, target double, blocks long")
    slots = draw_slots(sources)
    counts = slots.groupBy("shard").pivot("source", ["a", "b"]).count().join(slots.groupBy("shard").agg(F.count("*").alias("n")), "shard").collect()
    assert [sum(r[s] for r in counts) for s in ("a", "b", "n")] == [10_000, 20_000, 120_000]
    for source, share in (("a", 1 / 12), ("b", 1 / 6)):
        spread = [(r[source] - share * r["n"]) ** 2 / (share * (1 - share) * r["n"]) for r in counts]
        assert 0.3 < sum(spread) / len(spread) < 2.5


def test_mixture_broadcasts_no_rows(docs, capsys):
    mix_sources(docs, "text", "source", ["doc_id"]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [row#" in plan and plan.count("SortMergeJoin") == 2


def test_shards_are_even_and_slots_gapless(docs, texts):
    for shards in (1, 16):
        slots: dict[int, list[int]] = {}
        for r in assign_shards(docs, "doc_id", "text", shards).collect():
            slots.setdefault(r["shard"], []).append(r["slot"])
        sizes = [len(slots.get(s, [])) for s in range(shards)]
        assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert assign_shards(docs.limit(0), "doc_id", "text", 16).count() == 0


def test_packing_leaves_no_gap(docs, texts):
    rows = pack_documents(docs, "text", ["doc_id"], word_vocabulary(), 2, 256).select("document.doc_id", "*").drop("document").collect()
    filled, read = Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]] and len(r["ids"]) == 4 * r["n"]
        filled[r["sequence_id"]] += r["n"]
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == read[r["doc_id"]]
        read[r["doc_id"]] += r["n"]
    assert all(read[r["doc_id"]] == r["doc_tokens"] for r in rows) and len(read) == len(texts)
    assert all(n == 256 for s, n in filled.items() if s < max(filled))


def test_top_products(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-9, 9) * (1 + i % 5) for _ in range(4)], i) for i in range(120)] + [(200, [3, 3, 3, 3], 0), (220, [3, 3, 3, 3], 0)]
    odd = [(300, None, 0), (301, [1, None, 1, 1], 0), (320, [], 0), (None, [9, 9, 9, 9], 0), (340, [1, 2], 0), (360, [0, 0, 0, 0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<long>, score long")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_products(table, "vec_id", F.col("v"), F.col("vec_id") % 20 == 0, 5).collect()}
    whole = rows + odd[-1:]
    expected = {}
    for q, v, _ in whole:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w, _ in whole if i != q)[:5]
            expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_top_products_broadcasts_no_vectors(spark, capsys):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(60)], "vec_id long, v array<long>")
    top_products(table, "vec_id", F.col("v"), F.col("vec_id") % 20 == 0, 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [dim#" in plan and "BroadcastHashJoin" not in plan.split("SortMergeJoin")[0]


def test_credentials(spark):
    # Credentials made up for the test.
    opaque, shared = "Ab3dEf6hIj9lMn2pQr5tUv8x", "Zz3dEf6hIj9lMn2pQr5tUv8x"
    rows = [(1, "é😀 my Password: 'hunter22' AKIA" + "Q" * 16, "a"), (2, "secret: token: abcdefgh", "a"), (3, "ab" * 12 + f" {opaque} x", "a"),
            (4, f"see {shared}", "a"), (5, f"see {shared}", "b"), (6, None, None), (7, "", "b"), (8, "token=abc", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = scan_credentials(docs, "text", docs["spans"], docs["spans"])
    got = {r[0]: ([tuple(s)[:3] for s in r[1]], r[2]) for r in found.select(
        "document.doc_id", "spans", masked(F.col("document.text"), F.col("spans"), "*")).collect()}
    assert got[1] == ([(6, "assign", 25), (27, "access", 47)], "é😀 my *' *")
    assert got[3] == ([(0, "hex", 24), (25, "opaque", 49)], "* * x")
    assert all(got[i][0] == [] for i in (2, 4, 5, 6, 7, 8)) and got[6][1] is None and len(got) == 8
