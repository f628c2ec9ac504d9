"""The shards of a whole table of documents."""

from __future__ import annotations

import zlib

from estatelens.llm.queries import SHARDS, document_shards


def test_document_shards(spark, scratch):
    texts = [None, "", "é", "same", "same", *[f"text {i}" for i in range(95)]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(7, texts[7]), (None, "x"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = document_shards(spark, scratch).collect()
    data = [(i, (t or "").encode()) for i, t in rows]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in found), key=key) == sorted(((i, len(t) + 1, zlib.crc32(t)) for i, t in data), key=key)
    shards = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(SHARDS)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} <= {len(rows) // SHARDS, len(rows) // SHARDS + 1}
