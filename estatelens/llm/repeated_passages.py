"""Passages of a set length that occur more than once, found by hashes in steps.

Equal strings of ``LENGTH`` bytes hold the same bytes of smallest hash, their
anchor, at the same place. Only strings around anchors that occur twice can
repeat. Strings that start up to ``BLOCK`` bytes apart around one anchor make a
block. Equal blocks repeat as a whole. Only where blocks differ but share the
bytes common to their strings, their core, is each string counted by itself.
All counts are sums over hashes, so a passage in very many texts needs no task
that holds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm import wordhash as wh
from estatelens.llm.staging import staged

#: Bytes of a repeated string and of an anchor.
LENGTH, ANCHOR = 400, 32
#: Most starts of strings in a block.
BLOCK = 64

#: Another byte for each byte, which makes a second hash independent of the first.
_SHUFFLED = np.random.default_rng(1).permutation(256).astype(np.uint8)
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def stretches(data: np.ndarray, prefix: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of string starts with one anchor: first start, last start, anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none
    n = len(data) - ANCHOR + 1
    begin = np.arange(n)
    hashes = wh.span_hashes(prefix, begin, begin + ANCHOR)
    # The highest hash bits and then the place: the first of equal anchors wins.
    key = (hashes >> np.uint64(40) << np.uint64(40)) | begin.astype(np.uint64)
    width = LENGTH - ANCHOR + 1
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    rows[:n] = key
    rows = rows.reshape(-1, width)
    to_left = np.minimum.accumulate(rows, axis=1).ravel()
    to_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - LENGTH + 1
    least = np.minimum(to_right[:starts], to_left[width - 1:width - 1 + starts])
    anchor = (least & np.uint64((1 << 40) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    room = np.diff(at) >= LENGTH
    np.add.at(inside, at[:-1][room], 1)
    np.add.at(inside, at[1:][room] - LENGTH + 1, -1)
    good = np.flatnonzero(np.cumsum(inside)[:starts])
    if not len(good):
        return none, none, none
    anchor = anchor[good]
    new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(good) != 1) | (np.diff((anchor - good) // BLOCK) != 0)) + 1
    return good[np.append(0, new)], good[np.append(new - 1, len(good) - 1)], anchor[np.append(0, new)]


def _anchors(texts: pa.Array) -> pa.Array:
    """Hashes of each text's anchors, those found more than once twice."""
    out = []
    for _, data, at in wh.slices(texts):
        prefix = wh.prefix_hashes(data)
        first, _, anchor = stretches(data, prefix, at)
        new = np.diff(anchor, prepend=-1) != 0
        first, anchor = first[new], anchor[new]
        for part in np.split(wh.span_hashes(prefix, anchor, anchor + ANCHOR).view(np.int64), np.searchsorted(first, at[1:-1])):
            found, n = np.unique(part, return_counts=True)
            out.append(np.repeat(found, np.minimum(n, 2)))
    return pa.array(out, pa.list_(pa.int64()))


def _two_hashes(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """128 bits of hash for each span, as two columns."""
    other = wh.prefix_hashes(_SHUFFLED[data])
    return [wh.span_hashes(p, start, end).view(np.int64) for p in (prefix, other)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks whose anchor is one of ``shared``; equal ones in a row count as ``copies`` of the first."""
    for batch in batches:
        nodes, shared = batch["node"].to_numpy(), batch["shared"]
        for row, data, at in wh.slices(batch["text"]):
            prefix = wh.prefix_hashes(data)
            first, last, anchor = stretches(data, prefix, at)
            hashes = wh.span_hashes(prefix, anchor, anchor + ANCHOR).view(np.int64)
            edges = np.searchsorted(first, at)
            some = np.concatenate([np.isin(hashes[edges[i]:edges[i + 1]], shared[row + i].values.to_numpy()) for i in range(len(at) - 1)])
            first, last, anchor = first[some], last[some], anchor[some]
            text = np.searchsorted(at, first, "right") - 1
            a, b = _two_hashes(data, prefix, first, last + LENGTH)
            core = anchor - (anchor - first) // BLOCK * BLOCK
            core = wh.span_hashes(prefix, core, core + LENGTH - BLOCK + 1).view(np.int64)
            same = (np.diff(a) == 0) & (np.diff(b) == 0) & (np.diff(text) == 0) & (first[1:] == last[:-1] + 1)
            new = np.flatnonzero(np.append(True, ~same)[:len(first)])
            columns = [nodes[row + text], first - at[text], last - first + 1, core, a, b]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[new]) for x in columns), pa.array(np.diff(new, append=len(first)))],
                                             names=["node", "at", "n", "core", "a", "b", "copies"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings that start in the ``blocks`` of each text."""
    for batch in batches:
        nodes, blocks = batch["node"].to_numpy(), batch["blocks"]
        for row, data, at in wh.slices(batch["text"]):
            part = blocks.slice(row, len(at) - 1)
            text = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())
            first, n = (part.flatten().field(k).to_numpy() for k in ("at", "n"))
            text = np.repeat(text, n)
            start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            begin = start + at[text]
            columns = [nodes[row + text], start, *_two_hashes(data, wh.prefix_hashes(data), begin, begin + LENGTH)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["node", "at", "a", "b"])


def _merged(spans: pa.Array) -> pa.Array:
    """Sorted spans that neither touch nor overlap."""
    out = []
    for row in spans.to_pylist():
        done: list[dict] = []
        for span in sorted(row, key=lambda x: x["start"]):
            if done and span["start"] <= done[-1]["end"]:
                done[-1]["end"] = max(done[-1]["end"], span["end"])
            else:
                done.append(dict(span))
        out.append(done)
    return pa.array(out, pa.list_(_SPAN))


def _removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, row in zip(texts.to_pylist(), spans.to_pylist()):
        data, at, parts = (text or "").encode(), 0, []
        for span in row or []:
            parts.append(data[at:span["start"]])
            at = span["end"]
        out.append(b"".join([*parts, data[at:]]))
    return pa.array(out, pa.binary())


def without_spans(text: Column, spans: Column) -> Column:
    """The text's UTF-8 bytes without its spans; a cut may split a character."""
    return F.arrow_udf(_removed, "binary")(text, spans)


def repeated_passages(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """What repeats in each row of ``docs``, within its text or in another row.

    Returns the columns ``keep`` in the struct ``document``, ``n_bytes``, the
    ``spans`` (bytes, end exclusive, apart from each other) covered by strings
    of ``LENGTH`` bytes that start elsewhere too, and ``kept_sha256`` of the
    bytes outside them. Null and shorter texts have no spans. Rows of equal
    texts repeat as a whole, so only one of them is searched.
    """
    body = F.coalesce(docs[text], F.lit(""))
    digest = F.unhex(F.sha2(body, 256))
    rows = staged(docs.select(F.struct(*keep).alias("document"), digest.alias("digest"), F.octet_length(body).cast("bigint").alias("n_bytes"),
                              F.arrow_udf(_anchors, "array<bigint>")(body).alias("anchors")))
    nodes = staged(rows.where(F.col("n_bytes") >= LENGTH).groupBy("digest").agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
                   .withColumn("node", F.monotonically_increasing_id()))
    entries = nodes.select("node", F.explode("anchors").alias("anchor"))
    twice = entries.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(entries.join(twice, "anchor").groupBy("node").agg(F.collect_set("anchor").alias("shared"))
                    .join(nodes.select("node", "digest"), "node"))
    texts = staged(docs.select(digest.alias("digest"), body.alias("text")).join(shared, "digest")
                   .groupBy("node").agg(F.first("text").alias("text"), F.first("shared").alias("shared")))
    blocks = staged(texts.mapInArrow(_blocks, "node bigint, at bigint, n bigint, core bigint, a bigint, b bigint, copies bigint"))
    kinds = staged(blocks.groupBy("core", "a", "b").agg(F.sum("copies").alias("copies"), F.min(F.struct("node", "at", "n")).alias("block")))
    mixed = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    unclear = kinds.join(mixed, "core").groupBy("block.node").agg(F.collect_list(F.struct("block.at", "block.n")).alias("blocks"))
    strings = staged(texts.select("node", "text").join(unclear, "node").mapInArrow(_strings, "node bigint, at bigint, a bigint, b bigint"))
    again = strings.groupBy("a", "b").agg(F.count("*").alias("times")).where("times > 1")
    equal = blocks.join(kinds.where("copies > 1").select("core", "a", "b"), ["core", "a", "b"])
    spans = (equal.select("node", F.col("at").alias("start"), (F.col("at") + F.col("n") * F.col("copies") + LENGTH - 1).alias("end"))
             .union(strings.join(again, ["a", "b"]).select("node", "at", F.col("at") + LENGTH)))
    merged = spans.groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumn(
        "spans", F.arrow_udf(_merged, "array<struct<start:bigint,end:bigint>>")("spans"))
    found = (merged.join(texts.select("node", "text"), "node")
             .select("node", "spans", F.sha2(without_spans(F.col("text"), F.col("spans")), 256).alias("kept_sha256")))
    result = nodes.select("digest", "node", "copies").join(found, "node", "left").drop("node")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("n_bytes").alias("end")))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    copied = F.col("copies") > 1
    return rows.drop("anchors").join(result, "digest", "left").select(
        "document", "n_bytes", F.when(copied, whole).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"))
