"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into cells. Each shard owns the cells up to its virtual nodes.
A shard takes rows until it is full; what overflows continues clockwise to the
next virtual node whose shard has room. Shard capacities add up to the number
of rows, so counts differ by one at most, and few rows leave their own arc.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells of the ring and virtual nodes of a shard. The driver sees one count for each cell.
CELLS, VIRTUAL_NODES = 1 << 14, 64


def ring_owners(shards: int) -> list[int]:
    """The shard of each cell: that of the next virtual node clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for k in range(VIRTUAL_NODES):
            at = int.from_bytes(hashlib.sha256(f"{shard}:{k}".encode()).digest()[:8], "big") % CELLS
            nodes.setdefault(at, shard)
    owners, owner = [0] * CELLS, nodes[min(nodes)]
    for cell in reversed(range(CELLS)):
        owner = nodes.get(cell, owner)
        owners[cell] = owner
    return owners


def fill_shards(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: cell, first and end rank, shard, first slot."""
    owners, total = ring_owners(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def put(cell: int, rank: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            out.append((cell, rank, rank + n, shard, used[shard]))
            used[shard] += n
        return rank + n

    for cell in sorted(counts):
        rank = put(cell, 0, counts[cell], owners[cell])
        if rank < counts[cell]:
            over.append((cell, rank))
    for cell, rank in over:
        at = cell
        while rank < counts[cell]:
            at = (at + 1) % CELLS
            rank = put(cell, rank, counts[cell] - rank, owners[at])
    return out


def assign_shards(docs: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Every row of ``docs`` as the struct ``document``, with ``shard`` and ``slot``.

    Slots number the rows of a shard from 0 without gaps. Rows lie on the ring
    by ``key``; those without one lie by their text. Repeated rows are alike,
    so it doesn't matter which of them gets which slot.
    """
    content = F.xxhash64(docs[text])
    point = F.xxhash64(docs[key], F.when(docs[key].isNull(), content))
    rows = docs.select(F.struct("*").alias("document"), F.pmod(point, F.lit(CELLS)).cast("int").alias("cell"),
                       point.alias("point"), content.alias("content"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    parts = docs.sparkSession.createDataFrame(
        fill_shards(counts, shards), "cell int, begin bigint, end bigint, shard int, base bigint")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("point", "content")) - 1
    return (rows.withColumn("rank", rank).join(F.broadcast(parts), "cell")
            .where((F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("end")))
            .select("document", "shard", (F.col("base") + F.col("rank") - F.col("begin")).alias("slot")))
