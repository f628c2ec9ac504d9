"""The prefix trie of conversations, with counts for every node.

Conversations are sorted by their turns and cut into shards of equal size. In
a shard, numpy works on padded matrices of turn ids: ``lexsort`` orders the
rows, the OR-accumulated changes against the row above mark where nodes start,
and ``reduceat`` sums up every depth. Each shard also sees the last row before
it, so every count is a plain sum over rows. Nodes that may cross the edge of
a shard keep a key, by which their parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.mixture import word_count
from estatelens.llm.staging import staged

#: Turns in a shard, and columns of a matrix; longer conversations take several matrices.
SHARD_TURNS, COLUMNS = 1 << 18, 64

_PART = ("key binary, parent_key binary, shard int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends binary")
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NONE = hashlib.sha256(b"").hexdigest()


def _turn_ids(path: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Small ids of all turns, from 1 and in the order of their hashes, and each row's first turn."""
    first = path.offsets.to_numpy().astype(np.int64)
    flat = path.values.cast(pa.binary(16))
    pairs = np.frombuffer(flat.buffers()[1] or b"", ">u8", 2 * len(flat), 16 * flat.offset).reshape(-1, 2)
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    new = np.ones(len(order), np.int64)
    new[1:] = (pairs[order[1:]] != pairs[order[:-1]]).any(axis=1)
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(new)
    return ids, first


class _Rows:
    """The conversations of a shard in trie order."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        path, words = (table[c].combine_chunks() if isinstance(table[c], pa.ChunkedArray) else table[c] for c in ("path", "words"))
        self.ids, first = _turn_ids(path)
        self.first, self.length = first[:-1], np.diff(first)
        self.conv = table["conv_id"].to_numpy()
        self.raw = path.values
        self.before = np.concatenate(([0], np.cumsum(words.values.to_numpy())))  # words of all turns before this one
        order = self._order()
        self.first, self.length, self.conv = self.first[order], self.length[order], self.conv[order]
        carried = table["carried"].to_numpy(zero_copy_only=False)[order]
        self.weight = (~carried).astype(np.int64)

    def padded(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Turn ids of ``rows`` from column ``start`` on, 0 where a conversation has ended."""
        width = min(COLUMNS, int(self.length[rows].max()) - start)
        at = start + np.arange(width)
        inside = at < self.length[rows, None]
        out = np.zeros(inside.shape, np.int64)
        out[inside] = self.ids[(self.first[rows, None] + at)[inside]]
        return out

    def _order(self) -> np.ndarray:
        """Rows by their turns, a prefix first, then by id: from the last columns to the first."""
        n = len(self.length)
        rank = np.empty(n, np.int64)
        rank[np.argsort(self.conv, kind="stable")] = np.arange(n)
        longest = int(self.length.max(initial=0))
        for start in reversed(range(0, longest, COLUMNS)):
            rows = np.flatnonzero(self.length > start)
            order = np.lexsort((rank[rows], *self.padded(rows, start).T[::-1]))
            rank[rows[order]] = n + np.arange(len(rows))  # behind all that have ended
        return np.argsort(rank)

    def words(self, row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Words in the first ``turns`` turns of each row."""
        return self.before[self.first[row] + turns] - self.before[self.first[row]]

    def chain(self, row: int) -> list[bytes]:
        """Keys of the nodes that a row passes, from the root on."""
        keys = [b""]
        for k in range(int(self.length[row])):
            keys.append(hashlib.md5(keys[-1] + self.raw[int(self.first[row]) + k].as_py()).digest())
        return keys


def _starts(rows: _Rows) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Rows, first column and marks of where new nodes start, matrix by matrix."""
    broken = np.zeros(len(rows.length), bool)
    for start in range(0, int(rows.length.max(initial=0)), COLUMNS):
        at = np.flatnonzero(rows.length > start)
        block = rows.padded(at, start)
        above = np.zeros_like(block)
        follows = np.flatnonzero(np.diff(at) == 1) + 1
        above[follows] = block[follows - 1]
        change = np.logical_or.accumulate((block != above) | broken[at, None], axis=1)
        broken[at] = change[:, -1]
        yield at, start, change


def _shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of a shard; those at its edges have a key and are parts."""
    rows = _Rows(table)
    n, shard, carried = len(rows.length), table["shard"][0].as_py(), rows.weight[0] == 0
    shared = np.zeros(n, np.int64)  # turns in common with the row above
    for at, start, change in _starts(rows):
        shared[at] += (~change & (start + np.arange(change.shape[1]) < rows.length[at, None])).sum(axis=1)
    covers = np.zeros(n, bool)  # the row above is a prefix of this one
    covers[1:] = rows.length[:-1] == shared[1:]
    saved = rows.words(np.arange(n), shared)
    chains = [rows.chain(0) if carried else [b""], rows.chain(n - 1)]
    out = {name: [] for name in ("row", "depth", "conv_id", "parent_conv_id", *_SUMS, "n_ends", "edge", "parent_edge")}

    def put(begin, row, depth, is_start, parent, parent_edge):
        """Sum up the cells (row, depth) of nodes that begin at the cells ``begin``."""
        weight, later = rows.weight[row], ~is_start
        conv = np.minimum.reduceat(np.where(weight > 0, rows.conv[row], np.iinfo(np.int64).max), begin)
        last = np.append(begin[1:], len(row)) - 1
        edge = np.where(row[last] == n - 1, 1, np.where(carried & (row[begin] == 0), 0, -1))
        cells = {
            "n_convs": weight, "n_children": weight * ((rows.length[row] > depth) & (shared[row] <= depth)),
            "n_leaves": weight - (later & covers[row]), "n_ends": weight * (rows.length[row] == depth),
            "saved_tokens": later * (saved[row] - rows.words(row, np.maximum(depth - 1, 0)))}
        found = {k: np.add.reduceat(v, begin) for k, v in cells.items()}
        found |= {"row": row[begin], "depth": depth[begin], "conv_id": conv, "edge": edge,
                  "parent_conv_id": parent, "parent_edge": parent_edge}
        for k, v in found.items():
            out[k].append(v)
        return conv, edge

    every, first = np.arange(n), np.zeros(1, np.int64)
    conv, edge = put(first, every, np.zeros(n, np.int64), every == 0, first, np.array([-1]))
    top, top_edge = np.repeat(conv, n), np.repeat(edge, n)  # of the node that each row passed last
    for at, start, change in _starts(rows):
        width = change.shape[1]
        col, row = np.nonzero((start + np.arange(width) < rows.length[at, None]).T)
        is_start = change[row, col]
        begin = np.flatnonzero(is_start)
        node = np.zeros((len(at), width), np.int64)
        node[row, col] = np.cumsum(is_start) - 1
        up = np.where(col[begin] > 0, node[row[begin], col[begin] - 1], 0)
        inner = col[begin] > 0
        size = len(out["row"])
        conv, edge = put(begin, at[row], start + col + 1, is_start, up, up)
        out["parent_conv_id"][size] = np.where(inner, conv[up], top[at[row[begin]]])
        out["parent_edge"][size] = np.where(inner, edge[up], top_edge[at[row[begin]]])
        whole = np.flatnonzero(rows.length[at] >= start + width)
        top[at[whole]], top_edge[at[whole]] = conv[node[whole, -1]], edge[node[whole, -1]]
    v = {k: np.concatenate(x) for k, x in out.items()}
    v = {k: x[v["n_convs"] > 0] for k, x in v.items()}

    ends, digests, keys, parents = [], [], [], []
    for row, depth, count, edge, up in zip(*(v[k].tolist() for k in ("row", "depth", "n_ends", "edge", "parent_edge"))):
        row += row == 0 and carried
        listed = ",".join(map(str, rows.conv[row:row + count].tolist())).encode() if count else b""
        keys.append(chains[edge][depth] if edge >= 0 else None)
        parents.append(chains[up][depth - 1] if up >= 0 else None)
        ends.append(listed if edge >= 0 and count else None)
        digests.append(None if edge >= 0 else hashlib.sha256(listed).hexdigest() if count else _NONE)
    size = len(keys)
    return pa.table({
        "key": pa.array(keys, pa.binary()), "parent_key": pa.array(parents, pa.binary()), "shard": pa.array([shard] * size, pa.int32()),
        "conv_id": v["conv_id"], "depth": v["depth"], "parent_conv_id": pa.array(v["parent_conv_id"], mask=v["parent_edge"] >= 0),
        **{k: v[k] for k in _SUMS}, "ends_sha256": pa.array(digests, pa.string()), "ends": pa.array(ends, pa.binary())})


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of each key as one, joined by commas; rows come in order, so none is kept."""
    last, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if key != last:
                done += [(last, digest.hexdigest())] if digest else []
                last, digest = key, hashlib.sha256(ends)
            else:
                digest.update(b"," + ends)
        yield pa.record_batch({"key": pa.array([k for k, _ in done], pa.binary()), "joined": pa.array([d for _, d in done], pa.string())})
    if digest:
        yield pa.record_batch({"key": pa.array([last], pa.binary()), "joined": [digest.hexdigest()]})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: ``conv_id``, the hashes of its turns in order, and their words.

    A turn's hash covers role and text; its 128 bits stand for the turn.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))).alias("id"),
                    word_count(text).alias("words"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    listed = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return listed.select("conv_id", F.col("t.id").alias("path"), F.col("t.words").alias("words"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    don't matter. ``conversations`` may name more ids, which then count as
    conversations without turns. Turns are ordered by ``turn``, null first, and
    equal ones by role and hash; repeated rows are turns of their own. A null
    role or text is empty, and rows without a ``conv_id`` are left out. Without
    conversations the result is empty.

    A node is the sequence of its first ``depth`` turns; the root has none.
    ``conv_id`` is its smallest member, ``n_convs`` counts members and
    ``n_leaves`` the ends below it. ``saved_tokens`` are the words that need no
    second reading if every shared beginning in the subtree is read once.
    ``ends_sha256`` covers the ids of conversations that end here. A
    conversation's hashes (24 bytes a turn) must fit into one task.
    """
    spark = turns.sparkSession
    paths = staged(conversation_paths(turns, conversations))
    size = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_TURNS))
    ranged = staged(paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id()))
    last = ranged.groupBy("shard").agg(F.max(F.struct("path", "conv_id", "words")).alias("row"))
    above = last.select(F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "row.*").where("shard IS NOT NULL")
    rows = ranged.withColumn("carried", F.lit(False)).unionByName(above.withColumn("carried", F.lit(True)))
    parts = staged(rows.groupBy("shard").applyInArrow(_shard_nodes, _PART))

    at_edges = parts.where("key IS NOT NULL")
    summed = at_edges.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in _SUMS])
    ends = at_edges.where("ends IS NOT NULL").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    hashes = ends.mapInArrow(_joined_hashes, "key binary, joined string")
    edges = staged(summed.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("joined", F.lit(_NONE))))

    columns = ["conv_id", "depth", "parent_key", *_SUMS, "ends_sha256"]
    nodes = parts.where("key IS NULL").select("parent_conv_id", *columns).unionByName(edges.select(*columns), allowMissingColumns=True)
    tops = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("top"))
    return nodes.join(tops, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("top", "parent_conv_id").alias("parent_conv_id"), *_SUMS, "ends_sha256")
