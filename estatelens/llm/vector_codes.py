"""Short codes for vectors by Lloyd's algorithm on two trees.

Vectors are cut into parts, and each part position has a codebook. A round of
Lloyd's algorithm assigns every part to its nearest entry and moves the entries
to the means. A block of parts and the entries of a codebook each form a tree of
boxes. Distance bounds between two boxes drop entries that can't be nearest to
any part in the box. A box with one entry left is assigned whole, with its cached
sum; the parts of the others compare exact integer distances.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.staging import staged

#: Parts in a leaf of their tree.
LEAF = 32
#: Largest integer component, so that no squared distance leaves 64 bits.
LARGEST = 1 << 27


class BoxTree:
    """Points in a balanced tree of boxes.

    Level k has 2**k nodes of nearly equal size. Nodes are numbered as in a heap:
    the root is 1 and node i has the children 2i and 2i+1.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        n = len(points)
        self.levels = max(0, (n // leaf).bit_length() - 1)
        order, begin, low, high = np.arange(n), [0], [np.zeros((1, points.shape[1]), np.int64)], [np.zeros((1, points.shape[1]), np.int64)]
        for level in range(self.levels + 1):
            cut = (np.arange((1 << level) + 1) * n) >> level
            mine = points[order]
            low.append(np.minimum.reduceat(mine, cut[:-1]))
            high.append(np.maximum.reduceat(mine, cut[:-1]))
            begin.extend(cut[:-1])
            if level < self.levels:  # the widest side of each box is halved
                node = np.repeat(np.arange(1 << level), np.diff(cut))
                side = (high[-1] - low[-1]).argmax(axis=1)
                order = order[np.lexsort((mine[np.arange(n), side[node]], node))]
        self.order, self.points = order, points[order]
        self.low, self.high = np.concatenate(low), np.concatenate(high)
        self.begin = np.array(begin)
        level = np.frexp(np.arange(len(self.begin)))[1] - 1
        self.end = np.where(level >= 0, ((np.arange(len(self.begin)) - (1 << np.maximum(level, 0)) + 1) * n) >> np.maximum(level, 0), 0)
        self.sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0)))
        self.spread = (self.high - self.low).max(axis=1, initial=0)

    def is_leaf(self, node: np.ndarray) -> np.ndarray:
        return node >= 1 << self.levels


def _bounds(a: BoxTree, i: np.ndarray, b: BoxTree, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between points of two boxes."""
    over, under = a.low[i] - b.high[j], b.low[j] - a.high[i]
    near, far = np.maximum(np.maximum(over, under), 0), np.maximum(np.abs(over), np.abs(under))
    return np.einsum("ij,ij->i", near, near), np.einsum("ij,ij->i", far, far)


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points from all entries.

    Doubles hold these integers exactly as long as no sum exceeds 2**53.
    """
    most = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * points.shape[1] * most * most < 1 << 53:
        points, entries = points.astype(float), entries.astype(float)
    return ((points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)).astype(np.int64)


def _children(node: np.ndarray) -> np.ndarray:
    return np.concatenate((2 * node, 2 * node + 1))


def nearest_entries(parts: BoxTree, entries: BoxTree, whole: Callable, single: Callable) -> None:
    """Find the nearest entry of every part, the lower index if two are equally near.

    ``whole(node, entry)`` gets boxes assigned at once, ``single(begin, end,
    entry, distance)`` the parts of a leaf.
    """
    p, e = np.ones(1, np.int64), np.ones(1, np.int64)
    while len(p):
        low, high = _bounds(parts, p, entries, e)
        node, at = np.unique(p, return_inverse=True)
        reach = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(reach, at, high)
        keep = low <= reach[at]  # an equal bound may still be a tie
        p, e, at = p[keep], e[keep], at[keep]
        count = np.bincount(at, minlength=len(node))
        alone = (entries.end[e] - entries.begin[e] == 1) & (count[at] == 1)
        if alone.any():
            whole(p[alone], entries.order[entries.begin[e[alone]]])
        # Of each box of parts and its boxes of entries, the wider side is opened.
        width = np.zeros(len(node), np.int64)
        np.maximum.at(width, at, np.where(entries.is_leaf(e), -1, entries.spread[e]) + 1)
        open_entries = (width > 0) & ((width > parts.spread[node]) | parts.is_leaf(node))
        ready = ~open_entries & parts.is_leaf(node)
        done = ready[at] & ~alone
        order = np.argsort(at[done], kind="stable")
        leaf, ends = p[done][order], e[done][order]
        cuts = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            near = np.sort(np.concatenate([entries.order[entries.begin[j]:entries.end[j]] for j in ends[a:b]]))
            begin, end = parts.begin[leaf[a]], parts.end[leaf[a]]
            d = _distances(parts.points[begin:end], entries.points[entries.place[near]])
            best = d.argmin(axis=1)
            single(begin, end, near[best], d[np.arange(len(d)), best])
        go = ~alone & ~ready[at]
        p, e, opened = p[go], e[go], open_entries[at[go]]
        split = opened & ~entries.is_leaf(e)
        rest = opened & entries.is_leaf(e)
        down = ~opened
        p, e = (np.concatenate((np.tile(p[split], 2), p[rest], _children(p[down]))),
                np.concatenate((_children(e[split]), e[rest], np.tile(e[down], 2))))


def _trees(codebooks: list[np.ndarray]) -> list[BoxTree]:
    trees = [BoxTree(c, 1) for c in codebooks if len(c)]
    for t in trees:
        t.place = np.argsort(t.order)
    return trees


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long integer vectors as a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _cluster_sums(codebooks: list[np.ndarray]) -> Callable:
    """Count and sum of the parts nearest to each entry, for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(codebooks)
        count = [np.zeros(len(c), np.int64) for c in codebooks]
        total = [np.zeros(c.shape, np.int64) for c in codebooks]
        for batch in filter(len, batches):
            for k, part in enumerate(np.split(_matrix(batch["vector"]), len(codebooks), axis=1)):
                tree = BoxTree(part, LEAF)

                def whole(node, entry):
                    np.add.at(count[k], entry, tree.end[node] - tree.begin[node])
                    np.add.at(total[k], entry, tree.sums[tree.end[node]] - tree.sums[tree.begin[node]])

                def single(begin, end, entry, distance):
                    np.add.at(count[k], entry, 1)
                    np.add.at(total[k], entry, tree.points[begin:end])

                nearest_entries(tree, trees[k], whole, single)
        for k, (n, s) in enumerate(zip(count, total)):
            used = np.flatnonzero(n)
            yield pa.record_batch({"part": pa.array([k] * len(used), pa.int32()), "entry": pa.array(used, pa.int32()),
                                   "n": n[used], "total": pa.array(list(s[used]), pa.list_(pa.int64()))})
    return run


def _encode(codebooks: list[np.ndarray]) -> Callable:
    """Entry numbers and summed squared distance of each vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(codebooks)
        for batch in filter(len, batches):
            codes = np.zeros((batch.num_rows, len(codebooks)), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for k, part in enumerate(np.split(_matrix(batch["vector"]), len(codebooks), axis=1)):
                tree = BoxTree(part, LEAF)

                def put(at, entry, distance):
                    codes[tree.order[at], k] = entry
                    error[tree.order[at]] += distance

                def whole(node, entry):
                    size = tree.end[node] - tree.begin[node]
                    at = np.repeat(tree.begin[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    entry = np.repeat(entry, size)
                    gap = tree.points[at] - codebooks[k][entry]
                    put(at, entry, (gap * gap).sum(axis=1))

                nearest_entries(tree, trees[k], whole, lambda begin, end, entry, distance: put(slice(begin, end), entry, distance))
            yield pa.record_batch([batch["row"], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], ["row", "code", "error"])
    return run


def compress_vectors(rows: DataFrame, vector: Column, key: str, parts: int = 4, entries: int = 256,
                     rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all rows whose ``vector`` (array of bigint) is not null, and the codebooks.

    The first codebooks are the parts of the ``entries`` (256 at most) vectors of
    smallest ``key``, nulls last and equal keys by vector. Means are rounded down; an entry
    that no part is nearest to stays. The result has each row as the struct ``row``
    with ``code``, a byte for each part, and ``error``, its squared distance from
    what the code stands for. Repeated rows count each time. Without rows, the
    codebooks are empty. Vectors must be equally long and not empty, with a length that ``parts``
    divides, and components must lie within 2**27; others end the job.
    """
    wide = F.exists(vector, lambda x: F.abs(x) > LARGEST)
    checked = F.when(wide, F.raise_error(F.lit(f"a component exceeds {LARGEST}"))).otherwise(vector)
    kept = staged(rows.select(F.struct("*").alias("row"), checked.alias("vector")).where("vector IS NOT NULL"))
    first = kept.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    length = len(first[0][0]) if first else 0
    if length % parts or first and not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if any(len(r[0]) != length for r in first):
        raise ValueError(f"not all vectors have {length} components")
    even = F.when(F.size("vector") == length, F.col("vector")).otherwise(F.raise_error(F.lit(f"a vector does not have {length} components")))
    start = np.array([r[0] for r in first], np.int64).reshape(len(first), length)
    codebooks = np.split(start, parts, axis=1)
    vectors = kept.select(even.alias("vector"))
    for _ in range(rounds if first else 0):
        sums = vectors.mapInArrow(_cluster_sums(codebooks), "part int, entry int, n bigint, total array<bigint>")
        size = length // parts
        added = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(size)]).alias("total"))
        for r in added.collect():  # at most one row for each entry
            codebooks[r["part"]][r["entry"]] = np.array(r["total"], np.int64) // r["n"]
    schema = kept.select("row", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return kept.select("row", even.alias("vector")).mapInArrow(_encode(codebooks), schema), codebooks
