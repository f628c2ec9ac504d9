"""Exact top-k inner products by retrieval from buckets of equal length.

Vectors are grouped by their length. Each block of queries first meets the
longest vectors, which gives every query a score to beat. With that score a
bucket has a local threshold on the cosine: above 1 no vector of the bucket
can reach it; when high, the query's largest coordinate bounds the same
coordinate of any match; when low, only lengths are compared. What is left is
verified by products.

Vectors, queries and hits meet by shuffles; only counts and one bucket for each
number of dimensions are broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.staging import staged

#: Vectors in a bucket and queries in a block, about.
BUCKET, BLOCK = 4096, 1024
#: Buckets of one length class differ by a factor of at most 2 ** (1 / LEVELS) in squared length.
LEVELS = 4
#: Local cosine from which coordinates are compared.
COORDINATE_FROM = 0.8

HITS = "array<struct<query:bigint,query_id:bigint,vec_id:bigint,score:bigint>>"


def _matrix(rows: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids and vectors of a packed group."""
    part = rows.slice(i, 1).flatten()
    ids, vectors = part.field("vec_id").to_numpy(zero_copy_only=False), part.field("v").flatten().to_numpy(zero_copy_only=False)
    return part.field("row").to_numpy(zero_copy_only=False), ids, vectors.reshape(len(ids), -1).astype(np.float64)


def best_in_bucket(queries: np.ndarray, beat: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray,
                   k: int) -> list[np.ndarray]:
    """For each query the places of its k best vectors that reach ``beat``.

    ``own`` has the place of the query itself in the bucket, or -1. Equal
    scores go by id.
    """
    lengths, size = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.argsort(-lengths, kind="stable")
    falling = -lengths[order]
    out = []
    for i, query in enumerate(queries):
        need = beat[i] / size[i] * (1 - 1e-9) if size[i] and beat[i] > 0 else -np.inf
        some = order[:np.searchsorted(falling, -need, "right")]
        if len(some) and need > COORDINATE_FROM * lengths[some[0]]:
            at = np.argmax(np.abs(query))
            a, cosine = query[at] / size[i], min(1.0, need / lengths[some[0]])
            slack = np.sqrt((1 - a * a) * (1 - cosine * cosine)) + 1e-9
            b = vectors[some, at] / lengths[some]
            low = a * cosine - slack if a > -cosine else -1.0
            high = a * cosine + slack if a < cosine else 1.0
            some = some[(b >= low) & (b <= high)]
        scores = vectors[some] @ query
        fits = (scores >= beat[i]) & (some != own[i])
        some, scores = some[fits], scores[fits]
        if len(some) > k:
            cut = scores >= np.partition(scores, -k)[-k]
            some, scores = some[cut], scores[cut]
        out.append(some[np.lexsort((ids[some], -scores))][:k])
    return out


def _hits(k: int):
    """Arrow UDF over pairs of a query block and a bucket."""
    def run(blocks: pa.Array, beats: pa.Array, buckets: pa.Array) -> pa.Array:
        out = []
        for i in range(len(blocks)):
            rows, query_ids, queries = _matrix(blocks, i)
            others, ids, vectors = _matrix(buckets, i)
            beat = np.full(len(rows), -np.inf) if not beats[i].is_valid else beats.slice(i, 1).flatten().to_numpy(zero_copy_only=False)
            place = {r: j for j, r in enumerate(others.tolist())}
            own = np.array([place.get(r, -1) for r in rows.tolist()])
            best = best_in_bucket(queries, beat, vectors, ids, own, k)
            out.append([{"query": int(rows[q]), "query_id": int(query_ids[q]), "vec_id": int(ids[j]), "score": int(vectors[j] @ queries[q])}
                        for q, places in enumerate(best) for j in places])
        return pa.array(out, pa.list_(pa.struct([(name, pa.int64()) for name in ("query", "query_id", "vec_id", "score")])))

    return F.arrow_udf(run, HITS)


def _beats(k: int):
    """Arrow UDF: the k-th best score of each query of a block within one bucket."""
    def run(blocks: pa.Array, buckets: pa.Array) -> pa.Array:
        out = []
        for i in range(len(blocks)):
            rows, _, queries = _matrix(blocks, i)
            others, _, vectors = _matrix(buckets, i)
            scores = queries @ vectors.T
            scores[rows[:, None] == others[None, :]] = -np.inf
            out.append(np.partition(scores, -k, axis=1)[:, -k] if len(others) > k else np.full(len(rows), -np.inf))
        return pa.array(out, pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")


def top_products(vectors: DataFrame, vec_id: str, vector: Column, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors of highest inner product with each query.

    ``vector`` is an array of whole numbers. Rows take no part when the id, the
    array or one of its elements is null, or the array is empty. Arrays of
    other lengths don't match. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go by smaller id. A repeated row is another
    vector: it finds its copies, and each copy that is a query has its ranks.
    """
    rows = vectors.select(vectors[vec_id].cast("bigint").alias("vec_id"), vector.alias("v"), is_query.alias("is_query"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull()) & (F.size("v") > 0))
    squared = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()).withColumn("dim", F.size("v"))
                  .withColumn("level", F.floor(F.log2(squared + 1) * LEVELS).cast("int")))
    levels = rows.groupBy("dim", "level").agg(
        F.ceil(F.count("*") / BUCKET).cast("int").alias("parts"), F.count("*").alias("n"),
        F.ceil(F.count_if("is_query") / BLOCK).cast("int").alias("blocks"))
    split = rows.join(F.broadcast(levels), ["dim", "level"]).withColumn("hash", F.xxhash64("row"))
    packed = F.collect_list(F.struct("row", "vec_id", "v"))
    buckets = staged(split.groupBy("dim", "level", F.pmod("hash", "parts").alias("part")).agg(packed.alias("bucket")))
    blocks = (split.where("is_query").groupBy("dim", F.col("level").alias("query_level"), F.pmod("hash", "blocks").alias("block"))
              .agg(packed.alias("queries")))
    longest = buckets.groupBy("dim").agg(F.max(F.when(F.size("bucket") > k, F.struct("level", "part"))).alias("top"))
    head = buckets.join(F.broadcast(longest), "dim").where((F.col("level") == F.col("top.level")) & (F.col("part") == F.col("top.part")))
    seeded = staged(blocks.join(F.broadcast(head.select("dim", "bucket")), "dim", "left")
                    .withColumn("beat", F.when(F.col("bucket").isNotNull(), _beats(k)("queries", F.coalesce("bucket", "queries"))))
                    .drop("bucket"))
    # The longest vector of a level and of a block's level bound all their products.
    reach = F.pow(F.lit(2.0), (F.col("level") + F.col("query_level") + 2) / (2.0 * LEVELS))
    parts = levels.groupBy("dim").agg(F.collect_list(F.struct("level", "parts")).alias("levels"))
    pairs = (seeded.join(F.broadcast(parts), "dim").withColumn("l", F.explode("levels")).withColumn("level", F.col("l.level"))
             .where(F.col("beat").isNull() | (reach >= F.array_min("beat")))
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("l.parts") - F.lit(1).cast("bigint"))))
             .select("dim", "level", "part", "queries", "beat").join(buckets.hint("merge"), ["dim", "level", "part"]))
    hits = pairs.select(F.explode(_hits(k)("queries", "beat", "bucket")).alias("h")).select("h.*")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
