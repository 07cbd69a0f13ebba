"""Exact top-k inner products by length buckets.

Vectors are grouped by length. A query's k-th best score so far, over its own and a bucket's
greatest length, is the cosine that a vector of the bucket must reach. Above one, the bucket is
skipped; a high cosine prunes by the query's largest coordinates, a low one by length. What is
left is verified by exact products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.session import join_path

BLOCK, QUERY_BLOCK, SEEDS = 8192, 2048, 2048
COORDINATE_COSINE = 0.85
_RESULT = "query_id long, vec_id long, score long"


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer products; doubles are exact while every sum stays under 2**53."""
    if vectors.size and float(np.abs(vectors).max()) * float(np.abs(query).max()) * len(query) < 2**53:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors @ query


class Bucket:
    """Vectors of similar length, longest first."""

    def __init__(self, ids, vectors):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.argsort(-length, kind="stable")
        self.ids, self.length = ids[order], length[order]
        self.vectors = vectors[order].astype(np.float64 if vectors.size and np.abs(vectors).max() < 1 << 22 else np.int64)
        self.unit = (self.vectors / np.maximum(self.length, 1e-300)[:, None]).astype(np.float32)

    def top(self, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of up to k best vectors that reach ``floor``, ties to smaller ids."""
        size = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        kept = np.arange(len(self.ids))
        if floor > 0 and size and len(kept):
            cosine = floor / size / max(self.length[0], 1e-300) - 1e-6
            if cosine > 1:
                return self.ids[:0], np.empty(0, np.int64)
            if cosine >= COORDINATE_COSINE:
                q = query / size
                for f in np.argsort(-np.abs(q))[:3]:
                    slack = np.sqrt((1 - cosine ** 2) * max(0.0, 1 - q[f] ** 2)) + 1e-5
                    kept = kept[np.abs(self.unit[kept, f] - q[f]) <= slack + (1 - cosine) * abs(q[f])]
            else:
                kept = kept[:np.searchsorted(-self.length, -(floor / size) * (1 - 1e-9), "right")]
        scores = _products(self.vectors if len(kept) == len(self.ids) else self.vectors[kept], query)
        ids = self.ids[kept]
        ok = (ids != query_id) & (scores >= floor)
        ids, scores = ids[ok], scores[ok]
        if len(ids) > k:
            ok = scores >= np.partition(scores, -k)[-k]
            ids, scores = ids[ok], scores[ok]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k greatest inner products of each query.

    Both inputs hold (vec_id, v), v an integer array. A row is never its own query's partner, and
    only vectors of the query's dimension are. Null vectors take no part.
    """
    size = lambda d: (d.where("v is not null and vec_id is not null").withColumn("dim", F.size("v"))
                      .withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))
    vectors, queries = size(vectors), size(queries)
    seeds = vectors.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "dim", "v").collect()
    by_dim = {d: Bucket(np.array([r.vec_id for r in seeds if r.dim == d]), np.array([r.v for r in seeds if r.dim == d], np.int64))
              for d in {r.dim for r in seeds}}
    shared = vectors.sparkSession.sparkContext.broadcast(by_dim)

    def floors(frames):
        for frame in frames:
            least = []
            for i, q in zip(frame["vec_id"], frame["v"]):
                scores = shared.value[len(q)].top(i, np.asarray(q), k, -np.inf)[1] if len(q) in shared.value else []
                least.append(float(scores[-1]) if len(scores) == k else -np.inf)
            yield frame.assign(floor=least)

    parts = F.lit(max(1, -(-queries.count() // QUERY_BLOCK))).cast("long")
    queries = (queries.mapInPandas(floors, "vec_id long, v array<long>, dim int, length double, floor double")
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), parts)))
    vectors = vectors.withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) * 10))
    buckets = vectors.groupBy("dim", "bucket").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("length").alias("longest"))
    placed = (vectors.join(F.broadcast(buckets), ["dim", "bucket"])
              .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks"))
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))))
    asked = (queries.join(F.broadcast(buckets), "dim").where("floor <= length * longest * 1.000001")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))

    def search(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(queries):
            bucket = Bucket(candidates["vec_id"].to_numpy(), np.stack(candidates["v"].to_numpy()))
            for i, q, floor in zip(queries["vec_id"], queries["v"], queries["floor"]):
                ids, scores = bucket.top(i, np.asarray(q), k, floor)
                found.append(pd.DataFrame({"query_id": i, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["dim", "bucket", "block", "part"]
    fresh = [F.col(c).alias(c) for c in (*keys, "vec_id", "v")]
    best = (placed.select(*fresh).groupBy(keys).cogroup(asked.select(*fresh, "floor").groupBy(keys)).applyInPandas(search, _RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of each embedding whose id is divisible by 50, in 1/256 steps."""
    rows = spark.read.parquet(join_path(data_dir, "embeddings.parquet"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(sound).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
