"""Nearest neighbours by cosine with a vantage-point tree for each shard of vectors.

On unit vectors a larger cosine is a smaller distance, so the triangle inequality
tells which side of a vantage point can't hold a nearer neighbour. Vectors are dealt
out in shards of bounded size; each query block visits every shard, and the best of
all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_BYTES = 16 << 20
LEAF = 256
QUERIES_AT_ONCE = 2048
#: Far above the rounding of a distance near zero.
ROUNDING = 1e-6


class VantageTree:
    """Vectors in a tree of balls around vantage points.

    ``reach`` scales the distance within which the far side of a ball is still
    searched: 1 searches wherever a nearer vector may lie and finds the exact
    neighbours; a smaller value searches less and may miss some.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float = 1.0):
        self.ids, self.vectors, self.reach = ids, vectors, reach
        self.norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.root = self._grow(np.arange(len(ids)), np.random.default_rng(5))

    def _cosines(self, queries: np.ndarray, norms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # einsum sums each pair in the same order, so equal vectors get equal scores.
        return np.einsum("ij,kj->ik", queries, self.vectors[rows]) / (norms[:, None] * self.norms[rows])

    @staticmethod
    def _distance(cosine: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * cosine))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) > LEAF:
            point = rows[rng.integers(len(rows), size=1)]
            away = self._distance(self._cosines(self.vectors[point], self.norms[point], rows)[0])
            radius = np.median(away)
            near = away <= radius
            if not near.all():
                return point, radius, self._grow(rows[near], rng), self._grow(rows[~near], rng)
        return rows

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids (query x k) of the nearest others, best first; a score of -inf marks none."""
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        scores = np.full((len(queries), k), -np.inf)
        found = np.zeros((len(queries), k), np.int64)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                own = self._cosines(queries[who], norms[who], node)
                own[query_ids[who][:, None] == self.ids[node]] = -np.inf
                both = np.concatenate((scores[who], own), axis=1)
                ids = np.concatenate((found[who], np.broadcast_to(self.ids[node], own.shape)), axis=1)
                best = np.lexsort((ids, -both))[:, :k]
                scores[who], found[who] = np.take_along_axis(both, best, 1), np.take_along_axis(ids, best, 1)
                return
            point, radius, near, far = node
            away = self._distance(self._cosines(queries[who], norms[who], point)[:, 0])
            first = away <= radius
            visit(near, who[first])
            visit(far, who[~first])
            worst = np.where(np.isinf(scores[who, -1]), np.inf, self._distance(scores[who, -1]))
            close = np.abs(away - radius) <= self.reach * worst + ROUNDING
            visit(far, who[first & close])
            visit(near, who[~first & close])

        visit(self.root, np.arange(len(queries)))
        return scores, found


def usable(vector: Column) -> Column:
    """Whether a vector is non-null, non-zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shards(k: int, reach: float):
    schema = ["query_id", "vec_id", "score"]

    def answer(tree: VantageTree, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(ids), QUERIES_AT_ONCE):
            own = ids[at:at + QUERIES_AT_ONCE]
            scores, found = tree.search(own, vectors[at:at + QUERIES_AT_ONCE], k)
            there = ~np.isinf(scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(own, there.sum(1))), pa.array(found[there]), pa.array(scores[there])], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by shard, its vectors before the queries that visit it."""
        shard, held, tree = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("dim").to_numpy().astype(np.int64) << 32 | batch.column("shard").to_numpy()
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            ids = batch.column("vec_id").to_numpy()
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(key)], strict=True):
                part = batch.column("vector").slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
                vectors = part.astype(np.float64).reshape(b - a, -1)
                if key[a] != shard:
                    shard, held, tree = key[a], [], None
                if not asks[a]:
                    held.append((ids[a:b], vectors))
                    continue
                if tree is None and held:
                    own, first = np.unique(np.concatenate([i for i, _ in held]), return_index=True)
                    tree = VantageTree(own, np.concatenate([v for _, v in held])[first], reach)
                if tree is not None:
                    yield from answer(tree, ids[a:b], vectors)

    return run


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, reach: float = 1.0,
                       vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest others (query_id, rank, vec_id, score) of each row where ``queries`` holds.

    Ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers take no part, and vectors are compared with those of
    their own length only. Rows that repeat an id count once.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), queries.alias("asks")).where(
        usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("dim", F.size("vector"))
    sizes = rows.groupBy("dim").agg(F.count("*").alias("n")).select(
        "dim", F.ceil(F.col("n") * F.col("dim") * 8 / SHARD_BYTES).cast("int").alias("shards"))
    # A row for each length: vectors of n different lengths hold n * n / 2 numbers, so there are few.
    rows = rows.join(F.broadcast(sizes), "dim")
    own = rows.select("dim", F.pmod(F.xxhash64("vec_id"), "shards").cast("int").alias("shard"),
                      F.lit(False).alias("asks"), "vec_id", "vector")
    visits = rows.where("asks").dropDuplicates(["vec_id"]).select(
        "dim", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), "asks", "vec_id", "vector")
    found = (own.union(visits).repartition("dim", "shard").sortWithinPartitions("dim", "shard", "asks")
             .mapInArrow(_search_shards(k, reach), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
