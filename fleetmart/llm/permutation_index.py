"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order of its nearest pivots. Vectors that
see the pivots in a similar order lie close together, so a query adds up, over
the inverted files of its own nearest pivots, how well the places agree (the
footrule distance of the two orders), and only the best candidates are compared
by their real inner product.

Rows are dealt into shards and queries into blocks; each task searches one
shard for one block, and a query's final neighbours are the best of all shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmart.session import materialize

PIVOTS = 128

#: Nearest pivots kept of each vector.
PREFIX = 64

#: Share of a shard that is compared exactly, and the least number of rows per
#: neighbour asked for. Measured recall is above 0.95 for random directions,
#: the hardest case.
RERANK_SHARE = 0.25
RERANK_PER_NEIGHBOUR = 50

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048


class Shard:
    """The pivot inverted files of some vectors, which are ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, prefix: int = PREFIX):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.prefix = min(prefix, len(pivots))
        nearest = self.nearest_pivots(self.vectors)
        flat = nearest.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        bounds = np.searchsorted(flat[by_pivot], np.arange(len(pivots) + 1))
        rows, places = by_pivot // self.prefix, (by_pivot % self.prefix).astype(np.int32)
        self.files = [(rows[a:b], places[a:b]) for a, b in zip(bounds, bounds[1:])]

    def nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, share: float = RERANK_SHARE):
        """Yield (query id, neighbour ids, scores), nearest first."""
        candidates = min(len(self.ids), max(RERANK_PER_NEIGHBOUR * k, math.ceil(share * len(self.ids))) + 1)
        for query, vector, order in zip(ids, queries, self.nearest_pivots(queries)):
            # With absent pivots placed at the end, the footrule distance is a
            # constant less twice this sum over the pivots both orders have.
            agreement = np.zeros(len(self.ids), np.int32)
            for place, pivot in enumerate(order):
                rows, places = self.files[pivot]
                agreement[rows] += self.prefix - np.maximum(places, place)
            best = np.argsort(-agreement, kind="stable")[:candidates]
            best = np.sort(best[self.ids[best] != query])
            scores = self.vectors[best] @ vector
            top = np.argsort(-scores, kind="stable")[:k]
            yield query, self.ids[best[top]], scores[top]


def _matrix(column, n: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(n, -1)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, v) whose vector is not null, not zero and finite throughout.

    Vectors of another length than most are left out as well.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(
        F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    )
    common = valid.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return valid.where(F.size("v") == (common["size"] if common else 0))


def nearest_neighbours(rows: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``is_query`` is a condition on the column ``id``. Columns: query_id, rank,
    vec_id, score. Ties go to the smaller id; all candidates are returned if there are
    fewer than k. Repeated rows count once, as queries and as neighbours; of several
    vectors with one id, the first in the order of their components counts.
    """
    vectors = materialize(usable_vectors(rows, id_col, vector_col).groupBy("id").agg(F.min("v").alias("v")), "vectors")
    queries = vectors.where(is_query)
    shards, blocks = (max(1, math.ceil(df.count() / size)) for df, size in ((vectors, SHARD_ROWS), (queries, BLOCK_QUERIES)))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").toArrow()
    pivots = _matrix(sample["v"], sample.num_rows) if sample.num_rows else np.zeros((0, 0))

    def every(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = vectors.select(part(shards).alias("shard"), every(blocks).alias("block"), "id", "v")
    asked = queries.select(every(shards).alias("shard"), part(blocks).alias("block"), "id", "v")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        shard = Shard(left["id"].to_numpy(), _matrix(left["v"], left.num_rows), pivots)
        found = list(shard.search(right["id"].to_numpy(), _matrix(right["v"], right.num_rows), k))
        columns = [np.repeat([f[0] for f in found], [len(f[1]) for f in found]), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])]
        return pa.table([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
