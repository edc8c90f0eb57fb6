"""Exact search for the largest inner products, by branch and bound over ball trees.

Vectors are dealt to shards, and each shard task builds a ball tree of its own.
A node's inner products with a query q are at most q.centre + |q| * radius, so
nodes are visited from the largest bound and dropped once it is below the
query's current k-th score.  Queries first search the shard they live in; the
k-th score found there is shared with all other shards as a starting bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.tables import read_table, stage

LEAF_ROWS = 64
HITS = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Rows sorted by (tree order); nodes are (lo, hi, centre, radius, children)."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[by_id], rows[by_id]
        self.order = np.arange(len(ids))
        self.root = self._node(0, len(ids))
        self.ids, self.rows = self.ids[self.order], self.rows[self.order]

    def _node(self, lo: int, hi: int) -> tuple:
        points = self.rows[self.order[lo:hi]]
        centre = points.mean(axis=0)
        away = np.linalg.norm(points - centre, axis=1)
        radius = float(away.max())
        if hi - lo <= LEAF_ROWS or radius == 0.0:
            return lo, hi, centre, radius, ()
        # Split at the median along the line between two far-apart points.
        far = points[away.argmax()]
        other = points[np.linalg.norm(points - far, axis=1).argmax()]
        order = np.argsort(points @ (other - far), kind="stable")
        self.order[lo:hi] = self.order[lo:hi][order]
        middle = (lo + hi) // 2
        return lo, hi, centre, radius, (self._node(lo, middle), self._node(middle, hi))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Up to k hits per query that reach its floor, as (query row, vec_id, score); ties go to smaller ids."""
        norms = np.linalg.norm(queries, axis=1)
        best = np.full((len(queries), k), -np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        kth = floors.copy()

        def bound(node: tuple, active: np.ndarray) -> np.ndarray:
            # The slack covers rounding; it only ever visits a node too many.
            reach = queries[active] @ node[2] + norms[active] * node[3]
            return reach + 1e-6 * (1 + np.abs(reach))

        def visit(node: tuple, active: np.ndarray) -> None:
            active = active[bound(node, active) >= kth[active]]
            if not len(active):
                return
            if node[4]:
                bounds = [float(np.mean(bound(child, active) - kth[active].clip(-1e18))) for child in node[4]]
                for child in sorted(range(2), key=lambda c: -bounds[c]):
                    visit(node[4][child], active)
                return
            lo, hi = node[:2]
            for a in range(lo, hi, 4096):
                ids = self.ids[a : min(hi, a + 4096)]
                scores = queries[active] @ self.rows[a : min(hi, a + 4096)].T
                scores[query_ids[active][:, None] == ids[None, :]] = -np.inf
                merged = np.concatenate([best[active], scores], axis=1)
                merged_ids = np.concatenate([best_ids[active], np.broadcast_to(ids, scores.shape)], axis=1)
                top = np.lexsort((merged_ids, -merged), axis=1)[:, :k]
                best[active] = np.take_along_axis(merged, top, axis=1)
                best_ids[active] = np.take_along_axis(merged_ids, top, axis=1)
                kth[active] = np.maximum(kth[active], best[active][:, -1])

        for lo in range(0, len(queries), 512):
            visit(self.root, np.arange(lo, min(len(queries), lo + 512)))
        row, column = np.nonzero(np.isfinite(best) & (best >= floors[:, None]))
        return row, best_ids[row, column], best[row, column]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of float64, exact for the integers used here; missing components are 0."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 65_536, query_rows: int = 65_536) -> DataFrame:
    """The k largest inner products of every query with all other vectors.

    Both tables hold vec_id and ``vector`` (array of integers; at most 2**53 in
    any sum of products).  Returns query_id, rank from 1, vec_id, score; ties go
    to the smaller vec_id, and a query with fewer candidates has fewer rows.  A
    shorter vector counts as filled up with zeros.  Null vectors take no part.
    Repeated vec_ids are kept each as a candidate, except for the query's own id.
    """
    spark = vectors.sparkSession
    vectors = stage(vectors.where("vector IS NOT NULL").select("vec_id", "vector"), "vectors")
    sizes = vectors.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    width, shards = max(1, sizes.width or 1), max(24, -(-sizes.n // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = queries.where("vector IS NOT NULL").select("vec_id", "vector", shard.alias("home"), block.alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    stored = vectors.select("vec_id", "vector", shard.alias("shard"), every_block)

    def search(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = wanted["vec_id"].to_numpy(np.int64)
        tree = BallTree(candidates["vec_id"].to_numpy(np.int64), _matrix(candidates["vector"], width))
        floors = wanted["floor"].to_numpy(float, na_value=-np.inf)
        row, found, score = tree.search(ids, _matrix(wanted["vector"], width), floors, k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score.astype(np.int64)})

    def searched(wanted: DataFrame) -> DataFrame:
        return stored.groupBy("shard", "block").cogroup(wanted.groupBy("shard", "block")).applyInPandas(search, HITS)

    at_home = stage(searched(asked.select("vec_id", "vector", F.col("home").alias("shard"), "block", F.lit(None).cast("double").alias("floor"))), "home-hits")
    floors = at_home.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n")).where(F.col("n") >= k)
    others = (
        asked.join(floors, asked.vec_id == floors.query_id, "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard != home")
        .select("vec_id", "vector", "shard", "block", "floor")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = at_home.unionByName(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", "vec_id", "score")


def scaled_integers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and ``vector``, every component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out,
    and so are those with a scaled component beyond 2**22, whose sums of
    products could not be held exactly.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= 2.0**22, F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & usable).select("vec_id", scaled.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every embedding whose vec_id is divisible by 50."""
    vectors = scaled_integers(read_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
