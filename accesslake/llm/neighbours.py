"""Approximate nearest neighbours by stable random projections and kd-trees.

Vectors are projected to a few dimensions with normally distributed weights. For
a vector at distance d, the squared projected distance over d² then follows a
chi-square distribution. A search looks at vectors in the order of their
projected distance, measures the true distance of each, and stops when a vector
nearer than the worst of the best found would hardly have a projection as far
away as the next ones.

The projected space is cut into cells, each searched by its own tasks. A query
first searches its own cell and then only the cells that pass the same test.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.llm.kdtree import KdTree, distances_to_boxes
from accesslake.session import written

#: Projected dimensions; an even number, for which the chi-square distribution has a short formula.
DIMENSIONS = 8
#: Chance with which a nearer vector would have shown up when a search stops.
CONFIDENCE = 0.99
#: Cells are laid out on about this many vectors and hold about CELL vectors, in leaves of LEAF.
SAMPLE, CELL, LEAF = 100_000, 8_192, 32
#: Leaves that a search verifies before its first test; it tests again after twice as many each time.
FIRST_LEAVES = 4
#: Queries that a task searches a cell for.
QUERIES = 20_000

FOUND = "query_id long, vec_id long, score double"


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with DIMENSIONS degrees of freedom."""
    half = np.minimum(np.asarray(x, float) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(DIMENSIONS // 2))


def _usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search(vectors: np.ndarray, ids: np.ndarray, weights: np.ndarray, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` of ``vectors`` for each query (query_id, vector, radius), as far as they are nearer than radius."""
    points = vectors @ weights
    tree = KdTree(points, max(0, math.ceil(math.log2(max(1, len(points)) / LEAF))))
    leaves = tree.cells(points)
    order = np.argsort(leaves, kind="stable")
    vectors, ids, points = vectors[order], ids[order], points[order]
    starts = np.flatnonzero(np.r_[True, np.diff(leaves[order]) != 0])
    ends = np.r_[starts[1:], len(order)]
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    results = []
    for query_id, vector, radius in zip(queries["query_id"], queries["vector"], queries["radius"], strict=True):
        query = np.asarray(vector, float)
        bounds = distances_to_boxes(query @ weights, low, high)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        leaves, at, step = np.argsort(bounds, kind="stable"), 0, FIRST_LEAVES
        while at < len(leaves) and chi_square(bounds[leaves[at]] / max(radius, 1e-300) ** 2) < CONFIDENCE:
            rows = np.concatenate([np.arange(starts[i], ends[i]) for i in leaves[at:at + step]])
            rows = rows[ids[rows] != query_id]
            distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
            best_ids, best = np.r_[best_ids, ids[rows]], np.r_[best, distances]
            if len(best) > k:
                top = np.lexsort((best_ids, best))[:k]
                best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                radius = min(radius, best.max())
            at, step = at + step, 2 * step
        results.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(results) if results else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest neighbours found for the rows of ``vectors`` (vec_id, embedding) that ``queries`` selects.

    Candidates are all rows but the query's own. Returns query_id, rank (from
    1), vec_id and score, the Euclidean distance in double precision; ties go to
    the smaller vec_id. Vectors that are null, zero, not finite, without a vec_id
    or of another length than most take no part. Of equal vectors only the k + 1 with the
    smallest ids can be results, and only those are indexed.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == length["length"])
    equal = Window.partitionBy("vector").orderBy("vec_id")
    indexed = usable.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    weights = np.random.default_rng(7).standard_normal((length["length"], DIMENSIONS))

    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / length["count"]))
    sample = usable.where(drawn).select("vector").toPandas()["vector"]
    depth = max(0, math.ceil(math.log2(length["count"] / CELL)))
    layout = spark.sparkContext.broadcast(KdTree(np.stack(sample) @ weights if len(sample) else np.zeros((0, DIMENSIONS)), depth))
    asked = usable.where(queries).select(F.col("vec_id").alias("query_id"), "vector")
    blocks = math.ceil(max(1, asked.count()) / QUERIES)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=layout.value.cells(np.stack(batch["vector"]) @ weights))

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every further cell that may hold a nearer vector."""
        tree = layout.value
        for batch in batches:
            for low in range(0, len(batch), 1_000):
                part = batch.iloc[low:low + 1_000]
                cells = []
                for vector, radius, own in zip(part["vector"], part["radius"], part["cell"], strict=True):
                    far = chi_square(distances_to_boxes(np.asarray(vector) @ weights, tree.low, tree.high) / max(radius, 1e-300) ** 2)
                    cells.append(np.setdiff1d(np.flatnonzero(far < CONFIDENCE), [own]))
                yield part.assign(cell=cells).explode("cell").dropna(subset="cell").astype({"cell": np.int64})

    def in_cell(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(np.stack(held["vector"]), held["vec_id"].to_numpy(), weights, asked, k)

    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block")
    cells = written(indexed.mapInPandas(place, "vec_id long, vector array<double>, cell long"), "vector-cells")
    shelves = cells.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).groupBy("cell", "block")

    def searched(asked: DataFrame) -> DataFrame:
        return shelves.cogroup(asked.withColumn("block", block).groupBy("cell", "block")).applyInPandas(in_cell, FOUND)

    asked = asked.mapInPandas(place, "query_id long, vector array<double>, cell long")
    near = written(searched(asked.withColumn("radius", F.lit(float("inf")))), "near-vectors")
    radius = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("score")).otherwise(float("inf")).alias("radius"))
    further = asked.join(radius, "query_id", "left").withColumn("radius", F.coalesce("radius", F.lit(float("inf"))))
    further = further.select("query_id", "vector", "cell", "radius").mapInPandas(reach, "query_id long, vector array<double>, cell long, radius double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.union(searched(further)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
