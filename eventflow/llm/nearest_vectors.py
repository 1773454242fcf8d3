"""Exact search for the vectors with the highest inner products, by KD-trees.

Each shard of vectors gets a tree: the widest side of a node's box is split at
the median until few vectors are left, and every node keeps the tight box
around its vectors. No vector in a box can score higher with a query than the
box's best corner. So each query visits boxes from the best bound down, and
stops when the next bound is below the k-th best score it has found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventflow.llm.frames import fields
from eventflow.llm.vector_search import Best, Shard, as_wide, n_shards, search_shards, usable

LEAF_ROWS = 1_024


def _norm(rows: np.ndarray) -> float:
    return float(np.sqrt(np.square(rows).sum(1).max(initial=0)))


class Tree:
    """A KD-tree over a shard; a leaf's vectors lie next to each other."""

    def __init__(self, shard: Shard, leaf_rows: int = LEAF_ROWS):
        order = np.arange(len(shard.ids))
        self.spans, self.children, lows, highs = [(0, len(order))], [], [], []
        # Nodes are numbered as they are made, and both children of a node at once.
        for start, end in self.spans:
            inside = shard.points[order[start:end]]
            lows.append(inside.min(0))
            highs.append(inside.max(0))
            if end - start <= leaf_rows:
                self.children.append(0)
                continue
            half = (end - start) // 2
            widest = int(np.argmax(highs[-1] - lows[-1])) if inside.shape[1] else 0
            if inside.shape[1]:
                order[start:end] = order[start:end][np.argpartition(inside[:, widest], half)]
            self.children.append(len(self.spans))
            self.spans += [(start, start + half), (start + half, end)]
        self.lows, self.highs = np.array(lows), np.array(highs)
        self.ids, self.points = shard.ids[order], shard.points[order]
        self.norm, self.largest = _norm(self.points), float(np.abs(self.points).max(initial=0))
        self.copies = {}

    def bounds(self, queries: np.ndarray, nodes: slice) -> np.ndarray:
        """The highest score that each query could have in each node's box."""
        if np.abs(queries).max(initial=0) * self.largest * max(1, queries.shape[1]) >= 2**53:
            # Too large for exact sums, so nothing may be ruled out.
            return np.full((len(queries), nodes.stop - nodes.start), np.inf)
        return np.maximum(queries, 0) @ self.highs[nodes].T + np.minimum(queries, 0) @ self.lows[nodes].T

    def search(self, queries: np.ndarray, best: Best) -> None:
        """Take into ``best`` whatever vectors of the tree are among each query's best."""
        width = max(queries.shape[1], self.points.shape[1])
        if width > self.points.shape[1]:
            self.points, self.lows, self.highs = (as_wide(rows, width) for rows in (self.points, self.lows, self.highs))
            self.copies = {}
        queries = as_wide(queries, width)
        # The smallest number type in which every sum is exact.
        largest = _norm(queries) * self.norm
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        points = self.copies.setdefault(kind, self.points.astype(kind))
        asked = queries.astype(kind)

        open_bounds = np.full((len(queries), len(self.spans)), -np.inf)
        open_bounds[:, :1] = self.bounds(queries, slice(0, 1))
        active = np.arange(len(queries))
        while len(active):
            node = open_bounds[active].argmax(1)
            bound = open_bounds[active, node]
            going = (bound > -np.inf) & (bound >= best.floor[active])
            active, node = active[going], node[going]
            open_bounds[active, node] = -np.inf
            for one in np.unique(node):
                here = active[node == one]
                child = self.children[one]
                if child:
                    open_bounds[here, child : child + 2] = self.bounds(queries[here], slice(child, child + 2))
                else:
                    start, end = self.spans[one]
                    best.offer(here, asked[here] @ points[start:end].T, self.ids[start:end])


FOUND = fields(query_id=LongType(), vec_id=LongType(), score=LongType())


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest scores for each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    A score is the inner product of the vectors with every component x turned
    into ``floor(scale * x)``. Ties go to the smaller id, and a query never
    finds its own id. A query with fewer than ``k`` others gets them all.

    Rows without an id or vector, and vectors with null, NaN or infinite
    components or with components so large that a score might not fit a long,
    take no part. Of repeated ids, the smallest vector counts. Vectors of
    unequal length are compared as if the shorter one ended in zeros.
    """

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(vec_id).isNotNull() & usable(vector, scale))
        return rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.lit(0).alias("label"))

    def search(tree: Tree, batch: pa.RecordBatch, rows: np.ndarray) -> list:
        ids = batch.column("id").to_numpy()
        best = Best(ids, k)
        tree.search(rows, best)
        query, found, scores = best.found()
        return [ids[query], found, scores]

    searched = prepared(vectors)
    asked = prepared(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_shards(searched, asked, n_shards(searched), Tree, search, FOUND, scale)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
