"""Exact scores of query vectors against all vectors, shard by shard.

Vectors are dealt into shards of bounded size by a hash of their ids, so that
copies of one vector spread evenly. Each shard is one task: it holds its own
vectors, and the queries stream past them in batches. Neither side is ever
whole in one place, and each task returns only the best rows of each query.

Components are scaled and rounded down to integers, so scores are exact and
don't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The most vectors that one task holds, and the fewest that are worth a task.
SHARD_ROWS = 65_536
SMALL_SHARD_ROWS = 4_096
#: Queries searched together.
QUERY_ROWS = 2_048

NOTHING = -np.iinfo(np.int64).max


def usable(vector: str, scale: int) -> Column:
    """True for vectors without null, NaN or infinite components whose scores surely fit a long."""
    limit = F.lit(2.0**28 / scale) / F.sqrt(F.greatest(F.size(vector), F.lit(1)))
    return F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double")) < limit), F.lit(False))


def whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * component)``; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), int(lengths.max(initial=0))))
    filled = np.arange(rows.shape[1]) < lengths[:, None]
    rows[filled] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return rows


def as_wide(rows: np.ndarray, width: int) -> np.ndarray:
    """``rows`` with zeros added up to ``width`` columns."""
    return np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))


@dataclass
class Shard:
    """Vectors of one task, one row per id, in the order of ids."""

    ids: np.ndarray
    points: np.ndarray
    labels: np.ndarray


@dataclass
class Best:
    """The ``k`` best rows found so far for each of some queries: higher scores first, ties by smaller id."""

    own_ids: np.ndarray
    k: int
    scores: np.ndarray = field(init=False)
    ids: np.ndarray = field(init=False)

    def __post_init__(self):
        self.scores = np.full((len(self.own_ids), self.k), NOTHING)
        self.ids = np.full((len(self.own_ids), self.k), np.iinfo(np.int64).max)

    @property
    def floor(self) -> np.ndarray:
        """The k-th best score of each query, below which nothing counts any more."""
        return self.scores[:, -1]

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray | None = None) -> None:
        """Take in the scores of some queries (rows) with the vectors ``ids`` (columns), where allowed.

        A query never takes the vector that has its own id.
        """
        good = scores >= self.floor[queries, None].astype(scores.dtype)
        if allowed is not None:
            good &= allowed
        # One more than k, as one of them may be the query itself.
        crowded = np.flatnonzero(good.sum(1) > 4 * (self.k + 1))
        if len(crowded):
            lowest = np.finfo(scores.dtype).min if scores.dtype.kind == "f" else NOTHING
            left = np.where(good[crowded], scores[crowded], lowest)
            good[crowded] &= left >= np.partition(left, -self.k - 1, axis=1)[:, [-self.k - 1]]
        row, column = np.nonzero(good)
        other = ids[column] != self.own_ids[queries[row]]
        row, column = row[other], column[other]
        if len(row) == 0:
            return
        changed = np.unique(row)
        at = queries[changed]
        query = np.concatenate([np.searchsorted(changed, row), np.repeat(np.arange(len(changed)), self.k)])
        score = np.concatenate([scores[row, column].astype(np.int64), self.scores[at].ravel()])
        vector = np.concatenate([ids[column], self.ids[at].ravel()])
        order = np.lexsort((vector, -score, query))
        # Each query keeps the first k of its rows.
        first = np.searchsorted(query[order], np.arange(len(changed)))
        kept = order[first[:, None] + np.arange(self.k)]
        self.scores[at], self.ids[at] = score[kept], vector[kept]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The query, the vector's id and the score of everything found."""
        query, place = np.nonzero(self.scores != NOTHING)
        return query, self.ids[query, place], self.scores[query, place]


def n_shards(vectors: DataFrame) -> int:
    """Enough shards for bounded tasks and busy executors."""
    rows = vectors.count()
    busy = min(vectors.sparkSession.sparkContext.defaultParallelism, -(-rows // SMALL_SHARD_ROWS))
    return max(1, busy, -(-rows // SHARD_ROWS))


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    shards: int,
    prepare: Callable[[Shard], object],
    search: Callable[[object, pa.RecordBatch, np.ndarray], list],
    found: StructType,
    scale: int,
) -> DataFrame:
    """What ``search`` finds in each shard for each query.

    ``vectors`` has ``id``, ``vector`` and ``label``; ``queries`` has the same
    and may have more. ``prepare`` gets a shard once, and its result is passed
    to ``search`` with each batch of queries and their whole-number vectors.
    Of vectors with the same id the smallest counts, then the smallest label.
    """
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector", "label")
    asking = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "*")
    rows = dealt.unionByName(asking, allowMissingColumns=True)
    rows = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("asks", "id", "vector", "label").drop("shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, prepared = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            first = len(asks) - int(asks.sum())
            if first:
                held.append(batch.slice(0, first).select(["id", "vector", "label"]))
            for start in range(first, len(asks), QUERY_ROWS):
                if not held and prepared is None:
                    return
                if prepared is None:
                    prepared, held = prepare(_shard(held, scale)), []
                part = batch.slice(start, QUERY_ROWS)
                columns = search(prepared, part, whole_numbers(part.column("vector"), scale))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=found.names)

    return rows.mapInArrow(run, found)


def _shard(batches: list[pa.RecordBatch], scale: int) -> Shard:
    parts = [whole_numbers(batch.column("vector"), scale) for batch in batches]
    width = max(part.shape[1] for part in parts)
    table = pa.Table.from_batches(batches)
    ids = table["id"].to_numpy()
    new = np.concatenate([[True], ids[1:] != ids[:-1]])
    labels = table["label"].to_numpy()
    return Shard(ids[new], np.concatenate([as_wide(part, width) for part in parts])[new], labels[new])
