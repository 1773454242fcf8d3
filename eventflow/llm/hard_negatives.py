"""Hard negatives for contrastive training, from exact scores in a residue number system.

For each anchor and each of its nearest rows of the same label, the task is to
find rows of other labels that score a little lower than that positive: hard,
but not so close that they may be mislabelled.

Scores must be exact integers, while float32 products are what processors do
fastest. So vectors are split into remainders modulo a few small primes. The
products of the remainders are small enough for float32 to hold exactly, and
together they determine the signed score (Chinese remainder theorem).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventflow.llm.frames import fields
from eventflow.llm.vector_search import Best, Shard, as_wide, n_shards, search_shards, usable

#: Vectors and queries multiplied at once, so that their scores stay in the cache.
BLOCK_ROWS = 4_096
BLOCK_QUERIES = 256


def largest_primes(below: int) -> list[int]:
    """Odd primes under ``below``, from the largest down."""
    return [p for p in range(below - 1, 2, -1) if all(p % q for q in range(2, int(p**0.5) + 1))]


def choose_primes(width: int, largest: float) -> list[int]:
    """Primes whose remainders float32 can multiply exactly, enough of them to tell scores up to ``largest`` apart."""
    # A sum of `width` products of centred remainders, and a prime more, stays below 2**24.
    limit = int(2 * np.sqrt((2**24 - 2**12) / max(1, width)))
    chosen, product = [], 1
    for prime in largest_primes(min(limit, 2**11)):
        if product > 4 * largest + 4:
            break
        chosen.append(prime)
        product *= prime
    if product <= 4 * largest + 4:
        raise ValueError(f"vectors of {width} components are too long for exact float32 products")
    return chosen


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from about ``-prime / 2`` to ``prime / 2``."""
    return values - np.rint(values / values.dtype.type(prime)) * values.dtype.type(prime)


class Residues:
    """Whole-number rows as float32 remainders modulo each prime."""

    def __init__(self, rows: np.ndarray, primes: list[int]):
        self.primes = primes
        self.parts = [centred(rows, p).astype(np.float32) for p in primes]

    def scores(self, others: Residues, own: slice, other: slice) -> np.ndarray:
        """Exact inner products of some own rows with some rows of ``others``."""
        total, weight, digits = 0, 1, []
        for i, prime in enumerate(self.primes):
            rest = centred(self.parts[i][own] @ others.parts[i][other].T, prime)
            # What remains after the earlier digits, divided by the earlier primes.
            for earlier, digit in zip(self.primes, digits):
                rest = centred(centred(rest - digit, prime) * np.float32(pow(earlier, -1, prime)), prime)
            digits.append(rest)
            total = total + rest.astype(np.int64) * np.int64(weight)
            weight = (weight * prime + 2**63) % 2**64 - 2**63
        return total


def _norm(rows: np.ndarray) -> float:
    return float(np.sqrt(np.square(rows).sum(1).max(initial=0)))


class Scorer:
    """A shard, ready to be multiplied with batches of anchors."""

    def __init__(self, shard: Shard):
        self.ids, self.labels, self.points = shard.ids, shard.labels, shard.points
        self.norm = _norm(shard.points)
        self.known = {}

    def blocks(self, anchors: np.ndarray):
        """Scores of all anchors with all vectors, as blocks: a slice of each and their products."""
        width = max(anchors.shape[1], self.points.shape[1])
        primes = choose_primes(width, _norm(anchors) * self.norm)
        key = (width, *primes)
        if key not in self.known:
            self.known = {key: Residues(as_wide(self.points, width), primes)}
        vectors, asked = self.known[key], Residues(as_wide(anchors, width), primes)
        for first in range(0, len(anchors), BLOCK_QUERIES):
            queries = slice(first, min(first + BLOCK_QUERIES, len(anchors)))
            for start in range(0, len(self.ids), BLOCK_ROWS):
                rows = slice(start, start + BLOCK_ROWS)
                yield queries, rows, asked.scores(vectors, queries, rows)


POSITIVES = fields(anchor_id=LongType(), positive_id=LongType(), positive_score=LongType())
NEGATIVES = fields(anchor_id=LongType(), positive_id=LongType(), negative_id=LongType(), positive_score=LongType(), negative_score=LongType())


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The best ``n_negatives`` rows of other labels for each anchor and each of its positives.

    An anchor's positives are the ``n_positives`` rows of its label with the
    highest scores; a negative's score lies within ``window``, in percent of
    the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    A score is the inner product of the vectors with every component x turned
    into ``floor(scale * x)``. Higher scores come first, ties by smaller id. A
    pair without a row in its window is left out; so are positives with
    negative scores, which have an empty window.

    Rows without an id, label or vector, and vectors with null, NaN or infinite
    components or with components so large that a score might not fit a long,
    take no part. Of repeated ids, the smallest vector counts, then the
    smallest label. Vectors of unequal length are compared as if the shorter
    one ended in zeros.
    """
    low, high = window

    def prepared(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & usable(vector, scale))
        one = F.struct(F.col(vector).alias("vector"), F.col(label).cast("long").alias("label"))
        return rows.select(F.col(vec_id).cast("long").alias("id"), one.alias("row"))

    def find_positives(shard: Scorer, batch: pa.RecordBatch, rows: np.ndarray) -> list:
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        best = Best(ids, n_positives)
        for queries, columns, scores in shard.blocks(rows):
            same = labels[queries, None] == shard.labels[columns]
            best.offer(np.arange(queries.start, queries.stop), scores, shard.ids[columns], same)
        query, found, score = best.found()
        return [ids[query], found, score]

    def find_negatives(shard: Scorer, batch: pa.RecordBatch, rows: np.ndarray) -> list:
        ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        positives = batch.column("positives")
        sizes = positives.value_lengths().to_numpy()
        flat = positives.flatten()
        positive_ids, positive_scores = (flat.field(name).to_numpy() for name in ("positive_id", "positive_score"))
        anchor = np.repeat(np.arange(len(ids)), sizes)
        first = np.concatenate([[0], np.cumsum(sizes)])
        # The lowest and highest whole scores within the window.
        least, most = -(-low * positive_scores // 100), high * positive_scores // 100
        best = Best(ids[anchor], n_negatives)
        for queries, columns, scores in shard.blocks(rows):
            pairs = np.arange(first[queries.start], first[queries.stop])
            own = anchor[pairs] - queries.start
            other = labels[queries, None] != shard.labels[columns]
            scores = scores[own]
            inside = other[own] & (scores >= least[pairs, None]) & (scores <= most[pairs, None])
            best.offer(pairs, scores, shard.ids[columns], inside)
        pair, found, score = best.found()
        return [ids[anchor[pair]], positive_ids[pair], found, positive_scores[pair], score]

    searched = prepared(vectors).select("id", "row.*")
    shards = n_shards(searched)
    asked = prepared(anchors).groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    found = search_shards(searched, asked, shards, Scorer, find_positives, POSITIVES, scale)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = found.withColumn("place", F.row_number().over(order)).where((F.col("place") <= n_positives) & (F.col("positive_score") >= 0))
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = search_shards(searched, asked.join(listed, "id"), shards, Scorer, find_negatives, NEGATIVES, scale)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
