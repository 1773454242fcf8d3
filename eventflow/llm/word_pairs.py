"""Weights of word pairs: how much the word before changes a word's chance within its class.

A feature is a pair of neighbouring words, hashed into one number: 31 bits of
the word before, the class of the word and 25 bits of the word. Its weight
multiplies the chance of the words it stands for, and each context (the word
before and the class) has a weight that brings the sum over the class back to
one. The table of weights grows with the corpus. The most frequent features are
held by every task; texts are joined with the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventflow.llm.frames import fields, stored

WORD_BITS = 25
#: Pairs seen less often have no weight. ``DISCOUNT`` is taken off the count of
#: the others (the effect of an L1 penalty on the weights) and left to new pairs.
MIN_PAIRS = 4
DISCOUNT = 1.0

#: Every task holds the weights of pairs and of contexts that are at least one in
#: so many tokens. So there are at most that many of each (4 MB in all), and
#: the same share of a text is looked up at every corpus size.
LOOKUP_FEATURES = 1 << 17
#: Slots of the filter that keeps most pairs without a weight out of the join; a prime of about 2**25 (4 MiB).
FILTER_SLOTS = (1 << 25) - 39


def pair_features(before: np.ndarray, classes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The feature of each word after the word before it."""
    word = classes.astype(np.int64) << WORD_BITS | (words & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64)
    return (before >> np.uint64(33)).astype(np.int64) << 32 | word


def context_features(pairs):
    """The context of each pair as a feature of its own; pairs are not negative, contexts are."""
    return -1 - (F.shiftright(pairs, WORD_BITS) if isinstance(pairs, Column) else pairs >> WORD_BITS)


def most_frequent(table: DataFrame, limit: int) -> Column:
    """A condition for the rows of ``table`` with the highest ``n``: at most ``limit``, without sorting."""
    # Rows are counted by steps of their frequency, which says down to which
    # step all fit.
    step = F.floor(F.log2("n") * 64)
    steps = table.groupBy(step.alias("step")).agg(F.count("*").alias("rows")).toPandas().sort_values("step", ascending=False)
    fitting = steps["step"][steps["rows"].cumsum() <= limit]
    return step >= (int(fitting.min()) if len(fitting) else 1 << 20)


REPEATED = fields(pair=LongType(), n=LongType(), context_n=LongType())


def repeated_pairs(counts: DataFrame) -> DataFrame:
    """Pairs seen at least ``MIN_PAIRS`` times in partial ``counts(pair, n)``, and how often their context was seen."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            pairs, n = np.concatenate([pairs, batch.column(0).to_numpy()]), np.concatenate([n, batch.column(1).to_numpy()])
            if len(pairs):
                # The last context may go on in the next batch.
                ready = int(np.searchsorted(pairs, pairs[-1] >> WORD_BITS << WORD_BITS))
                yield summed(pairs[:ready], n[:ready])
                pairs, n = pairs[ready:], n[ready:]
        yield summed(pairs, n)

    def summed(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        pairs, n = pairs[first], np.add.reduceat(n, first) if len(first) else n
        begins = np.flatnonzero(np.diff(pairs >> WORD_BITS, prepend=-1))
        totals = np.add.reduceat(n, begins) if len(begins) else n
        context_n = np.repeat(totals, np.diff(np.append(begins, len(pairs))))
        often = n >= MIN_PAIRS
        return pa.RecordBatch.from_arrays([pa.array(c[often]) for c in (pairs, n, context_n)], names=REPEATED.names)

    together = counts.select("pair", "n").repartition(F.shiftright("pair", WORD_BITS)).sortWithinPartitions("pair")
    return together.mapInArrow(run, REPEATED)


def pair_weights(counts: DataFrame, chances: DataFrame) -> DataFrame:
    """``feature``, its log10 ``weight`` and how often it was seen, ``n``.

    ``chances(word, chance)`` has each word's chance within its class, by the
    word's part of the feature. A pair gets a weight if it is seen more often
    than by chance. For such pairs the best weights under the penalty are known:
    the model then expects each as often as it was seen, less the discount. So
    the gradient is zero there and no steps are needed.
    """
    word = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("word")
    share = (F.col("n") - DISCOUNT) / F.col("context_n")
    # What follows from other columns is computed after each shuffle, not sent along.
    repeated = repeated_pairs(counts).select("pair", "n", "context_n", word)
    chosen = repeated.join(chances, "word").where(share > F.col("chance")).select("pair", "n", "context_n", "chance")
    chosen = stored(counts.sparkSession, chosen, "pairs").select("*", share.alias("share"), context_features(F.col("pair")).alias("context"))
    rest = F.log10((1 - F.sum("share")) / (1 - F.sum("chance")))
    contexts = chosen.groupBy("context").agg(rest.alias("rest"), F.max("context_n").alias("n"))
    gains = chosen.select("pair", "n", "context", F.log10(F.col("share") / F.col("chance")).alias("gain"))
    pairs = gains.join(contexts.select("context", "rest"), "context").select(F.col("pair").alias("feature"), (F.col("gain") - F.col("rest")).alias("weight"), "n")
    return stored(counts.sparkSession, pairs.unionByName(contexts.select(F.col("context").alias("feature"), F.col("rest").alias("weight"), "n")), "weights")


@dataclass
class PairLookup:
    """The weights of the most frequent features, and a filter of the others."""

    features: np.ndarray
    weights: np.ndarray
    others: np.ndarray

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each feature's weight (0 if it is not held here), and whether the table may have one instead."""
        if len(self.features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            held = self.features[at] == features
            weights = np.where(held, self.weights[at], 0)
        else:
            held, weights = np.zeros(len(features), bool), np.zeros(len(features))
        slot = features % FILTER_SLOTS
        return weights, ~held & (self.others[slot >> 6] >> (slot & 63) & 1).astype(bool)


def read_lookup(weights: DataFrame, tokens: int, lookup_features: int = LOOKUP_FEATURES) -> PairLookup:
    """The lookup of a table of weights from so many ``tokens``; what comes to the driver is bounded by ``lookup_features`` and the filter's size."""
    frequent = F.col("n") * lookup_features >= tokens
    top = weights.where(frequent).select("feature", "weight").toArrow()
    features, held = (column.to_numpy() for column in top.columns)
    order = np.argsort(features)
    slot = F.pmod("feature", F.lit(FILTER_SLOTS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    bits = weights.where(~frequent).groupBy(F.shiftright(slot, 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    others = np.zeros(FILTER_SLOTS // 64 + 1, np.int64)
    others[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return PairLookup(features[order], held[order], others)
