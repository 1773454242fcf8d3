"""Benchmark passages in training documents, found by spaced seeds.

A mask names six words of a short window and ignores the others, so a window
with some words replaced still gives the same hash under a mask that ignores
them. Hashes of the benchmark's windows and of the documents' windows are
joined. A hit only says where in a document an item may begin. There the item
is compared with the document word by word, and the number of equal words says
how much of the item the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from eventflow.llm.blocked_filter import with_keys, without_keys
from eventflow.llm.frames import fields, fresh_name, stored
from eventflow.llm.textarrays import text_slices, whole_windows, windows, words_of

#: Word positions that each mask compares. The first still hits when every
#: fifth word is replaced, the second every fourth, the third every third.
MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 5, 6), (0, 1, 3, 4, 6, 7))
SPAN = 8

#: Equal words that make a leak, or this share of an item that is shorter.
LEAK_WORDS = 13
LEAK_SHARE = 0.8

#: In longer items single common words agree by chance, so there only equal
#: words beside another equal word count. All words of a hit are such words.
LONG_ITEM = 64

#: Bits of the filter that keeps most windows of documents out of the join.
FILTER_BITS = 1 << 24

SEEDS = fields(id=LongType(), place=LongType(), mask=LongType(), seed=LongType(), words=LongType())


def seeds(table: DataFrame, key: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """The hash of every window under every mask: ``id``, ``place`` (word number), ``mask``, ``seed`` and the text's ``words``.

    With ``wanted``, the bits of a filter, only hashes that it may hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = words_of(texts, lower=True)
                positions, begins = whole_windows(words.first, SPAN)
                owner = np.repeat(np.arange(len(texts)), np.diff(begins))
                for number, mask in enumerate(MASKS):
                    found = windows(words.hashes, mask)[positions]
                    keep = slice(None) if wanted is None else _may_hold(wanted, found)
                    own = owner[keep]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).slice(texts.rows.start, len(texts)).take(pa.array(own)),
                            pa.array(positions[keep] - words.first[own]),
                            pa.array(np.full(len(own), number)),
                            pa.array((found[keep] + np.uint64(number)).view(np.int64)),
                            pa.array(words.counts[own]),
                        ],
                        names=SEEDS.names,
                    )

    return table.select(F.col(key).cast("long").alias("id"), text).mapInArrow(run, SEEDS)


def _may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % np.uint64(FILTER_BITS)
    return np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def _filter_bits(item_seeds: DataFrame) -> np.ndarray:
    """A bit for each hash value modulo ``FILTER_BITS``: 2 MiB for any number of seeds."""
    slot = F.pmod(F.col("slot"), F.lit(FILTER_BITS))
    bytes_set = (
        item_seeds.select((F.col("seed") - F.col("mask")).alias("slot"))
        .select(F.shiftright(slot, 3).alias("byte"), F.call_function("shiftleft", F.lit(1), slot.bitwiseAND(F.lit(7)).cast("int")).alias("bit"))
        .groupBy("byte")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[bytes_set["byte"].to_numpy(np.int64)] = bytes_set["bits"].to_numpy(np.uint8)
    return bits


def _own_key(key: str, text: str) -> Column:
    """The row's id, or a hash of its text if it has none."""
    return F.coalesce(F.col(key).cast("long"), F.xxhash64(text))


def word_lists(table: DataFrame) -> DataFrame:
    """``key`` and ``id`` of ``table(key, id, text)`` with the hashes of the text's ``words`` in order."""
    schema = fields(key=LongType(), id=LongType(), words=ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                words = words_of(texts, lower=True)
                lists = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.slice(texts.rows.start, len(texts)) for c in batch.columns[:2]), lists], names=schema.names)

    return table.select("key", "id", "text").mapInArrow(run, schema)


def _equal_words(words: DataFrame) -> DataFrame:
    """``words(doc_words, item_words, first_word, ...)`` with the number of ``equal_words`` when the item begins at ``first_word``."""
    doc = F.slice("doc_words", F.greatest(F.col("first_word"), F.lit(0)).cast("int") + 1, F.size("item_words"))
    item = F.slice("item_words", F.greatest(-F.col("first_word"), F.lit(0)).cast("int") + 1, F.size("item_words"))
    compared = words.withColumn("equal", F.zip_with(doc, item, lambda a, b: F.coalesce(a == b, F.lit(False))))
    beside = F.filter("equal", lambda e, i: e & (F.coalesce(F.get("equal", i - 1), F.lit(False)) | F.coalesce(F.get("equal", i + 1), F.lit(False))))
    alone = F.filter("equal", lambda e: e)
    return compared.withColumn("equal_words", F.size(F.when(F.size("item_words") > LONG_ITEM, beside).otherwise(alone)).cast("long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: ``doc_id``, ``item_id``, ``equal_words``, ``item_words``, ``first_word``.

    Words are compared with A-Z in lower case. Items of fewer than eight words
    say too little to be leaks, and null texts hold nothing. ``first_word`` is
    where in the document the item would begin.
    """
    spark = docs.sparkSession
    docs, benchmark = (
        table.select(_own_key(key, text).alias("key"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
        for table, key in ((docs, doc_id), (benchmark, item_id))
    )
    items = stored(spark, seeds(benchmark, "key", "text"), "seeds")
    hits = seeds(docs, "key", "text", _filter_bits(items)).select("seed", F.col("id").alias("doc_key"), "place")
    places = hits.join(items.select("seed", F.col("id").alias("item_key"), F.col("place").alias("item_place")), "seed")
    places = stored(spark, places.select("doc_key", "item_key", (F.col("place") - F.col("item_place")).alias("first_word")).distinct(), "places")
    item_words = word_lists(benchmark).select(F.col("key").alias("item_key"), F.col("id").alias("item_id"), F.col("words").alias("item_words"))
    found_docs = with_keys(docs, "key", places.select("doc_key").distinct())
    doc_words = word_lists(found_docs).select(F.col("key").alias("doc_key"), F.col("id").alias("doc_id"), F.col("words").alias("doc_words"))
    compared = _equal_words(places.join(item_words, "item_key").join(doc_words, "doc_key")).select(
        "doc_key", "doc_id", "item_key", "item_id", "equal_words", F.size("item_words").cast("long").alias("item_words"), "first_word"
    )
    enough = F.least(F.lit(LEAK_WORDS), F.ceil(LEAK_SHARE * F.col("item_words")))
    best = F.max(F.struct("equal_words", -F.col("first_word"))).alias("best")
    return (
        compared.where(F.col("equal_words") >= enough)
        .groupBy("doc_key", "doc_id", "item_key", "item_id", "item_words")
        .agg(best)
        .select("doc_id", "item_id", F.col("best.equal_words"), "item_words", (-F.col("best.col2")).alias("first_word"))
    )


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, also those without an id."""
    key = fresh_name(docs, "own_key")
    keyed = docs.withColumn(key, _own_key("doc_id", "text"))
    leaks = stored(docs.sparkSession, find_leaks(keyed, benchmark, doc_id=key).select("doc_id").distinct(), "leaks")
    return without_keys(keyed, key, leaks).drop(key)
