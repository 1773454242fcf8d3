"""Blocked Bloom filters as small tables, built and probed with column expressions.

A filter has a fixed number of blocks of eight 64-bit words. A key belongs to
one block and sets one bit in each word. The table has one row per block in
use, so its size is bounded by the block count whatever number of keys it
holds, and it can always be broadcast. More keys only mean more false
positives, which callers remove with an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.frames import fresh_name

WORDS = 8
#: 65,536 blocks are 4 MiB of bits: about 2% false positives at 4 million keys.
BLOCKS = 1 << 16


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    spread = F.xxhash64(F.lit(1), key)
    places = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def build_filter(keys: DataFrame, key: Column, blocks: int = BLOCKS) -> DataFrame:
    """The filter of all non-null keys."""
    rows = keys.where(key.isNotNull()).select(
        _block(key, blocks).alias("filter_block"), *[bit.alias(f"filter_word{i}") for i, bit in enumerate(_bits(key))]
    )
    return rows.groupBy("filter_block").agg(*[F.bit_or(f"filter_word{i}").alias(f"filter_word{i}") for i in range(WORDS)])


def with_possible(df: DataFrame, key: Column, filter_rows: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """``df`` with a boolean column: false where the key is certainly not in the filter."""
    columns = df.columns
    names = {name: fresh_name(df, name) for name in filter_rows.columns}
    words = [F.col(names[f"filter_word{i}"]) for i in range(WORDS)]
    inside = reduce(lambda a, b: a & b, [word.bitwiseAND(bit) == bit for word, bit in zip(words, _bits(key), strict=True)])
    found = df.join(
        F.broadcast(filter_rows.withColumnsRenamed(names)), _block(key, blocks) == F.col(names["filter_block"]), "left"
    )
    return found.select(*columns, F.coalesce(inside & key.isNotNull(), F.lit(False)).alias(flag))


def without_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is not among ``keys``.

    Only rows that the filter can't clear are shuffled for the exact anti
    join, so wide rows mostly stay where they are.
    """
    flag = fresh_name(df, "possible")
    excluded = fresh_name(df, "excluded_key")
    keys = keys.select(F.col(keys.columns[0]).alias(excluded))
    marked = with_possible(df, F.col(key), build_filter(keys, F.col(excluded)), flag)
    cleared = marked.where(~F.col(flag))
    checked = marked.where(flag).join(keys, F.col(key) == F.col(excluded), "left_anti")
    return cleared.unionByName(checked).drop(flag)


def with_keys(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose key is among ``keys``; only possible hits are shuffled."""
    flag = fresh_name(df, "possible")
    wanted = fresh_name(df, "wanted_key")
    keys = keys.select(F.col(keys.columns[0]).alias(wanted))
    marked = with_possible(df, F.col(key), build_filter(keys, F.col(wanted)), flag)
    return marked.where(flag).drop(flag).join(keys, F.col(key) == F.col(wanted), "left_semi")
