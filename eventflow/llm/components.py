"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links(a, b)``.

    Each step hangs every id's neighbours under the smallest of them, first
    the larger neighbours, then the smaller ones, until all ids hang directly
    under their component's smallest. The number of steps grows with the
    logarithm of the longest chain. Each step is written to the shared folder.
    """
    links = stored(spark, _ordered(links), "links")
    before = None
    while True:
        links = stored(spark, _small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return links.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of the id and its neighbours."""
    both = links.select(F.col("a").alias("id"), F.col("b").alias("near")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("near"))
    )
    least = both.groupBy("id").agg(F.min("near").alias("near_least")).select(F.col("id").alias("centre"), F.least("id", "near_least").alias("least"))
    moved = both.where("near > id").join(least, F.col("id") == F.col("centre"))
    return _ordered(moved.select(F.col("least").alias("a"), F.col("near").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of those."""
    least = links.groupBy("b").agg(F.min("a").alias("least")).withColumnRenamed("b", "centre")
    moved = links.join(least, F.col("b") == F.col("centre"))
    return _ordered(
        moved.select(F.col("least").alias("a"), F.col("a").alias("b")).unionByName(
            least.select(F.col("least").alias("a"), F.col("centre").alias("b"))
        )
    )
