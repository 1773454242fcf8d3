"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, at most three times its
own words. A source's documents are first taken whole as often as the target
allows; the rest of the target is filled by a sample with unequal chances. A
document with chance p and a random number u gets the rank
(u / (1 - u)) / (p / (1 - p)). In the order of ranks, each document is taken
that still fits the rest of the target; one that is too long is passed over.
Longer documents have higher chances (``LENGTH_POWER``).

The plan is one small row per source, so applying it moves no text. A histogram
of the ranks says how far all documents fit, and only the slice of ranks after
that is gone through one by one, so no task sorts a whole source. This repeats
with the documents that fit what is left, until there are none. All chances
depend only on the seed and the document's id, so reruns agree.
"""

from __future__ import annotations

import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType
from pyspark.sql.window import Window

from eventflow.llm.frames import fields, fresh_name, seeded_key, stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
LENGTH_POWER = 0.5
RANK_STEPS = 4096
#: Documents of a source that one task goes through at a time, besides those of one rank step.
SLICE_DOCS = 10_000

#: Ranks from ``first`` to before ``end``, of which documents of up to ``longest`` words are taken.
RANGE = fields(first=DoubleType(), end=DoubleType(), longest=DoubleType())


def word_count(text: Column) -> Column:
    """Words of a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes(source, source_size, ...)`` with each source's ``target`` in words.

    Sources in code point order, null last, get the weights in turn. What a
    source can't use above its limit goes to the others by weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_copies)
    # Sources that reach their limit first come first. Each row asks: if all
    # before me are at their limit, what does a weight of 1 get?
    by_limit = Window.orderBy("limit_at", F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("limit_at", F.col("limit") / F.col("weight"))
        .withColumn("level", rest / left)
        .withColumn("target", F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")))
        .drop("weight", "limit", "limit_at", "level")
    )


def _rank(key: Column, size: Column, scale: Column) -> Column:
    """Logarithm of the document's random odds over its inclusion odds."""
    u = (F.pmod(key, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(0.999), F.greatest(F.lit(1e-9), scale * F.pow(size.cast("double"), LENGTH_POWER)))
    return F.log(u / (1 - u)) - F.log(chance / (1 - chance))


def plan_mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per source: its size and target, and which of its documents are taken how often."""
    spark = docs.sparkSession
    slim = docs.select(
        F.col(source).alias("source"), word_count(F.col(text)).alias("size"), seeded_key(seed, doc_id).alias("key")
    )
    slim = stored(spark, slim, "sizes")
    spread = F.round(F.pow(F.col("size").cast("double"), 1 + LENGTH_POWER)).cast("decimal(38,0)")
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(spread).cast("double").alias("spread"))
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = source_targets(sizes).withColumn("whole", whole)
    targets = targets.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
    targets = stored(spark, targets.withColumn("scale", F.coalesce(F.try_divide("rest", "spread"), F.lit(0.0))).drop("spread"), "targets")

    start = [F.col("rest").alias("gap"), F.lit(-math.inf).alias("next"), F.array().cast(ArrayType(RANGE)).alias("ranges")]
    plan = stored(spark, targets.select("source", "source_size", "target", "whole", "scale", *start), "plan")
    while True:
        taken = stored(spark, _next_ranges(slim, plan), "ranges")
        if taken.isEmpty():
            return plan.drop("gap", "next")
        taken = taken.select(F.col("source").alias("taken_source"), F.struct("gap", "next", "ranges").alias("taken"))
        plan = plan.join(taken, F.col("source").eqNullSafe(F.col("taken_source")), "left").select(
            *[c for c in plan.columns if c not in ("gap", "next", "ranges")],
            F.coalesce("taken.gap", "gap").alias("gap"),
            F.coalesce("taken.next", "next").alias("next"),
            F.when(F.col("taken").isNull(), F.col("ranges")).otherwise(F.concat("ranges", "taken.ranges")).alias("ranges"),
        )
        plan = stored(spark, plan, "plan")


def _next_ranges(slim: DataFrame, plan: DataFrame) -> DataFrame:
    """For each source with documents that fit its gap: the next ``ranges`` to take, the ``gap`` after them and the ``next`` rank."""
    state = plan.select(F.col("source").alias("plan_source"), "scale", "gap", "next")
    ranked = slim.join(state, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "source", "size", "gap", "next", _rank(F.col("key"), F.col("size"), F.col("scale")).alias("rank")
    )
    waiting = ranked.where("size > 0 and size <= gap and rank >= next").withColumn("step", F.floor(F.col("rank") * RANK_STEPS))
    steps = waiting.groupBy("source", "step", "gap").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    upto = Window.partitionBy("source").orderBy("step")
    before = steps.select(
        "source", "step", "gap", (F.sum("words").over(upto) - F.col("words")).alias("before"), (F.sum("n").over(upto) - F.col("n")).alias("earlier")
    )
    # All documents before this step fit.
    cut = F.max(F.when(F.col("before") <= F.col("gap"), F.struct("step", "before", "earlier"))).over(Window.partitionBy("source"))
    slices = (
        before.withColumn("cut", cut)
        .where((F.col("step") >= F.col("cut.step")) & (F.col("earlier") < F.col("cut.earlier") + SLICE_DOCS))
        .groupBy(F.col("source").alias("slice_source"))
        .agg(F.min("step").alias("first_step"), F.max("step").alias("last_step"), F.first("cut.before").alias("before"))
    )
    in_slice = F.col("source").eqNullSafe(F.col("slice_source")) & F.col("step").between(F.col("first_step"), F.col("last_step"))
    state_type = StructType([slim.schema["source"], StructField("gap", DoubleType()), StructField("next", DoubleType()), StructField("ranges", ArrayType(RANGE))])
    return (
        waiting.join(slices, in_slice)
        .select("source", "rank", F.col("size").cast("double").alias("size"), "gap", "next", F.col("before").cast("double").alias("before"), "last_step")
        .groupBy("source")
        .applyInArrow(_take_in_order, state_type)
    )


def _take_in_order(slice_rows: pa.Table) -> pa.Table:
    """Go through one source's slice by rank and take what fits; equal ranks are taken together or not at all."""
    one = slice_rows.slice(0, 1).to_pylist()[0]
    longest, gap, first = one["gap"], one["gap"] - one["before"], one["next"]
    end = (one["last_step"] + 1) / RANK_STEPS
    ranges = []
    rows = slice_rows.select(["rank", "size"]).sort_by("rank")
    for rank, same in groupby(zip(rows["rank"].to_pylist(), rows["size"].to_pylist(), strict=True), lambda row: row[0]):
        size = sum(size for _, size in same if size <= longest)
        if size <= gap:
            gap -= size
        else:
            ranges.append({"first": first, "end": rank, "longest": longest})
            first, longest = math.nextafter(rank, math.inf), gap
    ranges.append({"first": first, "end": end, "longest": longest})
    columns = [slice_rows["source"].slice(0, 1), pa.array([gap]), pa.array([end]), pa.array([ranges], pa.list_(pa.struct(to_arrow_schema(RANGE))))]
    return pa.table(columns, names=["source", "gap", "next", "ranges"])


def _taken(size: Column, rank: Column) -> Column:
    """Whether the sample takes a document, by the plan's ``ranges`` beside it."""
    return (size > 0) & F.exists("ranges", lambda r: (rank >= r["first"]) & (rank < r["end"]) & (size <= r["longest"]))


def mix_sources(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text", into: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``into``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, 0 to 3 times. Null,
    empty and blank texts have size 0; a null source is a source of its own;
    rows that repeat an id are taken alike. An existing column ``into`` is
    replaced.
    """
    docs = docs.drop(into)
    plan = plan_mix(docs, seed, doc_id, source, text).withColumnRenamed("source", "plan_source")
    packed = docs.select(
        F.struct("*").alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), seeded_key(seed, doc_id).alias("key")
    )
    rank = _rank(F.col("key"), F.col("size"), F.col("scale"))
    copies = F.least(F.lit(MAX_COPIES), F.col("whole") + _taken(F.col("size"), rank).cast("int")).cast("int")
    mix = F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix")
    return packed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select("doc", mix).select("doc.*", F.col("mix").alias(into))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` takes it."""
    mix = fresh_name(docs, "mix")
    copies = F.col(mix).getField("copies")
    mixed = mix_sources(docs, into=mix).where(copies > 0)
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(fresh_name(docs, "copy")))
