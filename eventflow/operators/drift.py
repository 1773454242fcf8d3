"""How far a batch's values are distributed unlike those of history, column by column.

Row rules judge one row at a time. A producer that suddenly sends every price
in cents, or half of its events without a country, breaks none of them, but
moves whole distributions.

Every distance is exact. Values are counted per side first, so a value on a
third of all rows is one row afterwards. The running sums that numbers need
are taken within ranges of values, spread over tasks, and each range starts
with the sum of those before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: How many ranges of about equal row counts the values of a number column are dealt into.
VALUE_RANGES = 256

_BATCH = "_in_batch"


def _present(column: str) -> Column:
    number = F.col(column).cast("double")
    return number.isNotNull() & ~F.isnan(number)


def _counts(sides: DataFrame, columns: Sequence[str], kind: str) -> DataFrame:
    """Rows per column and value: how many the batch has (``a``) and how many history has (``b``)."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns]))
    counted = sides.select(_BATCH, values)
    if kind == "double":
        counted = counted.where(_present("value"))
    return counted.groupBy("column", "value").agg(F.count_if(F.col(_BATCH)).alias("a"), F.count_if(~F.col(_BATCH)).alias("b"))


def _gap(totals: DataFrame, counts: DataFrame, a: str, b: str) -> DataFrame:
    """``counts`` with the difference of its shares ``a`` and ``b``, as a whole number of 1 / (batch rows * history rows)."""
    whole = "decimal(19,0)"
    parts = [F.col(n).cast(whole) * F.col(rows).cast(whole) for n, rows in ((a, "history_rows"), (b, "batch_rows"))]
    return counts.join(F.broadcast(totals), "column").withColumn("gap", F.abs(parts[0] - parts[1]))


def drift_report(batch: DataFrame, history: DataFrame, texts: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """One row per column: ``column``, ``batch_rows``, ``history_rows`` and ``distance``, from 0 (alike) to 1.

    For text columns the distance is half the sum, over all values, of the
    difference between the value's shares of the rows of either side; null is a
    value like any other. For number columns it is the largest difference
    between the shares of values up to some number; nulls and NaN are left out.
    It is null where a side has no values to compare.
    """
    columns = [*texts, *numbers]
    sides = batch.select(*columns, F.lit(True).alias(_BATCH)).unionByName(history.select(*columns, F.lit(False).alias(_BATCH)))
    compared = {c: F.lit(True) if c in texts else _present(c) for c in columns}
    cuts = F.array(*[F.lit(i / VALUE_RANGES) for i in range(1, VALUE_RANGES)])
    measures = sides.agg(
        *[F.count_if(compared[c] & side).alias(f"{name}_{c}") for c in columns for name, side in (("a", F.col(_BATCH)), ("b", ~F.col(_BATCH)))],
        *[F.percentile_approx(F.when(_present(c), F.col(c).cast("double")), cuts, F.lit(10 * VALUE_RANGES)).alias(f"cuts_{c}") for c in numbers],
    ).first()
    totals = batch.sparkSession.createDataFrame(
        [(i, c, measures[f"a_{c}"], measures[f"b_{c}"]) for i, c in enumerate(columns)], "place int, column string, batch_rows bigint, history_rows bigint"
    )

    distances = []
    if texts:
        gaps = _gap(totals, _counts(sides, texts, "string"), "a", "b")
        distances.append(gaps.groupBy("column").agg((F.sum("gap").cast("double") / 2).alias("gap")))
    if numbers:
        value_range = F.lit(0)
        for c in numbers:
            borders = F.array(*[F.lit(cut) for cut in sorted(set(measures[f"cuts_{c}"] or []))]).cast("array<double>")
            value_range = F.when(F.col("column") == c, F.size(F.filter(borders, lambda cut: cut <= F.col("value")))).otherwise(value_range)
        counts = _counts(sides, numbers, "double").withColumn("range", value_range)
        before = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.groupBy("column", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
            "column", "range", *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in ("a", "b")]
        )
        within = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        running = counts.join(F.broadcast(starts), ["column", "range"]).select(
            "column", *[(F.sum(n).over(within) + F.col(f"{n}_before")).alias(n) for n in ("a", "b")]
        )
        distances.append(_gap(totals, running, "a", "b").groupBy("column").agg(F.max("gap").cast("double").alias("gap")))
    gaps = distances[0] if len(distances) == 1 else distances[0].unionByName(distances[1])
    pairs = F.col("batch_rows").cast("double") * F.col("history_rows")
    report = totals.join(F.broadcast(gaps), "column", "left").orderBy("place")
    return report.select("column", "batch_rows", "history_rows", F.when(pairs > 0, F.col("gap") / pairs).alias("distance"))
