"""Table-level expectations computed as distributed aggregates.

A suite of checks runs as at most two scans: every count-based check shares
one global aggregation (map-side partial counts, one row to the driver), and
each uniqueness check is a grouped count on its column. No data row is
collected; the report has one row per check.

Report columns: ``expectation``, ``column``, ``element_count`` (all rows),
``missing_count`` (nulls, and NaN for floating columns; 0 for not-null checks),
``unexpected_count``, ``unexpected_percent`` (of the non-missing values, or of
all rows for not-null checks; null when there are none) and ``success``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from eventflow.schema import VALID_EVENT_TYPES

ORDER = "_check"
REPORT_COLUMNS = [
    "expectation",
    "column",
    "element_count",
    "missing_count",
    "unexpected_count",
    "unexpected_percent",
    "success",
]


class QualityGateFailed(RuntimeError):
    """Raised by the gate when a check fails, so nothing downstream is published."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__("quality gate failed: " + ", ".join(failed_checks))
        self.failed_checks = list(failed_checks)


@dataclass(frozen=True)
class Check:
    column: str
    mostly: float = 1.0
    expectation: str = field(default="", init=False)

    @property
    def name(self) -> str:
        return f"{self.expectation}:{self.column}"


@dataclass(frozen=True)
class NotNull(Check):
    expectation: str = field(default="expect_not_null", init=False)


@dataclass(frozen=True)
class Unique(Check):
    expectation: str = field(default="expect_unique", init=False)


@dataclass(frozen=True)
class InSet(Check):
    values: tuple = ()
    expectation: str = field(default="expect_in_set", init=False)


@dataclass(frozen=True)
class Between(Check):
    min_value: float | int | None = None
    max_value: float | int | None = None
    expectation: str = field(default="expect_between", init=False)


# The eight checks run on Silver before Gold is published, in report order.
SILVER_SUITE: tuple[Check, ...] = (
    NotNull("event_id"),
    NotNull("user_id"),
    NotNull("event_ts"),
    NotNull("product_id"),
    Unique("event_id"),
    InSet("event_type", values=VALID_EVENT_TYPES),
    Between("price", mostly=0.99, min_value=0, max_value=100000),
    Between("quantity", mostly=0.99, min_value=1, max_value=50),
)


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _unexpected(df: DataFrame, check: Check) -> Column:
    c = F.col(check.column)
    present = ~_missing(df, check.column)
    if isinstance(check, InSet):
        return present & ~c.isin(*check.values)
    if isinstance(check, Between):
        inside = F.lit(True)
        if check.min_value is not None:
            inside = inside & (c >= F.lit(check.min_value))
        if check.max_value is not None:
            inside = inside & (c <= F.lit(check.max_value))
        return present & ~inside
    raise TypeError(f"not a value check: {check!r}")


def _counted_rows(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """Rows for not-null, in-set and between checks from one global aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, check in checks:
        if isinstance(check, NotNull):
            aggs.append(F.lit(0).cast("long").alias(f"_m{i}"))
            aggs.append(F.count_if(F.col(check.column).isNull()).alias(f"_u{i}"))
        else:
            aggs.append(F.count_if(_missing(df, check.column)).alias(f"_m{i}"))
            aggs.append(F.count_if(_unexpected(df, check)).alias(f"_u{i}"))
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(i).alias(ORDER),
                    F.lit(check.expectation).alias("expectation"),
                    F.lit(check.column).alias("column"),
                    F.col("_n").alias("element_count"),
                    F.col(f"_m{i}").alias("missing_count"),
                    F.col(f"_u{i}").alias("unexpected_count"),
                    F.lit(str(Decimal(str(check.mostly)))).alias("_mostly"),
                    F.lit(isinstance(check, NotNull)).alias("_over_all_rows"),
                )
                for i, check in checks
            ]
        )
    )
    return df.agg(*aggs).select(rows)


def _unique_row(df: DataFrame, i: int, check: Check) -> DataFrame:
    """Rows whose non-missing value occurs more than once, counting every such row."""
    per_value = df.select(F.col(check.column).alias("v"), _missing(df, check.column).alias("m")).groupBy("v", "m").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_value.agg(
        F.lit(i).alias(ORDER),
        F.lit(check.expectation).alias("expectation"),
        F.lit(check.column).alias("column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("element_count"),
        F.coalesce(F.sum(F.when(F.col("m"), F.col("n"))), F.lit(0)).cast("long").alias("missing_count"),
        F.coalesce(F.sum(F.when(~F.col("m") & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("unexpected_count"),
        F.lit(str(Decimal(str(check.mostly)))).alias("_mostly"),
        F.lit(False).alias("_over_all_rows"),
    )


def suite_rows(df: DataFrame, checks: Sequence[Check] = SILVER_SUITE) -> DataFrame:
    """The report rows, with a ``_check`` column giving each check's position."""
    numbered = list(enumerate(checks))
    parts = []
    counted = [(i, c) for i, c in numbered if not isinstance(c, Unique)]
    if counted:
        parts.append(_counted_rows(df, counted))
    parts.extend(_unique_row(df, i, c) for i, c in numbered if isinstance(c, Unique))
    rows = reduce(DataFrame.unionByName, parts)
    values = F.col("element_count") - F.col("missing_count")
    passing = (values - F.col("unexpected_count")).cast("decimal(20,0)")
    success = (values == 0) | (passing >= F.col("_mostly").cast("decimal(7,6)") * values.cast("decimal(20,0)"))
    denominator = F.when(F.col("_over_all_rows"), F.col("element_count")).otherwise(values)
    return rows.select(
        ORDER,
        "expectation",
        "column",
        "element_count",
        "missing_count",
        "unexpected_count",
        F.try_divide(F.col("unexpected_count") * F.lit(100.0), denominator).alias("unexpected_percent"),
        success.alias("success"),
    )


def validation_report(df: DataFrame, checks: Sequence[Check] = SILVER_SUITE) -> DataFrame:
    """One row per check in suite order, plus ``all_passed`` (every check succeeded).

    All checks always run. The verdict is a window over the report itself,
    which has one row per check.
    """
    return with_verdict(suite_rows(df, checks)).orderBy(ORDER).drop(ORDER)


def with_verdict(report_rows: DataFrame) -> DataFrame:
    """Report rows plus ``all_passed``, a window over the report itself (one row per check)."""
    everything = Window.partitionBy(F.lit(0))
    return report_rows.withColumn("all_passed", F.bool_and("success").over(everything))


def sample_rows(df: DataFrame, fraction: float = 1.0, seed: int = 42, by_key: str | None = None) -> DataFrame:
    """A seeded sample: each row kept with probability ``fraction``.

    With ``by_key`` the decision is a hash of that column, so every copy of a
    value is kept or dropped together and duplicates stay visible to a
    uniqueness check. ``fraction >= 1`` returns the whole table.
    """
    if fraction >= 1.0:
        return df
    if by_key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    bucket = F.pmod(F.xxhash64(F.col(by_key), F.lit(seed)), F.lit(1_000_000))
    return df.filter(bucket < F.lit(int(round(fraction * 1_000_000))))


def gate_verdict(report_rows: DataFrame) -> DataFrame:
    """One row: ``passed`` and ``failed_checks`` (``expectation:column`` in suite order)."""
    failed = F.filter(
        F.array_sort(F.collect_list(F.struct(ORDER, "expectation", "column", "success"))),
        lambda r: ~r["success"],
    )
    return report_rows.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("passed"),
        F.transform(failed, lambda r: F.concat_ws(":", r["expectation"], r["column"])).alias("failed_checks"),
    )


def enforce(verdict_row, fail_on_error: bool = True) -> bool:
    """Raise ``QualityGateFailed`` for a failing verdict unless in report-only mode."""
    if fail_on_error and not verdict_row["passed"]:
        raise QualityGateFailed(verdict_row["failed_checks"])
    return bool(verdict_row["passed"])
