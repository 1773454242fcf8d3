"""Checks between tables: rows whose partner in another table is missing.

Row rules and table checks look at one table. Lost events, or purchases of
products that nobody ever saw, only show when two tables are compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    """Every row of ``rows`` needs a row of ``partners`` with equal ``keys``; nulls are equal to each other."""

    name: str
    rows: DataFrame
    partners: DataFrame
    keys: Sequence[str]

    def counts(self) -> DataFrame:
        """``reference``, the rows checked and those without a partner.

        Both sides are counted per key in one aggregation, so no join repeats
        the rows of a frequent key.
        """
        sides = self.rows.select(*self.keys, F.lit(1).alias("_rows"), F.lit(False).alias("_known")).unionByName(
            self.partners.select(*self.keys, F.lit(0).alias("_rows"), F.lit(True).alias("_known"))
        )
        per_key = sides.groupBy(*self.keys).agg(F.sum("_rows").alias("n"), F.bool_or("_known").alias("known"))
        return per_key.agg(
            F.lit(self.name).alias("reference"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("element_count"),
            F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("unexpected_count"),
        )


def reference_report(references: Sequence[Reference]) -> DataFrame:
    """One row per reference: rows checked, rows without a partner, their percentage and whether there are none."""
    counts = reduce(DataFrame.unionByName, [reference.counts() for reference in references])
    return counts.select(
        "*",
        F.try_divide(F.col("unexpected_count") * F.lit(100.0), F.col("element_count")).alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )
