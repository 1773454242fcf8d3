"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from eventflow.llm.textarrays import Texts, text_slices
from eventflow.workspace import run_folder


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name where the table already has such a column."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later uses read the table, so nothing is computed again and a lost
    executor costs only the tasks it was running.
    """
    folder = run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_text_measures(
    df: DataFrame, measure: Callable[[Texts], list[np.ndarray]], fields: StructType, text: str = "text"
) -> DataFrame:
    """``df`` with one more column per field, computed from each row's whole text.

    ``measure`` gets slices of texts and returns one array per field with a
    value for each text. ``fields`` must not clash with the table's columns.
    """
    schema = StructType(df.schema.fields + fields.fields)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(texts) for texts in text_slices(batch.column(batch.schema.get_field_index(text)))]
            own = [
                pa.array(np.concatenate([part[i] for part in parts]) if parts else [], field.type)
                for i, field in enumerate(arrow)
            ]
            yield pa.RecordBatch.from_arrays(batch.columns + own, names=batch.schema.names + arrow.names)

    return df.mapInArrow(run, schema)


def fields(**types) -> StructType:
    """A schema from names and types."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


def seeded_key(seed: int | str, *columns: str) -> Column:
    """A 64-bit pseudo-random number per row that depends only on the seed and the columns' values."""
    salt = int.from_bytes(hashlib.sha256(str(seed).encode()).digest()[:7], "big")
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in columns])
