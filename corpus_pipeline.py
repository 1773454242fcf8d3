"""From raw documents to a training mix, in stages.

Each stage takes a session, the documents its predecessor kept and the folder
of tables, and returns the documents with its decisions applied. The result is
written and read again before the next stage, so a stage never repeats the work
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.decontamination import remove_leaking
from eventflow.llm.frames import stored
from eventflow.llm.mixing import take_mix
from eventflow.llm.near_duplicates import keep_one_of_each
from eventflow.llm.perplexity import keep_good
from eventflow.llm.personal_data import remove_personal_data


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out short, repetitive and garbled documents."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return remove_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace emails, IP addresses, card and phone numbers by their kind."""
    return remove_personal_data(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by source weight; one taken several times is as many rows, numbered in ``copy``."""
    return take_mix(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), "stage")
    return docs
