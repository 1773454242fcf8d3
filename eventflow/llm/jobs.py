"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``benchmark`` and ``embeddings``, one Parquet table each.

Every job takes a session and the folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import language_model, near_duplicates, page_text, perplexity, warc
from eventflow.llm.decontamination import find_leaks
from eventflow.llm.mixing import mix_sources
from eventflow.llm.nearest_vectors import nearest_vectors
from eventflow.llm.personal_data import FINDINGS, find_personal_data
from eventflow.llm.token_alignment import link_tokens
from eventflow.llm.token_counts import count_section_tokens, default_tokenizer
from eventflow.workspace import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability under a model of four fifths of them, and under word frequencies alone."""
    return language_model.score_texts(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every document, disguised ones included."""
    findings = tuple(name for name in FINDINGS.names if name != "clean_text")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return find_personal_data(docs, findings=findings).select("doc_id", "personal.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    taken = (F.col("mix.copies") * F.col("mix.size")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "mix.copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and which document of it is kept."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files and return what reading them back gives."""
    archive = run_folder(spark, "archive")
    files = warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.record_summaries(warc.read_archive(spark, archive, files, with_data=False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and perplexity of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    return perplexity.judge_quality(docs).select("doc_id", "quality.*")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of each document has."""
    return count_section_tokens(_table(spark, folder, "documents"), default_tokenizer())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most like each vector whose id is a multiple of 100, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    return link_tokens(_table(spark, folder, "documents"))
