"""Prepare a training corpus: five stages from raw documents to a weighted mix.

Each stage takes the documents that its predecessor kept and returns those it
keeps; the last returns how much of each document the mix takes.  Run with

    from corpus_pipeline import run
    run(spark, "hdfs:///corpus")        # holds documents.parquet, benchmark.parquet

Rows with NULL ids or texts, repeated rows and empty tables are handled as the
operators in ``fleetwatch.llm`` define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.llm import decontamination, language_id, mixing, near_duplicates, secret_scan
from fleetwatch.llm.common import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told from their text."""
    dictionaries = language_id.learn_dictionaries(docs)
    predictions = stored(language_id.identify_language(docs, dictionaries), "languages")
    return language_id.keep_identified(docs, predictions)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return near_duplicates.keep_one_per_group(docs, near_duplicates.group_near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a marker; every document stays."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix with the number of words it takes from each, repeats counted."""
    return mixing.mix_sources(docs).where("taken > 0")


STAGES = [
    ("language id", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents under ``sf_dir``; each result is stored and read back."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
