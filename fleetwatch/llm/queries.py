"""The corpus operators applied to the whole tables of one folder.

Each function takes a session and the folder and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontamination, language_id, language_model, main_text, mixing, near_duplicates,
               nearest_neighbours, personal_data, quality, secret_scan,
               token_alignment, vector_links)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def fold(parts: int) -> Column:
    """Whether a document is held out: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", fold(3))
    dictionaries = language_id.learn_dictionaries(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs, dictionaries, ["doc_id", "held_out"])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.span_digest(secret_scan.find_secrets(_table(spark, sf_dir, "documents")))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.span_digest(
        personal_data.find_personal_data(_table(spark, sf_dir, "documents")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, sf_dir, "documents"),
                                           _table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, sf_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return near_duplicates.group_near_duplicates(
        _table(spark, sf_dir, "documents"), near_duplicates.Similarity(width=3, percent=90))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return nearest_neighbours.nearest_neighbours(_table(spark, sf_dir, "embeddings"),
                                                 F.col("id") % 50 == 0)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, learned from four fifths of them."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", fold(5))
    return language_model.fit_and_score(docs, ["doc_id", "held_out"], ~F.col("held_out"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled good."""
    labels = _table(spark, sf_dir, "labels")
    return quality.score_quality(_table(spark, sf_dir, "documents"),
                                 labels.where("quality = 1 and toxic = 0"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, with a digest of the groups."""
    aligned = token_alignment.align_tokens(_table(spark, sf_dir, "documents"),
                                           *token_alignment.default_paths())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rated = token_alignment.rate_links(aligned.withColumn("groups", digest))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))


def vector_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return vector_links.link_similar_vectors(_table(spark, sf_dir, "embeddings"))
