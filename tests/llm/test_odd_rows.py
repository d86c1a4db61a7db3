"""Every corpus operator over NULLs, repeated rows, clashing extra columns and no rows at all.

The documents and vectors are made up for these tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import (decontamination, language_id, language_model, main_text, mixing,
                            near_duplicates, nearest_neighbours, personal_data, quality, secret_scan)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for columns of their own.
CLASHING = ["size", "spans", "node", "key", "row", "words", "n", "draw", "range", "group", "word"]
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ROWS = [(1, None, "en", "web", None), (2, "", None, None, 0), (3, " \t\n", "en", None, 3),
        (4, "The cat sat on the mat and looked at the dog.", "en", "web", 45),
        (4, "The cat sat on the mat and looked at the dog.", "en", "web", 45),
        (5, "12345 !!", "en", "books", 8), (6, LONG, "en", "web", len(LONG)),
        (None, "A text without an id, which is read like any other.", "en", "web", 51)]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    rows = spark.createDataFrame(ROWS if request.param == "odd" else [], DOCUMENT)
    return rows.select("*", *(F.lit("x").alias(name) for name in CLASHING))


def as_many(result, docs) -> bool:
    """Whether there is one result per row, with the same ids."""
    ids = lambda df: sorted(str(row[0]) for row in df.select("doc_id").collect())
    return ids(result) == ids(docs)


def test_operators_return_every_row(docs):
    assert as_many(near_duplicates.group_near_duplicates(docs), docs)
    assert as_many(secret_scan.span_digest(secret_scan.find_secrets(docs)), docs)
    assert as_many(personal_data.span_digest(personal_data.find_personal_data(docs)), docs)
    assert as_many(mixing.mix_sources(docs), docs)
    assert as_many(language_id.identify_language(docs, language_id.learn_dictionaries(docs)), docs)


def test_models_return_every_row(docs):
    assert as_many(language_model.fit_and_score(docs, ["doc_id"], docs), docs)
    labels = docs.select("doc_id").where("doc_id = 4").distinct()
    assert as_many(quality.score_quality(docs, labels), docs)


def test_filters_keep_the_columns(spark, docs):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "cat sat on the mat and looked")],
                                  "item_id long, text string")
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert clean.where("doc_id = 4").isEmpty()
    assert clean.count() == max(0, docs.count() - 2)
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert secret_scan.redact_secrets(docs).columns == docs.columns
    groups = near_duplicates.group_near_duplicates(docs)
    kept = near_duplicates.keep_one_per_group(docs, groups)
    assert kept.columns == docs.columns
    assert kept.count() == max(0, docs.count() - 1)


def test_vectors_and_pages(spark):
    kind = "vec_id long, embedding array<float>"
    odd = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]),
           (5, [1.0, 1.0]), (6, [2.0, 0.0]), (None, [1.0, 0.0]), (6, [2.0, 0.0])]
    found = nearest_neighbours.nearest_neighbours(spark.createDataFrame(odd, kind), F.col("id") == 0)
    assert [(row["rank"], row["vec_id"]) for row in found.orderBy("rank").collect()] == [(1, 6), (2, 5)]
    empty = spark.createDataFrame([], kind)
    assert nearest_neighbours.nearest_neighbours(empty, F.col("id") == 0).isEmpty()

    kind = "page_id long, url string, html string, text string"
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "<p>", "x"),
                                   (3, "u", "<p>", "x")], kind)
    texts = main_text.extract_main_text(pages).select("page_id", "text", "n_chars").collect()
    assert sorted(map(tuple, texts)) == [(1, "", 0), (2, "", 0), (3, "", 0), (3, "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).isEmpty()
