"""Find benchmark items inside training documents.

An item counts as contained when at least 80 percent of its distinct five-word
shingles occur in the document.  Items are partitioned by size: an item of n
shingles keeps the floor(n / 5) + 1 smallest hashes of its shingles as its
MinHash sketch.  A document that holds 80 percent of the item misses at most
floor(n / 5) shingles, so it must hold one of the sketch: the search finds
every contained item, however long the document.  Candidates are then checked
on the shingles themselves.

An item of fewer than five words is one shingle of all its words; documents
are searched for runs of that length, too, where the benchmark has such items.

Built from Spark SQL functions only.  Defined results for odd rows: NULL and
blank texts have no shingles and never match; texts of any length are searched
whole; repeated documents are each reported once per id and item; an empty
benchmark or document table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii, sent_whole, stored, word_array

WIDTH = 5
# Contained means PERCENT of the item's shingles or more.
PERCENT = 80


def _runs(words: str, width: int, make: Callable[[list[Column]], Column], kind: str) -> Column:
    """``make`` of each run of ``width`` words of the array column ``words``."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - width),
                       lambda i: make([F.get(F.col(words), i + k) for k in range(width)]))
    return F.when(F.size(words) >= width, runs).otherwise(F.array().cast(f"array<{kind}>"))


def _hashes(words: str, widths: Sequence[int]) -> Column:
    """A 64-bit hash of each run of one of the ``widths``."""
    return F.concat(*(_runs(words, width, lambda run: F.xxhash64(*run), "bigint") for width in widths))


def _shingles(words: str, widths: Sequence[int]) -> Column:
    """The distinct runs of one of the ``widths``, as text."""
    return F.array_distinct(F.concat(*(
        _runs(words, width, lambda run: F.concat_ws(" ", *run), "string") for width in widths)))


def _of_item(words: str, shingles: Callable[[str, Sequence[int]], Column]) -> Column:
    """The shingles of an item: of all its words, if they are fewer than ``WIDTH``."""
    short = F.when(F.size(words) == 1, shingles(words, [1]))
    for width in range(2, WIDTH):
        short = short.when(F.size(words) == width, shingles(words, [width]))
    return short.otherwise(shingles(words, [WIDTH]))


def item_sketches(benchmark: DataFrame) -> DataFrame:
    """Per item (``item_id``) the smallest shingle hashes that any document holding it must share."""
    hashed = (benchmark.select("item_id", word_array(lower_ascii(F.col("text"))).alias("words"))
              .withColumn("hashes", F.array_sort(F.array_distinct(_of_item("words", _hashes)))))
    missing = F.floor(F.size("hashes") * F.lit(100 - PERCENT) / 100).cast("int")
    return hashed.select("item_id", F.explode(F.slice("hashes", 1, missing + 1)).alias("shingle"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document and item contained in it: ``doc_id``, ``item_id``, ``shared`` and ``n_shingles``."""
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("text")).where("text is not null")
    # Stored first, so Spark broadcasts the sketches only if their measured size allows it.
    sketches = stored(item_sketches(benchmark), "benchmark-sketches")
    items = benchmark.select("item_id", word_array(lower_ascii(F.col("text"))).alias("item_words"))
    # Lengths of items that are shorter than a shingle: four at most.
    short = items.select(F.size("item_words").alias("n")).where(F.col("n").between(1, WIDTH - 1)).distinct()
    widths = [WIDTH, *sorted(row["n"] for row in short.collect())]
    shingles = (texts.select("doc_id", word_array(F.col("text")).alias("words"))
                .select("doc_id", F.explode(_hashes("words", widths)).alias("shingle")))
    candidates = stored(shingles.join(sketches, "shingle").select("doc_id", "item_id").distinct(),
                        "benchmark-candidates")

    items = items.select("item_id", _of_item("item_words", _shingles).alias("item_shingles"))
    # One row per document: its text is cut into shingles once for all its candidates.
    wanted = (candidates.join(items, "item_id")
              .groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "item_shingles")).alias("items")))
    suspects = stored(candidates.select("doc_id").distinct(), "benchmark-suspects")
    checked = (texts.join(sent_whole(suspects), "doc_id", "left_semi").join(wanted, "doc_id")
               .select("doc_id", "items", word_array(F.col("text")).alias("words"))
               .withColumn("shingles", _shingles("words", widths))
               .select("doc_id", F.explode("items").alias("item"), "shingles")
               .select("doc_id", F.col("item.item_id"),
                       F.size(F.array_intersect("item.item_shingles", "shingles")).alias("shared"),
                       F.size("item.item_shingles").alias("n_shingles")))
    return (checked.where(F.col("shared") * 100 >= F.col("n_shingles") * PERCENT)
            .groupBy("doc_id", "item_id")
            .agg(F.max("shared").alias("shared"), F.max("n_shingles").alias("n_shingles")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    found = stored(contained_items(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(sent_whole(found), "doc_id", "left_anti").select(docs.columns)
