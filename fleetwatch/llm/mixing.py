"""Mix sources to target weights by words.

Every document gets a random key from a hash of its id.  Sorted by key within
its source, a prefix sum of sizes shows which documents fit the source's
budget; a budget above the source's size repeats the source in whole epochs
first.  The document at the cut gives only the words that are left, so each
source meets its budget exactly.

Defined results for odd rows: NULL text has size 0; NULL sources form one
source, ranked last; repeated ids are ordered by size and each counted; empty
tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, stored

WEIGHTS = (5, 2, 1)
# A source repeats at most this often.
MAX_EPOCHS = 3
# Documents that one prefix-sum group holds on average.
GROUP_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words of ``text``, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: its size and the words the mix should take from it.

    Weights repeat over the sources in code-point order.  Sources share the
    total by weight; what exceeds ``max_epochs`` times a source's size goes to
    the others.  Sorted by size per weight, the capped sources come first, so
    running sums give the share per unit of weight that is left for the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    ranked = (totals.withColumn("weight", weight.cast("double"))
              .withColumn("cap", max_epochs * F.col("source_size"))
              .withColumn("level", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    before = (Window.orderBy("level", F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    rest = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(before), F.lit(0)))
    rest_weight = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    share = ranked.withColumn("share", rest / rest_weight)
    # The first source below its cap fixes the share for all after it.
    open_share = F.min(F.when(F.col("share") <= F.col("level"),
                              F.struct("level", "share"))).over(everything)["share"]
    return (share.withColumn("open_share", open_share)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.coalesce(F.col("open_share") * F.col("weight"),
                                       F.col("cap").cast("double"))).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")),
                   "mixing-sizes")
    # Equal ranges of the hash hold equally many documents, however large the source.
    groups = max(1, sizes.count() // GROUP_ROWS)
    keyed = (sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("range", F.floor((F.shiftright("draw", 32) + F.lit(2 ** 31))
                                          * F.lit(groups) / F.lit(2 ** 32))))
    earlier = (Window.partitionBy("source").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .drop("range_size"))
    plan = _null_safe_join(starts, source_targets(sizes, weights, max_epochs), ["source"])
    inside = (Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("inside_start", F.coalesce(F.sum("size").over(inside), F.lit(0))))
    placed = _null_safe_join(placed, plan, ["source", "range"])
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size") - F.col("range_start") - F.col("inside_start")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select("doc_id", "size", "source_size", "target",
                         taken.cast("long").alias("taken"), "source")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which NULL keys equal each other; keeps the left keys."""
    renamed = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    condition = [left[key].eqNullSafe(renamed[f"right_{key}"]) for key in keys]
    return left.join(renamed, condition).drop(*(f"right_{key}" for key in keys))
