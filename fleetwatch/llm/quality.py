"""Text quality as perplexity under a character model of trusted text.

An interpolated modified Kneser-Ney model of order four is estimated from half
of the trusted documents; the other half shows how well it fits new good text.
Every character is a symbol of its own, whatever its script; only case, digits
and kinds of white space are not told apart.  The counts of all runs of
characters stay in tables that Spark spreads over its tasks: joins with them
give the probability of every run that some document holds, and documents are
joined with these.  A document is kept unless its perplexity lies clearly above
nearly all of the trusted documents set aside in its language.

Defined results for odd rows: NULL and empty texts have no perplexity and are
not kept; documents of a language without trusted text are held to the
threshold over all languages, as are those with NULL language; without any
trusted text every text is kept; repeated rows are each judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sent_whole, stored

ORDER = 4
# A run of four symbols fills one long; characters beyond the first plane share the last symbol.
SYMBOL_BITS = 16
# Grams counted at once in a task.
CHUNK = 4_000_000
# Probabilities are multiples of this, so that their sums do not depend on the order of rows.
STEP = 2.0 ** -24
# Trusted documents of a language that may lie above its threshold.
TAIL = 0.005
# How far above that quantile a document may lie, in log10 of perplexity.
SLACK = 0.03
# Characters of average text that every document is mixed with, to steady short ones.
PRIOR_CHARS = 60


def _symbol_table() -> np.ndarray:
    """The symbol of each code point of the first plane."""
    table = np.arange(1 << SYMBOL_BITS, dtype=np.int64)
    for code in range(len(table)):
        char = chr(code)
        if char.isspace():
            table[code] = ord(" ")
        elif char.isdigit():
            table[code] = ord("0")
        elif len(char.lower()) == 1:
            table[code] = ord(char.lower())
    return table


def _grams(text: str, table: np.ndarray) -> np.ndarray:
    """Each character with the three before it, as one number; the text starts after spaces."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbols = np.concatenate([np.full(ORDER - 1, ord(" ")), table[np.minimum(codes, len(table) - 1)]])
    grams = symbols[:len(codes)]
    for k in range(1, ORDER):
        grams = grams << SYMBOL_BITS | symbols[k:len(codes) + k]
    return grams


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``n``: occurrences of every run of ``ORDER`` symbols in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _symbol_table()

        def counted(held: list[np.ndarray]) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], names=["gram", "n"])

        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                if text.as_py():
                    held.append(_grams(text.as_py(), table))
                    size += len(held[-1])
                    if size >= CHUNK:
                        yield counted(held)
                        held, size = [], 0
        if held:
            yield counted(held)

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _last(gram: str, symbols: int) -> Column:
    return F.col(gram) if symbols == ORDER else F.col(gram).bitwiseAND((1 << SYMBOL_BITS * symbols) - 1)


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What is taken off runs that occur once, twice and more often."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0.1, 0.2, 0.3], [0.9, 1.8, 2.7]).tolist()


def kneser_ney(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with ``log_p``: log10 probability of each gram's last symbol given the others.

    ``counts`` is ``count_grams`` of the training text.  A symbol that it lacks
    has the probability of one unknown symbol.
    """
    levels = [counts.select("gram", "n")]
    for order in range(ORDER - 1, 0, -1):
        # Below the top order a run counts once for each symbol seen before it.
        levels.append(levels[-1].groupBy(_last("gram", order).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    counted = levels[0].withColumn("order", F.lit(ORDER))
    for order, level in zip(range(ORDER - 1, 0, -1), levels[1:]):
        counted = counted.unionByName(level.withColumn("order", F.lit(order)))
    counted = stored(counted, "gram-counts")
    seen = {row["order"]: row for row in counted.groupBy("order").agg(
        F.count(F.lit(1)).alias("grams"), *[F.count_if(F.col("n") == n).alias(f"n{n}") for n in range(1, 5)]).collect()}
    rows = wanted.withColumn("p", F.lit(1 / (1 + (seen[1]["grams"] if seen else 0))))
    for order in range(1, ORDER + 1) if seen else ():
        once, twice, more = _discounts(*(seen[order][f"n{n}"] for n in range(1, 5)))
        discount = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        level = counted.where(F.col("order") == order).select(
            F.col("gram").alias("_run"), F.shiftrightunsigned("gram", SYMBOL_BITS).alias("_context"), "n",
            discount.alias("discount"))
        runs = level.select("_run", (F.col("n") - F.col("discount")).alias("kept"))
        contexts = level.groupBy("_context").agg(F.sum("n").alias("total"), F.sum("discount").alias("freed"))
        # Tables keyed by one symbol or none are small, and each entry serves very many grams.
        runs = F.broadcast(runs) if order == 1 else runs
        contexts = F.broadcast(contexts) if order <= 2 else contexts
        interpolated = (F.coalesce("kept", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")
        rows = (rows.withColumn("_run", _last("gram", order)).join(runs, "_run", "left")
                .withColumn("_context", F.shiftrightunsigned("_run", SYMBOL_BITS)).join(contexts, "_context", "left")
                .select(*wanted.columns, F.coalesce(interpolated, "p").alias("p")))
    return rows.select(*wanted.columns, (F.round(F.log10("p") / STEP) * STEP).alias("log_p"))


def text_probabilities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``log_probability`` and ``chars`` of every row.

    ``model`` is a stored ``kneser_ney`` of the grams of ``docs``, ``n`` their
    number there.  Grams that make up more than a millionth of the text, a million at
    most, are sent to every task; the others of each text are joined with the model.
    """
    common = F.col("n") > (model.agg(F.sum("n")).first()[0] or 0) / 1_000_000
    sent = model.where(common).select("gram", "log_p").orderBy("gram").toArrow()
    grams, log_p = sent["gram"].to_numpy(), sent["log_p"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, number = _symbol_table(), count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = batch["text"].to_pylist()
            sums, rare = [], []
            for text in texts:
                own = _grams(text or "", table)
                place = np.searchsorted(grams, own)
                found = np.zeros(len(own), dtype=bool)
                inside = place < len(grams)
                found[inside] = grams[place[inside]] == own[inside]
                sums.append(float(log_p[place[found]].sum()))
                rare.append(own[~found])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array([next(number) for _ in sums], pa.int64()),
                 pa.array(sums, pa.float64()), pa.array([len(text or "") for text in texts], pa.int64()),
                 pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "lang", "row", "common", "chars", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(docs.select("doc_id", "lang", "text").mapInArrow(
        run, f"doc_id {kind}, lang string, row long, common double, chars long, rare array<long>"), "text-grams")
    others = (rows.select("row", F.explode("rare").alias("gram")).join(model.where(~common), "gram")
              .groupBy("row").agg(F.sum("log_p").alias("others")))
    return rows.join(others, "row", "left").select(
        "doc_id", "lang", (F.col("common") + F.coalesce("others", F.lit(0.0))).alias("log_probability"), "chars")


def score_quality(docs: DataFrame, trusted_ids: DataFrame, tail: float = TAIL) -> DataFrame:
    """Per row: ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``keep``.

    ``trusted_ids`` has the ``doc_id`` of documents known to be good.
    """
    trusted = stored(trusted_ids.select("doc_id").distinct(), "trusted-documents")
    is_learned = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    learned = docs.select("doc_id", "text").join(sent_whole(trusted), "doc_id", "left_semi").where(is_learned)
    model = stored(kneser_ney(count_grams(learned), count_grams(docs)), "gram-probabilities")
    scored = stored(text_probabilities(docs, model), "text-quality")
    known = scored.where("chars > 0").join(trusted.where(~is_learned), "doc_id", "left_semi")
    # One row per language, and one with NULL language over all.
    average = known.rollup("lang").agg((F.sum("log_probability") / F.sum("chars")).alias("average"),
                                       F.grouping("lang").alias("all")).where("`all` = 1 or lang is not null")
    overall = average.where("`all` = 1").select(F.col("average").alias("overall"))

    def steadied(rows: DataFrame) -> DataFrame:
        """Bits of surprise per character, short texts drawn to their language's average."""
        means = average.where("`all` = 0").select("lang", "average")
        mean = F.coalesce("average", "overall", F.lit(0.0))
        return (rows.join(F.broadcast(overall), how="left").join(means, "lang", "left")
                .withColumn("surprise", -(F.col("log_probability") + PRIOR_CHARS * mean)
                            / (F.col("chars") + PRIOR_CHARS)))

    limit = (F.percentile_approx("surprise", 1 - tail, 10_000) + SLACK).alias("limit")
    limits = steadied(known).rollup("lang").agg(limit, F.grouping("lang").alias("all")).where(
        "`all` = 1 or lang is not null")
    common = limits.where("`all` = 1").select(F.col("limit").alias("common"))
    highest = F.coalesce("limit", "common")
    return (steadied(scored).join(F.broadcast(common), how="left")
            .join(limits.where("`all` = 0").select("lang", "limit"), "lang", "left")
            .select("doc_id", "lang",
                    F.when(F.col("chars") > 0, F.pow(F.lit(10.0), -F.col("log_probability") / F.col("chars")))
                    .alias("perplexity"),
                    F.pow(F.lit(10.0), highest).alias("threshold"),
                    ((F.col("chars") > 0) & F.coalesce(F.col("surprise") <= highest, F.lit(True))).alias("keep")))
