"""Language identification by compression.

A text is compressed once per language with a zstandard dictionary made of raw
text of that language; the language whose dictionary makes it smallest wins.
Long texts are compressed in pieces, each starting from the dictionary alone:
otherwise a text's own beginning would soon serve better than any dictionary,
and the rest of it would say nothing about the language.

Defined results for odd rows: NULL text and text without a letter give
``und`` with score 0; ties go to the language with more learned documents; an
empty training table makes every text ``und``; repeated rows are each judged;
long texts are judged whole.
"""

from __future__ import annotations

import math
import re

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import map_texts, sent_whole, stored

UNKNOWN = "und"
# A text is trusted when the runner-up language needs at least this share more bytes.
NARROW_MARGIN = 0.004
SHORT_BYTES = 500
PIECE_BYTES = 20_000
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def learn_dictionaries(docs: DataFrame, dictionary_bytes: int = 200_000,
                       documents_per_language: int = 300, piece_chars: int = 20_000,
                       max_languages: int = 200) -> list[tuple[str, bytes]]:
    """Raw-content dictionaries per language, most frequent language first.

    Learned from a bounded sample of the labelled rows (``text`` and ``lang``
    not NULL): at most ``documents_per_language`` different texts, chosen by a
    hash, for each of the ``max_languages`` most frequent languages.  Of a text
    above ``piece_chars`` characters, one piece of that size is taken, from a
    place that the hash chooses.
    """
    labelled = (docs.select("text", "lang").where("text is not null and lang is not null")
                .withColumn("hash", F.xxhash64("text")))
    counts = (labelled.groupBy("lang", "hash").agg(F.count("*").alias("rows"))
              .groupBy("lang").agg(F.sum("rows").alias("rows"), F.count("*").alias("texts"))
              .orderBy(F.desc("rows"), "lang").limit(max_languages).collect())
    if not counts:
        return []
    # Thin each language out by hash before ranking, so no window sorts a whole language.
    share = F.create_map(*(F.lit(x) for row in counts for x in
                           (row["lang"], min(1.0, 3 * documents_per_language / row["texts"]))))
    start = F.pmod(F.shiftright("hash", 20), F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1) + 1
    ranked = (labelled.withColumn("draw", F.pmod("hash", F.lit(1_000_003)) / F.lit(1_000_003))
              .where(F.col("draw") < share[F.col("lang")])
              .select("lang", "draw", F.substring("text", start.cast("int"), F.lit(piece_chars)).alias("text"))
              .dropDuplicates(["lang", "text"])
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("lang").orderBy("draw", "text")))
              .where(F.col("rank") <= documents_per_language))
    samples: dict[str, list[str]] = {}
    for row in ranked.orderBy("lang", "rank").select("lang", "text").collect():
        samples.setdefault(row["lang"], []).append(_letters(row["text"]))
    return [(row["lang"], " ".join(samples.get(row["lang"], [])).encode()[:dictionary_bytes])
            for row in counts]


def _letters(text: str) -> str:
    """Lower-cased letters with everything between them as one space."""
    return _NOT_LETTERS.sub(" ", text.lower())


def _pieces(data: bytes) -> list[bytes]:
    """``data`` in equal parts of at most ``PIECE_BYTES``."""
    count = -(-len(data) // PIECE_BYTES)
    return [data[len(data) * i // count:len(data) * (i + 1) // count] for i in range(count)]


def identify_language(docs: DataFrame, dictionaries: list[tuple[str, bytes]],
                      keys: list[str] | None = None) -> DataFrame:
    """Per row: ``keys``, ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``n_bytes``.

    ``margin`` is the share of bytes that the runner-up language needs more;
    ``score`` turns the byte differences into a probability; ``n_bytes`` is the
    size of the letters compared.
    """
    def compressor(content: bytes, level: int):
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=level)
        return zstandard.ZstdCompressor(dict_data=known, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    def make():
        learned = [(lang, content) for lang, content in dictionaries if len(content) >= 8]
        languages = [lang for lang, _ in learned]
        fast = [compressor(content, 3) for _, content in learned]
        thorough = [compressor(content, 19) for _, content in learned]

        def judge(text):
            data = _letters(text) if text else ""
            if not languages or not any(map(str.isalpha, data)):
                return UNKNOWN, 0.0, 0.0, 0
            data = data.encode()
            # Short texts need the level that also finds matches of three bytes.
            chosen = thorough if len(data) < SHORT_BYTES else fast
            pieces = _pieces(data)
            sizes = [sum(len(one.compress(piece)) for piece in pieces) for one in chosen]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            rest = [size for i, size in enumerate(sizes) if i != best]
            margin = (min(rest) - sizes[best]) / min(rest) if rest else 1.0
            odds = sum(math.exp(sizes[best] - size) for size in sizes)
            return languages[best], 1 / odds, margin, len(data)

        return judge

    return map_texts(docs, keys or ["doc_id"], "text",
                     "lang_pred string, score double, margin double, n_bytes long", make)


def keep_identified(docs: DataFrame, predictions: DataFrame,
                    narrow_margin: float = NARROW_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is known by more than a narrow margin.

    Rows are dropped when their text has no letter, or when it is long enough
    to compress and still fits two languages almost equally well.
    """
    rejected = predictions.where((F.col("lang_pred") == UNKNOWN)
                                 | (F.col("n_bytes") >= SHORT_BYTES)
                                 & (F.col("margin") < narrow_margin))
    ids = stored(rejected.select("doc_id").distinct(), "unknown-language")
    return docs.join(sent_whole(ids), "doc_id", "left_anti").select(docs.columns)
