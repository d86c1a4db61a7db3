"""Align the tokens that two tokenizers cut from the same text.

The first tokenizer is a byte-level BPE (a ``.json`` file), the second a
SentencePiece model with byte fallback.  SentencePiece puts a space before a
text, so the first one reads the text with a space before it, too, and both
cover the same bytes.

Per batch, two as-of joins keyed by document find for each token start the
token of the other side that covers it.  Two tokens overlap when one of them
starts inside the other, so both directions together give every overlap once.
Offsets at which tokens of both sides end cut a text into groups, the smallest
stretches that both tokenize on their own.

How often two ids overlap in the corpus tells translations from accidents:
``link_counts`` holds in how many documents each pair occurs.

Defined results for odd rows: NULL and empty texts, and texts that a tokenizer
changes (so that its tokens no longer spell them), have no tokens; texts of
any length are read whole; every row counts as a document, also where ids
repeat or are NULL; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import looked_up, stored

# Characters of text that are tokenized at once; a longer text goes alone.
SLICE_CHARS = 1_000_000
# How byte-level BPE splits a text before it merges bytes.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# An id pair in one number: the first id times this, plus the second.
PAIR = 1 << 22

FIELDS = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
          "pairs array<long>, pair_links array<int>")


def default_paths(folder: str | None = None) -> tuple[str, str]:
    """The two tokenizer files in ``folder`` (environment TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_of_character() -> dict[str, int]:
    """How byte-level BPE spells bytes: printable ones as themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {**{chr(byte): byte for byte in printable},
            **{chr(256 + i): byte for i, byte in enumerate(others)}}


class _Side:
    """One tokenizer: its function from texts to ids, and the bytes of every id."""

    def __init__(self, encode, spelled: list[bytes]):
        self.encode = encode
        self.spelled = spelled
        self.lengths = np.array([len(piece) for piece in spelled], dtype=np.int64)

    def tokens(self, texts: Sequence[str], expected: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of them per text: 0 where they do not spell ``expected``."""
        encoded = self.encode(texts)
        for i, ids in enumerate(encoded):
            if b"".join(map(self.spelled.__getitem__, ids)) != expected[i]:
                encoded[i] = []
        counts = np.array([len(ids) for ids in encoded], dtype=np.int64)
        return np.fromiter(chain.from_iterable(encoded), np.int64, counts.sum()), counts


def _byte_level(definition: str) -> _Side:
    """A byte-level BPE whose ids rise in the order of its merges, as they do by default.

    The ids then serve as merge ranks, with which texts are tokenized several
    times faster than by the file's own merge list.
    """
    from tiktoken import Encoding

    model = json.loads(definition)["model"]
    byte = _byte_of_character()
    pieces = {token: bytes(byte[character] for character in piece) for piece, token in model["vocab"].items()
              if not piece.startswith("<|")}
    encoding = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens={},
                        mergeable_ranks={piece: token for token, piece in pieces.items()})
    spelled = [pieces.get(token, b"") for token in range(max(pieces) + 1)]
    return _Side(lambda texts: [encoding.encode_ordinary(" " + text) for text in texts], spelled)


def _pieces(model: bytes) -> _Side:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    spelled = [bytes([int(piece[3:5], 16)]) if processor.is_byte(token)
               else piece.replace("▁", " ").encode()
               for token, piece in enumerate(map(processor.id_to_piece, range(len(processor))))]
    return _Side(lambda texts: processor.encode(list(texts), num_threads=1), spelled)


def _slices(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """The texts in order, a bounded number of characters at a time."""
    held: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > SLICE_CHARS:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Document and id pair of every overlap of the tokens ``a`` and ``b``."""
    inside_b = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    # Tokens that start together were found just now.
    inside_a = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"))
    inside_a = inside_a[~np.isin(b["start"].to_numpy(), a["start"].to_numpy())]
    both = pd.concat([inside_b, inside_a])
    return both["doc"].to_numpy(), (both["id_a"] * PAIR + both["id_b"]).to_numpy(dtype=np.int64)


def _align(texts: list[str], first: _Side, second: _Side, written: list[str]) -> dict:
    """The result columns, but ``doc_id``, for some texts."""
    expected = [b" " + text.encode() if text else b"" for text in texts]
    docs = np.arange(len(texts))
    (ids_a, n_a), (ids_b, n_b) = (side.tokens(texts, expected) for side in (first, second))
    # A text that one side cannot spell counts for neither.
    lost = (n_a == 0) | (n_b == 0)
    ids_a, ids_b = ids_a[~np.repeat(lost, n_a)], ids_b[~np.repeat(lost, n_b)]
    n_a, n_b = np.where(lost, 0, n_a), np.where(lost, 0, n_b)
    doc_a, doc_b = np.repeat(docs, n_a), np.repeat(docs, n_b)
    # Texts lie one after the other, so offsets rise over the whole slice.
    ends_a, ends_b = np.cumsum(first.lengths[ids_a]), np.cumsum(second.lengths[ids_b])
    doc, pair = _overlaps(
        pd.DataFrame({"doc": doc_a, "start": ends_a - first.lengths[ids_a], "id": ids_a}),
        pd.DataFrame({"doc": doc_b, "start": ends_b - second.lengths[ids_b], "id": ids_b}))
    order = np.lexsort((pair, doc))
    doc, pair = doc[order], pair[order]
    new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(pair, prepend=-1) != 0))
    pair_links = np.diff(np.append(new, len(pair)))
    pair_ends = np.append(0, np.cumsum(np.bincount(doc[new], minlength=len(texts))))

    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    # Groups in order, A's ids before B's; each id is written with what follows it.
    part = np.concatenate([2 * np.searchsorted(cuts, ends_a), 2 * np.searchsorted(cuts, ends_b) + 1])
    order = np.argsort(part, kind="stable")
    part = part[order]
    mark = np.where(np.diff(part, append=-1) != 0, 1 + part % 2, 0)
    codes = (3 * np.concatenate([ids_a, ids_b])[order] + mark).tolist()
    token_ends = np.append(0, np.cumsum(n_a + n_b)).tolist()
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b),
        "n_groups": pa.array(np.bincount(doc_a[np.isin(ends_a, cuts)], minlength=len(texts))),
        "n_links": pa.array(np.bincount(doc, minlength=len(texts))),
        "groups": pa.array(["".join(map(written.__getitem__, codes[start:end]))[:-1]
                            for start, end in zip(token_ends, token_ends[1:])], pa.string()),
        "pairs": pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()), pa.array(pair[new])),
        "pair_links": pa.ListArray.from_arrays(pa.array(pair_ends, pa.int32()),
                                               pa.array(pair_links, pa.int32())),
    }


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row: ``doc_id``, how its tokens align, and the id pairs that overlap.

    ``byte_level`` and ``pieces`` are the paths of the two tokenizers, A and B.
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    overlaps.  ``groups`` lists the groups' ids, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds each overlapping id pair once (A's id times ``PAIR`` plus
    B's) and ``pair_links`` how many overlaps it has.
    """
    with open(byte_level, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _byte_level(definition), _pieces(model)
        ids = range(max(len(first.spelled), len(second.spelled)))
        written = [f"{token}{mark}" for token in ids for mark in ",|;"]
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1).to_pylist()):
                columns = _align(texts, first, second, written)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), *columns.values()],
                    names=["doc_id", *columns])
                done += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {FIELDS}")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per id pair: ``n_docs``, the documents that hold it linked, and whether that is A's most."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n_docs"))
    # No more rows than the second vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pair", PAIR.bit_length() - 1))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(of_first))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its pairs, rated by how common its links are in the corpus.

    ``n_best`` counts the links to the id that A's token meets in most
    documents, ties included; ``count_sum`` adds up the counts of all links.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(link_counts(rows), "token-link-counts")
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pair_links").alias("links"))
    rated = looked_up(links, counts, ["pair"], "n_docs").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("n_docs")).alias("count_sum"))
    return (rows.drop("pairs", "pair_links").join(rated, "row", "left").drop("row")
            .withColumns({name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}))
