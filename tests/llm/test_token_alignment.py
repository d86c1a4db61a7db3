"""Token alignment against a direct reading of the definition, on made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetwatch.llm import token_alignment

TEXTS = ["Die Straße führt zum Café, 12345 Schritte weit.", "The cat sat on the mat.", None, "", " ",
         "The cat sat on the mat.", "two  spaces, a\ttab\nand a line", "日本語 and 🙂🙂 emoji",
         "<|endoftext|> <s> are plain words here", "a▁b holds the mark that stands for a space",
         "unusual ligature ﬁ and é as two characters: é", "word " * 400]


def spelled_tokens(text: str) -> list[list[tuple[int, bytes]]]:
    """Ids and bytes of both tokenizers' tokens, one by one."""
    bpe_path, piece_path = token_alignment.default_paths()
    bpe = Tokenizer.from_file(bpe_path)
    bpe.encode_special_tokens = True
    letters = {letter: i for i, letter in enumerate(
        [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else None for b in range(256)]) if letter}
    extra = [b for b in range(256) if b not in letters.values()]
    letters |= {chr(256 + i): b for i, b in enumerate(extra)}
    first = [(i, bytes(letters[c] for c in bpe.id_to_token(i)))
             for i in bpe.encode(" " + text, add_special_tokens=False).ids]
    pieces = SentencePieceProcessor(model_file=piece_path)
    second = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        second.append((i, bytes.fromhex(piece[3:5]) if piece.startswith("<0x")
                       else piece.replace("▁", " ").encode()))
    return [first, second]


def expected(texts: list[str | None]) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, groups, n_best and count_sum of every text."""
    found, holders = [], defaultdict(set)
    for number, text in enumerate(texts):
        sides = spelled_tokens(text) if text else [[], []]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at, placed = 0, []
            for token, content in side:
                placed.append((token, at, at + len(content)))
                at += len(content)
            spans.append(placed)
        links = []
        for a in spans[0]:
            for b in spans[1]:
                if b[1] >= a[2]:
                    break
                if b[2] > a[1]:
                    links.append((a[0], b[0]))
        for link in links:
            holders[link].add(number)
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ";".join("|".join(",".join(str(s[0]) for s in side if start < s[2] <= end) for side in spans)
                          for start, end in zip([0, *cuts], cuts)) if len(cuts) < 500 else None
        found.append((len(spans[0]), len(spans[1]), len(cuts), links, groups))
    top = Counter()
    for (a, _), docs in holders.items():
        top[a] = max(top[a], len(docs))
    return [(a, b, n, len(links), groups, sum(len(holders[link]) == top[link[0]] for link in links),
             sum(len(holders[link]) for link in links)) for a, b, n, links, groups in found]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_alignment_equals_definition(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row long").repartition(3)
    aligned = token_alignment.align_tokens(docs, *token_alignment.default_paths())
    result = token_alignment.rate_links(aligned).orderBy("doc_id").collect()
    wanted = expected(TEXTS)
    assert [row["doc_id"] for row in result] == list(range(len(TEXTS)))
    for row, want in zip(result, wanted):
        got = tuple(row)[1:]
        if want[4] is None:
            got, want = got[:4] + got[5:], want[:4] + want[5:]
        assert got == want, TEXTS[row["doc_id"]]
    assert sum(row["n_a"] > 0 for row in result) >= 7


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_alignment_of_odd_tables(spark):
    kind = "doc_id long, text string"
    empty = token_alignment.align_tokens(spark.createDataFrame([], kind), *token_alignment.default_paths())
    assert token_alignment.rate_links(empty).isEmpty()
    # Repeated ids and NULL ids are documents of their own.
    rows = [(1, "the cat"), (1, "the cat"), (None, "the cat"), (None, None)]
    found = token_alignment.rate_links(token_alignment.align_tokens(
        spark.createDataFrame(rows, kind), *token_alignment.default_paths())).collect()
    assert sorted((row["n_links"], row["count_sum"]) for row in found) == [(0, 0)] + [(2, 6)] * 3


def test_slices_keep_order_and_long_texts_whole(monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_CHARS", 5)
    assert list(token_alignment._slices(["ab", None, "cd", "a long one", "e"])) == [
        ["ab", "", "cd"], ["a long one"], ["e"]]
