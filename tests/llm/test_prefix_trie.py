"""The prefix trie on small, made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from fleetwatch.llm import prefix_trie

KIND = "conv_id long, turn long, role string, text string, stretch string, a string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(conversations: dict[int, str]) -> list[tuple]:
    """One turn per letter, in shuffled order."""
    rows = [(c, turn, "user", letter * 3, "x", "y") for c, letters in conversations.items()
            for turn, letter in enumerate(letters)]
    random.Random(4).shuffle(rows)
    return rows


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_nodes_of_a_small_trie(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 2)
    turns = spark.createDataFrame(
        rows_of({9: "abc", 2: "abc", 30: "abc", 4: "ab", 5: "abd", 6: "x", 7: "abcdefgh"}), KIND)
    trie = prefix_trie.build_trie(turns, spark.createDataFrame([(8,), (9,), (None,)], "conv_id long"))
    nodes = {tuple(row)[:2]: tuple(row)[2:7] for row in trie.nodes.collect()}
    assert nodes == {
        (2, 0): (None, 8, 2, 3, 39), (2, 1): (2, 6, 1, 2, 39), (2, 2): (2, 6, 2, 2, 24),
        (2, 3): (2, 4, 1, 1, 9), (5, 3): (2, 1, 0, 1, 0), (6, 1): (2, 1, 0, 1, 0),
        (7, 4): (2, 1, 1, 1, 0), **{(7, d): (7, 1, int(d < 8), 1, 0) for d in range(5, 9)}}
    digests = prefix_trie.end_digests(trie.ends)
    ended = {tuple(row) for row in trie.nodes.join(digests, ["a", "b"])
             .select("conv_id", "depth", "digest").collect()}
    assert ended == {(2, 3, sha("2,9,30")), (2, 2, sha("4")), (5, 3, sha("5")), (6, 1, sha("6")),
                     (7, 8, sha("7")), (2, 0, sha("8"))}
    texts = {(row["conv_id"], row["depth"]): row["text"]
             for row in prefix_trie.last_turns(trie.nodes, turns).collect()}
    assert texts[2, 0] is None and texts[5, 3] == "ddd" and texts[7, 8] == "hhh"


def test_odd_turns(spark):
    empty = prefix_trie.build_trie(spark.createDataFrame([], KIND))
    assert empty.nodes.isEmpty() and prefix_trie.end_digests(empty.ends).isEmpty()
    rows = [(1, None, None, None, "", ""), (1, 0, "user", "b", "", ""), (2, 5, "", "", "", ""), (2, 7, "user", "b", "", ""),
            (None, 1, "user", "lost", "", ""), (3, 1, "user", "b", "", ""), (3, 1, "user", "b", "", "")]
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, KIND))
    nodes = {tuple(row)[:2]: row["n_convs"] for row in trie.nodes.collect()}
    # Conversations 1 and 2 are the same; the repeated row is a second turn.
    assert nodes == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}
