"""The trie of conversation prefixes: which openings conversations share.

Each distinct sequence of first turns is a node, from the root without turns.
A node shared by many conversations is text that training or a prompt cache
need process only once.

Identical conversations are collapsed into one weighted sequence first.
Sequences that are a proper prefix of another one drop out by an anti-join;
the rest are the leaves.  Prefixes of the weighted sequences, added up, give
the nodes.  A prefix is known by the XOR of its turns' hashes, each over
position, role and text, so no task needs a conversation's texts, and long
conversations are handled in stretches.

Defined results for odd rows: turns are in order of ``turn``, NULL first, then
of role and text; NULL roles and texts count as empty; rows that repeat are
turns of their own; rows without a conversation id are left out; no
conversations at all give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import looked_up, stored

# Turn numbers that one task handles together, per conversation.
STRETCH = 1000
# Ids that are written into one piece of an end list.
PIECE_IDS = 50_000


@dataclass(frozen=True)
class PrefixTrie:
    """The trie's tables.

    ``nodes`` has a row per node: ``conv_id`` (smallest member) and ``depth``,
    which together name it, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_bytes`` and the node's hash ``a``, ``b``.  ``ends``
    has a row per conversation: its id and the hash of the node it ends at.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text``, in the conversation's order."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH).cast("long"), F.lit(-2 ** 63)).alias("stretch"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = rows.withColumn("inside", F.row_number().over(inside))
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("rows"))
    return (numbered.join(_carried(sizes, before=F.sum("rows")), ["conv_id", "stretch"], "left")
            .select("conv_id", (F.col("inside") + F.coalesce("before", F.lit(0))).alias("position"),
                    "role", "text"))


def _carried(totals: DataFrame, **columns) -> DataFrame:
    """Totals of a conversation's earlier stretches, for every stretch but its first."""
    earlier = (Window.partitionBy("conv_id").orderBy("stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (totals.select("conv_id", "stretch", F.lag("stretch").over(Window.partitionBy("conv_id").orderBy("stretch"))
                          .isNotNull().alias("later"),
                          *(total.over(earlier).alias(name) for name, total in columns.items()))
            .where("later").drop("later"))


def _prefixes(turns: DataFrame, sequences: DataFrame) -> DataFrame:
    """Each prefix of each distinct sequence: its hash, its parent's, and the bytes from its last turn on."""
    own = turns.join(sequences.where("length > 0").select("conv_id", "copies", "length", "bytes"), "conv_id")
    own = own.withColumn("stretch", F.floor(F.col("position") / STRETCH))
    upto = (Window.partitionBy("conv_id", "stretch").orderBy("position")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = own.select("*", F.bit_xor("turn_a").over(upto).alias("upto_a"), F.bit_xor("turn_b").over(upto).alias("upto_b"),
                        F.sum("turn_bytes").over(upto).alias("upto_bytes"))
    totals = own.groupBy("conv_id", "stretch").agg(
        F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"), F.sum("turn_bytes").alias("bytes"))
    carried = _carried(totals, before_a=F.bit_xor("a"), before_b=F.bit_xor("b"), before_bytes=F.sum("bytes"))
    joined = inside.join(carried, ["conv_id", "stretch"], "left")
    a = F.col("upto_a").bitwiseXOR(F.coalesce("before_a", F.lit(0)))
    b = F.col("upto_b").bitwiseXOR(F.coalesce("before_b", F.lit(0)))
    below = (F.col("bytes") - F.col("upto_bytes") - F.coalesce("before_bytes", F.lit(0)) + F.col("turn_bytes"))
    prefixes = joined.select("conv_id", "copies", F.col("position").alias("depth"), a.alias("a"), b.alias("b"),
                             a.bitwiseXOR(F.col("turn_a")).alias("parent_a"), b.bitwiseXOR(F.col("turn_b")).alias("parent_b"),
                             below.alias("below"), (F.col("position") < F.col("length")).alias("proper"))
    none = F.lit(None).cast("long")
    roots = sequences.select("conv_id", "copies", F.lit(0).alias("depth"), F.lit(0).alias("a"), F.lit(0).alias("b"),
                             none.alias("parent_a"), none.alias("parent_b"), F.col("bytes").alias("below"),
                             (F.col("length") > 0).alias("proper"))
    return prefixes.unionByName(roots)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` names further ones by ``conv_id``, which may have no turns.
    ``saved_bytes`` is what a node's subtree saves when each distinct turn is
    processed once: the text of every node, times its conversations less one.
    """
    content = ["position", "role", "text"]
    hashed = stored(number_turns(turns).select(
        "conv_id", F.col("position").cast("long").alias("position"), F.xxhash64(*content).alias("turn_a"),
        F.xxhash64(F.lit("second"), *content).alias("turn_b"),
        F.octet_length("text").cast("long").alias("turn_bytes")), "hashed-turns")
    whole = hashed.groupBy("conv_id").agg(
        F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"), F.count("*").alias("length"),
        F.sum("turn_bytes").alias("bytes"))
    if conversations is not None:
        zero = F.lit(0).cast("long")
        bare = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
                .distinct().join(whole, "conv_id", "left_anti"))
        whole = whole.unionByName(bare.select("conv_id", *(zero.alias(c) for c in ("a", "b", "length", "bytes"))))
    ends = stored(whole, "whole-conversations")
    sequences = stored(ends.groupBy("a", "b", "length", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")), "distinct-conversations")
    prefixes = stored(_prefixes(hashed, sequences), "conversation-prefixes")

    inner = prefixes.where("proper").select("a", "b").distinct()
    leaves = sequences.join(inner, ["a", "b"], "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = stored(prefixes.join(leaves, "conv_id", "left").groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("copies") * F.col("below")).alias("read_bytes"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")), "trie-nodes")

    # Each node belongs to its smallest sequence, which then has all deeper ones of its path:
    # from its first own node on, a sequence adds its bytes to every node above.
    first_own = (nodes.join(prefixes.select("conv_id", "depth", "below"), ["conv_id", "depth"])
                 .groupBy("conv_id").agg(F.max("below").alias("own")))
    distinct_bytes = prefixes.join(first_own, "conv_id").groupBy("a", "b").agg(
        F.sum(F.least("below", "own")).alias("distinct_bytes"))
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = stored(nodes.select("a", "b", "conv_id").join(children, ["a", "b"]).select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"),
        "n_children"), "trie-parents")
    above = looked_up(nodes.select("a", "b", "parent_a", "parent_b"), parents, ["parent_a", "parent_b"],
                      "n_children").select("a", "b", "parent_conv_id")
    result = (nodes.join(distinct_bytes, ["a", "b"]).join(children, ["a", "b"], "left")
              .join(above, ["a", "b"], "left")
              .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                      F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                      (F.col("read_bytes") - F.col("distinct_bytes")).alias("saved_bytes"), "a", "b"))
    return PrefixTrie(result, ends.select("conv_id", "a", "b"))


def last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """``nodes`` with ``role`` and ``text`` of each node's last turn (NULL for the root)."""
    return nodes.join(number_turns(turns).withColumnRenamed("position", "depth"), ["conv_id", "depth"], "left")


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node with ends (``a``, ``b``): SHA-256 of its conversations' ids.

    The ids are written as decimal numbers in ascending order, joined by
    commas.  All tasks write pieces of the lists; only these pieces, a few
    long strings, meet where a list is hashed in order.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, []

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [{"a": node[0], "b": node[1], "first": held[0], "ids": ",".join(map(str, held))}])

        for batch in batches:
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (node != (a, b) or len(held) == PIECE_IDS):
                    yield piece()
                    held = []
                node = a, b
                held.append(conv_id)
        if held:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            finished = []
            for a, b, ids in zip(*(batch[name].to_pylist() for name in ("a", "b", "ids"))):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    finished.append({"a": node[0], "b": node[1], "digest": state.hexdigest()})
                node, state = (a, b), hashlib.sha256(ids.encode())
            if finished:
                yield pa.RecordBatch.from_pylist(finished)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "digest": state.hexdigest()}])

    ordered = (ends.select("a", "b", "conv_id").repartitionByRange("a", "b", "conv_id")
               .sortWithinPartitions("a", "b", "conv_id"))
    pieces = ordered.mapInArrow(write, "a long, b long, first long, ids string")
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(digest, "a long, b long, digest string"))
