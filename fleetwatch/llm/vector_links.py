"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are scaled to length one.  A table projects them onto a few random
directions and cuts each projection into steps; vectors that fall into the
same steps share a bucket.  Close vectors share one in some table, and those
that meet are compared by exact cosine.

The number of directions grows with the table, so that a vector meets about
``COMPANIONS`` unrelated ones in each bucket at most, and the number of tables
follows from it: a pair exactly at the threshold is found with a probability
of ``RECALL``, closer ones almost surely.

Equal vectors become one node first, however many there are.  A bucket above
``BLOCK_ROWS`` is dealt into blocks that meet two at a time.  A pair counts in
the first table that brings it together, so pairs are never listed: buckets
return one number of links per vector and a tree of links per component.

Defined results for odd rows: vectors that are NULL, zero, or hold NULL or
non-finite components link with nothing, nor do those without a label; vectors
of different lengths do not link; rows without an id are left out; a row
repeated as a whole counts once; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import by_group, looked_up, stored
from .components import connected_components

# Width of a step on each projection of the unit vectors.
STEP = 2.0
RECALL = 0.995
COMPANIONS = 2000
BLOCK_ROWS = 8192
# Rows compared with a block at a time.
TILE_ROWS = 512


def meeting_chance(cosine: float) -> float:
    """Probability that two unit vectors fall into the same step of one projection."""
    ratio = STEP / math.sqrt(2 - 2 * cosine)
    return (math.erf(ratio / math.sqrt(2))
            - 2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-ratio * ratio / 2)))


@dataclass(frozen=True)
class Hashing:
    """How many tables there are, and how many directions each projects onto."""

    tables: int
    directions: int

    @classmethod
    def for_rows(cls, rows: int, threshold: float) -> Hashing:
        """The tables for ``rows`` vectors that may link with one another."""
        directions = max(3, math.ceil(math.log(max(1, rows / COMPANIONS)) / -math.log(meeting_chance(0))))
        missed = 1 - meeting_chance(threshold) ** directions
        return cls(max(1, math.ceil(math.log(1 - RECALL) / math.log(missed))), directions)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each unit vector in each table, hashed to 64 bits."""
        random = np.random.default_rng(vectors.shape[1])
        size = self.tables * self.directions
        steps = np.floor(vectors @ random.normal(size=(vectors.shape[1], size)) / STEP
                         + random.random(size)).astype(np.int64).view(np.uint64)
        result = np.zeros((len(vectors), self.tables), dtype=np.uint64)
        for direction in range(self.directions):
            result = (result ^ steps[:, direction::self.directions]) * np.uint64(0x9E3779B97F4A7C15)
            result ^= result >> np.uint64(29)
        return result.view(np.int64)


def _matrix(packed) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)


def _nodes(vectors: DataFrame, key: str, vector: str, label: str) -> tuple[DataFrame, DataFrame]:
    """``members`` (``id``, ``a``, ``b``), and one row per distinct vector (``a``, ``b``) of a label.

    ``a`` and ``b`` are a 128-bit hash of label and vector.
    """
    def usable(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    doubles = F.transform(F.col(vector).cast("array<double>"), lambda value: value + 0.0)
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                           doubles.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", usable)
                   & F.exists("vector", lambda value: value != 0))
            .withColumn("a", F.xxhash64("label", "vector"))
            .withColumn("b", F.xxhash64(F.lit("second"), "label", "vector")))
    members = stored(rows.select("id", "a", "b").distinct(), "vector-members")
    # The smallest id stands for its copies; each task passes on one row per distinct vector.
    firsts = members.groupBy("a", "b").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    content = rows.select(F.col("id").alias("node"), "a", "b", "label", "vector")
    nodes = content.join(firsts, ["node", "a", "b"]).dropDuplicates(["node", "a", "b"])
    return members, nodes


def _hashed(nodes: DataFrame, hashing: Hashing) -> DataFrame:
    """``node``, ``copies``, the unit ``vector`` and its ``buckets``, both packed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            values = batch["vector"].flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            packed, found = [b""] * len(lengths), [b""] * len(lengths)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                vectors = values[starts[rows][:, None] + np.arange(length)]
                # Scaled by the largest component first: squares of tiny or huge ones would vanish.
                vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                for row, one, buckets in zip(rows, vectors, hashing.buckets(vectors)):
                    packed[row], found[row] = one.tobytes(), buckets.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["scope"], batch["copies"], pa.array(packed, pa.binary()),
                 pa.array(found, pa.binary())], names=["node", "scope", "copies", "vector", "buckets"])

    scoped = nodes.select("node", F.xxhash64("label", F.size("vector")).alias("scope"), "copies", "vector",
                          F.size("vector").cast("long").alias("length"))
    return scoped.mapInArrow(run, "node long, scope long, copies long, vector binary, buckets binary")


def _bucket_rows(hashed: DataFrame, tables: int) -> DataFrame:
    """``node``, ``table`` and ``bucket`` (of one label only) for every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                buckets = np.frombuffer(b"".join(batch["buckets"].to_pylist()), dtype=np.int64)
                scopes = np.repeat(batch["scope"].to_numpy(), tables)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch["node"].to_numpy(), tables)),
                     pa.array(np.tile(np.arange(tables, dtype=np.int32), batch.num_rows)),
                     pa.array(buckets ^ scopes)], names=["node", "table", "bucket"])

    return hashed.select("node", "scope", "buckets").mapInArrow(run, "node long, table int, bucket long")


def _compare(node: np.ndarray, copies: np.ndarray, vectors: np.ndarray, buckets: np.ndarray, table: int,
             block: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """New links per row, and the smallest node that links reach from it within the group.

    Only rows of different blocks are compared, or all if there is one block.
    """
    links = np.zeros(len(node), dtype=np.int64)
    root = node.copy()
    two_blocks = block.min() != block.max()
    for start in range(0, len(node), TILE_ROWS):
        tile = np.arange(start, min(start + TILE_ROWS, len(node)))
        linked = vectors[tile] @ vectors.T >= threshold
        linked[np.arange(len(tile)), tile] = False
        if two_blocks:
            linked &= block[tile][:, None] != block
        rows, others = np.nonzero(linked)
        # A pair that an earlier table brought together is counted there.
        fresh = ~(buckets[tile[rows], :table] == buckets[others, :table]).any(axis=1)
        links[tile] += np.bincount(rows[fresh], copies[others[fresh]], minlength=len(tile)).astype(np.int64)
        for row in np.unique(rows[root[tile[rows]] != root[others]]):
            joined = np.unique(np.append(root[linked[row]], root[tile[row]]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    return links, root


def link_similar_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id",
                         vector: str = "embedding", label: str = "label") -> DataFrame:
    """Per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label link when their cosine is ``threshold`` or more.
    ``component_id`` is the smallest id that a chain of links reaches, and the
    vector of that id is the one to keep.
    """
    members, nodes = _nodes(vectors, key, vector, label)
    nodes = stored(nodes, "distinct-vectors")
    largest = nodes.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0]
    hashing = Hashing.for_rows(largest or 0, threshold)
    hashed = stored(_hashed(nodes, hashing), "hashed-vectors")
    placed = _bucket_rows(hashed, hashing.tables)

    blocks = stored(placed.groupBy("table", "bucket").count().where("count > 1")
                    .select("table", "bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")),
                    "vector-buckets")
    # Block x of a bucket meets each block y in the group of the smaller and the larger one.
    own, other = F.col("own"), F.col("other")
    dealt = (placed.join(blocks, ["table", "bucket"])
             .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "table", "bucket", "own", F.least(own, other).alias("low"),
                     F.greatest(own, other).alias("high")))
    rows = dealt.join(hashed.select("node", "copies", "vector", "buckets"), "node").select(
        "table", "bucket", "low", "high", "own", "node", "copies", "vector", "buckets")

    def compare(table, bucket, low, high, own, node, copies, packed, buckets) -> dict:
        codes = np.frombuffer(b"".join(buckets), dtype=np.int64).reshape(len(node), -1)
        links, root = _compare(node, copies, _matrix(packed), codes, int(table[0]), own, threshold)
        found = (links > 0) | (root != node)
        return {"node": node[found], "links": links[found], "root": root[found]}

    found = stored(by_group(rows, ["table", "bucket", "low", "high"], compare,
                            "node long, links long, root long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    rated = (members.groupBy("a", "b").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(components, "node", "left")
             .select("a", "b", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = looked_up(members, stored(rated, "rated-vectors"), ["a", "b"], "copies").select(
        "id", "n_links", "component_id")
    ids = vectors.select(F.col(key).cast("long").alias("id")).where("id is not null").distinct()
    return (ids.join(linked, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
