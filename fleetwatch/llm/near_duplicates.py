"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A text is the set of its distinct word shingles.  Each set is cut by hash into
p parts, and every part is reduced to the XOR of its shingle hashes.  A shingle
found in only one of two texts changes one part, so the number of parts that
differ never exceeds the symmetric difference.  Texts of one size band that
are similar enough differ in fewer than p shingles, hence agree in some part:
joining on equal parts finds every pair (the pigeonhole principle).  Pairs are
then sifted by a bit sketch, whose Hamming distance also never exceeds the
symmetric difference, and verified on the shingles themselves.

Groups of copies are never expanded into all pairs.  Equal sets become one
node.  Members of a bucket are first compared with one member only; what that
leaves unconnected is compared with the rest of its bucket in blocks.

Defined results for odd rows: a text with fewer words than a shingle is one
shingle of all its words; NULL and blank texts have no shingles and link with
nothing; rows that repeat an id count as one document with several texts; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import by_group, sent_whole, stored, words
from .components import connected_components

# Ratio between the largest and the smallest size in a band.
BAND_RATIO = 1.5
# Rows of a bucket that meet in one task.
BLOCK_ROWS = 2048
# Join keys per shingle that are on disk at a time.  Lower similarities need more of them than
# that; the texts are then read several times, each time for a share of their keys.
KEYS_HELD = 0.11

@dataclass(frozen=True)
class Similarity:
    """Shingle width in words, and the least Jaccard similarity in percent."""

    width: int = 5
    percent: int = 80

    def linked(self, shared: int, size_a: int, size_b: int) -> bool:
        return 100 * shared >= self.percent * (size_a + size_b - shared)

    def differing(self, sizes: float) -> int:
        """Most shingles that only one of two linked texts has, from the sum of their sizes."""
        return int((100 - self.percent) / (100 + self.percent) * sizes + 1e-9)

    @property
    def key_passes(self) -> int:
        """How often the texts are read for their join keys."""
        return max(1, math.ceil(2 * (100 - self.percent) / (100 + self.percent) / KEYS_HELD))


def _mixed(values: np.ndarray) -> np.ndarray:
    """A second hash of 64-bit hashes (the finaliser of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words(text)], dtype=np.uint64)
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = _mixed(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(total)


def _node(shingles: np.ndarray) -> int:
    """One id for all texts with the same set."""
    mixed = _mixed(shingles + np.uint64(len(shingles)))
    return int(np.bitwise_xor.reduce(mixed).view(np.int64)) if len(shingles) else 0


_KNOWN_BANDS: dict[tuple[int, Similarity], tuple[float, int, int]] = {}


def _band(band: int, similarity: Similarity) -> tuple[float, int, int]:
    """Smallest size that signs in a band, its number of parts, and how many of those are spare.

    Two linked texts agree in at least one part more than there are spare
    parts, so while a text has no more empty parts than that, it agrees in a
    filled one.  There are enough spare parts for nearly every text.
    """
    if (band, similarity) not in _KNOWN_BANDS:
        smallest = similarity.percent / 100 * BAND_RATIO ** band
        needed = similarity.differing(2 * BAND_RATIO ** (band + 1)) + 1
        spare = 0
        empty = needed * math.exp(-smallest / needed)
        while spare < empty + math.sqrt(empty) and spare <= 2 * needed:
            spare += 1
            empty = (needed + spare) * math.exp(-smallest / (needed + spare))
        _KNOWN_BANDS[band, similarity] = smallest, needed + spare, spare
    return _KNOWN_BANDS[band, similarity]


def part_keys(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Join keys of one set: band, part and the XOR of the shingles in the part.

    A text signs in its own size band and in each larger one that holds texts
    it can link with.  Its empty parts count only when it has more of them
    than there are spare parts.
    """
    keys = []
    band = int(math.log(len(shingles)) / math.log(BAND_RATIO) + 1e-9) if len(shingles) else 0
    while len(shingles) and len(shingles) + 1e-6 >= _band(band, similarity)[0]:
        _, parts, spare = _band(band, similarity)
        if parts - spare > 1:
            part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            filled, value = part[starts], np.bitwise_xor.reduceat(shingles, starts)
            if parts - len(filled) > spare:
                every = np.zeros(parts, dtype=np.uint64)
                every[filled] = value
                filled, value = np.arange(parts), every
            keys.append(_mixed(value + _mixed((filled + (band << 32)).astype(np.uint64))))
        band += 1
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, dtype=np.int64)


def bit_sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles on each bit position; two to four bits per shingle.

    Twice the width would rule out hardly any more pairs, and sketches are what
    the join moves most.  Widths are powers of two, so a wide sketch folds onto
    a narrow one.
    """
    bits = 1 << max(6, (2 * len(shingles)).bit_length())
    counts = np.bincount((_mixed(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _same_width(sketches: Iterable[bytes]) -> np.ndarray:
    """Bit sketches as rows of 64-bit words, folded to the narrowest."""
    rows = [np.frombuffer(sketch, dtype=np.uint64) for sketch in sketches]
    width = min(map(len, rows))
    return np.array([np.bitwise_xor.reduce(row.reshape(-1, width), axis=0) for row in rows])


def _near(apart: np.ndarray, sizes: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Whether sets that differ in at least ``apart`` shingles may still be linked."""
    return apart * (100 + similarity.percent) <= (100 - similarity.percent) * sizes


def _profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Per row: ``doc_id``, ``node``, ``n_shingles`` and the bit sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), similarity.width) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_node(s) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([bit_sketch(s) for s in sets], pa.binary())],
                names=["doc_id", "node", "n_shingles", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, node long, n_shingles long, sketch binary")


def _keyed(docs: DataFrame, similarity: Similarity, share: int) -> DataFrame:
    """``key`` and ``node`` for every join key of every text that is in one share of all keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, np.ndarray] = {}
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), similarity.width)
                node = _node(shingles)
                if len(shingles) and node not in found:
                    keys = part_keys(shingles, similarity)
                    found[node] = keys[keys % similarity.key_passes == share]
            if found:
                counts = [len(keys) for keys in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(list(found.values()))),
                     pa.array(np.repeat(np.array(list(found), dtype=np.int64), counts))],
                    names=["key", "node"])

    return docs.select("text").mapInArrow(run, "key long, node long")


def _shared_buckets(keyed: DataFrame) -> DataFrame:
    """The rows of keys that several nodes share, with two of these as ``centres``.

    Which nodes are the centres varies over eight orders, so that a group of
    copies is compared with several of its members.
    """
    order = F.xxhash64(F.pmod("key", F.lit(8)))
    bucket = Window.partitionBy("key")
    return (keyed.withColumn("rank", F.col("node").bitwiseXOR(order))
            .withColumn("first", F.min("rank").over(bucket))
            .withColumn("last", F.max("rank").over(bucket))
            .where("first < last")
            .select("key", "node", F.array(F.col("first").bitwiseXOR(order),
                                           F.col("last").bitwiseXOR(order)).alias("centres")).distinct())


def _sifted(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) that the bit sketches cannot rule out."""
    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                            F.col("sketch").alias(f"sketch_{name}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            apart = np.array([np.bitwise_count(np.bitwise_xor(*_same_width((x.as_py(), y.as_py())))).sum()
                              for x, y in zip(batch["sketch_a"], batch["sketch_b"])], dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(_near(apart, sizes, similarity)))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _cross_pairs(buckets: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of one bucket in different components that the bit sketches cannot rule out.

    Within a bucket the largest component is home.  Rows outside it are
    compared with all rows; both sides are dealt into blocks, so no task holds
    a whole bucket.  Buckets of three need no more than their centres' pairs.
    """
    sizes = buckets.groupBy("key", "component").agg(F.count("*").alias("rows"))
    homes = (sizes.groupBy("key").agg(F.max(F.struct("rows", "component")).alias("home"),
                                      F.sum("rows").alias("rows"), F.count("*").alias("parts"))
             .where("parts > 1 and rows > 3")
             .select("key", F.col("home.component").alias("home"),
                     F.ceil((F.col("rows") - F.col("home.rows")) / BLOCK_ROWS).alias("away_blocks"),
                     F.ceil(F.col("rows") / BLOCK_ROWS).alias("row_blocks")))
    members = (buckets.join(homes, "key").join(nodes, "node")
               .withColumn("draw", F.xxhash64("node", "key")))
    members = members.withColumn("at_home", F.col("component") == F.col("home"))
    away = (members.where("not at_home")
            .withColumn("i", F.pmod("draw", "away_blocks"))
            .withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("row_blocks") - 1)))
            .withColumn("away", F.lit(True)))
    rows = (members.withColumn("j", F.pmod("draw", "row_blocks"))
            .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("away_blocks") - 1)))
            .withColumn("away", F.lit(False)))
    columns = ["key", "i", "j", "away", "at_home", "node", "component", "n_shingles", "sketch"]

    def sift(key, i, j, away, at_home, node, component, size, sketch) -> dict:
        bits = _same_width(sketch)
        others = np.flatnonzero(~away)
        found_a, found_b = [node[:0]], [node[:0]]
        for one in np.flatnonzero(away):
            apart = np.bitwise_count(bits[others] ^ bits[one]).sum(axis=1, dtype=np.int64)
            near = others[_near(apart, size[others] + size[one], similarity)
                          & (component[others] != component[one])
                          # Two rows outside home meet twice.
                          & (at_home[others] | (node[others] > node[one]))]
            found_a.append(np.minimum(node[near], node[one]))
            found_b.append(np.maximum(node[near], node[one]))
        return {"a": np.concatenate(found_a), "b": np.concatenate(found_b)}

    return by_group(away.select(columns).unionByName(rows.select(columns)), ["key", "i", "j"], sift,
                    "a long, b long").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame,
              similarity: Similarity) -> DataFrame:
    """The rows of ``pairs`` (``a``, ``b``) whose shingle sets are similar enough.

    Each group holds one text and about a thousand partners at most, so a text
    with any number of partners is spread over tasks.
    """
    pairs = stored(pairs, "candidate-pairs")
    blocks = pairs.groupBy("a").agg(F.ceil(F.count("*") / 1000).alias("blocks"))
    dealt = stored(pairs.join(blocks, "a").select(
        "a", F.pmod(F.xxhash64("b"), "blocks").alias("block"), "b"), "similar-pairs")
    roles = dealt.union(dealt.select("a", "block", "a").distinct())
    wanted = roles.select(F.col("b").alias("node")).distinct()
    holders = stored(profiles.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")),
                     "similar-holders")
    texts = docs.select("doc_id", "text").join(sent_whole(holders), "doc_id").select(F.col("node").alias("b"), "text")

    def compare(a, block, b, text) -> dict:
        sets = {}
        for node, content in zip(b.tolist(), text):
            shingles = shingle_set(content, similarity.width)
            # An id that repeats with another text brings that text along.
            if _node(shingles) == node:
                sets[node] = shingles
        centre = sets.pop(int(a[0]))
        linked = [node for node, shingles in sets.items() if similarity.linked(
            len(np.intersect1d(centre, shingles, assume_unique=True)), len(centre), len(shingles))]
        return {"a": np.full(len(linked), a[0]), "b": np.array(linked, dtype=np.int64)}

    return by_group(roles.join(texts, "b").select("a", "block", "b", "text"), ["a", "block"], compare,
                    "a long, b long")


def group_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that a chain of links reaches, the
    document's own included.
    """
    profiles = stored(_profiles(docs, similarity), "shingle-profiles")
    named = docs.where("doc_id is not null")
    buckets = reduce(DataFrame.union, [stored(_shared_buckets(_keyed(named, similarity, share)), "shared-parts")
                                       for share in range(similarity.key_passes)])

    partners = stored(buckets.select("node").distinct(), "shared-part-nodes")
    # Sketches of texts that share no part are never moved; the others are gathered once.
    nodes = stored(profiles.select("node", "n_shingles", "sketch")
                   .join(sent_whole(partners), "node", "left_semi").dropDuplicates(["node"]),
                   "shared-part-sketches")

    pairs = (buckets.select("node", F.explode("centres").alias("centre")).where("node <> centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
             .distinct())
    links = stored(_verified(_sifted(pairs, nodes, similarity), docs, profiles, similarity),
                   "similar-links")
    members = connected_components(links)
    placed = (buckets.select("key", "node").join(members, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    rest = _verified(_cross_pairs(stored(placed, "placed-parts"), nodes, similarity), docs, profiles,
                     similarity)
    members = connected_components(links.union(rest))

    grouped = (profiles.select("doc_id", "n_shingles", "node").join(members, "node", "left")
               .withColumn("group", F.coalesce("component", "node")))
    lowest = (grouped.where("n_shingles > 0").groupBy("group")
              .agg(F.min("doc_id").alias("component_id")))
    return (grouped.join(lowest, "group", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.least("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: each group keeps its smallest id, once."""
    ids = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"),
                                       F.count("*").alias("rows")).where("doc_id is not null")
    flagged = stored(ids.where("component_id < doc_id or rows > 1"), "duplicate-documents")
    single = docs.join(sent_whole(flagged.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
    twice = stored(flagged.where("component_id = doc_id").select("doc_id"), "repeated-documents")
    repeated = docs.join(sent_whole(twice), "doc_id", "left_semi")
    return single.unionByName(repeated.select(docs.columns).dropDuplicates(["doc_id"]))
