"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are scaled to length one and cut into two halves, each quantised by
its own codebook; the pair of codes is the vector's cell.  A query walks the
cells in order of summed distance, using a heap, until they hold enough
vectors, and these are ranked by exact cosine.

Codebooks and the share of vectors to visit are fitted on a bounded sample:
the share is the smallest that finds ``TARGET_RECALL`` of the true neighbours
there, so easy data is searched sparsely and structureless data broadly.
Every vector is indexed.

Defined results for odd rows: vectors that are NULL, zero, hold NULL or
non-finite components, or differ in length from most take no part; a row
repeated as a whole counts once; equal vectors with different ids are separate
neighbours, ties in order of id; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import by_group, stored

# Vectors that the codebooks are fitted on, and queries that set the share to visit.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.96
MAX_CODES = 256
# Indexed vectors that meet a query in one task.
BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, the number of vectors per cell, and how many to visit per query."""

    codebooks: tuple[np.ndarray, np.ndarray]
    cell_sizes: np.ndarray
    visit: float


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def _distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distances to each code, less the vector's own square."""
    return (codebook * codebook).sum(axis=1) - 2 * vectors @ codebook.T


def _codes(vectors: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The cell of each vector, as one number."""
    first, second = (np.argmin(_distances(half, codebook), axis=1)
                     for half, codebook in zip(_halves(_unit(vectors)), codebooks))
    return first * len(codebooks[1]) + second


def _codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of ``points``, from a fixed start."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        nearest = np.argmin(_distances(points, centres), axis=1)
        for code in range(len(centres)):
            members = points[nearest == code]
            if len(members):
                centres[code] = members.mean(axis=0)
    return centres


def nearest_cells(distances: tuple[np.ndarray, np.ndarray], cell_sizes: np.ndarray,
                  visit: float) -> Iterator[tuple[int, int]]:
    """Code pairs in order of summed distance, until their cells hold ``visit`` vectors."""
    order = [np.argsort(values, kind="stable") for values in distances]
    first, second = (values[o].tolist() for values, o in zip(distances, order))
    heap, seen, held = [(first[0] + second[0], 0, 0)], {(0, 0)}, 0
    while heap and held < visit:
        _, i, j = heapq.heappop(heap)
        pair = int(order[0][i]), int(order[1][j])
        held += cell_sizes[pair[0] * len(second) + pair[1]]
        yield pair
        for near in ((i + 1, j), (i, j + 1)):
            if near[0] < len(first) and near[1] < len(second) and near not in seen:
                seen.add(near)
                heapq.heappush(heap, (first[near[0]] + second[near[1]], *near))


def _share_to_visit(sample: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], k: int) -> float:
    """Smallest tried share of the sample that holds the target part of true neighbours."""
    unit = _unit(sample)
    cells = _codes(sample, codebooks)
    sizes = np.bincount(cells, minlength=len(codebooks[0]) * len(codebooks[1]))
    ranks = []
    for query in range(min(SAMPLE_QUERIES, len(sample))):
        scores = unit @ unit[query]
        scores[query] = -2
        true = cells[np.argsort(-scores, kind="stable")[:k]]
        halves = tuple(_distances(half, codebook)[0] for half, codebook
                       in zip(_halves(unit[query:query + 1]), codebooks))
        order = np.argsort((halves[0][:, None] + halves[1]).ravel(), kind="stable")
        reached = np.empty(len(sizes))
        # Vectors visited before a cell is opened: visiting more than that opens it.
        reached[order] = np.cumsum(sizes[order]) - sizes[order]
        ranks += (reached[true] / len(sample)).tolist()
    return float(min(1.0, np.quantile(ranks, TARGET_RECALL) * 1.05 + 0.002))


def _clean(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (bytes of doubles) of the rows that take part."""
    def usable(value: Column) -> Column:
        return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))

    doubles = F.col(vector).cast("array<double>")
    rows = (vectors.select(F.col(key).cast("long").alias("id"), doubles.alias("vector"))
            .where(F.col("id").isNotNull() & F.forall("vector", usable)
                   & F.exists("vector", lambda value: value != 0)))
    length = (rows.groupBy(F.size("vector").alias("length")).count()
              .orderBy(F.desc("count"), "length").limit(1).collect())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v.as_py(), dtype=np.float64).tobytes() for v in batch["vector"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(packed, pa.binary())],
                                             names=["id", "vector"])

    return rows.where(F.size("vector") == (length[0][0] if length else 0)).mapInArrow(
        pack, "id long, vector binary")


def _matrix(packed) -> np.ndarray:
    joined = b"".join(packed)
    return np.frombuffer(joined, dtype=np.float64).reshape(len(packed), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each row whose key satisfies ``is_query``.

    ``is_query`` is a condition on the column ``id``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the cosine.
    """
    clean = stored(_clean(vectors, key, vector), "vectors")
    total = clean.count()
    drawn = (clean.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003))
                         <= 1_000_003 * min(1.0, 1.2 * SAMPLE_ROWS / max(1, total)))
             .limit(SAMPLE_ROWS).select("vector").collect())
    if not drawn:
        return clean.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _matrix([row["vector"] for row in drawn])
    codes = int(np.clip(total ** 0.5 / 4, 4, MAX_CODES))
    codebooks = tuple(_codebook(half, codes) if half.shape[1] else np.zeros((1, 0))
                      for half in _halves(_unit(sample)))
    share = _share_to_visit(sample, codebooks, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = _codes(_matrix(batch["vector"].to_pylist()), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(cells.astype(np.int64))],
                    names=["id", "vector", "cell"])

    indexed = stored(clean.mapInArrow(assign, "id long, vector binary, cell long"), "vector-cells")
    # At most MAX_CODES squared rows.
    sizes = np.zeros(len(codebooks[0]) * len(codebooks[1]), dtype=np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index = MultiIndex(codebooks, sizes, min(total, share * total + k + 1))
    return _search(indexed, indexed.where(is_query), index, k)


def _search(indexed: DataFrame, queries: DataFrame, index: MultiIndex, k: int) -> DataFrame:
    """Send each query to the first-half codes it visits, and rank what their cells hold."""
    width = len(index.codebooks[1])
    rows_of_code = index.cell_sizes.reshape(-1, width).sum(axis=1)
    blocks = np.maximum(1, -(-rows_of_code // BLOCK_ROWS))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent = []
            for query, packed in zip(batch["id"].to_pylist(), batch["vector"].to_pylist()):
                halves = _halves(_unit(_matrix([packed])))
                distances = tuple(_distances(half, codebook)[0]
                                  for half, codebook in zip(halves, index.codebooks))
                opened: dict[int, np.ndarray] = {}
                for first, second in nearest_cells(distances, index.cell_sizes, index.visit):
                    opened.setdefault(first, np.zeros(width, dtype=np.uint8))[second] = 1
                sent += [(first, block, query, packed, cells.tobytes())
                         for first, cells in opened.items() for block in range(blocks[first])]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in sent], kind) for i, kind in enumerate(kinds)],
                names=["code", "block", "id", "vector", "opened"])

    visits = queries.select("id", "vector").mapInArrow(
        walk, "code long, block long, id long, vector binary, opened binary")
    block_counts = F.array(*(F.lit(int(count)) for count in blocks))
    first_code = F.floor(F.col("cell") / width)
    entries = indexed.select(
        first_code.alias("code"),
        F.pmod(F.xxhash64("id"), F.get(block_counts, first_code.cast("int"))).alias("block"), "id",
        "vector", F.lit(None).cast("binary").alias("opened"), (F.col("cell") % width).alias("second"))

    def rank(code, block, ids, packed, opened, second) -> dict:
        is_entry = np.array([cells is None for cells in opened])
        found = {"query_id": [ids[:0]], "vec_id": [ids[:0]], "score": [np.empty(0)]}
        if is_entry.any() and not is_entry.all():
            entries, entry_ids = _matrix(packed[is_entry]), ids[is_entry]
            lengths = np.sqrt((entries * entries).sum(axis=1))
            seconds = second[is_entry].astype(np.int64)
            for query in np.flatnonzero(~is_entry):
                cells = np.frombuffer(opened[query], dtype=np.uint8)
                rows = np.flatnonzero(cells[seconds] & (entry_ids != ids[query]))
                vector = np.frombuffer(packed[query], dtype=np.float64)
                # Summed row by row, so equal vectors get equal scores wherever they lie.
                scores = ((entries[rows] * vector).sum(axis=1)
                          / (lengths[rows] * np.sqrt((vector * vector).sum())))
                if len(rows) > k:
                    close = scores >= np.partition(scores, -k)[-k]
                    rows, scores = rows[close], scores[close]
                best = np.lexsort((entry_ids[rows], -scores))[:k]
                found["query_id"].append(np.full(len(best), ids[query]))
                found["vec_id"].append(entry_ids[rows[best]])
                found["score"].append(scores[best])
        return {name: np.concatenate(parts) for name, parts in found.items()}

    near = by_group(visits.withColumn("second", F.lit(0).cast("long")).unionByName(entries),
                    ["code", "block"], rank, "query_id long, vec_id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
