"""Near-duplicate vectors against all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetwatch.llm import vector_links

KIND = "vec_id long, embedding array<float>, label int, node string, bucket string"


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    """Links and component of every vector, from all pairs."""
    good = {}
    for vec_id, values, label, *_ in rows:
        if label is not None and values and all(v is not None and np.isfinite(v) for v in values) and any(values):
            vector = np.array(values, dtype=np.float32).astype(float)
            good[vec_id] = vector / np.linalg.norm(vector), label
    near = {i: {j for j in good if i != j and good[i][1] == good[j][1]
                and len(good[i][0]) == len(good[j][0]) and good[i][0] @ good[j][0] >= threshold} for i in good}
    result = []
    for vec_id in {row[0] for row in rows}:
        seen, open_ids = {vec_id}, [vec_id]
        while open_ids:
            for other in near.get(open_ids.pop(), set()) - seen:
                seen.add(other)
                open_ids.append(other)
        result.append((vec_id, len(near.get(vec_id, ())), min(seen), min(seen) == vec_id))
    return sorted(result)


def made_up(seed: int) -> list[tuple]:
    """Clusters of near copies, chains whose ends do not link, exact copies and odd rows."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, 16))
    rows = []
    for spread, count in ((0.02, 60), (0.1, 120), (0.3, 200)):
        rows += [centres[i % 12] + random.normal(scale=spread, size=16) for i in range(count)]
    start, end = random.normal(size=(2, 16))
    rows += [start + (end - start) * step / 30 for step in range(31)]
    rows += [rows[5]] * 40 + [rows[7] * 2.0]
    order = random.permutation(len(rows))
    table = [(int(i), rows[i].tolist(), int(i) % 2 if i % 50 else None) for i in order]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, [2.0] * 3]
    return [(*row, "x", "y") for row in table + [(1000 + i, values, 1) for i, values in enumerate(odd)]]


@pytest.mark.parametrize("block_rows", [vector_links.BLOCK_ROWS, 40])
def test_links_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_links, "TILE_ROWS", 16)
    monkeypatch.setattr(vector_links, "RECALL", 1 - 1e-9)
    rows = made_up(3)
    table = spark.createDataFrame(rows + rows[:30], KIND).repartition(5)
    found = vector_links.link_similar_vectors(table)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 0.93)


def test_recall_at_the_threshold():
    """Pairs that only just link share a bucket as often as promised, at every table size."""
    random = np.random.default_rng(5)
    first = random.normal(size=(4000, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side = random.normal(size=first.shape)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    second = 0.93 * first + np.sqrt(1 - 0.93 ** 2) * side
    for rows in (100, 1_000_000):
        hashing = vector_links.Hashing.for_rows(rows, 0.93)
        met = (hashing.buckets(first) == hashing.buckets(second)).any(axis=1)
        assert met.mean() > 0.98


def test_no_vectors(spark):
    assert vector_links.link_similar_vectors(spark.createDataFrame([], KIND)).isEmpty()
    lone = spark.createDataFrame([(None, [1.0], 1, "", ""), (4, None, None, "", "")], KIND)
    assert list(map(tuple, vector_links.link_similar_vectors(lone).collect())) == [(4, 0, 4, True)]
