"""The shared joins and the one-row-per-key step, against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch.operators.relational import (_with_time_chunks, absent_from,
                                             absent_from_null_aware, first_per_key,
                                             in_live_group, next_marked_time,
                                             previous_in_order)


def _random_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One key holds about a third of the rows; values include NULLs and ties.
        key = "hot" if rng.random() < 0.33 else rng.choice(["a", "b", "c", None])
        rows.append((key, rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y", "z"]),
                     rng.choice([None, -5, 0, 7]), i))
    return rows


def test_first_per_key_equals_row_number_window(spark):
    df = spark.createDataFrame(_random_rows(600, 7), "k string, a bigint, s string, b bigint, id bigint")
    order = [("a", "desc"), ("s", "asc"), ("b", "asc"), ("id", "asc")]
    got = first_per_key(df.repartition(5), ["k"], order).collect()
    spec = Window.partitionBy("k").orderBy(F.col("a").desc_nulls_last(), F.col("s").asc_nulls_last(),
                                           F.col("b").asc_nulls_last(), F.col("id").asc_nulls_last())
    want = (df.withColumn("rn", F.row_number().over(spec)).filter("rn = 1").drop("rn").collect())
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_first_per_key_with_descending_strings(spark):
    df = spark.createDataFrame(_random_rows(300, 11), "k string, a bigint, s string, b bigint, id bigint")
    order = [("s", "desc"), ("a", "asc"), ("id", "desc")]
    got = first_per_key(df, ["k"], order).collect()
    spec = Window.partitionBy("k").orderBy(F.col("s").desc_nulls_last(), F.col("a").asc_nulls_last(),
                                           F.col("id").desc_nulls_last())
    want = df.withColumn("rn", F.row_number().over(spec)).filter("rn = 1").drop("rn").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_first_per_key_is_stable_under_repartitioning(spark):
    df = spark.createDataFrame(_random_rows(400, 3), "k string, a bigint, s string, b bigint, id bigint")
    order = [("a", "desc"), ("b", "desc")]
    one = sorted(map(tuple, first_per_key(df.repartition(1), ["k"], order).collect()), key=repr)
    many = sorted(map(tuple, first_per_key(df.repartition(13), ["k"], order).collect()), key=repr)
    assert one == many


def test_anti_join_and_not_in_with_nulls(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "ip string")
    right = spark.createDataFrame([("a",), (None,)], "ip string")
    assert sorted(absent_from(left, right).collect(), key=repr) == sorted(
        [("b",), (None,)], key=repr)
    assert absent_from_null_aware(left, right).collect() == []
    right_no_null = spark.createDataFrame([("a",)], "ip string")
    assert absent_from_null_aware(left, right_no_null).collect() == [("b",)]


def test_live_group_needs_one_present_member(spark):
    members = spark.createDataFrame(
        [("h1", "r1"), ("h2", "r1"), ("h3", "r2"), ("h4", None), ("h5", None)], "ip string, region string")
    present = spark.createDataFrame([("h1",), ("h4",)], "ip string")
    got = sorted(r.ip for r in in_live_group(members, present).collect())
    assert got == ["h1", "h2"]


def _next_marked_brute_force(rows):
    out = []
    for key, t, is_marked in rows:
        later = [t2 for k2, t2, m2 in rows
                 if k2 == key and m2 and t is not None and t2 is not None and t2 > t]
        out.append((key, t, is_marked, min(later) if later else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunks", [1, 2, 7, 64])
def test_next_marked_time_matches_brute_force(spark, chunks):
    rnd = random.Random(chunks)
    rows_in = []
    for _ in range(400):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])   # one key holds most rows
        t = rnd.choice([None] + list(range(40)))            # ties and NULL times
        rows_in.append((key, t, rnd.random() < 0.3))
    df = spark.createDataFrame(rows_in, "k string, t bigint, m boolean")
    out = next_marked_time(df, ["k"], "t", F.col("m"), "next_t", chunks=chunks)
    assert out.columns == ["k", "t", "m", "next_t"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == _next_marked_brute_force(rows_in)


def _previous_brute_force(rows):
    out = []
    for key, t, v in rows:
        if t is None:
            out.append((key, t, v, None, None))
            continue
        # Same key, earlier in (t, v) order with NULL v first; ties give the copy itself.
        rank = lambda r: (r[1], r[2] is not None, r[2] or "")
        before = [r for r in rows if r[0] == key and r[1] is not None and rank(r) <= rank((key, t, v))]
        before.sort(key=rank)
        me = before.index((key, t, v))
        prev = before[me - 1] if me > 0 else None
        out.append((key, t, v, prev[1] if prev else None, prev[2] if prev else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunks", [1, 3, 64])
def test_previous_in_order_matches_brute_force(spark, chunks):
    rnd = random.Random(100 + chunks)
    rows_in = set()
    while len(rows_in) < 300:
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])   # one key holds most rows
        rows_in.add((key, rnd.choice([None] + list(range(60))), rnd.choice([None, "x", "y"])))
    rows_in = sorted(rows_in, key=repr)
    df = spark.createDataFrame(rows_in, "k string, t bigint, v string")
    out = previous_in_order(df, ["k"], "t", ["v"], chunks=chunks)
    assert out.columns == ["k", "t", "v", "previous_t", "previous_v"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == _previous_brute_force(rows_in)


def test_time_chunks_split_a_hot_key(spark):
    n, chunks = 4000, 16
    rnd = random.Random(5)
    # Two thirds of the rows belong to one key; times are spread over a month.
    rows_in = [("hot" if i % 3 else f"k{i % 50}", rnd.randrange(0, 30 * 86400)) for i in range(n)]
    df = spark.createDataFrame(rows_in, "k string, t bigint")
    groups = (_with_time_chunks(df, "t", "c", chunks, 10000)
              .groupBy("k", "c").count().collect())
    hot = [r["count"] for r in groups if r["k"] == "hot"]
    assert sum(hot) == sum(1 for k, _ in rows_in if k == "hot")
    assert len(hot) == chunks
    assert max(hot) <= 2 * n // chunks


def test_previous_in_order_with_repeated_rows(spark):
    rows_in = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 2, "y"), ("a", 3, None),
               ("a", 3, "x")]
    df = spark.createDataFrame(rows_in, "k string, t bigint, v string")
    got = sorted((tuple(r) for r in previous_in_order(df, ["k"], "t", ["v"], chunks=2).collect()),
                 key=repr)
    # In (t, v NULLs first) order each row's previous is the row before it; copies follow one another.
    ordered = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), ("a", 2, "y"), ("a", 3, None),
               ("a", 3, "x")]
    want = [r + ((ordered[i - 1][1], ordered[i - 1][2]) if i else (None, None))
            for i, r in enumerate(ordered)]
    assert got == sorted(want, key=repr)
