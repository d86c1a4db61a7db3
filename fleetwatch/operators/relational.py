"""Relational building blocks shared by the checks.

``first_per_key`` is the one-row-per-key step the checks use instead of a
``GROUP BY`` that keeps ungrouped columns.  It is an arg-min aggregate: the
whole winning row travels inside one struct through ``min`` (or ``max``),
which Spark computes partially on the map side before the shuffle.  A key that
holds a third of all rows therefore reaches the reducer as one row per map
task, instead of being sorted whole by a single window task.

``next_marked_time`` (the next event of a kind after each row) and
``previous_in_order`` (the row before each row) need each key's rows in time
order.  They cut the time axis into chunks at global quantiles and run their
window per (key, chunk), carrying what crosses a chunk boundary as one
sentinel row per chunk, so no task sorts a whole key.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, ByteType, DateType, IntegerType,
                               LongType, ShortType, StringType, TimestampNTZType,
                               TimestampType)

Order = Sequence[tuple[str, str]]  # (column, "asc" | "desc"), nulls always last

_NUMERIC = (LongType, IntegerType, ShortType, ByteType)


def _orderable_long(df: DataFrame, name: str) -> Column | None:
    """The column as a long that orders like it, or None for strings."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, _NUMERIC):
        return c.cast("bigint")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("bigint")
    if isinstance(dtype, BooleanType):
        return c.cast("bigint")
    return None


def winner_struct(df: DataFrame, order: Order, payload: Iterable[str]) -> tuple[Column, str]:
    """A struct whose ``min`` (or ``max``) is the row first in ``order``.

    Returns the struct and the aggregate to apply (``"min"`` or ``"max"``).
    Nulls sort last in every key.  Numeric and time keys are flipped with a
    bitwise not (no overflow), strings cannot be flipped, so the aggregate is
    chosen to suit the string keys; mixing ascending and descending string
    keys raises ``ValueError`` (use ``first_per_key_window`` then).
    """
    string_dirs = {d for c, d in order
                   if isinstance(df.schema[c].dataType, StringType)}
    if len(string_dirs) > 1:
        raise ValueError("string keys in both directions")
    use = "max" if string_dirs == {"desc"} else "min"
    fields: list[Column] = []
    for i, (name, direction) in enumerate(order):
        if direction not in ("asc", "desc"):
            raise ValueError(direction)
        c = F.col(name)
        if use == "min":
            flag = c.isNull()              # False (present) sorts first
        else:
            flag = c.isNotNull()           # True (present) wins the max
        value = c
        as_long = _orderable_long(df, name)
        wants_flip = (direction == "desc") == (use == "min")
        if wants_flip:
            if as_long is None:
                raise ValueError(f"cannot flip string key {name}")
            value = F.bitwise_not(as_long)
        fields.append(flag.alias(f"_n{i}"))
        fields.append(value.alias(f"_k{i}"))
    for name in payload:
        fields.append(F.col(name).alias(f"_p_{name}"))
    return F.struct(*fields), use


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per ``keys``: the row that sorts first by ``order``.

    ``columns`` lists the output columns (default: all of ``df``).  The keys
    come first only if ``columns`` puts them there.  Ties on every order key
    are broken by the remaining columns, so the result is deterministic.
    """
    columns = list(columns or df.columns)
    payload = [c for c in df.columns if c not in keys]
    tiebreak = [(c, "asc") for c in payload if c not in {o for o, _ in order}
                and not isinstance(df.schema[c].dataType, StringType)]
    strings_left = [c for c in payload if c not in {o for o, _ in order}
                    and isinstance(df.schema[c].dataType, StringType)]
    full_order = list(order) + tiebreak
    string_dirs = {d for c, d in order if isinstance(df.schema[c].dataType, StringType)}
    direction = "desc" if string_dirs == {"desc"} else "asc"
    full_order += [(c, direction) for c in strings_left]
    st, agg = winner_struct(df, full_order, payload)
    fn = F.min if agg == "min" else F.max
    won = df.groupBy(*keys).agg(fn(st).alias("_w"))
    return won.select(*[F.col(k) if k in keys else F.col(f"_w._p_{k}").alias(k)
                        for k in columns])


def first_per_key_window(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """The same as ``first_per_key`` with a ``row_number`` window.

    For orders that mix string keys in both directions.  Spark inserts a
    partial ``WindowGroupLimit`` before the shuffle for ``row_number() == 1``.
    """
    from pyspark.sql import Window
    spec = Window.partitionBy(*keys).orderBy(*[
        F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last()
        for c, d in order])
    return (df.withColumn("_rn", F.row_number().over(spec))
              .filter(F.col("_rn") == 1).drop("_rn"))


# Time of the sentinel rows: after every real time, with room for the frame's +1.
_AFTER_ALL = (1 << 63) - 2
# Time of the sentinel rows that lead a chunk: before every real time.
_BEFORE_ALL = -(1 << 63)


def _with_time_chunks(df: DataFrame, t: str, out: str, chunks: int, accuracy: int) -> DataFrame:
    """Add ``out``: the chunk of the long column ``t`` between global time quantiles.

    The ``chunks - 1`` cuts are approximate quantiles of all of ``t`` (one
    mergeable sketch, evaluated once as a scalar subquery); a row's chunk is
    the number of cuts at or below its time, so equal times share a chunk
    and every chunk holds about ``1/chunks`` of all rows.
    """
    bounds = "_chunk_bounds"
    fractions = [i / chunks for i in range(1, chunks)]
    cuts = df.agg(F.percentile_approx(t, fractions, accuracy)).scalar()
    return (df.withColumn(bounds, cuts)
            .withColumn(out, F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col(t))),
                                        F.lit(0)).cast("int"))
            .drop(bounds))


def next_marked_time(df: DataFrame, keys: Sequence[str], time_col: str, marked: Column,
                     out: str, chunks: int = 64, accuracy: int = 10000) -> DataFrame:
    """Add ``out``: the earliest ``time_col`` of a marked row with the same keys, strictly later.

    For every row, ``out`` is the smallest ``time_col`` among rows with the
    same ``keys`` (NULL keys form one group) for which ``marked`` is true and
    whose time is strictly later; NULL when there is none or the row's own
    time is NULL.  No pairs of rows are formed.

    A window per key would sort a key holding a large share of all rows in
    one task.  Instead the time axis is cut at ``chunks - 1`` approximate
    quantiles of all times (one small global sketch, evaluated once as a
    scalar subquery), so every (key, chunk) group holds about
    ``1/chunks`` of all rows whatever the key, and a range-frame window runs
    per (key, chunk).  The first marked time of each later chunk reaches a
    chunk as one sentinel row placed after all its real rows: the chunk
    minima are computed per (key, chunk) with a partial aggregate, and a
    window over at most ``chunks`` rows per key carries them backwards.
    Only rows sharing one exact time stay together in one group.  Times
    are compared as longs (epoch microseconds for timestamps) and must be
    below ``2^63 - 2``.
    """
    t, chunk, mark, first, sentinel = ("_nm_t", "_nm_chunk", "_nm_mark", "_nm_first",
                                       "_nm_sentinel")
    as_long = _orderable_long(df, time_col)
    if as_long is None:
        raise ValueError(f"{time_col} is not a time or integer column")
    base = (df.withColumn(t, as_long)
              .withColumn(mark, F.coalesce(marked, F.lit(False))))
    chunked = _with_time_chunks(base, t, chunk, chunks, accuracy)
    marked_time = F.when(F.col(mark), F.col(time_col))
    per_chunk = chunked.groupBy(*keys, chunk).agg(F.min(marked_time).alias(first))
    later = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(1, Window.unboundedFollowing)
    carried = (per_chunk.withColumn(first, F.min(first).over(later))
               .filter(F.col(first).isNotNull())
               .select(*keys, chunk, F.lit(_AFTER_ALL).alias(t), F.lit(True).alias(mark),
                       F.col(first).alias(time_col), F.lit(True).alias(sentinel)))
    both = (chunked.withColumn(sentinel, F.lit(False))
            .unionByName(carried, allowMissingColumns=True))
    frame = (Window.partitionBy(*keys, chunk).orderBy(t)
             .rangeBetween(1, Window.unboundedFollowing))
    found = both.withColumn(out, F.min(marked_time).over(frame))
    return (found.filter(~F.col(sentinel))
            .withColumn(out, F.when(F.col(t).isNotNull(), F.col(out)))
            .select(*df.columns, out))


def previous_in_order(df: DataFrame, keys: Sequence[str], time_col: str,
                      carry: Sequence[str], prefix: str = "previous_", chunks: int = 64,
                      accuracy: int = 10000) -> DataFrame:
    """Add ``previous_<c>`` for ``time_col`` and each ``carry`` column: the row just before.

    Rows are ordered within ``keys`` by ``time_col``, then by the ``carry``
    columns ascending with NULLs first; the previous row is the one just
    before in that order (``lag``).  Rows with a NULL time get NULL previous
    values and are no row's previous.  Rows equal in time and every carried
    column follow one another, so the later copy's previous values are its
    own; pass distinct rows for a strict sequence.

    As in ``next_marked_time``, the time axis is cut at global quantiles so
    a key holding a large share of all rows is sorted in many tasks.  The
    last row of each (key, chunk) is an arg-max aggregate; a window over at
    most ``chunks`` rows per key carries the last row of the earlier chunks
    forward, and it enters each chunk as a sentinel row that sorts first.
    """
    t, chunk, sentinel, last = "_pv_t", "_pv_chunk", "_pv_sentinel", "_pv_last"
    as_long = _orderable_long(df, time_col)
    if as_long is None:
        raise ValueError(f"{time_col} is not a time or integer column")
    values = [time_col, *carry]
    outs = [f"{prefix}{c}" for c in values]
    base = df.withColumn(t, as_long)
    timed = _with_time_chunks(base.filter(F.col(t).isNotNull()), t, chunk, chunks, accuracy)
    # max(struct) orders fields left to right with NULLs lowest, as the window below does.
    ordered = F.struct(F.col(t).alias("t"), *[F.col(c).alias(f"v{i}")
                                              for i, c in enumerate(carry)],
                       F.col(time_col).alias("time"))
    lasts = timed.groupBy(*keys, chunk).agg(F.max(ordered).alias(last))
    earlier = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (lasts.withColumn(last, F.max(last).over(earlier))
               .filter(F.col(last).isNotNull())
               .select(*keys, chunk, F.lit(_BEFORE_ALL).alias(t),
                       F.col(f"{last}.time").alias(time_col),
                       *[F.col(f"{last}.v{i}").alias(c) for i, c in enumerate(carry)],
                       F.lit(True).alias(sentinel)))
    both = (timed.withColumn(sentinel, F.lit(False))
            .unionByName(carried, allowMissingColumns=True))
    order = Window.partitionBy(*keys, chunk).orderBy(
        F.col(t).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in carry])
    found = both.select("*", *[F.lag(c).over(order).alias(o) for c, o in zip(values, outs)])
    kept = found.filter(~F.col(sentinel)).select(*df.columns, *outs)
    untimed = base.filter(F.col(t).isNull()).select(
        *df.columns, *[F.lit(None).cast(df.schema[c].dataType).alias(o)
                       for c, o in zip(values, outs)])
    return kept.unionByName(untimed)


def with_machine(facts: DataFrame, machines: DataFrame,
                 machine_cols: Sequence[str]) -> DataFrame:
    """Inner equi-join of facts to the host table on ``ip``.

    Every matching host row is used, so a host listed twice doubles its facts.
    No broadcast hint: Spark broadcasts the host side only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
    sort-merge joins, with adaptive skew splitting for a hot ip.
    """
    right = machines.select("ip", *[c for c in machine_cols if c != "ip"])
    return facts.join(right, "ip", "inner")


def absent_from(df: DataFrame, other: DataFrame, on: str = "ip",
                other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``other`` (NOT EXISTS).

    A NULL key in ``df`` is kept, and NULL keys in ``other`` match nothing.
    """
    other_on = other_on or on
    keys = other.select(F.col(other_on).alias("_absent_key"))
    return df.join(keys, df[on] == keys["_absent_key"], "left_anti")


def absent_from_null_aware(df: DataFrame, other: DataFrame, on: str = "ip",
                           other_on: str | None = None) -> DataFrame:
    """Standard SQL ``NOT IN``: empty if ``other`` has a NULL key, NULL keys dropped.

    Written as an anti join plus a guard on a global NULL count, so that both
    sides may be large; Spark's null-aware anti join would need a broadcast.
    """
    other_on = other_on or on
    nulls = other.filter(F.col(other_on).isNull()).limit(1).select(F.lit(1).alias("_null_seen"))
    kept = absent_from(df.filter(F.col(on).isNotNull()), other, on, other_on)
    return kept.join(nulls, how="left_anti")


def present_in(df: DataFrame, other: DataFrame, on: str = "ip",
               other_on: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key equals some key of ``other`` (semi join)."""
    other_on = other_on or on
    keys = other.select(F.col(other_on).alias("_present_key"))
    return df.join(keys, df[on] == keys["_present_key"], "left_semi")


def in_live_group(members: DataFrame, present: DataFrame, on: str = "ip",
                  group: str = "region", present_on: str | None = None) -> DataFrame:
    """Rows of ``members`` whose ``group`` has at least one member in ``present``.

    NULL groups never match.  The live groups are found with a semi join and
    a distinct, both partially aggregated before any shuffle.
    """
    live = (present_in(members, present, on, present_on)
            .select(F.col(group).alias("_live_group"))
            .filter(F.col("_live_group").isNotNull()).distinct())
    return members.join(live, members[group] == live["_live_group"], "left_semi")


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).distinct()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sort_nulls_last(df: DataFrame, order: Order) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() if d == "asc" else F.col(c).desc_nulls_last()
                        for c, d in order])
