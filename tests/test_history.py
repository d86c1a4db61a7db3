"""Backlog history: incidents, forecast, audit and filing by day, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from fleetwatch.functions.columns import GIB_IN_KIB
from fleetwatch.operators import availability, incidents
from fleetwatch.plans import runs
from fleetwatch.sources import dumps, history
from fleetwatch.sources.tables import read_table
from tests.rows import T0, UTC, store, table

NOON = int(T0.timestamp())
HOUR = 3600


def sized(hours: float, gb: float, ip="a", received=0.0, **more):
    """An observation ``hours`` after noon, received ``received`` hours later."""
    return store(ip, total_size=int(gb * GIB_IN_KIB), observed_at=int(NOON + hours * HOUR),
                 received_at=T0 + dt.timedelta(hours=hours + received), **more)


def test_incident_across_midnight(spark):
    rows = [sized(10, 25), sized(13, 90), sized(13, 3), sized(40, 21), sized(41, 19.9), sized(60, 50),
            sized(0, 19), sized(10, 25), sized(11, 99, directory="/db/backup/error")]
    found = incidents.storage_backlog_incidents(table(spark, "store_dirs", rows)).orderBy("started_at").collect()
    at = lambda hours: NOON + hours * HOUR
    assert [tuple(row)[2:] for row in found] == [
        (at(10), at(40), at(41), 3, 90, "critical"), (at(60), at(60), None, 1, 50, "warning")]


def test_forecast_equals_plain_least_squares(spark, sf0001):
    found = {(row["ip"], row["directory"]): row for row in runs.storage_backlog_forecast(spark, sf0001).collect()}
    end = runs.HEARTBEAT_AS_OF.timestamp()
    points = defaultdict(set)
    for row in read_table(spark, sf0001, "store_dirs").collect():
        if (row["total_size"] is not None and row["directory"] != "/db/backup/error"
                and end - 7 * 86400 <= row["observed_at"] < end):
            points[row["ip"], row["directory"]].add((row["observed_at"], row["total_size"]))
    points = {key: group for key, group in points.items() if len({time for time, _ in group}) > 1}
    assert set(found) == set(points)
    for key, group in points.items():
        days = np.array([(time - end) / 86400 for time, _ in sorted(group)])
        sizes = np.array([size / GIB_IN_KIB for _, size in sorted(group)])
        slope = ((days - days.mean()) * (sizes - sizes.mean())).sum() / ((days - days.mean()) ** 2).sum()
        value = sizes.mean() - slope * days.mean()
        row = found[key]
        assert row["points"] == len(group)
        assert (row["gb_per_day"], row["trend_gb"]) == pytest.approx((slope, value), rel=1e-6, abs=1e-6)
        wanted = 0 if value >= 80 else (80 - value) / slope if slope > 0.001 else None
        assert row["days_to_critical"] == (wanted if wanted is None else pytest.approx(wanted, rel=1e-6))


def test_audit_ignores_what_arrived_later(spark):
    saved = spark.createDataFrame(
        [(1, n, T0 + dt.timedelta(hours=hours), ip, "/db/in/0", gb) for n, (hours, ip, gb) in enumerate(
            [(30, "a", 25), (31, "a", 30), (60, "a", 30), (0.5, "a", 25), (30, "b", 25), (100, "a", 7)])],
        "dump_id long, row_no int, taken_at timestamp, ip string, directory string, backlog_gb long")
    # The observation of hour 20 arrives at hour 31, the older one of hour 19 at hour 50.
    rows = [sized(1, 25), sized(20, 30, received=11), sized(19, 99, received=31),
            store("a", total_size=None, observed_at=NOON + 90 * HOUR, received_at=T0 + dt.timedelta(hours=90))]
    found = incidents.saved_backlog_audit(saved, table(spark, "store_dirs", rows)).orderBy("row_no").collect()
    assert [tuple(row)[5:] for row in found] == [
        (NOON + HOUR, 25, "same"), (NOON + 20 * HOUR, 30, "same"), (NOON + 20 * HOUR, 30, "same"),
        (None, None, "unseen"), (None, None, "unseen"), (NOON + 90 * HOUR, None, "different")]


def test_audit_moves_observations_once(spark):
    lines = [(1, 0, 30, "a", "/db/in/0", 25), (1, 0, 30, "a", "/db/in/0", 25), (1, 1, 30, None, "/db/in/0", 25),
             (1, 2, 30, "a", None, 25), (1, 3, 80, "a", "/db/in/0", 30), (1, 4, 200, "a", "/db/in/0", 30)]
    saved = spark.createDataFrame([(d, n, T0 + dt.timedelta(hours=h), *rest) for d, n, h, *rest in lines],
                                  "dump_id long, row_no int, taken_at timestamp, ip string, directory string, backlog_gb long")
    rows = [sized(1, 25), sized(1, 25), sized(1, 25, ip=None), sized(1, 25, directory=None), sized(79, 30), sized(81, 7),
            sized(40, 99, received=41), sized(2, 1, ip="b")]
    found = incidents.saved_backlog_audit(saved, table(spark, "store_dirs", rows))
    assert [(r.row_no, r.observed_gb, r.outcome) for r in found.orderBy("row_no").collect()] == [
        (0, 25, "same"), (0, 25, "same"), (1, None, "unseen"), (2, None, "unseen"), (3, 30, "same"), (4, 7, "different")]
    # Once by directory and day, and what is left of each day once by directory.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_late_rows_join_their_day(spark, scratch):
    base = f"{scratch}/history"
    first = [sized(0, 1), sized(1, 2), sized(13, 3)]
    late = [sized(0, 9, received=20), sized(2, 4, received=30), sized(1, 2)]
    history.load_history(spark, base, table(spark, "store_dirs", first))
    untouched = history.day_folders(spark, base)[dt.date(2026, 11, 21)]
    history.load_history(spark, base, table(spark, "store_dirs", late))
    wanted = sorted([(0, 9), (1, 2), (2, 4), (13, 3)])

    def rows(**days):
        return sorted(((row["observed_at"] - NOON) // HOUR, row["total_size"] // GIB_IN_KIB)
                      for row in history.read_history(spark, base, **days).collect())

    assert rows() == wanted
    assert history.day_folders(spark, base)[dt.date(2026, 11, 21)] == untouched
    # Loading again changes nothing, nor does a load that stopped half-way.
    history.load_history(spark, base, table(spark, "store_dirs", late))
    table(spark, "store_dirs", [sized(5, 5)]).write.parquet(f"{base}/load=4/day=2026-11-20/_temporary/0")
    assert rows() == wanted
    history.load_history(spark, base, table(spark, "store_dirs", [sized(5, 5)]))
    assert rows() == sorted([*wanted, (5, 5)])
    assert rows(first_day=dt.date(2026, 11, 21)) == [(13, 3)]
    assert history.read_history(spark, f"{scratch}/none").isEmpty()
    history.load_history(spark, f"{scratch}/none", table(spark, "store_dirs", []))
    assert history.read_history(spark, f"{scratch}/none").isEmpty()


def test_a_silent_region_has_every_hour(spark):
    as_of = dt.datetime(2026, 11, 21, tzinfo=UTC)
    regions = table(spark, "machine_regions", [("a", "r1"), ("a", "r1"), ("b", "r1"), ("c", "r2"), ("a", "r3"), ("d", None)])
    beats = table(spark, "heartbeats", [("a", T0, T0, "1"), ("a", T0, T0, "1"), ("b", T0, T0, "1"), ("d", T0, T0, "1"),
                                        ("c", as_of, as_of, "1"), ("b", as_of - dt.timedelta(days=1), T0, "1")])
    rows = availability.region_availability(regions, beats, as_of).collect()
    assert len(rows) == 72
    reported = {(row["region"], row["hour"].hour): (row["hosts"], row["reporting"]) for row in rows if row["reporting"]}
    assert reported == {("r1", 12): (2, 2), ("r1", 0): (2, 1), ("r3", 12): (1, 1)}
