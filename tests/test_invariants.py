"""Invariants: results do not depend on input partitioning, and overlapping checks agree."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import holds, hosts, storage, summary
from fleetwatch.plans import reports
from fleetwatch.sources.tables import open_tables


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("root", ["sf0001", "odd"])
def test_replica_health_trend_equals_the_summary_run_per_day(spark, request, root):
    """One pass over the span gives what the summary gives on each day's earlier facts."""
    folder = request.getfixturevalue(root)
    first, last = dt.date(2026, 11, 1), dt.date(2026, 11, 30)
    t = open_tables(spark, folder)
    trend = summary.replica_health_trend(t.machines, t.heartbeats, t.holds, t.store_dirs,
                                         first, last)
    got = {}
    for r in trend.collect():
        got.setdefault(r.day, []).append(tuple(r)[1:])
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range(30)]
    for day in (first, dt.date(2026, 11, 7), dt.date(2026, 11, 18), last):
        until = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        a = open_tables(spark, folder, until)
        want = summary.replica_health_summary(a.machines, a.heartbeats, a.holds, a.store_dirs)
        assert sorted(got[day], key=repr) == _bag(want), day


def test_replica_summary_totals_agree_with_the_single_checks(spark, odd):
    t = open_tables(spark, odd)
    latest = hosts.latest_machine_rows(t.machines)
    totals = summary.replica_health_summary(t.machines, t.heartbeats, t.holds, t.store_dirs) \
        .agg(*[F.sum(c).alias(c) for c in ("hosts", "silent_hosts", "held_hosts", "dirs")]).first()
    assert totals["hosts"] == latest.count()
    assert totals["silent_hosts"] == hosts.silent_hosts(latest, t.heartbeats).count()
    held = holds.distinct_held_ips(t.machines, t.holds)
    assert totals["held_hosts"] == latest.join(held, "ip", "left_semi").count()
    current = storage.current_store_state(t.store_dirs).filter(
        ~F.col("directory").isin(*storage.EXCLUDE_DIRS))
    assert totals["dirs"] == current.join(latest, "ip", "left_semi").count()


def test_severity_summary_and_current_backlog_agree_with_their_sources(spark, odd):
    t = open_tables(spark, odd)
    day = dt.date(2026, 12, 1)
    both = reports.host_health_findings(t, day).unionByName(reports.storage_backlog_findings(t, day))
    total = reports.report_severity_summary(both).agg(F.sum("findings")).first()[0]
    assert total == both.count()
    current = storage.store_backlog_current(t.machines, t.store_dirs, t.holds, ordered=False)
    every = storage.store_backlog(t.machines, t.store_dirs, t.holds, ordered=False)
    assert current.count() > 0 and current.exceptAll(every).count() == 0


def test_gap_runs_cover_every_missed_hour(spark, odd):
    beats = open_tables(spark, odd).heartbeats
    runs = hosts.heartbeat_gap_runs(beats)
    assert runs.agg(F.sum("hours")).first()[0] == hosts.heartbeat_gaps(beats).count()
    assert runs.filter(F.col("last_hour") < F.col("first_hour")).count() == 0


def test_backlog_trend_counts_every_observation_once(spark, odd):
    store_dirs = open_tables(spark, odd).store_dirs
    trend = storage.store_backlog_trend(store_dirs)
    assert trend.agg(F.sum("observations")).first()[0] == store_dirs.count()
    assert trend.filter(F.col("min_gb") > F.col("max_gb")).count() == 0


def test_reopen_rate_counts_each_resume_instant_once(spark, odd):
    h = open_tables(spark, odd).holds
    rate = holds.hold_reopen_rate(h)
    resumes = h.filter(F.col("action") == "resume").select("ip", "service", "held_at").distinct()
    assert rate.agg(F.sum("resumes")).first()[0] == resumes.count()
    assert rate.filter(F.col("reopened_within_day") > F.col("resumes")).count() == 0
