"""Checks on hand-built rows: thresholds, NULL rules, dedup order, bag semantics."""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import feeds, holds, hosts, pipeline, storage, summary
from tests.rows import T0, hold, host, store, table

GIB = 1024 * 1024


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_store_backlog_size_bound_bands_and_holds(spark):
    machines = table(spark, "machines", [
        host("h1"), host("h2"), host("h3", status="INACTIVE"), host("h4", status=None),
        host("h5", label="DB_VD_SPARE01"), host("h6", status="DRAINING"), host("h7")])
    store_dirs = table(spark, "store_dirs", [
        store("h1", total_size=20 * GIB - 1), store("h1", "/db/in/1", total_size=20 * GIB),
        store("h2", total_size=40 * GIB), store("h2", "/db/in/1", total_size=41 * GIB),
        store("h2", "/db/in/2", total_size=79 * GIB), store("h2", "/db/in/3", total_size=80 * GIB),
        store("h2", "/db/backup/error", total_size=500 * GIB),
        store("h3", total_size=90 * GIB), store("h4", total_size=90 * GIB),
        store("h5", total_size=90 * GIB), store("h6", total_size=90 * GIB),
        store("h7", total_size=90 * GIB), store("h9", total_size=90 * GIB),
        store("h1", "/db/in/9", total_size=None)])
    holds_t = table(spark, "holds", [
        hold("h7", reason="TICKET-1"), hold("h1", reason="evicted by operator"),
        hold("h2", action="resume", reason="TICKET-2")])
    out = storage.store_backlog(machines, store_dirs, holds_t)
    assert rows(out, "ip", "directory", "backlog_gb", "severity") == [
        ("h1", "/db/in/1", 20, "ok"),
        ("h2", "/db/in/0", 40, "ok"), ("h2", "/db/in/1", 41, "warning"),
        ("h2", "/db/in/2", 79, "warning"), ("h2", "/db/in/3", 80, "critical"),
        ("h6", "/db/in/0", 90, "critical")]
    ordered = [r["backlog_gb"] for r in out.collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_duplicate_host_rows_double_facts(spark):
    machines = table(spark, "machines", [host("h1", replica="r0"), host("h1", replica="r1")])
    store_dirs = table(spark, "store_dirs", [store("h1", total_size=30 * GIB)])
    assert storage.store_backlog(machines, store_dirs, table(spark, "holds", [])).count() == 2
    snap = storage.store_snapshot(machines, store_dirs).collect()
    assert [r["replica"] for r in snap] == ["r0"]


def test_nonempty_dirs_keep_zero_size_files(spark):
    machines = table(spark, "machines", [host("h1")])
    store_dirs = table(spark, "store_dirs", [
        store("h1", num_files=0, total_size=GIB), store("h1", "/db/in/1", num_files=1, total_size=0),
        store("h1", "/db/in/2", num_files=None)])
    assert rows(storage.nonempty_store_dirs(machines, store_dirs), "directory", "backlog_gb") == [
        ("/db/in/1", 0)]


def test_label_prefix_uses_like_wildcard(spark):
    machines = table(spark, "machines", [host("h1", label="DB_DLA_N6"), host("h2", label="DBXDLAYN7"),
                                         host("h3", label="db_dla_n8")])
    store_dirs = table(spark, "store_dirs", [store(h, total_size=25 * GIB, max_size=None)
                                             for h in ("h1", "h2", "h3")])
    out = storage.store_backlog_for_label(machines, store_dirs)
    assert rows(out, "ip", "label", "max_gb") == [("h1", "DB_DLA_N6", None), ("h2", "DBXDLAYN7", None)]


def test_stale_input_dir_thresholds(spark):
    base = 1_795_000_000
    machines = table(spark, "machines", [
        host("f1", role="Worker", nwtag="PROC::FETCH"),
        host("f2", role="Worker", nwtag="PROC::FETCH", status="DRAINING"),
        host("f3", role="Worker", nwtag="PROC::FETCH", status="active")])
    dirs = table(spark, "input_dirs", [
        ("f1", "/data/a/", 250, 500_999_999, base, base + 20 * 3600),
        ("f1", "/data/b/", 250, 501_000_000, base, base + 20 * 3600),
        ("f1", "/data/c/", 251, 0, base, base + 17_999),
        ("f1", "/data/d/", 251, 0, base, base + 18_000),
        ("f1", "/data/network/", 900, 0, base, base + 30 * 3600),
        ("f1", "/data/work/a/", 900, 0, base, base + 11 * 3600),
        ("f1", "/data/x/done/", 900, 0, base, base + 30 * 3600),
        ("f1", "/data/logs/", 900, 0, base, base + 30 * 3600),
        ("f1", "/data/e/", 900, None, base, base + 19 * 3600),
        ("f1", "/data/e/", 900, None, base - 10, base + 5 * 3600),
        ("f2", "/data/a/", 900, 0, base, base + 30 * 3600),
        ("f3", "/data/a/", 900, 0, base, base + 30 * 3600)])
    out = pipeline.stale_input_dirs(machines, dirs)
    assert rows(out, "directory", "span_hours", "severity") == [
        ("/data/b/", 20, "critical"), ("/data/d/", 5, "ok"), ("/data/e/", 5, "ok"),
        ("/data/work/a/", 11, "warning")]
    assert [r["oldest_ts"] for r in out.collect()][0] == base - 10


def test_transfer_backlog_like_and_size(spark):
    machines = table(spark, "machines", [host("h1")])
    dirs = table(spark, "transfer_dirs", [
        ("h1", "/spool/pull_q/1", 50_000), ("h1", "/spool/pull_q/2", 50_001),
        ("h1", "/spool/pullXq/3", 60_000), ("h1", "/SPOOL/pull_q/4", 60_000),
        ("h1", "/spool/push_q/5", 60_000), ("h1", "/spool/pull_q/6", None),
        ("h1", "/spool/pull_q/2", 50_001), ("h9", "/spool/pull_q/7", 60_000)])
    assert rows(pipeline.transfer_backlog(machines, dirs), "directory") == sorted([
        ("/spool/pull_q/2",), ("/spool/pull_q/2",), ("/spool/pullXq/3",)])


def test_unavailable_storage_hosts_branches(spark):
    machines = table(spark, "machines", [
        host("h1"), host("h2", label="DB_VD_SPARE1"), host("h3", label="DB_VD_SPARE2"),
        host("h4"), host("h5", label="DB_DLA_N5")])
    heartbeats = table(spark, "heartbeats", [("h2", T0, T0, "4.2.0"), ("h4", T0, T0, "4.2.0")])
    holds_t = table(spark, "holds", [
        hold("h1", reason="TICKET-9"), hold("h2", reason="evicted"), hold("h4", service="webdb"),
        hold("h4", service="DB"), hold("h4", reason=None)])
    out = holds.unavailable_storage_hosts(machines, holds_t, heartbeats)
    assert rows(out, "ip", "reason") == [("h1", "TICKET-9"), ("h3", "down")]
    assert [r["label"] for r in out.collect()] == sorted(r["label"] for r in out.collect())


def test_held_fetchers_one_row_and_null_reason(spark):
    machines = table(spark, "machines", [host("p1", nwtag="PROC::FETCH"), host("p2", nwtag="PROC::FETCH")])
    holds_t = table(spark, "holds", [
        hold("p1", action="stop", reason="b"), hold("p1", action="stop", reason="a"),
        hold("p1", action="suspend", reason=""), hold("p2", reason=None),
        hold("p2", reason="RoleSetup pending")])
    out = holds.held_fetchers(machines, holds_t)
    assert rows(out, "ip", "action", "reason") == [("p1", "stop", "a")]


def test_uninstalled_hosts_need_a_live_region(spark):
    machines = table(spark, "machines", [
        host(h, nwtag="PROC::PARSE", role="Worker") for h in ("a1", "a2", "b1", "b2")]
        + [host("a3", nwtag="PROC::PARSE", status=None), host("a4", nwtag="PROC::PARSE", status="DRAINING")])
    regions = table(spark, "machine_regions", [
        ("a1", "ra"), ("a2", "ra"), ("a2", "ra"), ("a3", "ra"), ("a4", "ra"), ("b1", "rb"), ("b2", "rb")])
    installs = table(spark, "installs", [("a1", "agent", T0)])
    out = hosts.uninstalled_hosts(machines, regions, installs)
    assert rows(out, "ip") == [("a2",), ("a2",), ("a4",)]


def test_data_gaps_missing_and_low_days(spark):
    as_of = dt.date(2026, 11, 30)
    days = [as_of - dt.timedelta(days=i) for i in range(15)]
    arr = []
    for d in days:
        n = 10 if d != days[3] else 2
        if d == days[5]:
            n = 0
        arr += [("ma.web.1", d, T0, 1)] * n
    arr += [("ma.old.2", as_of - dt.timedelta(days=40), T0, 1)]
    arr += [("MA.web.1", as_of, T0, 1), ("ma2.web.1", as_of, T0, 1), ("ma.web", days[1], T0, 1)]
    out = feeds.data_gaps(table(spark, "arrivals", arr), as_of=as_of)
    got = rows(out, "series", "day", "n", "kind")
    assert ("ma.web.1", days[3], 2, "low") in got and ("ma.web.1", days[5], 0, "missing") in got
    assert len([g for g in got if g[0] == "ma.old.2" and g[3] == "missing"]) == 15
    assert all(g[0] in ("ma.web.1", "ma.old.2") for g in got)
    assert len(got) == 17


def test_hold_durations_match_brute_force(spark):
    t = [T0 + dt.timedelta(minutes=m) for m in range(10)]
    rows_in = [hold("h1", "suspend", "db", "x", t[0]), hold("h1", "resume", "db", None, t[0]),
               hold("h1", "resume", "db", None, t[3]), hold("h1", "stop", "db", "y", t[4]),
               hold("h1", "stop", "db", "y", t[4]), hold("h1", "suspend", "webdb", "z", t[1]),
               hold("h1", "resume", "db", None, t[7])]
    out = holds.hold_durations(table(spark, "holds", rows_in)).selectExpr(
        "service", "action", "unix_micros(held_at) AS held", "unix_micros(resumed_at) AS resumed",
        "duration_s")
    us = [int(x.timestamp()) * 1_000_000 for x in t]
    got = rows(out, "service", "action", "held", "resumed", "duration_s")
    assert got == sorted([("db", "suspend", us[0], us[3], 180), ("db", "stop", us[4], us[7], 180),
                          ("webdb", "suspend", us[1], None, None)], key=repr)


def test_hold_reason_tickets_case_repeats_and_nulls(spark):
    rows_in = [hold("h1", reason="TICKET-12 and ticket-12 again"),   # one ticket, named twice
               hold("h2", service="webdb", reason="see Ticket-12, TICKET-7"),
               hold("h2", service="webdb", reason="see Ticket-12, TICKET-7"),   # repeated row
               hold("h3", reason=None), hold("h3", reason="TICKET-"), hold("h3", reason="")]
    out = holds.hold_reason_tickets(table(spark, "holds", rows_in))
    assert rows(out, "ticket", "holds", "hosts", "services") == [
        ("TICKET-12", 3, 2, 2), ("TICKET-7", 2, 1, 1)]


def test_store_backlog_trend_needs_every_row_over_the_limit(spark):
    day = 1_795_000_000 - 1_795_000_000 % 86400      # a UTC midnight
    obs = [store("h1", total_size=20 * GIB, observed_at=day),
           store("h1", total_size=25 * GIB, observed_at=day + 60),
           store("h1", total_size=30 * GIB, observed_at=day + 86400),
           store("h1", total_size=None, observed_at=day + 86400 + 60),   # unknown size
           store("h1", total_size=20 * GIB - 1, observed_at=day + 2 * 86400)]
    out = storage.store_backlog_trend(table(spark, "store_dirs", obs))
    got = rows(out, "day", "observations", "min_gb", "max_gb", "stayed_over", "days_over")
    d0 = dt.date(1970, 1, 1) + dt.timedelta(days=day // 86400)
    assert got == sorted([(d0, 2, 20, 25, True, 1),
                          (d0 + dt.timedelta(days=1), 2, 30, 30, False, 1),
                          (d0 + dt.timedelta(days=2), 1, 19, 19, False, 1)], key=repr)


def test_feed_volume_drop_fills_absent_days_with_zero(spark):
    d0 = dt.date(2026, 11, 1)
    arr = []
    for i in range(10):
        if i == 8:
            continue                                   # no files: 0 bytes
        size = 30 if i == 9 else 100
        arr += [("ma.web.1", d0 + dt.timedelta(days=i), T0, size)]
    arr += [("ma.web.1", d0 + dt.timedelta(days=2), T0, None)]    # unknown size is skipped
    out = feeds.feed_volume_drop(table(spark, "arrivals", arr), as_of=d0 + dt.timedelta(days=11))
    assert rows(out, "series", "day", "bytes", "prior_median") == sorted([
        ("ma.web.1", d0 + dt.timedelta(days=8), 0, 100),
        ("ma.web.1", d0 + dt.timedelta(days=9), 30, 100),
        # The feed has stopped.
        ("ma.web.1", d0 + dt.timedelta(days=10), 0, 100),
        ("ma.web.1", d0 + dt.timedelta(days=11), 0, 100)], key=repr)


def test_host_status_changes_null_and_same_instant(spark):
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    machines = table(spark, "machines", [
        host("h1", status="ACTIVE", synced_at=t[0]), host("h1", status="ACTIVE", synced_at=t[1]),
        host("h1", status=None, synced_at=t[2]), host("h1", status="DRAINING", synced_at=t[2]),
        host("h1", status="DRAINING", synced_at=t[3]), host("h1", status="DRAINING", synced_at=t[3]),
        host("h2", status="ACTIVE", synced_at=t[0])])
    out = hosts.host_status_changes(machines).selectExpr(
        "ip", "unix_seconds(previous_synced_at) AS before", "previous_status",
        "unix_seconds(synced_at) AS after", "status")
    s = [int(x.timestamp()) for x in t]
    assert rows(out, "ip", "before", "previous_status", "after", "status") == sorted([
        ("h1", s[1], "ACTIVE", s[2], None),          # NULL differs from ACTIVE
        ("h1", s[2], None, s[2], "DRAINING"),         # two statuses at one instant
    ], key=repr)


def test_replica_health_summary_uses_latest_host_row(spark):
    later = T0 + dt.timedelta(hours=1)
    machines = table(spark, "machines", [
        host("h1", replica="r0", synced_at=T0), host("h1", replica="r1", synced_at=later),
        host("h2", replica="r1"), host("h3", replica=None, label="DB_VD_SPARE1")])
    beats = spark.createDataFrame([("h2", T0, T0, "1.0"), ("h2", T0, T0, "1.0")],
                                  "ip string, seen_at timestamp, received_at timestamp, "
                                  "agent_version string")
    store_dirs = table(spark, "store_dirs", [
        store("h1", total_size=30 * GIB, observed_at=1), store("h1", total_size=1, observed_at=2),
        store("h1", "/db/in/1", total_size=25 * GIB), store("h1", "/db/backup/error", total_size=GIB * 90),
        store("h9", total_size=90 * GIB)])
    holds_t = table(spark, "holds", [hold("h1", reason="TICKET-9"), hold("h3", reason="TICKET-9")])
    out = summary.replica_health_summary(machines, beats, holds_t, store_dirs)
    assert rows(out, "replica", "hosts", "silent_hosts", "held_hosts", "dirs", "dirs_over_limit",
                "backlog_gb") == sorted([("r1", 2, 1, 1, 2, 1, 25), (None, 1, 1, 0, 0, 0, 0)],
                                        key=repr)


def test_heartbeat_gaps_between_first_and_last_hour(spark):
    beat = lambda ip, h, m=0: (ip, T0 + dt.timedelta(hours=h, minutes=m), T0, "1.0")
    beats = spark.createDataFrame(
        [beat("h1", 0), beat("h1", 1, 30), beat("h1", 1, 45), beat("h1", 4), beat("h2", 3)],
        "ip string, seen_at timestamp, received_at timestamp, agent_version string")
    out = hosts.heartbeat_gaps(beats).selectExpr("ip", "unix_seconds(hour) AS hour")
    start = int(T0.timestamp())
    assert rows(out, "ip", "hour") == [("h1", start + 2 * 3600), ("h1", start + 3 * 3600)]


def test_hold_reopen_rate_day_boundary(spark):
    day = dt.timedelta(days=1)
    rows_in = [hold("h1", "resume", "db", None, T0), hold("h1", "stop", "db", "x", T0 + day),
               hold("h1", "resume", "db", None, T0 + 2 * day),
               hold("h1", "suspend", "db", "y", T0 + 3 * day + dt.timedelta(seconds=1)),
               hold("h2", "resume", "db", None, T0), hold("h2", "suspend", "db", "z", T0),
               hold("h2", "resume", "webdb", None, T0), hold("h2", "resume", "webdb", "again", T0)]
    out = holds.hold_reopen_rate(table(spark, "holds", rows_in))
    assert rows(out, "service", "resumes", "reopened_within_day") == [("db", 3, 1), ("webdb", 1, 0)]


def test_heartbeat_gap_runs_split_at_each_beat(spark):
    beat = lambda ip, h: (ip, T0 + dt.timedelta(hours=h), T0, "1.0")
    beats = spark.createDataFrame([beat("h1", h) for h in (0, 3, 4, 8)],
                                  "ip string, seen_at timestamp, received_at timestamp, "
                                  "agent_version string")
    out = hosts.heartbeat_gap_runs(beats).selectExpr(
        "ip", "unix_seconds(first_hour) AS a", "unix_seconds(last_hour) AS b", "hours")
    s = int(T0.timestamp())
    assert rows(out, "ip", "a", "b", "hours") == sorted(
        [("h1", s + 3600, s + 2 * 3600, 2), ("h1", s + 5 * 3600, s + 7 * 3600, 3)], key=repr)


def test_gap_flags_rank_by_flagged_days_then_shortfall_and_limit(spark):
    as_of = dt.date(2026, 11, 10)
    day = lambda n: as_of - dt.timedelta(days=n)
    per_day = {  # rows per day for days 5..3 before as_of (baseline) and 2..0 (window)
        "ma.a.1": [3, 3, 3, 3, 0, 1],
        "ma.b.1": [6, 6, 6, 6, 0, 0],
        "ma.c.1": [3, 3, 3, 3, 3, 0],
    }
    arr = [(s, day(5 - i), T0, 1) for s, counts in per_day.items()
           for i, c in enumerate(counts) for _ in range(c)]
    out = feeds.data_gaps_with_baseline(table(spark, "arrivals", arr), as_of=as_of, days=3,
                                        drop_pct=15, limit=2)
    got = rows(out, "series_rank", "series", "day", "n", "baseline_total", "flagged_days", "kind")
    assert got == sorted([(1, "ma.b.1", day(1), 0, 18, 2, "missing"),
                          (1, "ma.b.1", day(0), 0, 18, 2, "missing"),
                          (2, "ma.a.1", day(1), 0, 9, 2, "missing"),
                          (2, "ma.a.1", day(0), 1, 9, 2, "low")], key=repr)


def test_every_flagged_series_is_returned(spark):
    as_of = dt.date(2026, 11, 10)
    arr = [(f"ma.web.{i}", as_of - dt.timedelta(days=4), T0, 1) for i in range(101)]
    out = feeds.data_gaps_with_baseline(
        table(spark, "arrivals", arr + [(f"ma.web.{i}", as_of, T0, 1) for i in range(101)]), as_of=as_of, days=3)
    assert out.select("series").distinct().count() == 101


def test_host_class_is_matched_literally(spark):
    machines = table(spark, "machines", [host("h1", label="DBXVD-1"), host("h2", label="DB_VD_1")])
    out = holds.unavailable_storage_hosts(machines, table(spark, "holds", []),
                                          table(spark, "heartbeats", []))
    assert [r.ip for r in out.collect()] == ["h2"]


def test_reopened_means_within_a_day_to_the_instant(spark):
    day, half = dt.timedelta(days=1), dt.timedelta(milliseconds=500)
    out = holds.hold_reopen_rate(table(spark, "holds", [
        hold("h1", "resume", held_at=T0), hold("h1", "suspend", held_at=T0 + day + half),
        hold("h2", "resume", held_at=T0), hold("h2", "suspend", held_at=T0 + day)]))
    assert rows(out, "service", "resumes", "reopened_within_day") == [("db", 2, 1)]
