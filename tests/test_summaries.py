"""Summaries over small hand-built tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import hosts, pipeline, storage
from fleetwatch.sources.schemas import SCHEMAS
from tests.rows import T0, host, store, table

HOUR = dt.timedelta(hours=1)


def naive(rows):
    """Rows as tuples, ordered; timestamps come back without a zone, in UTC."""
    return sorted((tuple(row) for row in rows), key=lambda row: [(v is None, str(v)) for v in row])


def at(hours: float) -> dt.datetime:
    return (T0 + hours * HOUR).replace(tzinfo=None)


def test_files_per_replica(spark):
    machines = table(spark, "machines", [
        host("a", replica="r1"), host("a", replica="r1"), host("b", replica="r2"),
        host("c", replica=None), host("d", replica="r4")])
    inputs = table(spark, "input_dirs", [
        ("a", "/data/fetch/outgoing/a/", 5, 1, 1, 2), ("a", "/data/Fetch/outgoing/", 100, 1, 1, 2),
        ("b", "/data/fetch/outgoing/", None, 1, 1, 2), ("c", "/data/fetch/outgoing/", 7, 1, 1, 2),
        ("c", "/data/fetch/outgoing/", 7, 1, 1, 2), ("d", "/data/incoming/", 9, 1, 1, 2),
        ("unknown", "/data/fetch/outgoing/", 50, 1, 1, 2)])
    # Host a is listed twice, so its files count twice; r4 has no outgoing directory.
    assert naive(pipeline.outgoing_files_by_replica(machines, inputs).collect()) == [
        ("r1", 10), ("r2", None), (None, 14)]

    transfers = table(spark, "daily_transfers", [
        ("a", 3, 1), ("b", None, 4), ("b", None, 4), ("c", 2, None), ("unknown", 9, 9)])
    assert naive(pipeline.daily_throughput_by_replica(machines, transfers).collect()) == [
        ("r1", 6, 2), ("r2", None, 8), (None, 2, None)]


def test_latest_machine_rows(spark):
    machines = table(spark, "machines", [
        host("a", label="A1", synced_at=T0), host("a", label="Z9", synced_at=T0 + HOUR),
        host("b", label="B2", status="ACTIVE"), host("b", label="B1", status=None),
        host("b", label="B1", status="active")])
    latest = hosts.latest_machine_rows(machines).select("ip", "label", "status").collect()
    assert naive(latest) == [("a", "Z9", "ACTIVE"), ("b", "B1", "active")]


def test_install_summaries(spark):
    regions = table(spark, "machine_regions", [
        ("a", "reg1"), ("a", "reg1"), ("a", "reg2"), ("b", "reg1"), ("c", None)])
    installs = table(spark, "installs", [
        ("a", "db", T0), ("a", "db", T0 + HOUR), ("c", "db", T0 - HOUR), ("c", "DB", T0),
        ("unknown", "db", T0 - 9 * HOUR)])
    assert naive(hosts.install_coverage_by_region(regions, installs).collect()) == [
        ("reg1", 2, 1), ("reg2", 1, 1), (None, 1, 1)]

    machines = table(spark, "machines", [host("a"), host("a"), host("b"), host("c")])
    assert naive(hosts.packages_per_host(machines, installs).collect()) == [
        ("DB", 1, at(0), at(0)), ("db", 2, at(-1), at(1))]


def test_heartbeat_summaries(spark):
    machines = table(spark, "machines", [
        host("late", label="L"), host("edge", label="E"), host("silent", label="S")])
    beats = table(spark, "heartbeats", [
        ("late", T0 - 5 * HOUR, T0, "1.0"), ("late", T0 - 3 * HOUR, T0, "2.0"),
        ("edge", T0 - 2 * HOUR, T0, "1.0"), ("edge", T0 - 2 * HOUR, T0 + HOUR, "0.9"),
        ("unknown", T0 - 9 * HOUR, T0, "2.0")])
    # A last heartbeat of exactly two hours ago is not over two hours old.
    assert naive(hosts.stale_heartbeat_hosts(machines, beats, T0).collect()) == [
        ("late", "L", "ACTIVE", at(-3))]
    assert naive(hosts.agent_version_mix(beats).collect()) == [("0.9", 1), ("2.0", 2)]


def test_transfer_summaries(spark):
    machines = table(spark, "machines", [host("a", label="A"), host("b", label="B")])
    queues = table(spark, "transfer_dirs", [
        ("a", "/spool/pull_q/1", 50_000), ("a", "/spool/pull_q/2", 50_001),
        ("a", "/spool/pull_q/2", 50_001), ("b", "/spool/done/1", None), ("unknown", "/spool/x", 1)])
    assert naive(pipeline.transfer_queue_by_host(machines, queues).collect()) == [
        ("a", "A", "r0", 2, 150_002, 50_001, 2), ("b", "B", "r0", 1, None, None, 0)]

    transfers = table(spark, "daily_transfers", [
        ("a", 60, 5), ("a", 60, 5), ("a", None, 9), ("b", 110, 10), ("unknown", 999, 0)])
    # The gap of a is 120 - 19 = 101; that of b is exactly 100.
    assert naive(pipeline.throughput_imbalance(machines, transfers).collect()) == [
        ("a", "A", "r0", 120, 19, 101)]


def test_host_totals_and_top_directories(spark):
    gib = 1_048_576
    machines = table(spark, "machines", [
        host("a", label="A", datacenter="dc1"), host("b", label="B", datacenter="dc2", status=None)])
    dirs = table(spark, "store_dirs", [
        store("a", "/db/in/0", num_files=9, total_size=9 * gib, observed_at=10),
        store("a", "/db/in/0", num_files=2, total_size=gib, observed_at=20),
        store("a", "/db/in/1", num_files=None, total_size=gib - 1, observed_at=10),
        store("b", "/db/in/0", num_files=None, total_size=None, observed_at=10),
        store("unknown", "/db/in/0", num_files=1, total_size=gib, observed_at=10)])
    assert naive(storage.host_backlog_totals(machines, dirs).collect()) == [
        ("a", "A", "ACTIVE", 2, 2, 2 * gib - 1, 1), ("b", "B", None, 1, None, None, None)]
    assert naive(storage.backlog_by_datacenter(machines, dirs).collect()) == [
        ("dc1", "r0", 1, 2, 2 * gib - 1, 1), ("dc2", "r0", 1, 1, None, None)]
    top = [tuple(row) for row in storage.top_backlog_directories(dirs).orderBy("rank").collect()]
    assert top == [(1, "a", "/db/in/0", gib, 20), (2, "unknown", "/db/in/0", gib, 10),
                   (3, "a", "/db/in/1", gib - 1, 10), (4, "b", "/db/in/0", None, 10)]


def test_stuck_file_is_released_by_an_empty_scan_or_a_newer_oldest_file(spark):
    hour, day = 3600, 86400
    scan = lambda ip, at, oldest, files=1: (ip, "/in/", at, files, 1, oldest, oldest)
    rows = [
        # Seen twice; an earlier scan of the same day found the directory empty, the next one days later.
        scan("emptied", day, None, 0), scan("emptied", day + hour, 100), scan("emptied", day + 9 * hour, 100),
        scan("emptied", 4 * day, None, 0), scan("emptied", 5 * day, None, 0),
        # An older file turns up first, which does not release it; a newer one does, the same day.
        scan("newer", day, 100), scan("newer", day + hour, 100), scan("newer", day + 2 * hour, 50),
        scan("newer", day + 3 * hour, 200, None),
        # Still there, and stored twice; a single sighting is no stuck file.
        scan("stays", day, 100), scan("stays", 2 * day, 100), scan("stays", 2 * day, 100),
        scan("once", day, 100), scan("once", day, 100)]
    found = pipeline.stuck_input_files(spark.createDataFrame(rows, SCHEMAS["input_scans"])).collect()
    assert {(r.ip, r.scans, r.last_scan_at, r.released_at, r.severity) for r in found} == {
        ("emptied", 2, day + 9 * hour, 4 * day, "critical"), ("newer", 2, day + hour, day + 3 * hour, "critical"),
        ("stays", 2, 2 * day, None, "critical")}
