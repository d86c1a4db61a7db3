"""Host-level checks: the host table, regions, installs and heartbeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import contains, seconds_between, utc_hour
from fleetwatch.operators.relational import (absent_from, absent_from_null_aware,
                                             first_per_key, in_live_group,
                                             present_in, previous_in_order, union_all,
                                             with_machine)
from fleetwatch.sources.schemas import HOST_FACT_TABLES

MACHINE_COLUMNS = ("ip", "label", "datacenter", "replica", "status", "role", "nwtag")


def latest_machine_rows(machines: DataFrame) -> DataFrame:
    """The current host dimension: one row per ip from its latest sync.

    Latest by synced_at, then the smallest label, then the smallest status
    (nulls last).  Values are not normalised.
    """
    return first_per_key(machines, ["ip"],
                         [("synced_at", "desc"), ("label", "asc"), ("status", "asc")],
                         list(machines.columns))


def conflicting_machine_rows(machines: DataFrame) -> DataFrame:
    """Hosts listed more than once, with how many distinct statuses they carry.

    A NULL status counts as one more distinct value.
    """
    return (machines.groupBy("ip")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.countDistinct("status")
                  + F.max(F.col("status").isNull().cast("bigint"))).alias("statuses"),
                 F.max("synced_at").alias("last_synced"))
            .filter(F.col("rows") >= 2))


def host_status_changes(machines: DataFrame) -> DataFrame:
    """Each host sync whose status differs from the host's previous sync.

    Syncs are the distinct (ip, synced_at, status) rows, ordered per host by
    synced_at and then status (NULL first); two rows of one instant with
    different statuses are therefore one change at that instant.  A NULL
    status differs from any other status.  The first sync of a host is not
    a change.  The previous sync is found with
    ``relational.previous_in_order``, so a host with very many syncs is
    still sorted in many tasks.
    """
    syncs = machines.select("ip", "synced_at", "status").distinct()
    with_prev = previous_in_order(syncs, ["ip"], "synced_at", ["status"])
    changed = (F.col("previous_synced_at").isNotNull()
               & ~F.col("status").eqNullSafe(F.col("previous_status")))
    return with_prev.filter(changed).select("ip", "previous_synced_at", "previous_status",
                                            "synced_at", "status")


def hosts_in_live_regions(machine_regions: DataFrame, installs: DataFrame) -> DataFrame:
    """Region rows whose region has at least one host with an install record."""
    return in_live_group(machine_regions.select("ip", "region"), installs, "ip", "region")


def uninstalled_hosts(machines: DataFrame, machine_regions: DataFrame, installs: DataFrame,
                      tag_contains: str = "PROC", skip_status: str = "INACTIVE") -> DataFrame:
    """Processing hosts with no install record, in regions where some host has one.

    Tag containing ``tag_contains``; status not ``skip_status`` (NULL drops).
    A region with no installed host yields nothing.  Bag semantics: no dedup.
    """
    regions = machine_regions.select("ip", "region")
    live = in_live_group(regions, installs, "ip", "region")
    silent = absent_from(live, installs)
    hosts = machines.filter(contains("nwtag", tag_contains)
                            & (F.col("status") != skip_status)).select(*MACHINE_COLUMNS)
    return silent.select("ip").join(hosts, "ip").select(*MACHINE_COLUMNS)


def silent_hosts(machines: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Host rows whose ip sent no heartbeat at all (NOT EXISTS; a NULL ip is kept)."""
    return absent_from(machines.select("ip", "label", "status"), heartbeats)


def silent_hosts_null_aware(machines: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """``silent_hosts`` under SQL ``NOT IN``: empty if any heartbeat ip is NULL."""
    return absent_from_null_aware(machines.select("ip", "label", "status"), heartbeats)


def install_coverage_by_region(machine_regions: DataFrame, installs: DataFrame) -> DataFrame:
    """Per region: distinct hosts, and how many of them have any install record."""
    installed = installs.select("ip").distinct().withColumn("_installed", F.lit(True))
    tagged = machine_regions.select("ip", "region").join(installed, "ip", "left")
    return (tagged.groupBy("region")
            .agg(F.countDistinct("ip").alias("hosts"),
                 F.countDistinct(F.when(F.col("_installed"), F.col("ip"))).alias("installed")))


def packages_per_host(machines: DataFrame, installs: DataFrame) -> DataFrame:
    """Per package: known hosts having it, and its first and last install time."""
    known = present_in(installs.select("ip", "package", "installed_at"), machines)
    return (known.groupBy("package")
            .agg(F.countDistinct("ip").alias("hosts"),
                 F.min("installed_at").alias("first_installed"),
                 F.max("installed_at").alias("last_installed")))


def unknown_host_facts(machines: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Per fact table: rows and distinct ips naming hosts unknown to the host table.

    Only the ip column is read.  Rows are counted per ip, and the per-ip
    counts of ips absent from the host table are summed; Catalyst runs the
    anti join first (it filters before the per-ip count), and the count is a
    partial aggregate, so a host holding a large share of a table leaves
    each map task as one row.
    """
    known = machines.select("ip").distinct()
    parts = []
    for name in HOST_FACT_TABLES:
        if name not in facts:
            continue
        per_ip = facts[name].groupBy("ip").agg(F.count(F.lit(1)).alias("_rows"))
        unknown = absent_from(per_ip, known)
        parts.append(unknown.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
                                 .alias("rows"),
                                 F.count("ip").alias("ips"))
                     .select(F.lit(name).alias("table_name"), "rows", "ips"))
    return union_all(parts)


def heartbeat_lag(heartbeats: DataFrame) -> DataFrame:
    """Per reporting ip: last heartbeat, distinct beats, worst collection delay."""
    return (heartbeats.groupBy("ip")
            .agg(F.max("seen_at").alias("last_seen"),
                 F.max("received_at").alias("last_received"),
                 F.countDistinct("seen_at").alias("beats"),
                 F.max(seconds_between("seen_at", "received_at")).alias("max_delay_s")))


def stale_heartbeat_hosts(machines_latest: DataFrame, heartbeats: DataFrame,
                          as_of: dt.datetime, stale_after_s: int = 2 * 3600) -> DataFrame:
    """Known hosts whose last heartbeat is over ``stale_after_s`` old at ``as_of``.

    ``machines_latest`` is one host row per ip.  Hosts with no heartbeat at
    all are not included (``silent_hosts`` lists those).
    """
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(stale_after_s)} SECONDS")
    last = heartbeats.groupBy("ip").agg(F.max("seen_at").alias("last_seen"))
    stale = last.filter(F.col("last_seen") < cutoff)
    return with_machine(stale, machines_latest, ["label", "status"]).select(
        "ip", "label", "status", "last_seen")


def heartbeat_gaps(heartbeats: DataFrame) -> DataFrame:
    """Per reporting ip, each UTC hour between its first and last heartbeat hour with no heartbeat.

    Hours are taken from ``seen_at``.  The reporting hours are one partial
    aggregate per (ip, hour); each host's calendar of hours comes from
    ``explode(sequence())`` on one row per host, so its size follows the
    host's time span, not its number of heartbeats; an anti join on (ip,
    hour) leaves the missing hours.
    """
    hours = heartbeats.select("ip", utc_hour("seen_at").alias("hour")).distinct()
    span = (hours.filter(F.col("hour").isNotNull()).groupBy("ip")
            .agg(F.min("hour").alias("_first"), F.max("hour").alias("_last")))
    calendar = span.select("ip", F.explode(F.sequence("_first", "_last",
                                                       F.expr("INTERVAL 1 HOUR")))
                           .alias("hour"))
    return calendar.join(hours, ["ip", "hour"], "left_anti").select("ip", "hour")


def heartbeat_gap_runs(heartbeats: DataFrame) -> DataFrame:
    """Per reporting ip, each run of consecutive hours without a heartbeat (``heartbeat_gaps``).

    ``first_hour`` and ``last_hour`` are the first and last missed hours of
    the run and ``hours`` its length.  Consecutive hours share the value of
    hour number minus position among the host's missed hours, so the runs
    are one window over those missed hours (bounded by the host's time
    span) and one aggregate.
    """
    gaps = heartbeat_gaps(heartbeats)
    position = F.row_number().over(Window.partitionBy("ip").orderBy("hour"))
    hour_no = F.floor(F.unix_seconds("hour") / 3600).cast("bigint")
    runs = gaps.withColumn("_run", hour_no - position)
    return (runs.groupBy("ip", "_run")
            .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                 F.count(F.lit(1)).alias("hours"))
            .select("ip", "first_hour", "last_hour", "hours"))


def agent_version_mix(heartbeats: DataFrame) -> DataFrame:
    """Hosts per agent version, judged by each host's latest heartbeat."""
    latest = first_per_key(heartbeats.select("ip", "seen_at", "received_at", "agent_version"),
                           ["ip"], [("seen_at", "desc"), ("received_at", "desc"),
                                    ("agent_version", "desc")],
                           ["ip", "agent_version"])
    return latest.groupBy("agent_version").agg(F.count(F.lit(1)).alias("hosts"))


def approx_reporting_hosts_per_hour(heartbeats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting ips per UTC hour (HyperLogLog++, ``rsd`` error)."""
    return (heartbeats.select(utc_hour("seen_at").alias("hour"), "ip")
            .groupBy("hour").agg(F.approx_count_distinct("ip", rsd).alias("hosts")))
