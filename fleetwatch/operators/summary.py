"""Roll-ups that combine several checks into one row per group."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import (GIB_IN_KIB, contains, epoch_day, full_match,
                                          int_div, like_any)
from fleetwatch.operators.holds import (DB_SERVICE_REGEX, HOLD_ACTIONS, STORE_HOLD_LABEL_LIKE,
                                        TICKETED_REASON_LIKE, distinct_held_ips)
from fleetwatch.operators.hosts import latest_machine_rows
from fleetwatch.operators.relational import first_per_key
from fleetwatch.operators.storage import (EXCLUDE_DIRS, MIN_BACKLOG_GB, SNAPSHOT_ORDER,
                                          current_store_state)


def replica_health_summary(machines: DataFrame, heartbeats: DataFrame, holds: DataFrame,
                           store_dirs: DataFrame, min_gb: int = MIN_BACKLOG_GB) -> DataFrame:
    """Per replica: hosts, silent hosts, held storage hosts and current storage backlog.

    Hosts are ``latest_machine_rows`` (one row per ip; a NULL replica is one
    group).  ``silent_hosts`` sent no heartbeat; ``held_hosts`` have a
    ticketed database hold (``distinct_held_ips``, as ``store_backlog`` uses
    it).  ``dirs`` counts the current directories of the replica's hosts
    (latest observation per directory, the error folder left out),
    ``dirs_over_limit`` those holding ``min_gb`` GB or more, and
    ``backlog_gb`` their total in whole GB.

    Every input is first reduced to one row per ip (distinct heartbeat and
    held ips, per-host backlog sums), so the joins on ip meet unique keys
    and the replica totals are one partial aggregate.
    """
    hosts = latest_machine_rows(machines).select("ip", "replica")
    reporting = heartbeats.select("ip").distinct().withColumn("_reports", F.lit(True))
    held = distinct_held_ips(machines, holds).withColumn("_held", F.lit(True))
    current = (current_store_state(store_dirs)
               .filter(~F.col("directory").isin(*EXCLUDE_DIRS)))
    over = F.col("total_size") >= F.lit(min_gb * GIB_IN_KIB)
    backlog = (current.groupBy("ip")
               .agg(F.count(F.lit(1)).alias("_dirs"),
                    F.count(F.when(over, 1)).alias("_over"),
                    F.sum("total_size").alias("_kib")))
    per_host = (hosts.join(reporting, "ip", "left").join(held, "ip", "left")
                .join(backlog, "ip", "left"))
    totals = (per_host.groupBy("replica")
              .agg(F.count(F.lit(1)).alias("hosts"),
                   F.count(F.when(F.col("_reports").isNull(), 1)).alias("silent_hosts"),
                   F.count(F.when(F.col("_held"), 1)).alias("held_hosts"),
                   F.coalesce(F.sum("_dirs"), F.lit(0)).cast("bigint").alias("dirs"),
                   F.coalesce(F.sum("_over"), F.lit(0)).cast("bigint").alias("dirs_over_limit"),
                   F.coalesce(F.sum("_kib"), F.lit(0)).cast("bigint").alias("_total_kib")))
    return totals.select("replica", "hosts", "silent_hosts", "held_hosts", "dirs",
                         "dirs_over_limit", int_div("_total_kib", GIB_IN_KIB).alias("backlog_gb"))


def _forward_filled(daily: DataFrame, keys: list[str], value: str, last_day) -> DataFrame:
    """Per key and calendar day up to ``last_day``: the ``value`` of its latest earlier-or-same day.

    ``daily`` holds at most one row per (keys, day).  Each key gets a
    calendar from its first day to ``last_day`` with ``explode(sequence())``,
    and the latest non-NULL ``value`` so far is carried with a window over
    one row per day of that key.
    """
    span = daily.groupBy(*keys).agg(F.min("day").alias("_first_day"))
    calendar = span.select(*keys, F.explode(F.sequence("_first_day", F.lit(last_day)))
                           .alias("day"))
    so_far = (Window.partitionBy(*keys).orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (calendar.join(daily, [*keys, "day"], "left")
            .select(*keys, "day", F.last(value, ignorenulls=True).over(so_far).alias(value)))


def replica_health_trend(machines: DataFrame, heartbeats: DataFrame, holds: DataFrame,
                         store_dirs: DataFrame, first_day: dt.date, last_day: dt.date,
                         min_gb: int = MIN_BACKLOG_GB) -> DataFrame:
    """``replica_health_summary`` for every day from ``first_day`` to ``last_day``.

    The row for day D equals the summary over the facts timestamped before
    the end of D (UTC), computed in one pass instead of one run per day:

    * a host exists from its first sync, with the replica of its latest sync
      so far (the best row of each day, carried forward);
    * it reports from the day of its first heartbeat;
    * it is held from the later of its first qualifying hold and its first
      qualifying host row (the conditions on the two sides are independent,
      so no hold and host row pairs are needed);
    * each directory shows its latest observation so far.

    Facts before ``first_day`` count from ``first_day``.  Every window runs
    over one row per day of one host or directory.
    """
    def clamp(day_col):
        # NULL stays NULL: a fact without a time is never before a day's end.
        return F.when(day_col.isNotNull(), F.greatest(day_col, F.lit(first_day)))

    def in_span(c):
        return F.col(c) <= F.lit(last_day)

    # Hosts: the best sync of each (ip, day), then carried forward.
    syncs = (machines.withColumn("day", clamp(F.to_date("synced_at")))
             .filter(in_span("day")))          # also drops NULL days
    best_sync = first_per_key(syncs, ["ip", "day"],
                              [("synced_at", "desc"), ("label", "asc"), ("status", "asc")],
                              ["ip", "day", "replica"])
    hosts = _forward_filled(best_sync.select("ip", "day", F.struct("replica").alias("_host")),
                            ["ip"], "_host", last_day)

    reporting_from = (heartbeats.groupBy("ip")
                      .agg(F.min(clamp(F.to_date("seen_at"))).alias("_reports_from")))
    qualifying_holds = (holds.filter(F.col("held_at").isNotNull()
                                     & F.col("action").isin(*HOLD_ACTIONS)
                                     & full_match("service", DB_SERVICE_REGEX)
                                     & like_any("reason", TICKETED_REASON_LIKE))
                        .groupBy("ip").agg(F.min("held_at").alias("_first_hold")))
    qualifying_hosts = (machines.filter(F.col("synced_at").isNotNull()
                                        & (F.col("role") == "Storage")
                                        & like_any("label", STORE_HOLD_LABEL_LIKE)
                                        & ~contains("label", "SPARE"))
                        .groupBy("ip").agg(F.min("synced_at").alias("_first_row")))
    held_from = (qualifying_holds.join(qualifying_hosts, "ip")
                 .select("ip", clamp(F.to_date(F.greatest("_first_hold", "_first_row")))
                         .alias("_held_from")))

    # Directories: the best observation of each (ip, directory, day), carried forward.
    observed = (store_dirs.filter(~F.col("directory").isin(*EXCLUDE_DIRS))
                .withColumn("day", clamp(epoch_day("observed_at")))
                .filter(in_span("day")))
    best_obs = first_per_key(observed.select("ip", "directory", "day", "num_files", "total_size",
                                             "max_size", "observed_at", "received_at"),
                             ["ip", "directory", "day"], list(SNAPSHOT_ORDER))
    states = _forward_filled(
        best_obs.select("ip", "directory", "day", F.struct("total_size").alias("_dir")),
        ["ip", "directory"], "_dir", last_day)
    over = F.col("_dir.total_size") >= F.lit(min_gb * GIB_IN_KIB)
    per_host_day = (states.groupBy("ip", "day")
                    .agg(F.count(F.lit(1)).alias("_dirs"),
                         F.count(F.when(over, 1)).alias("_over"),
                         F.sum("_dir.total_size").alias("_kib")))

    per_host = (hosts.join(reporting_from, "ip", "left").join(held_from, "ip", "left")
                .join(per_host_day, ["ip", "day"], "left")
                .filter(F.col("day") >= F.lit(first_day)))
    silent = F.col("_reports_from").isNull() | (F.col("_reports_from") > F.col("day"))
    held = F.col("_held_from") <= F.col("day")
    totals = (per_host.groupBy("day", F.col("_host.replica").alias("replica"))
              .agg(F.count(F.lit(1)).alias("hosts"),
                   F.count(F.when(silent, 1)).alias("silent_hosts"),
                   F.count(F.when(held, 1)).alias("held_hosts"),
                   F.coalesce(F.sum("_dirs"), F.lit(0)).cast("bigint").alias("dirs"),
                   F.coalesce(F.sum("_over"), F.lit(0)).cast("bigint").alias("dirs_over_limit"),
                   F.coalesce(F.sum("_kib"), F.lit(0)).cast("bigint").alias("_total_kib")))
    return totals.select("day", "replica", "hosts", "silent_hosts", "held_hosts", "dirs",
                         "dirs_over_limit", int_div("_total_kib", GIB_IN_KIB).alias("backlog_gb"))
