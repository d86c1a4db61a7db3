"""Storage backlog checks over ``store_dirs`` (sizes in KiB, times in epoch seconds).

``store_dirs`` is the largest table and one storage host may hold a large
share of it.  The checks therefore filter and reduce it before joining the
host table: thresholds are applied to the raw size (``total_size >= n * 2^20``
reaches the Parquet scan, ``total_size div 2^20 >= n`` would not), and the
current state of a directory is an arg-max aggregate that is computed
partially on the map side before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import (GIB_IN_KIB, contains, epoch_day,
                                          epoch_seconds, format_epoch, int_div,
                                          severity_band)
from fleetwatch.operators.holds import (STORE_HOLD_LABEL_LIKE, TICKETED_REASON_LIKE,
                                        distinct_held_ips, holdable_hosts,
                                        ticketed_database_holds)
from fleetwatch.operators.relational import (absent_from, first_per_key,
                                             present_in, with_machine)

EXCLUDE_DIRS = ("/db/backup/error",)  # error folder left out of backlog checks
BACKLOG_WARN_OVER_GB = 40              # severity: warning above this many GB
BACKLOG_CRITICAL_FROM_GB = 80          # severity: critical from this many GB
MIN_BACKLOG_GB = 20                    # smallest backlog the checks report

# Order that picks a directory's latest observation for snapshots.
SNAPSHOT_ORDER = (("observed_at", "desc"), ("num_files", "desc"),
                  ("total_size", "desc"), ("max_size", "desc"))
# Order used by the current-state backlog check; receipt time breaks ties.
CURRENT_BACKLOG_ORDER = (("observed_at", "desc"), ("received_at", "desc"),
                         ("total_size", "desc"), ("num_files", "desc"),
                         ("max_size", "desc"))

STORE_COLUMNS = ("ip", "directory", "num_files", "total_size", "max_size",
                 "observed_at", "received_at")


def backlog_gb(c: str = "total_size"):
    """Whole GB of a KiB size, truncated; NULL for NULL."""
    return int_div(c, GIB_IN_KIB)


def _min_size_filter(min_gb: int):
    """``total_size div 2^20 >= min_gb`` as a bound on the raw column."""
    if min_gb > 0:
        return F.col("total_size") >= F.lit(min_gb * GIB_IN_KIB)
    return backlog_gb() >= min_gb


def current_store_state(store_dirs: DataFrame,
                        order: Sequence[tuple[str, str]] = SNAPSHOT_ORDER) -> DataFrame:
    """One ``store_dirs`` row per (ip, directory): its latest observation."""
    return first_per_key(store_dirs.select(*STORE_COLUMNS), ["ip", "directory"],
                         list(order), list(STORE_COLUMNS))


def _by_backlog(df: DataFrame, ordered: bool) -> DataFrame:
    if not ordered:
        return df
    return df.orderBy(F.col("backlog_gb").desc_nulls_last(), F.col("ip").asc_nulls_last(),
                      F.col("directory").asc_nulls_last())


def _in_service() -> Column:
    """Whether a host is one whose backlogs are reported, holds aside."""
    return ~contains("label", "SPARE") & (F.col("status") != "INACTIVE")


def _backlog_rows(machines: DataFrame, store_rows: DataFrame, held_ips: DataFrame,
                  exclude_dirs: Sequence[str], min_gb: int, ordered: bool) -> DataFrame:
    rows = (store_rows.select("ip", "directory", "num_files", "total_size")
            .filter(~F.col("directory").isin(*exclude_dirs) & _min_size_filter(min_gb)))
    # Hosts are filtered first, so that the observations are joined once.  Dealing the hosts by
    # label leaves that join free to split a host that holds a large share of the observations.
    hosts = machines.filter(_in_service())
    hosts = absent_from(hosts, held_ips).select("ip", "label", "replica").repartition("label")
    kept = with_machine(rows, hosts, ["label", "replica"])
    gb = backlog_gb()
    return _by_backlog(
        kept.select("ip", "directory", "label", "num_files", gb.alias("backlog_gb"), "replica",
                    severity_band(gb, BACKLOG_WARN_OVER_GB, BACKLOG_CRITICAL_FROM_GB)
                    .alias("severity")), ordered)


def store_backlog(machines: DataFrame, store_dirs: DataFrame, holds: DataFrame,
                  exclude_dirs: Sequence[str] = EXCLUDE_DIRS, min_gb: int = MIN_BACKLOG_GB,
                  hold_label_like: Sequence[str] = STORE_HOLD_LABEL_LIKE,
                  service_regex: str = "^db.*$",
                  hold_reason_like: Sequence[str] = TICKETED_REASON_LIKE,
                  ordered: bool = True) -> DataFrame:
    """Storage backlogs of ``min_gb`` or more on hosts with no known hold.

    Every observation counts.  Directories in ``exclude_dirs`` are skipped;
    spare hosts and hosts with status INACTIVE (or NULL) are dropped; hosts
    with a ticketed database hold (``held_storage_hosts`` with the given
    patterns) are removed.  Banded ok / warning (> 40 GB) / critical (>= 80
    GB) and sorted by backlog descending, then ip and directory.
    """
    held = distinct_held_ips(machines, holds, label_like=hold_label_like,
                             service_regex=service_regex, reason_like=hold_reason_like)
    return _backlog_rows(machines, store_dirs, held, exclude_dirs, min_gb, ordered)


def store_backlog_current(machines: DataFrame, store_dirs: DataFrame, holds: DataFrame,
                          exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                          min_gb: int = MIN_BACKLOG_GB,
                          hold_label_like: Sequence[str] = STORE_HOLD_LABEL_LIKE,
                          service_regex: str = "^db.*$",
                          hold_reason_like: Sequence[str] = TICKETED_REASON_LIKE,
                          ordered: bool = True) -> DataFrame:
    """``store_backlog`` over each directory's latest observation only."""
    latest = current_store_state(store_dirs, CURRENT_BACKLOG_ORDER)
    held = distinct_held_ips(machines, holds, label_like=hold_label_like,
                             service_regex=service_regex, reason_like=hold_reason_like)
    return _backlog_rows(machines, latest, held, exclude_dirs, min_gb, ordered)


def store_backlog_from_state(machines: DataFrame, current_rows: DataFrame,
                             held_ips: DataFrame, exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                             min_gb: int = MIN_BACKLOG_GB, ordered: bool = True) -> DataFrame:
    """The current-state backlog check over maintained tables.

    ``current_rows`` holds one latest observation per directory and
    ``held_ips`` the hosts with a qualifying hold, both kept up to date by
    streams; the same filters and bands as ``store_backlog`` apply.
    """
    return _backlog_rows(machines, current_rows, held_ips.select("ip"), exclude_dirs, min_gb,
                         ordered)


def explained_store_backlog(machines: DataFrame, store_dirs: DataFrame,
                            holds: DataFrame) -> DataFrame:
    """Current backlogs that ``store_backlog_current`` leaves out, with the hold that explains them.

    The same directories, sizes and host conditions apply, on hosts with a
    ticketed database hold.  The hold shown is the host's latest one, ties by
    the smallest reason, action and service.
    """
    details = ["action", "service", "reason", "held_at"]
    ticketed = present_in(ticketed_database_holds(holds), holdable_hosts(machines))
    latest_hold = first_per_key(ticketed, ["ip"], [("held_at", "desc"), ("reason", "asc"),
                                                   ("action", "asc"), ("service", "asc")],
                                ["ip", *details])
    hosts = (machines.filter(_in_service())
             .select("ip", "label", "replica").join(latest_hold, "ip").repartition("label"))
    rows = (current_store_state(store_dirs, CURRENT_BACKLOG_ORDER)
            .filter(~F.col("directory").isin(*EXCLUDE_DIRS) & _min_size_filter(MIN_BACKLOG_GB)))
    gb = backlog_gb()
    return with_machine(rows, hosts, ["label", "replica", *details]).select(
        "ip", "directory", "label", "num_files", gb.alias("backlog_gb"), "replica",
        severity_band(gb, BACKLOG_WARN_OVER_GB, BACKLOG_CRITICAL_FROM_GB).alias("severity"), *details)


def nonempty_store_dirs(machines: DataFrame, store_dirs: DataFrame,
                        exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                        ordered: bool = True) -> DataFrame:
    """Storage directories holding at least one file, largest backlog first."""
    rows = (store_dirs.select("ip", "directory", "num_files", "total_size")
            .filter(~F.col("directory").isin(*exclude_dirs) & (F.col("num_files") > 0)))
    joined = with_machine(rows, machines, ["label", "replica"])
    return _by_backlog(joined.select("ip", "directory", "label", "num_files",
                                     backlog_gb().alias("backlog_gb"), "replica"), ordered)


def store_backlog_for_label(machines: DataFrame, store_dirs: DataFrame,
                            label_like: str = "DB_DLA_%",
                            exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                            min_gb: int = MIN_BACKLOG_GB,
                            ordered: bool = True) -> DataFrame:
    """Backlogs of ``min_gb`` or more on the hosts whose label is LIKE ``label_like``.

    No spare, status or hold filter; ``max_gb`` shows the largest file.
    """
    rows = (store_dirs.select("ip", "directory", "num_files", "total_size", "max_size")
            .filter(~F.col("directory").isin(*exclude_dirs) & _min_size_filter(min_gb)))
    joined = with_machine(rows, machines.filter(F.col("label").like(label_like)),
                          ["label", "replica"])
    return _by_backlog(joined.select("ip", "label", "directory", "num_files",
                                     backlog_gb().alias("backlog_gb"),
                                     backlog_gb("max_size").alias("max_gb"), "replica"),
                       ordered)


def report_hosts(machines: DataFrame, holds: DataFrame, label_like: str = "DB_DLA_%") -> DataFrame:
    """Every host with the storage checks that may report it.

    ``unexplained`` hosts are those of ``store_backlog``, ``of_label`` hosts
    those of ``store_backlog_for_label``.
    """
    held = distinct_held_ips(machines, holds).withColumn("held", F.lit(True))
    return machines.join(held, "ip", "left").select(
        "ip", "label", "replica",
        F.coalesce(_in_service() & F.col("held").isNull(), F.lit(False)).alias("unexplained"),
        F.coalesce(F.col("label").like(label_like), F.lit(False)).alias("of_label"))


def reported_store_rows(hosts: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """The rows of three storage checks from one scan and one join.

    ``hosts`` is ``report_hosts``.  A row comes with its host's columns and
    the marks ``in_backlog``, ``in_nonempty`` and ``in_label``, which tell whether
    ``store_backlog``, ``nonempty_store_dirs`` and ``store_backlog_for_label`` return it.
    """
    large, filled = _min_size_filter(MIN_BACKLOG_GB), F.col("num_files") > 0
    rows = (store_dirs.filter(~F.col("directory").isin(*EXCLUDE_DIRS) & (large | filled))
            .select("ip", "directory", "num_files", "total_size", "max_size", "observed_at"))
    # A task holds its share of the hosts and lets the observations pass, instead of sorting them.
    dealt = hosts.repartition("label").hint("shuffle_hash")
    joined = with_machine(rows, dealt, [c for c in hosts.columns if c != "ip"])
    marks = {"in_backlog": large & F.col("unexplained"), "in_nonempty": filled,
             "in_label": large & F.col("of_label")}
    gb = backlog_gb()
    return joined.withColumns({name: F.coalesce(mark, F.lit(False)) for name, mark in marks.items()}).withColumns({
        "backlog_gb": gb, "max_gb": backlog_gb("max_size"),
        "severity": severity_band(gb, BACKLOG_WARN_OVER_GB, BACKLOG_CRITICAL_FROM_GB)})


def store_snapshot(machines: DataFrame, store_dirs: DataFrame,
                   ordered: bool = True) -> DataFrame:
    """The latest observed state of each storage directory, with its host's replica.

    The latest row per (ip, directory) is found before the host join, which
    shrinks the observations to one row per directory; a host listed twice
    then keeps the smallest replica.  Sorted by num_files descending.
    """
    latest = current_store_state(store_dirs).drop("received_at")
    joined = with_machine(latest, machines, ["replica"])
    cols = ["ip", "observed_at", "directory", "num_files", "total_size", "max_size", "replica"]
    one = first_per_key(joined, ["ip", "directory"],
                        list(SNAPSHOT_ORDER) + [("replica", "asc")], cols)
    if not ordered:
        return one
    return one.orderBy(F.col("num_files").desc_nulls_last(), F.col("ip").asc_nulls_last(),
                       F.col("directory").asc_nulls_last())


def enriched_store_dirs(machines: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """Every storage observation with its host's label, replica and status."""
    joined = with_machine(store_dirs.select(*STORE_COLUMNS), machines,
                          ["label", "replica", "status"])
    return joined.select(*STORE_COLUMNS, "label", "replica", "status")


def store_sizes_scaled(store_dirs: DataFrame) -> DataFrame:
    """Each observation's sizes in whole GB, as the storage checks use them."""
    return store_dirs.select("ip", "directory", "observed_at",
                             backlog_gb().alias("backlog_gb"),
                             backlog_gb("max_size").alias("max_gb"))


def store_receipt_delay(store_dirs: DataFrame) -> DataFrame:
    """Seconds between each observation and its receipt by the collector."""
    received_s = epoch_seconds("received_at")
    return store_dirs.select("ip", "directory", "observed_at",
                             received_s.alias("received_s"),
                             (received_s - F.col("observed_at")).alias("delay_s"))


def formatted_observation_times(store_dirs: DataFrame) -> DataFrame:
    """Report text (``01-Nov-2026 03:05:00 PM``, UTC) of each distinct observation time."""
    times = store_dirs.select("observed_at").distinct()
    return times.select("observed_at", format_epoch("observed_at").alias("shown"))


def backlog_severity_counts(store_dirs: DataFrame) -> DataFrame:
    """Observations per severity band of backlog size (NULL size is ok)."""
    band = severity_band(backlog_gb(), BACKLOG_WARN_OVER_GB, BACKLOG_CRITICAL_FROM_GB)
    return (store_dirs.select(band.alias("severity")).groupBy("severity")
            .agg(F.count(F.lit(1)).alias("rows")))


def late_store_observations(store_dirs: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC day of observation: rows, rows received over an hour late, worst delay."""
    delay = epoch_seconds("received_at") - F.col("observed_at")
    return (store_dirs.select(epoch_day("observed_at").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > late_after_s, 1)).alias("late_rows"),
                 F.max("delay").alias("max_delay_s")))


def store_growth(store_dirs: DataFrame) -> DataFrame:
    """How each directory's backlog changed between its first and last observation.

    Two partial aggregations: the largest size per (ip, directory, instant),
    then per directory the first and last instants with their sizes, taken
    as the min and max of an (instant, size) struct.
    """
    per_instant = (store_dirs.groupBy("ip", "directory", "observed_at")
                   .agg(F.max("total_size").alias("kib")))
    moment = F.struct("observed_at", "kib")
    per_dir = (per_instant.groupBy("ip", "directory")
               .agg(F.min(moment).alias("_first"), F.max(moment).alias("_last"),
                    F.count(F.lit(1)).alias("observations")))
    return per_dir.select(
        "ip", "directory",
        F.col("_first.observed_at").alias("first_at"),
        F.col("_last.observed_at").alias("last_at"),
        "observations",
        F.col("_first.kib").alias("first_kib"),
        F.col("_last.kib").alias("last_kib"),
        (F.col("_last.kib") - F.col("_first.kib")).alias("growth_kib"))


def daily_backlog(store_dirs: DataFrame) -> DataFrame:
    """Per (ip, directory, UTC day of observation): rows, sized rows, smallest and largest KiB."""
    return (store_dirs.select("ip", "directory", epoch_day("observed_at").alias("day"),
                              "total_size")
            .groupBy("ip", "directory", "day")
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.count("total_size").alias("sized"),
                 F.min("total_size").alias("min_kib"),
                 F.max("total_size").alias("max_kib")))


def backlog_trend_from_daily(daily: DataFrame, min_gb: int = MIN_BACKLOG_GB) -> DataFrame:
    """``store_backlog_trend`` rows from ``daily_backlog`` rows (batch or maintained by a stream)."""
    stayed = F.coalesce((F.col("sized") == F.col("observations"))
                        & (F.col("min_kib") >= F.lit(min_gb * GIB_IN_KIB)), F.lit(False))
    per_dir = Window.partitionBy("ip", "directory")
    return (daily.withColumn("stayed_over", stayed)
            .withColumn("days_over", F.sum(F.col("stayed_over").cast("bigint")).over(per_dir))
            .select("ip", "directory", "day", "observations",
                    backlog_gb("min_kib").alias("min_gb"), backlog_gb("max_kib").alias("max_gb"),
                    "stayed_over", "days_over"))


def store_backlog_trend(store_dirs: DataFrame, min_gb: int = MIN_BACKLOG_GB) -> DataFrame:
    """Per storage directory and UTC day of observation: how its backlog moved.

    ``observations`` counts the day's rows, ``min_gb`` and ``max_gb`` are the
    smallest and largest backlog seen (whole GB, NULL sizes skipped), and
    ``stayed_over`` is true when every observation that day has a size of
    at least ``min_gb`` GB.  ``days_over`` is the directory's number of such
    days over the whole span.  The daily rows come from one partial
    aggregate; the per-directory count is a window over one row per day.
    """
    return backlog_trend_from_daily(daily_backlog(store_dirs), min_gb)


def _backlog_per_host(machines_latest: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """Current directories, files and KiB summed per known host, with its attributes.

    Directories are summed before the join, so it moves one row per host.
    """
    per_ip = (current_store_state(store_dirs).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("dirs"), F.sum("num_files").alias("files"),
                   F.sum("total_size").alias("total_kib")))
    return with_machine(per_ip, machines_latest, ["label", "status", "datacenter", "replica"])


def backlog_by_datacenter(machines_latest: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """Current backlog totals per (datacenter, replica).

    ``machines_latest`` is one host row per ip (``latest_machine_rows``).
    """
    return (_backlog_per_host(machines_latest, store_dirs).groupBy("datacenter", "replica")
            .agg(F.count(F.lit(1)).alias("hosts"), F.sum("dirs").alias("dirs"),
                 F.sum("total_kib").alias("total_kib"))
            .withColumn("backlog_gb", int_div("total_kib", GIB_IN_KIB)))


def host_backlog_totals(machines_latest: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """Current total backlog per host, with its label and status."""
    return (_backlog_per_host(machines_latest, store_dirs)
            .withColumn("backlog_gb", int_div("total_kib", GIB_IN_KIB))
            .select("ip", "label", "status", "dirs", "files", "total_kib", "backlog_gb"))


def backlog_quantiles_by_replica(machines: DataFrame, store_dirs: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of current directory backlog (KiB) per replica.

    The current state is ``store_snapshot``'s.  ``percentile_approx`` keeps a
    mergeable sketch per group, so the quantiles are computed partially per
    map task; with ``accuracy`` 10,000 the rank error is at most 0.01% of
    the group size.
    """
    snap = store_snapshot(machines, store_dirs, ordered=False)
    qs = F.percentile_approx("total_size", [0.5, 0.9, 0.99], accuracy)
    return (snap.groupBy("replica")
            .agg(F.count("total_size").alias("dirs"), qs.alias("_q"))
            .select("replica", "dirs", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_backlog_directories(store_dirs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` directories with the largest current backlog, ranked from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    ``k`` rows per task reach the final step.
    """
    latest = current_store_state(store_dirs)
    order = [F.col("total_size").desc_nulls_last(), F.col("ip").asc_nulls_last(),
             F.col("directory").asc_nulls_last()]
    top = latest.select("ip", "directory", "total_size", "observed_at").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ip", "directory", "total_size", "observed_at")
