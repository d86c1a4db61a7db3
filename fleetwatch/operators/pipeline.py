"""Checks over processing hosts' inbound, outgoing and transfer directories.

Per-replica totals are pre-aggregated per ip before the host join: the sum
of a host's rows, joined to each of its host rows, equals joining every row
first, but the join then sees one row per host instead of every fact row.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import MB, contains, int_div, severity_band, span_hours
from fleetwatch.operators.relational import first_per_key, present_in, with_machine

FETCH_TAG = "PROC::FETCH"            # download hosts
TRANSFER_LIMIT_BYTES = 50000          # transfer queue backlog limit
STALE_WARN_OVER_HOURS = 10            # severity: warning above this span
STALE_CRITICAL_FROM_HOURS = 20        # severity: critical from this span


def _is_inbound(skip_contains: Sequence[str], skip_exact: Sequence[str],
                skip_suffixes: Sequence[str]) -> Column:
    """Whether files in ``directory`` wait for processing: it matches none of the given names."""
    d = F.col("directory")
    cond = ~d.isin(*skip_exact)
    for s in skip_contains:
        cond = cond & ~d.contains(s)
    for s in skip_suffixes:
        cond = cond & ~d.endswith(s)
    return cond


def stale_input_dirs(machines: DataFrame, input_dirs: DataFrame, tag: str = FETCH_TAG,
                     status: str = "ACTIVE", skip_contains: Sequence[str] = ("/done/",),
                     skip_exact: Sequence[str] = ("/data/logs/",),
                     skip_suffixes: Sequence[str] = ("work/", "index/"),
                     over_mb: int = 500, over_files: int = 250,
                     over_hours: int = 4, ordered: bool = True) -> DataFrame:
    """Inbound directories on active download hosts with a large backlog spanning hours.

    ``size_mb`` and ``span_hours`` truncate toward zero; the span is between
    the oldest and newest file, not against the clock.  One row per (ip,
    directory): the smallest oldest_ts, then the largest latest_ts,
    total_size and num_files, then the smallest label, replica and role.
    Banded on span_hours (warning > 10, critical >= 20), sorted by oldest_ts.
    """
    cond = (((F.col("total_size") >= F.lit((over_mb + 1) * MB)) | (F.col("num_files") > over_files))
            & (span_hours("oldest_ts", "latest_ts") > over_hours)
            & _is_inbound(skip_contains, skip_exact, skip_suffixes))
    rows = input_dirs.select("ip", "directory", "num_files", "total_size",
                             "oldest_ts", "latest_ts").filter(cond)
    hosts = machines.filter((F.col("status") == status) & (F.col("nwtag") == tag))
    joined = with_machine(rows, hosts, ["nwtag", "role", "label", "replica"])
    one = first_per_key(
        joined, ["ip", "directory"],
        [("oldest_ts", "asc"), ("latest_ts", "desc"), ("total_size", "desc"),
         ("num_files", "desc"), ("label", "asc"), ("replica", "asc"), ("role", "asc")])
    hours = span_hours("oldest_ts", "latest_ts")
    out = one.select("ip", "directory", "nwtag", "role", "label", "num_files",
                     int_div("total_size", MB).alias("size_mb"), "replica",
                     hours.alias("span_hours"), "oldest_ts", "latest_ts",
                     severity_band(hours, STALE_WARN_OVER_HOURS, STALE_CRITICAL_FROM_HOURS)
                     .alias("severity"))
    if not ordered:
        return out
    return out.orderBy(F.col("oldest_ts").asc_nulls_last(), F.col("ip").asc_nulls_last(),
                       F.col("directory").asc_nulls_last())


def outgoing_files_by_replica(machines: DataFrame, input_dirs: DataFrame,
                              dir_contains: str = "/fetch/outgoing/") -> DataFrame:
    """Files waiting in outgoing fetch directories, summed per replica."""
    per_ip = (input_dirs.filter(contains("directory", dir_contains))
              .groupBy("ip").agg(F.sum("num_files").alias("num_files")))
    return (with_machine(per_ip, machines, ["replica"])
            .groupBy("replica").agg(F.sum("num_files").alias("num_files")))


def daily_throughput_by_replica(machines: DataFrame, daily_transfers: DataFrame) -> DataFrame:
    """Files received and sent during the previous day, summed per replica."""
    per_ip = (daily_transfers.groupBy("ip")
              .agg(F.sum("num_input_files").alias("in_files"),
                   F.sum("num_output_files").alias("out_files")))
    return (with_machine(per_ip, machines, ["replica"])
            .groupBy("replica")
            .agg(F.sum("in_files").alias("in_files"), F.sum("out_files").alias("out_files")))


def transfer_backlog(machines: DataFrame, transfer_dirs: DataFrame,
                     dir_like: str = "/spool/pull_q/%",
                     over_size: int = TRANSFER_LIMIT_BYTES) -> DataFrame:
    """Transfer queue directories LIKE ``dir_like`` holding more than ``over_size``."""
    rows = transfer_dirs.filter(F.col("directory").like(dir_like) & (F.col("size") > over_size))
    return (with_machine(rows.select("ip", "directory", "size"), machines, ["label", "replica"])
            .select("ip", "directory", "size", "label", "replica"))


def latest_input_dir_rows(input_dirs: DataFrame) -> DataFrame:
    """One whole input_dirs row per (ip, directory): the one with the oldest file."""
    return first_per_key(input_dirs, ["ip", "directory"],
                         [("oldest_ts", "asc"), ("latest_ts", "desc"),
                          ("total_size", "desc"), ("num_files", "desc")],
                         ["ip", "directory", "num_files", "total_size", "oldest_ts", "latest_ts"])


def input_dir_spans(input_dirs: DataFrame) -> DataFrame:
    """Whole hours between oldest and newest file, and size in MB, per row."""
    return input_dirs.select("ip", "directory",
                             span_hours("oldest_ts", "latest_ts").alias("span_hours"),
                             int_div("total_size", MB).alias("size_mb"))


def transfer_queue_by_host(machines_latest: DataFrame, transfer_dirs: DataFrame,
                           limit: int = TRANSFER_LIMIT_BYTES) -> DataFrame:
    """Per known host: distinct queues, total and largest size, rows over the limit."""
    per_ip = (transfer_dirs.groupBy("ip")
              .agg(F.countDistinct("directory").alias("queues"),
                   F.sum("size").alias("total_size"), F.max("size").alias("max_size"),
                   F.count(F.when(F.col("size") > limit, 1)).alias("over_limit")))
    return (with_machine(per_ip, machines_latest, ["label", "replica"])
            .select("ip", "label", "replica", "queues", "total_size", "max_size", "over_limit"))


def input_backlog_by_directory(input_dirs: DataFrame) -> DataFrame:
    """Per inbound directory path: hosts holding it, rows, files and bytes waiting."""
    return (input_dirs.groupBy("directory")
            .agg(F.countDistinct("ip").alias("hosts"), F.count(F.lit(1)).alias("rows"),
                 F.sum("num_files").alias("files"), F.sum("total_size").alias("bytes")))


def throughput_imbalance(machines_latest: DataFrame, daily_transfers: DataFrame,
                         over: int = 100) -> DataFrame:
    """Known hosts whose files received yesterday exceed files sent by over ``over``."""
    per_ip = (daily_transfers.groupBy("ip")
              .agg(F.sum("num_input_files").alias("in_files"),
                   F.sum("num_output_files").alias("out_files"))
              .withColumn("gap", F.col("in_files") - F.col("out_files"))
              .filter(F.col("gap") > over))
    return (with_machine(per_ip, machines_latest, ["label", "replica"])
            .select("ip", "label", "replica", "in_files", "out_files", "gap"))


def input_backlog_age(machines: DataFrame, input_scans: DataFrame, as_of: dt.datetime,
                      tag: str = "PROC::FETCH") -> DataFrame:
    """Hours since the oldest waiting file of each inbound directory on download hosts.

    Judged by the latest scan at or before ``as_of`` (ties by the oldest file,
    then the most files); empty directories are listed with a NULL age, and a
    file dated after ``as_of`` gives a negative one.
    """
    moment = int(as_of.timestamp())
    columns = ["ip", "directory", "observed_at", "num_files", "total_size", "oldest_ts"]
    latest = first_per_key(input_scans.filter(F.col("observed_at") <= moment), ["ip", "directory"],
                           [("observed_at", "desc"), ("oldest_ts", "asc"), ("num_files", "desc"),
                            ("total_size", "desc"), ("latest_ts", "desc")], columns)
    age = F.when(F.col("num_files") == 0, None).otherwise(span_hours("oldest_ts", F.lit(moment)))
    return present_in(latest, machines.filter(F.col("nwtag") == tag)).select(
        *columns, age.cast("bigint").alias("age_hours"))


def stuck_input_files(input_scans: DataFrame, skip_contains: Sequence[str] = ("/done/",),
                      skip_exact: Sequence[str] = ("/data/logs/",),
                      skip_suffixes: Sequence[str] = ("work/", "index/"),
                      over_hours: int = 4) -> DataFrame:
    """Files that scan after scan still found waiting as their directory's oldest.

    Scans of one directory that report the same ``oldest_ts`` saw the same file.
    One row per file seen at two or more times and for more than ``over_hours``
    hours by its last scan.  It was released at the first later scan that found
    the directory empty or a newer oldest file; NULL while there is none.

    That scan is looked for in two steps, so that no file is joined with all later
    scans of its directory: first the day, from one summary row per directory and
    day, then the time within it.
    """
    key = ["ip", "directory"]
    day = lambda time: int_div(time, 86400)
    scans = input_scans.filter(_is_inbound(skip_contains, skip_exact, skip_suffixes)).select(
        *key, "observed_at", "oldest_ts", F.col("num_files").eqNullSafe(0).alias("empty"))
    # One row per scan time and file, however often a scan was stored.
    seen = scans.groupBy(*key, "oldest_ts", "observed_at").agg(
        F.max("empty").alias("empty"), F.max(~F.col("empty")).alias("waiting"))
    waited = span_hours("oldest_ts", "last_scan_at")
    stuck = (seen.filter(F.col("waiting") & F.col("oldest_ts").isNotNull()).groupBy(*key, "oldest_ts")
             .agg(F.min("observed_at").alias("first_scan_at"), F.max("observed_at").alias("last_scan_at"),
                  F.count(F.lit(1)).alias("scans"))
             .filter((F.col("scans") > 1) & (waited > over_hours)))

    changes = seen.groupBy(*key, "observed_at").agg(F.max("empty").alias("empty"), F.max("oldest_ts").alias("newest"))
    days = changes.groupBy(*key, day("observed_at").alias("day")).agg(
        F.max("empty").alias("empty"), F.max("newest").alias("newest"))
    gone = F.col("empty") | (F.col("newest") > F.col("oldest_ts"))
    file = [*key, "oldest_ts"]
    # The day of the last scan counts only from that scan on, so the next matching day is kept too.
    later = (stuck.select(*file, "last_scan_at").join(days, key)
             .filter(gone & (F.col("day") > day("last_scan_at")))
             .groupBy(*file).agg(F.min("day").alias("later_day")))
    searched = stuck.join(later, file, "left").select(
        *file, "last_scan_at", F.explode(F.array(day("last_scan_at"), "later_day")).alias("day"))
    released = (searched.join(changes.withColumn("day", day("observed_at")), [*key, "day"])
                .filter(gone & (F.col("observed_at") > F.col("last_scan_at")))
                .groupBy(*file).agg(F.min("observed_at").alias("released_at")))
    return stuck.join(released, file, "left").select(
        *file, "first_scan_at", "last_scan_at", "scans", waited.cast("bigint").alias("waited_hours"),
        "released_at", severity_band(waited, STALE_WARN_OVER_HOURS, STALE_CRITICAL_FROM_HOURS).alias("severity"))
