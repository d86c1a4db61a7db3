"""The history of storage backlogs: incidents, their trend, and what past reports said.

These checks follow each directory through time.  The time axis is cut into
days, so a directory that holds a large share of all observations is handled
in many tasks; days are then joined up from one small summary row or a few.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import GIB_IN_KIB, epoch_day, severity_band
from fleetwatch.operators.storage import (BACKLOG_CRITICAL_FROM_GB, BACKLOG_WARN_OVER_GB,
                                          EXCLUDE_DIRS, MIN_BACKLOG_GB, backlog_gb)

DIRECTORY = ["ip", "directory"]
SECONDS_PER_DAY = 86400
# A backlog that grows by less a day is not expected to reach any limit.
LEAST_GROWTH_GB = 0.001


def _merged_runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Successive rows of ``keys`` that are alike in ``over``, made into one.

    ``next_at`` is when the next run starts.  The rows are sorted once; start,
    count and peak are carried along to the last row of each run, so a task
    holds its rows once and not again in hash tables.
    """
    order = Window.partitionBy(*keys).orderBy("started_at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins, ends = (F.coalesce(F.col("over") != beside("over").over(order), F.lit(True)) for beside in (F.lag, F.lead))
    before = (F.col("seen") - F.col("observations")).alias("before")
    return (rows.withColumns({"begins": begins, "ends": ends, "next_at": F.lead("started_at").over(order),
                              "seen": F.sum("observations").over(so_far)})
            # Later starts are larger, so the largest so far belongs to the row's own run.
            .withColumn("start", F.max(F.when(F.col("begins"), F.struct("started_at", before))).over(so_far))
            .withColumn("peak", F.max(F.struct("start", "peak_kib")).over(so_far))
            .filter("ends")
            .select(*keys, "over", "start.started_at", "last_at", "next_at",
                    (F.col("seen") - F.col("start.before")).alias("observations"), "peak.peak_kib"))


def storage_backlog_incidents(store_dirs: DataFrame, exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                              min_gb: int = MIN_BACKLOG_GB) -> DataFrame:
    """When each directory's backlog reached ``min_gb``, how high it rose and when it cleared.

    An incident is a longest run of successive observation times with such a
    backlog; of several sizes at one time the largest counts.  ``cleared_at``
    is the directory's next observation, NULL while the incident is open.
    Runs are found within each day first, then joined up across days.
    """
    day = [*DIRECTORY, "day"]
    # The largest of several sizes at one time comes last.
    next_at = F.lead("started_at").over(Window.partitionBy(*day).orderBy("started_at", "peak_kib"))
    times = (store_dirs.filter(~F.col("directory").isin(*exclude_dirs) & F.col("total_size").isNotNull())
             .select(*DIRECTORY, epoch_day("observed_at").alias("day"), F.col("observed_at").alias("started_at"),
                     F.col("total_size").alias("peak_kib"))
             .withColumn("next_at", next_at).filter("next_at is null or next_at > started_at")
             .withColumns({"last_at": F.col("started_at"), "observations": F.lit(1).cast("long"),
                           "over": backlog_gb("peak_kib") >= min_gb}))
    gb = backlog_gb("peak_kib")
    return _merged_runs(_merged_runs(times, day), DIRECTORY).filter("over").select(
        *DIRECTORY, "started_at", "last_at", F.col("next_at").alias("cleared_at"), "observations",
        gb.alias("peak_gb"), severity_band(gb, BACKLOG_WARN_OVER_GB, BACKLOG_CRITICAL_FROM_GB).alias("severity"))


def storage_backlog_forecast(store_dirs: DataFrame, as_of: dt.datetime, days: int = 7,
                             exclude_dirs: Sequence[str] = EXCLUDE_DIRS,
                             critical_gb: int = BACKLOG_CRITICAL_FROM_GB) -> DataFrame:
    """Each directory's backlog trend before ``as_of``, and the days until it turns critical.

    The trend is the least-squares line through the distinct (time, size)
    points of the last ``days`` days.  Spark's regression aggregates keep
    centred sums and merge them, so close times far from zero lose no
    precision.  ``trend_gb`` is the line's value at ``as_of``.
    """
    end = int(as_of.timestamp())
    points = (store_dirs.filter((F.col("observed_at") >= end - days * SECONDS_PER_DAY)
                                & (F.col("observed_at") < end) & F.col("total_size").isNotNull()
                                & ~F.col("directory").isin(*exclude_dirs))
              .select(*DIRECTORY, "observed_at", "total_size").distinct())
    day = (F.col("observed_at") - end) / SECONDS_PER_DAY
    gb = F.col("total_size") / GIB_IN_KIB
    lines = points.groupBy(*DIRECTORY).agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope(gb, day).alias("gb_per_day"),
        F.regr_intercept(gb, day).alias("trend_gb"),
        (F.min("observed_at") < F.max("observed_at")).alias("is_line"))
    left = F.lit(float(critical_gb)) - F.col("trend_gb")
    return lines.filter("is_line").drop("is_line").withColumn(
        "days_to_critical", F.when(left <= 0, 0.0)
        .when(F.col("gb_per_day") > LEAST_GROWTH_GB, left / F.col("gb_per_day")))


def latest_known(observations: DataFrame, questions: DataFrame, keys: Sequence[str], known_at: str,
                 asked_at: str, state: Column) -> DataFrame:
    """``questions`` with ``known``: the largest ``state`` known at ``asked_at``, NULL if none.

    An as-of join on two times: of the observations with the same ``keys``
    received by ``asked_at``, the one whose ``state`` (a struct that starts
    with the time observed) is largest.  Both sides are put in order of time
    and a running maximum passes over them, so no pairs are formed.  It runs
    within days first; then only the questions and one row a day go on to a
    second one across days.  Besides ``keys`` the two tables share no column.
    """
    at = F.coalesce(known_at, asked_at)
    # Questions without a key have no answer.
    events = (observations.dropna(subset=list(keys))
              .unionByName(questions.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
              # Before columns are added that repeat what others hold.
              .repartition(*keys, F.to_date(at))
              .withColumns({"_at": at, "_day": F.to_date(at), "_state": F.when(F.col("_asked").isNull(), state)}))
    # The default frame takes in all rows of the same instant.
    today, ever = (Window.partitionBy(*keys, *day).orderBy("_at") for day in (["_day"], []))
    return (events.withColumns({"_known": F.max("_state").over(today),
                                "_ends_day": F.lead(F.lit(True)).over(today).isNull()})
            .filter("_asked or _ends_day")
            .select(*questions.columns, "_at", "_asked", F.max("_known").over(ever).alias("known"))
            .filter("_asked").select(*questions.columns, "known"))


def saved_backlog_audit(saved: DataFrame, store_dirs: DataFrame) -> DataFrame:
    """Every line of the saved backlog reports, compared with what was known when it was taken.

    ``saved`` has ``dump_id``, ``row_no``, ``taken_at``, ``ip``, ``directory``
    and ``backlog_gb`` (``dumps.typed_results``).  A report could see the
    observations received by ``taken_at``; the latest observed of these counts.
    """
    lines = saved.select("dump_id", "row_no", "taken_at", *DIRECTORY, F.col("backlog_gb").alias("saved_gb"))
    state = ["observed_at", "received_at", "total_size"]
    seen = latest_known(store_dirs.select(*DIRECTORY, *state), lines, DIRECTORY, "received_at", "taken_at",
                        F.struct(*state))
    observed_gb = backlog_gb("known.total_size")
    outcome = (F.when(F.col("known").isNull(), "unseen")
               .when(observed_gb == F.col("saved_gb"), "same").otherwise("different"))
    return seen.select("dump_id", "row_no", *DIRECTORY, "saved_gb",
                       F.col("known.observed_at").alias("observed_at"), observed_gb.alias("observed_gb"),
                       outcome.alias("outcome"))
