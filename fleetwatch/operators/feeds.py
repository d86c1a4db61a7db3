"""Feed arrival checks: daily counts, lateness, activity spans and data gaps.

``data_gaps`` aggregates arrivals to (series, day) counts first, then builds
each series' calendar with ``explode(sequence())`` - a generator on one row
per series, not a join - so the work is one partial aggregate, one join on
(series, day) and a 15-row window per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.columns import format_report_date, glob_to_regex, seconds_between

GAP_GLOB = "ma.*.*"   # series the gap job watches
GAP_DAYS = 15          # window length in days, ending at the as-of date
GAP_DROP_PCT = 25      # a day is low when this many percent under the window mean


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def series_matching(arrivals: DataFrame, glob: str) -> F.Column:
    return F.col("series").rlike(glob_to_regex(glob))


def daily_counts_window(arrivals: DataFrame, glob: str, as_of: dt.date, days: int) -> DataFrame:
    """Every watched series with each of its ``days`` calendar days and row count ``n``."""
    start = as_of - dt.timedelta(days=days - 1)
    watched = arrivals.filter(series_matching(arrivals, glob))
    series = (watched.filter(F.col("day") <= F.lit(as_of)).select("series").distinct())
    counts = (watched.filter((F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(as_of)))
              .groupBy("series", "day").agg(F.count(F.lit(1)).alias("n")))
    calendar = series.select("series", F.explode(F.sequence(F.lit(start), F.lit(as_of)))
                             .alias("day"))
    return (calendar.join(counts, ["series", "day"], "left")
            .select("series", "day", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def data_gaps(arrivals: DataFrame, glob: str = GAP_GLOB,
              as_of: dt.date | str = dt.date(2026, 11, 30),
              days: int = GAP_DAYS, drop_pct: int = GAP_DROP_PCT) -> DataFrame:
    """Days in the last ``days`` on which a series got no files or markedly fewer.

    A series is watched when it matches ``glob`` (``*`` is any run of
    characters, everything else literal and case-sensitive) and has a row on
    or before ``as_of``.  ``missing``: no rows that day.  ``low``: more than
    ``drop_pct`` percent under the series' mean over the window, that is
    ``n * days * 100 < window_total * (100 - drop_pct)``.
    """
    as_of = _as_date(as_of)
    daily = daily_counts_window(arrivals, glob, as_of, days)
    total = F.sum("n").over(Window.partitionBy("series"))
    flagged = daily.withColumn("window_total", total.cast("bigint")).withColumn(
        "kind",
        F.when(F.col("n") == 0, F.lit("missing"))
         .when(F.col("n") * (days * 100) < F.col("window_total") * (100 - drop_pct),
               F.lit("low")))
    return flagged.filter(F.col("kind").isNotNull()).select(
        "series", "day", "n", "window_total", "kind")


def data_gaps_with_baseline(arrivals: DataFrame, glob: str = GAP_GLOB,
                            as_of: dt.date | str = dt.date(2026, 11, 30),
                            days: int = GAP_DAYS, drop_pct: int = 15,
                            limit: int | None = None) -> DataFrame:
    """The gap job with a baseline period, a percentage threshold and a limit.

    Each watched series gets a baseline: its mean daily count over the
    ``days`` days before the window (absent days count as 0).  A window day
    is ``missing`` when it has no rows but the baseline does, and ``low``
    when it is more than ``drop_pct`` percent under the baseline, that is
    ``n * baseline_days * 100 < baseline_total * (100 - drop_pct)``.  The
    series are ranked from 1 by flagged days (ties by the largest total
    shortfall, then the series name).  Every flagged day is returned, or with
    ``limit`` those of the first ``limit`` series.
    """
    as_of = _as_date(as_of)
    window = daily_counts_window(arrivals, glob, as_of, days)
    base_end = as_of - dt.timedelta(days=days)
    base_start = base_end - dt.timedelta(days=days - 1)
    baseline = (arrivals.filter(series_matching(arrivals, glob)
                                & (F.col("day") >= F.lit(base_start))
                                & (F.col("day") <= F.lit(base_end)))
                .groupBy("series").agg(F.count(F.lit(1)).alias("baseline_total")))
    joined = (window.join(baseline, "series", "left")
              .withColumn("baseline_total", F.coalesce("baseline_total", F.lit(0)).cast("bigint")))
    kind = (F.when((F.col("n") == 0) & (F.col("baseline_total") > 0), F.lit("missing"))
            .when(F.col("n") * (days * 100) < F.col("baseline_total") * (100 - drop_pct),
                  F.lit("low")))
    shortfall = F.greatest(F.col("baseline_total") - F.col("n") * days, F.lit(0))
    flagged = (joined.withColumn("kind", kind).filter(F.col("kind").isNotNull())
               .withColumn("shortfall_x_days", shortfall.cast("bigint")))
    per_series = (flagged.groupBy("series")
                  .agg(F.count(F.lit(1)).alias("flagged_days"),
                       F.sum("shortfall_x_days").alias("total_shortfall")))
    order = [F.col("flagged_days").desc(), F.col("total_shortfall").desc(), F.col("series").asc()]
    top = per_series if limit is None else per_series.orderBy(*order).limit(limit)
    ranked = top.withColumn("series_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (flagged.join(ranked.select("series", "series_rank", "flagged_days"), "series")
            .select("series_rank", "series", "day", "n",
                    F.col("baseline_total"), F.lit(days).cast("int").alias("baseline_days"),
                    "flagged_days", "kind"))


def arrival_daily_counts(arrivals: DataFrame) -> DataFrame:
    """Files and bytes received per (series, data day)."""
    return (arrivals.groupBy("series", "day")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes")))


def arrival_lateness(arrivals: DataFrame) -> DataFrame:
    """Per data day: files, files arriving after the following day, worst lag."""
    midnight = F.col("day").cast("timestamp")
    late = F.col("arrived_at") >= F.date_add(F.col("day"), 2).cast("timestamp")
    return (arrivals.groupBy("day")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count(F.when(late, 1)).alias("late_files"),
                 F.max(seconds_between(midnight, F.col("arrived_at"))).alias("max_lag_s")))


def series_activity_span(arrivals: DataFrame) -> DataFrame:
    """First and last data day of each series, active days and files."""
    return (arrivals.groupBy("series")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.countDistinct("day").alias("active_days"),
                 F.count(F.lit(1)).alias("files")))


def report_date_labels(arrivals: DataFrame) -> DataFrame:
    """The subject (``01 Nov 2026``) and file (``2026-11-01``) labels of each data day."""
    days = arrivals.select("day").distinct()
    return days.select("day", format_report_date("day", "subject").alias("subject"),
                       format_report_date("day", "file").alias("file_label"))


def feed_volume_drop(arrivals: DataFrame, as_of: dt.date | str = dt.date(2026, 11, 30),
                     drop_pct: int = 50, lookback_days: int = 7) -> DataFrame:
    """Days on which a series' bytes fall more than ``drop_pct`` percent under its recent median.

    Bytes are summed per (series, data day), NULL sizes skipped.  Each
    series gets a calendar from its first data day to ``as_of``, days without
    files holding 0 bytes, so a feed that stops is reported too.  A day is reported when it has
    ``lookback_days`` calendar days before it in the series and
    ``bytes * 100 < prior_median * (100 - drop_pct)``, where
    ``prior_median`` is the exact median of the previous ``lookback_days``
    days (odd by default, so it is one of them).  The window runs over one
    row per series and day, whatever the series' volume.
    """
    daily = (arrivals.groupBy("series", "day")
             .agg(F.coalesce(F.sum("file_bytes"), F.lit(0)).cast("bigint").alias("bytes")))
    last = F.lit(_as_date(as_of))
    span = (daily.filter(F.col("day") <= last).groupBy("series").agg(F.min("day").alias("_first")))
    calendar = span.select("series", "_first", F.explode(F.sequence("_first", last)).alias("day"))
    filled = (calendar.join(daily, ["series", "day"], "left")
              .withColumn("bytes", F.coalesce("bytes", F.lit(0)).cast("bigint")))
    prior = (Window.partitionBy("series").orderBy(F.unix_date("day"))
             .rangeBetween(-lookback_days, -1))
    # The frame holds at most lookback_days values, so the median is read
    # off the sorted frame (Spark's median does not take a window frame).
    week = F.array_sort(F.collect_list("bytes").over(prior))
    n = F.size(week)
    median = (F.element_at(week, F.floor((n - 1) / 2).cast("int") + 1)
              + F.element_at(week, F.floor(n / 2).cast("int") + 1)) / 2
    scored = (filled.withColumn("prior_median", median)
              .filter(F.datediff("day", "_first") >= lookback_days))
    dropped = F.col("bytes") * 100 < F.col("prior_median") * (100 - drop_pct)
    return scored.filter(dropped).select("series", "day", "bytes",
                                         F.col("prior_median").cast("bigint").alias("prior_median"))
