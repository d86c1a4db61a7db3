"""Reports: several checks stacked into one long findings table, one plan each.

Sections are built unsorted: a findings table carries no row order, so the
checks' global sorts (each a range-partitioning shuffle) are left out.

A findings row is ``report, report_date, section_no, check_name, severity,
cells``; ``cells`` holds the check's output columns as text, in the check's
own column order (integers in plain decimal, NULL as '').  Sections are
combined with ``unionByName``, so a report is one Spark plan whose branches
run in parallel; nothing is assembled on the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import as_cell, html_escape
from fleetwatch.operators import holds as H
from fleetwatch.operators import hosts as M
from fleetwatch.operators import pipeline as P
from fleetwatch.operators import storage as S
from fleetwatch.operators.relational import union_all
from fleetwatch.sources.tables import FleetTables, end_of_day

FINDING_COLUMNS = ("report", "report_date", "section_no", "check_name", "severity", "cells")

# Row colour of each severity in the HTML rendering.
SEVERITY_COLOURS = {"ok": "WHITE", "warning": "#FF9900", "critical": "RED"}


def section(df: DataFrame, section_no: int, check_name: str,
            severity_col: str | None = None) -> DataFrame:
    """One check's rows as findings (without report and date).

    ``cells`` holds every output column of the check, in order.  Checks
    without a band get severity ``ok``.
    """
    sev = F.col(severity_col) if severity_col else F.lit("ok")
    return df.select(F.lit(section_no).cast("int").alias("section_no"),
                     F.lit(check_name).alias("check_name"),
                     sev.alias("severity"),
                     F.array(*[as_cell(c) for c in df.columns]).alias("cells"))


def report_findings(sections: Sequence[DataFrame], report: str,
                    report_date: dt.date) -> DataFrame:
    """Stack prepared sections into one findings table for ``report_date``."""
    stacked = union_all(sections)
    return stacked.select(F.lit(report).alias("report"),
                          F.lit(report_date).cast("date").alias("report_date"),
                          "section_no", "check_name", "severity", "cells")


HOST_SECTIONS: tuple[tuple[str, Callable[[FleetTables], DataFrame], str | None], ...] = (
    ("uninstalled_hosts",
     lambda t: M.uninstalled_hosts(t.machines, t.machine_regions, t.installs), None),
    ("held_fetchers", lambda t: H.held_fetchers(t.machines, t.holds), None),
    ("stale_input_dirs", lambda t: P.stale_input_dirs(t.machines, t.input_dirs, ordered=False), "severity"),
    ("unavailable_storage_hosts",
     lambda t: H.unavailable_storage_hosts(t.machines, t.holds, t.heartbeats,
                                          ordered=False), None),
    ("transfer_backlog", lambda t: P.transfer_backlog(t.machines, t.transfer_dirs), None),
    ("outgoing_files_by_replica",
     lambda t: P.outgoing_files_by_replica(t.machines, t.input_dirs), None),
    ("daily_throughput_by_replica",
     lambda t: P.daily_throughput_by_replica(t.machines, t.daily_transfers), None),
)

# Check, mark of its rows, whether they are banded, and its columns.
STORAGE_SECTIONS = (
    ("store_backlog", "in_backlog", True,
     ("ip", "directory", "label", "num_files", "backlog_gb", "replica", "severity")),
    ("nonempty_store_dirs", "in_nonempty", False,
     ("ip", "directory", "label", "num_files", "backlog_gb", "replica")),
    ("store_backlog_for_label", "in_label", False,
     ("ip", "label", "directory", "num_files", "backlog_gb", "max_gb", "replica")),
)


def host_health_findings(tables: FleetTables, report_date: dt.date) -> DataFrame:
    """The host and data-flow report: seven checks as one findings table.

    Sections: 1 uninstalled_hosts, 2 held_fetchers, 3 stale_input_dirs
    (banded), 4 unavailable_storage_hosts, 5 transfer_backlog,
    6 outgoing_files_by_replica, 7 daily_throughput_by_replica.
    """
    parts = [section(make(tables), i, name, sev)
             for i, (name, make, sev) in enumerate(HOST_SECTIONS, start=1)]
    return report_findings(parts, "hosts", report_date)


def _storage_sections(rows: DataFrame) -> DataFrame:
    """One finding for each section that a row of ``reported_store_rows`` belongs to."""
    sections = [F.when(F.col(mark), F.struct(
        F.lit(i).cast("int").alias("section_no"), F.lit(name).alias("check_name"),
        (F.col("severity") if banded else F.lit("ok")).alias("severity"),
        F.array(*map(as_cell, columns)).alias("cells")))
        for i, (name, mark, banded, columns) in enumerate(STORAGE_SECTIONS, start=1)]
    kept = [c for c in rows.columns if c == "report_dates"]
    return rows.select(*kept, F.explode(F.array_compact(F.array(*sections))).alias("_f")).select(*kept, "_f.*")


def storage_backlog_findings(tables: FleetTables, report_date: dt.date) -> DataFrame:
    """The storage backlog report: 1 store_backlog (banded), 2 nonempty_store_dirs,
    3 store_backlog_for_label.  The observations are read and joined once."""
    rows = S.reported_store_rows(S.report_hosts(tables.machines, tables.holds), tables.store_dirs)
    return report_findings([_storage_sections(rows)], "storage", report_date)


def storage_findings_by_day(tables: FleetTables, days: Sequence[dt.date]) -> DataFrame:
    """The storage reports of several days, each from what was timestamped before its end.

    Hosts and holds are small and taken per day; the observations are read
    once and meet the hosts of every day by whose end they were made.  A host
    that is the same on several days meets them once, and ``report_dates``
    lists the reports that hold the finding (a date twice for a host listed twice).
    """
    hosts = []
    for day in days:
        end = end_of_day(day)
        then = replace(tables, until=end)
        hosts.append(S.report_hosts(then.machines, then.holds).withColumn(
            "_day", F.struct(F.lit(day).alias("date"), F.lit(int(end.timestamp())).alias("end"))))
    every_day = union_all(hosts)
    alike = every_day.groupBy(*[c for c in every_day.columns if c != "_day"]).agg(F.collect_list("_day").alias("_days"))
    rows = S.reported_store_rows(alike, replace(tables, until=end_of_day(max(days))).store_dirs)
    made_by = F.filter("_days", lambda day: F.col("observed_at") < day["end"])
    findings = _storage_sections(rows.withColumn("report_dates", F.transform(made_by, lambda day: day["date"]))
                                 .filter(F.size("report_dates") > 0))
    return findings.select(F.lit("storage").alias("report"), *findings.columns)


TROUBLE_SECTIONS = (*HOST_SECTIONS[:5], (
    "store_backlog_current",
    lambda t: S.store_backlog_current(t.machines, t.store_dirs, t.holds, ordered=False), "severity"))


def troubled_hosts(tables: FleetTables) -> DataFrame:
    """Every host that a host or storage check reports, for whoever is on call.

    ``checks`` names the checks, ``findings`` counts all their rows for the
    host, and ``severity`` is the worst of these.  Each check's rows are
    reduced to one per host and severity before they meet.
    """
    severities = F.array(*map(F.lit, SEVERITY_COLOURS))
    counted = []
    for name, make, severity in TROUBLE_SECTIONS:
        level = F.array_position(severities, F.col(severity) if severity else F.lit("ok"))
        counted.append(make(tables).groupBy("ip").agg(F.count(F.lit(1)).alias("findings"), F.max(level).alias("level"))
                       .withColumn("check_name", F.lit(name)))
    per_host = union_all(counted).groupBy("ip").agg(
        F.array_sort(F.collect_set("check_name")).alias("checks"), F.sum("findings").alias("findings"),
        F.max("level").cast("int").alias("level"))
    labels = tables.machines.groupBy("ip").agg(F.min("label").alias("label"))
    return per_host.join(labels, "ip", "left").select(
        "ip", "label", "checks", "findings", F.element_at(severities, F.col("level")).alias("severity"))


def render_html_rows(findings: DataFrame) -> DataFrame:
    """Add ``html``: one coloured table row per finding, every cell escaped."""
    colour = F.coalesce(*[F.when(F.col("severity") == k, F.lit(v))
                          for k, v in SEVERITY_COLOURS.items()], F.lit("WHITE"))
    tds = F.array_join(F.transform("cells", lambda c: F.concat(F.lit("<td>"), html_escape(c),
                                                               F.lit("</td>"))), "")
    html = F.concat(F.lit('<tr bgcolor="'), colour, F.lit('">'), tds, F.lit("</tr>"))
    return findings.withColumn("html", html)


def report_severity_summary(findings: DataFrame) -> DataFrame:
    """Per report section: how many findings fall in each severity."""
    return (findings.groupBy("report", "section_no", "check_name", "severity")
            .agg(F.count(F.lit(1)).alias("findings")))


DIFF_KEYS = ("report", "section_no", "check_name", "severity", "cells")


def report_diff(current: DataFrame, previous: DataFrame, report_date: dt.date,
                previous_date: dt.date) -> DataFrame:
    """Findings new in ``current`` or gone since ``previous``, per report section."""
    keys = list(DIFF_KEYS)
    both = (current.select(*keys, F.array(F.lit(report_date)).alias("report_dates"))
            .unionByName(previous.select(*keys, F.array(F.lit(previous_date)).alias("report_dates"))))
    return changed_findings(both, report_date, previous_date)


def changed_findings(findings: DataFrame, report_date: dt.date, previous_date: dt.date) -> DataFrame:
    """Findings of two dates in one table, reduced to those new or gone on ``report_date``.

    Findings are compared whole (report, section, check, severity and
    cells) as bags: a finding listed three times before and once now gives
    two ``resolved`` rows.  ``change`` is ``new`` or ``resolved``.  The
    dates in ``report_dates`` count +1 / -1.  Most findings stand in both
    reports and cancel out in their own row, so only the others are summed
    per finding in one partially aggregated shuffle; only net differences are
    expanded back into rows.
    """
    def listed(date: dt.date) -> Column:
        return F.size(F.filter("report_dates", lambda day: day == F.lit(date)))

    one_sided = findings.withColumn("_side", listed(report_date) - listed(previous_date)).filter("_side != 0")
    net = one_sided.groupBy(*DIFF_KEYS).agg(F.sum("_side").alias("_net")).filter(F.col("_net") != 0)
    copies = F.explode(F.array_repeat(F.lit(True), F.abs(F.col("_net")).cast("int")))
    return net.select(
        "report", F.lit(previous_date).cast("date").alias("previous_date"),
        F.lit(report_date).cast("date").alias("report_date"), "section_no", "check_name",
        "severity", F.when(F.col("_net") > 0, F.lit("new")).otherwise(F.lit("resolved"))
        .alias("change"), "cells", copies.alias("_copy")).drop("_copy")
