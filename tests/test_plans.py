"""Plan shape: no Python UDFs or cartesian products, and filters reach the scan."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from fleetwatch.plans import runs
from fleetwatch.plans.reports import report_diff, storage_backlog_findings, storage_findings_by_day
from fleetwatch.sources.tables import end_of_day, open_tables

BATCH_CHECKS = [
    "uninstalled_hosts", "held_fetchers", "stale_input_dirs", "outgoing_files_by_replica",
    "daily_throughput_by_replica", "transfer_backlog", "unavailable_storage_hosts",
    "store_backlog", "nonempty_store_dirs", "store_backlog_for_label", "store_snapshot",
    "data_gaps", "store_backlog_current", "silent_hosts", "silent_hosts_null_aware",
    "hold_durations", "current_holds", "store_growth", "backlog_by_datacenter",
    "parse_result_dumps", "validate_fleet_tables", "render_html_rows", "data_gap_original_flags",
    "store_backlog_trend", "hold_reason_tickets", "feed_volume_drop", "host_status_changes",
    "report_diff", "replica_health_summary", "heartbeat_gaps", "unknown_host_facts",
    "hold_reopen_rate", "replica_health_trend", "heartbeat_gap_runs",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_CHECKS)
def test_no_python_udf_or_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(runs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in text, node


def test_backlog_size_bound_is_pushed_to_parquet(spark, sf0001):
    text = plan_text(runs.store_backlog(spark, sf0001))
    assert "GreaterThanOrEqual(total_size,20971520)" in text


@pytest.mark.parametrize("name", ["render_html_rows", "report_diff"])
def test_storage_reports_read_observations_once(spark, sf0001, name):
    text = plan_text(getattr(runs, name)(spark, sf0001))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "store_dirs" in line]
    assert len(scans) == 1


def test_current_state_is_partially_aggregated(spark, sf0001):
    text = plan_text(runs.store_snapshot(spark, sf0001))
    assert "partial_min" in text


def test_incidents_keep_no_hash_tables(spark, sf0001):
    assert "HashAggregate" not in plan_text(runs.storage_backlog_incidents(spark, sf0001))


def test_findings_of_several_days_are_one_row_each(spark, sf0001):
    days = [dt.date(2026, 11, 29), dt.date(2026, 11, 30)]
    found = storage_findings_by_day(open_tables(spark, sf0001), days)
    assert found.filter(F.size("report_dates") == 2).count() > found.count() / 2
    listed = found.withColumn("report_date", F.explode("report_dates"))
    for day in days:
        want = storage_backlog_findings(open_tables(spark, sf0001, until=end_of_day(day)), day)
        have = listed.filter(F.col("report_date") == F.lit(day)).select(want.columns)
        assert have.exceptAll(want).count() == 0 and want.exceptAll(have).count() == 0


def test_report_diff_counts_copies_both_ways(spark):
    schema = "report string, section_no int, check_name string, severity string, cells array<string>"
    before = spark.createDataFrame(
        [("storage", 1, "store_backlog", "warning", ["h1", "41"])] * 3
        + [("storage", 2, "nonempty_store_dirs", "ok", ["h2", ""])], schema)
    now = spark.createDataFrame(
        [("storage", 1, "store_backlog", "warning", ["h1", "41"]),
         ("storage", 1, "store_backlog", "critical", ["h1", "80"]),
         ("storage", 2, "nonempty_store_dirs", "ok", ["h2", ""])], schema)
    d0, d1 = dt.date(2026, 11, 29), dt.date(2026, 11, 30)
    out = report_diff(now, before, d1, d0)
    assert out.columns == ["report", "previous_date", "report_date", "section_no", "check_name",
                           "severity", "change", "cells"]
    got = sorted((r.section_no, r.severity, r.change, tuple(r.cells), r.previous_date, r.report_date)
                 for r in out.collect())
    assert got == [(1, "critical", "new", ("h1", "80"), d0, d1),
                   (1, "warning", "resolved", ("h1", "41"), d0, d1),
                   (1, "warning", "resolved", ("h1", "41"), d0, d1)]


def test_tables_until_keep_earlier_facts_only(spark, sf0001):
    cut = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
    full, early = open_tables(spark, sf0001), open_tables(spark, sf0001, until=cut)
    assert early.store_dirs.filter(F.col("observed_at") >= int(cut.timestamp())).count() == 0
    assert 0 < early.store_dirs.count() < full.store_dirs.count()
    assert early.holds.filter(F.col("held_at") >= F.lit(cut)).count() == 0
    assert early.input_dirs.count() == full.input_dirs.count()      # no event time
    text = plan_text(early.store_dirs)
    assert "LessThan(observed_at," in text


@pytest.mark.parametrize("name,chunk", [("hold_durations", "_nm_chunk"),
                                        ("host_status_changes", "_pv_chunk")])
def test_sequence_windows_are_split_by_time_chunk(spark, sf0001, name, chunk):
    """Every window over a host or host service is per time chunk, or runs over its chunk rows."""
    text = plan_text(getattr(runs, name)(spark, sf0001))
    windows = [line for line in text.splitlines() if "windowspecdefinition(ip" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert chunk in spec.split("specifiedwindowframe", 1)[0], line
