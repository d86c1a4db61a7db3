"""Ready-to-run checks: each function takes a session and a tables folder.

Every function here opens the fleet tables under ``root`` with their declared
schemas, applies one check with its standard parameters and returns the lazy
result.  Jobs that store results (reports, dated writes, streams) write under
the session's shared checkpoint folder (``spark.checkpoint.dir``) and return
what reading their output back gives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import (availability, feeds, holds, hosts, incidents, pipeline, storage,
                                  summary)
from fleetwatch.plans import jobs, reports
from fleetwatch.session import scratch_path
from fleetwatch.sources import dumps, history
from fleetwatch.sources.schemas import HOST_FACT_TABLES
from fleetwatch.sources.tables import load_fleet_tables as _load_fleet_tables
from fleetwatch.sources.tables import open_tables

REPORT_DATE = dt.date(2026, 12, 1)          # run date of the daily reports
GAP_AS_OF = dt.date(2026, 11, 30)            # last data day the gap job checks
INPUT_AGE_AS_OF = dt.datetime(2026, 11, 30, tzinfo=dt.timezone.utc)
SPAN_FIRST_DAY = dt.date(2026, 11, 1)        # first day of the daily trends
HISTORY_CUT = dt.datetime(2026, 11, 29, tzinfo=dt.timezone.utc)  # later receipts are a load of their own
HEARTBEAT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _output_base(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, so that a later run leaves its result readable."""
    return scratch_path(spark, f"outputs/{name}")


# --- host checks -----------------------------------------------------------

def uninstalled_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.uninstalled_hosts(t.machines, t.machine_regions, t.installs)


def hosts_in_live_regions(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.hosts_in_live_regions(t.machine_regions, t.installs)


def silent_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.silent_hosts(t.machines, t.heartbeats)


def silent_hosts_null_aware(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.silent_hosts_null_aware(t.machines, t.heartbeats)


def latest_machine_rows(spark: SparkSession, root: str) -> DataFrame:
    return hosts.latest_machine_rows(open_tables(spark, root).machines)


def host_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return hosts.host_status_changes(open_tables(spark, root).machines)


def conflicting_machine_rows(spark: SparkSession, root: str) -> DataFrame:
    return hosts.conflicting_machine_rows(open_tables(spark, root).machines)


def install_coverage_by_region(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.install_coverage_by_region(t.machine_regions, t.installs)


def packages_per_host(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.packages_per_host(t.machines, t.installs)


def unknown_host_facts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.unknown_host_facts(t.machines, {n: t.table(n) for n in HOST_FACT_TABLES})


def heartbeat_lag(spark: SparkSession, root: str) -> DataFrame:
    return hosts.heartbeat_lag(open_tables(spark, root).heartbeats)


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    return hosts.heartbeat_gaps(open_tables(spark, root).heartbeats)


def heartbeat_gap_runs(spark: SparkSession, root: str) -> DataFrame:
    return hosts.heartbeat_gap_runs(open_tables(spark, root).heartbeats)


def stale_heartbeat_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return hosts.stale_heartbeat_hosts(hosts.latest_machine_rows(t.machines), t.heartbeats,
                                       HEARTBEAT_AS_OF)


def agent_version_mix(spark: SparkSession, root: str) -> DataFrame:
    return hosts.agent_version_mix(open_tables(spark, root).heartbeats)


def approx_reporting_hosts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return hosts.approx_reporting_hosts_per_hour(open_tables(spark, root).heartbeats)


# --- holds -------------------------------------------------------------------

def held_fetchers(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return holds.held_fetchers(t.machines, t.holds)


def held_storage_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return holds.held_storage_hosts(t.machines, t.holds)


def distinct_held_ips(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return holds.distinct_held_ips(t.machines, t.holds)


def unavailable_storage_hosts(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return holds.unavailable_storage_hosts(t.machines, t.holds, t.heartbeats)


def current_holds(spark: SparkSession, root: str) -> DataFrame:
    return holds.current_holds(open_tables(spark, root).holds)


def hold_durations(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_durations(open_tables(spark, root).holds)


def hold_reason_tickets(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_reason_tickets(open_tables(spark, root).holds)


def hold_reopen_rate(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_reopen_rate(open_tables(spark, root).holds)


def hold_activity_by_service(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_activity_by_service(open_tables(spark, root).holds)


# --- input and transfer directories -----------------------------------------

def stale_input_dirs(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.stale_input_dirs(t.machines, t.input_dirs)


def outgoing_files_by_replica(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.outgoing_files_by_replica(t.machines, t.input_dirs)


def daily_throughput_by_replica(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.daily_throughput_by_replica(t.machines, t.daily_transfers)


def transfer_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.transfer_backlog(t.machines, t.transfer_dirs)


def latest_input_dir_rows(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.latest_input_dir_rows(open_tables(spark, root).input_dirs)


def input_dir_spans(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.input_dir_spans(open_tables(spark, root).input_dirs)


def transfer_queue_by_host(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.transfer_queue_by_host(hosts.latest_machine_rows(t.machines),
                                           t.transfer_dirs)


def input_backlog_by_directory(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.input_backlog_by_directory(open_tables(spark, root).input_dirs)


def throughput_imbalance(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.throughput_imbalance(hosts.latest_machine_rows(t.machines),
                                         t.daily_transfers)


# --- storage -------------------------------------------------------------------

def store_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.store_backlog(t.machines, t.store_dirs, t.holds)


def store_backlog_current(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.store_backlog_current(t.machines, t.store_dirs, t.holds)


def nonempty_store_dirs(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.nonempty_store_dirs(t.machines, t.store_dirs)


def store_backlog_for_label(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.store_backlog_for_label(t.machines, t.store_dirs)


def store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.store_snapshot(t.machines, t.store_dirs)


def enriched_store_dirs(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.enriched_store_dirs(t.machines, t.store_dirs)


def store_sizes_scaled(spark: SparkSession, root: str) -> DataFrame:
    return storage.store_sizes_scaled(open_tables(spark, root).store_dirs)


def store_receipt_delay(spark: SparkSession, root: str) -> DataFrame:
    return storage.store_receipt_delay(open_tables(spark, root).store_dirs)


def formatted_observation_times(spark: SparkSession, root: str) -> DataFrame:
    return storage.formatted_observation_times(open_tables(spark, root).store_dirs)


def backlog_severity_counts(spark: SparkSession, root: str) -> DataFrame:
    return storage.backlog_severity_counts(open_tables(spark, root).store_dirs)


def late_store_observations(spark: SparkSession, root: str) -> DataFrame:
    return storage.late_store_observations(open_tables(spark, root).store_dirs)


def store_growth(spark: SparkSession, root: str) -> DataFrame:
    return storage.store_growth(open_tables(spark, root).store_dirs)


def backlog_by_datacenter(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.backlog_by_datacenter(hosts.latest_machine_rows(t.machines), t.store_dirs)


def host_backlog_totals(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.host_backlog_totals(hosts.latest_machine_rows(t.machines), t.store_dirs)


def backlog_quantiles_by_replica(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.backlog_quantiles_by_replica(t.machines, t.store_dirs)


def store_backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    return storage.store_backlog_trend(open_tables(spark, root).store_dirs)


def top_backlog_directories(spark: SparkSession, root: str) -> DataFrame:
    return storage.top_backlog_directories(open_tables(spark, root).store_dirs)


def replica_health_summary(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return summary.replica_health_summary(t.machines, t.heartbeats, t.holds, t.store_dirs)


def replica_health_trend(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return summary.replica_health_trend(t.machines, t.heartbeats, t.holds, t.store_dirs,
                                        SPAN_FIRST_DAY, GAP_AS_OF)


# --- feeds ---------------------------------------------------------------------

def data_gaps(spark: SparkSession, root: str) -> DataFrame:
    return feeds.data_gaps(open_tables(spark, root).arrivals, as_of=GAP_AS_OF)


def data_gap_original_flags(spark: SparkSession, root: str) -> DataFrame:
    return feeds.data_gaps_with_baseline(open_tables(spark, root).arrivals, as_of=GAP_AS_OF)


def arrival_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.arrival_daily_counts(open_tables(spark, root).arrivals)


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    return feeds.arrival_lateness(open_tables(spark, root).arrivals)


def series_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return feeds.series_activity_span(open_tables(spark, root).arrivals)


def feed_volume_drop(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_volume_drop(open_tables(spark, root).arrivals, GAP_AS_OF)


def report_date_labels(spark: SparkSession, root: str) -> DataFrame:
    return feeds.report_date_labels(open_tables(spark, root).arrivals)


# --- tables, dumps, quality ------------------------------------------------------

def load_fleet_tables(spark: SparkSession, root: str) -> DataFrame:
    return _load_fleet_tables(spark, root)


def validate_fleet_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the validation job (counts, quarantine, clean tables); return the counts."""
    base = _output_base(spark, "validate_fleet_tables")
    jobs.run_validation(spark, root, base, REPORT_DATE)
    return jobs.read_report(spark, base + "/counts", REPORT_DATE).select(
        "table_name", "rule", "bad_rows")


def dump_tokens(spark: SparkSession, root: str) -> DataFrame:
    return dumps.dump_tokens(open_tables(spark, root).result_dumps)


def dump_token_numbers(spark: SparkSession, root: str) -> DataFrame:
    return dumps.dump_token_numbers(open_tables(spark, root).result_dumps)


def parse_result_dumps(spark: SparkSession, root: str) -> DataFrame:
    return dumps.parse_result_dumps(open_tables(spark, root).result_dumps)


# --- reports and dated jobs --------------------------------------------------------

def host_health_report(spark: SparkSession, root: str) -> DataFrame:
    base = _output_base(spark, "host_health_report")
    jobs.run_host_health_report(spark, root, base, REPORT_DATE)
    return jobs.read_report(spark, base, REPORT_DATE).select(*reports.FINDING_COLUMNS)


def storage_backlog_report(spark: SparkSession, root: str) -> DataFrame:
    base = _output_base(spark, "storage_backlog_report")
    jobs.run_storage_backlog_report(spark, root, base, REPORT_DATE)
    return jobs.read_report(spark, base, REPORT_DATE).select(*reports.FINDING_COLUMNS)


def report_diff(spark: SparkSession, root: str) -> DataFrame:
    """Storage findings new or gone between the last two data days.

    Each day's storage report is built from the facts timestamped before
    that day's end, and the two are compared in the same plan.
    """
    return jobs.storage_report_diff(spark, root, GAP_AS_OF)


def render_html_rows(spark: SparkSession, root: str) -> DataFrame:
    findings = reports.storage_backlog_findings(open_tables(spark, root), REPORT_DATE)
    return reports.render_html_rows(findings)


def report_severity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    both = reports.host_health_findings(t, REPORT_DATE).unionByName(
        reports.storage_backlog_findings(t, REPORT_DATE))
    return reports.report_severity_summary(both)


def data_gap_report(spark: SparkSession, root: str) -> DataFrame:
    base = _output_base(spark, "data_gap_report")
    jobs.run_data_gap_report(spark, root, base, GAP_AS_OF)
    rows = jobs.read_dated(spark, base, GAP_AS_OF, column="as_of")
    return rows.select("as_of", "series", "day", "n", "window_total", "kind")


def dated_store_backlog_write(spark: SparkSession, root: str) -> DataFrame:
    base = _output_base(spark, "store_backlog_dated")
    jobs.run_store_backlog_dated(spark, root, base, REPORT_DATE)
    rows = jobs.read_report(spark, base, REPORT_DATE)
    return rows.select("report_date", "ip", "directory", "label", "num_files", "backlog_gb",
                       "replica", "severity")


# --- streams -------------------------------------------------------------------------

def heartbeat_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_to_table(spark, root, streams.heartbeat_hourly)


def store_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_to_table(spark, root, streams.store_state)


def arrival_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_to_table(spark, root, streams.arrival_counts)


def holds_current_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_to_table(spark, root, streams.holds_current)


def store_backlog_trend_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_backlog_trend_stream(spark, root)


def store_backlog_stream(spark: SparkSession, root: str) -> DataFrame:
    from fleetwatch.streaming import streams
    return streams.run_store_backlog_stream(spark, root)


def explained_store_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return storage.explained_store_backlog(t.machines, t.store_dirs, t.holds)


def input_backlog_age(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return pipeline.input_backlog_age(t.machines, t.input_scans, INPUT_AGE_AS_OF)


def stuck_input_files(spark: SparkSession, root: str) -> DataFrame:
    return pipeline.stuck_input_files(open_tables(spark, root).input_scans)


# --- history -------------------------------------------------------------------------

def storage_backlog_incidents(spark: SparkSession, root: str) -> DataFrame:
    return incidents.storage_backlog_incidents(open_tables(spark, root).store_dirs)


def storage_backlog_forecast(spark: SparkSession, root: str) -> DataFrame:
    return incidents.storage_backlog_forecast(open_tables(spark, root).store_dirs, HEARTBEAT_AS_OF)


def saved_backlog_audit(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return incidents.saved_backlog_audit(dumps.saved_backlog_lines(t.result_dumps), t.store_dirs)


def saved_results_import(spark: SparkSession, root: str) -> DataFrame:
    """Import the archive of saved results into one table per check; return all of them together."""
    base = _output_base(spark, "saved_results")
    jobs.import_saved_results(spark, root, base)
    return jobs.read_saved_results(spark, base)


def store_history_load(spark: SparkSession, root: str) -> DataFrame:
    """File the storage observations by day, in two loads.

    Observations received from ``HISTORY_CUT`` on join days that the first load filed.
    """
    base = _output_base(spark, "store_history")
    rows = open_tables(spark, root).store_dirs
    in_time = F.col("received_at") < F.lit(HISTORY_CUT)
    history.load_history(spark, base, rows.filter(in_time))
    history.load_history(spark, base, rows.filter(~in_time))
    return history.read_history(spark, base)


def region_availability(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return availability.region_availability(t.machine_regions, t.heartbeats, HEARTBEAT_AS_OF)


def unexplained_silent_hours(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return availability.unexplained_silent_hours(t.machines, t.heartbeats, t.holds, HEARTBEAT_AS_OF)


def reporting_hosts_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store one sketch of reporting hosts per day, then answer every period from these."""
    base = _output_base(spark, "reporting_hosts")
    jobs.store_host_sketches(spark, root, base, REPORT_DATE)
    return availability.reporting_hosts_by_period(jobs.read_host_sketches(spark, base), SPAN_FIRST_DAY, GAP_AS_OF)


def troubled_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.troubled_hosts(open_tables(spark, root))
