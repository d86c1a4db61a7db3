"""Declared schemas of the raw fleet tables.

Columns are addressed by name everywhere; these types are what every check
assumes.  Sizes in ``store_dirs`` are KiB, sizes in ``input_dirs`` and
``transfer_dirs`` are bytes, ``*_ts`` and ``observed_at`` are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, LongType, StringType, StructField,
                               StructType, TimestampType)

S, L, T, D = StringType(), LongType(), TimestampType(), DateType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # One row per host sync; an ip can appear more than once.
    "machines": _schema(("ip", S), ("label", S), ("datacenter", S), ("replica", S),
                        ("status", S), ("role", S), ("nwtag", S), ("synced_at", T)),
    # Host to physical region.
    "machine_regions": _schema(("ip", S), ("region", S)),
    # One row per package installed on a host.
    "installs": _schema(("ip", S), ("package", S), ("installed_at", T)),
    # Agent reports of hosts that are up.
    "heartbeats": _schema(("ip", S), ("seen_at", T), ("received_at", T),
                          ("agent_version", S)),
    # Operator actions (suspend, stop, resume) on a host's service.
    "holds": _schema(("ip", S), ("action", S), ("service", S), ("reason", S),
                     ("held_at", T)),
    # Inbound directories on processing hosts; (ip, directory) repeats.
    "input_dirs": _schema(("ip", S), ("directory", S), ("num_files", L),
                          ("total_size", L), ("oldest_ts", L), ("latest_ts", L)),
    # File counters for the previous day.
    "daily_transfers": _schema(("ip", S), ("num_input_files", L),
                               ("num_output_files", L)),
    # Transfer queue directories.
    "transfer_dirs": _schema(("ip", S), ("directory", S), ("size", L)),
    # Repeated observations of storage-host directories (sizes in KiB).
    "store_dirs": _schema(("ip", S), ("directory", S), ("num_files", L),
                          ("total_size", L), ("max_size", L), ("observed_at", L),
                          ("received_at", T)),
    # One row per data file that arrived for a feed series.
    "arrivals": _schema(("series", S), ("day", D), ("arrived_at", T),
                        ("file_bytes", L)),
    # Saved text results of earlier check runs.
    "result_dumps": _schema(("dump_id", L), ("check_name", S), ("taken_at", T),
                            ("text", S)),
}

FLEET_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Scans of inbound directories, kept apart from the tables that are loaded and validated as a set.
SCHEMAS["input_scans"] = _schema(("ip", S), ("directory", S), ("observed_at", L), ("num_files", L),
                                 ("total_size", L), ("oldest_ts", L), ("latest_ts", L))

# Tables with an ip column that refers to the host table.
HOST_FACT_TABLES: tuple[str, ...] = (
    "machine_regions", "installs", "heartbeats", "holds", "input_dirs",
    "daily_transfers", "transfer_dirs", "store_dirs",
)

# The event time of each table that has one: when a row's fact happened.
# Reading the tables "as of" a moment keeps only rows whose event time is
# before it (``store_dirs.observed_at`` is epoch seconds).
EVENT_TIME_COLUMNS: dict[str, str] = {
    "machines": "synced_at",
    "installs": "installed_at",
    "heartbeats": "seen_at",
    "holds": "held_at",
    "store_dirs": "observed_at",
    "input_scans": "observed_at",
    "arrivals": "arrived_at",
    "result_dumps": "taken_at",
}

# Columns that saved text results of the checks may have.
SAVED_RESULT_SCHEMA = _schema(
    *((name, S) for name in ("ip", "directory", "action", "service", "label", "replica", "role", "status",
                             "nwtag", "reason")), ("num_files", L), ("backlog_gb", L))
