"""Small hand-built tables with the declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 20, 12, 0, 0, tzinfo=UTC)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def host(ip, label="DB_VD_N0000001", datacenter="dc1", replica="r0", status="ACTIVE",
         role="Storage", nwtag="DB::STORE", synced_at=T0):
    return (ip, label, datacenter, replica, status, role, nwtag, synced_at)


def store(ip, directory="/db/in/0", num_files=1, total_size=0, max_size=0,
          observed_at=1_795_000_000, received_at=T0):
    return (ip, directory, num_files, total_size, max_size, observed_at, received_at)


def hold(ip, action="suspend", service="db", reason="TICKET-1", held_at=T0):
    return (ip, action, service, reason, held_at)
