"""Reading tables with their declared schemas."""

from __future__ import annotations

import pytest

from fleetwatch.plans import runs
from fleetwatch.sources.tables import SchemaMismatch, read_table


def test_load_counts_every_row(spark, sf0001):
    got = {r.table_name: (r.rows, r.columns) for r in runs.load_fleet_tables(spark, sf0001).collect()}
    assert got["store_dirs"][1] == 7 and got["machines"][1] == 8
    assert got["store_dirs"][0] == spark.read.parquet(f"{sf0001}/store_dirs.parquet").count()


def test_missing_or_mistyped_column_fails(spark, scratch):
    spark.createDataFrame([("h1", "x")], "ip string, regionx string").write.parquet(
        f"{scratch}/machine_regions.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "machine_regions")
    spark.createDataFrame([("h1", "p", 5)], "ip string, package string, installed_at int").write.parquet(
        f"{scratch}/installs.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "installs")


def test_narrow_integers_are_widened(spark, scratch):
    spark.createDataFrame([("h1", 3, 4)], "ip string, num_input_files int, num_output_files int").write.parquet(
        f"{scratch}/daily_transfers.parquet")
    df = read_table(spark, scratch, "daily_transfers")
    assert dict(df.dtypes)["num_input_files"] == "bigint"
