"""The command line writes what the jobs compute."""

from __future__ import annotations

import datetime as dt
import os

from fleetwatch.plans import cli, runs
from fleetwatch.sources.schemas import SCHEMAS
from fleetwatch.streaming import streams
from tests.rows import T0, hold


def test_stream_command_drains_and_resumes(spark, scratch):
    src = f"{scratch}/src"
    args = ["stream", "holds_current", "--tables", src, "--table", f"{scratch}/table",
            "--checkpoint", f"{scratch}/ckpt", "--once"]
    spark.createDataFrame([hold("h1", "suspend", "db", "TICKET-1", T0)], SCHEMAS["holds"]) \
        .write.mode("append").parquet(f"{src}/holds")
    assert cli.main(args) == 0
    later = T0 + dt.timedelta(hours=1)
    spark.createDataFrame([hold("h1", "resume", "db", None, later)], SCHEMAS["holds"]) \
        .write.mode("append").parquet(f"{src}/holds")
    assert cli.main(args) == 0
    table = streams.read_stream_table(spark, streams.holds_current, src, f"{scratch}/table")
    assert [(r.ip, r.action, r.held) for r in table.collect()] == [("h1", "resume", False)]


def test_backlog_stream_command_equals_the_batch_check(spark, sf0001, scratch):
    assert cli.main(["stream-backlog", "--tables", sf0001, "--base", f"{scratch}/base",
                     "--out", f"{scratch}/out", "--files-per-trigger", "1"]) == 0
    want = runs.store_backlog_current(spark, sf0001)
    got = spark.read.parquet(f"{scratch}/out").select(*want.columns)
    assert got.count() and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
