"""Streams: a restart resumes without loss or double counting, late rows fold in,
and the maintained tables equal the batch answers over the same rows."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from pyspark.sql import functions as F

from fleetwatch.operators import holds as hold_ops
from fleetwatch.operators import storage
from fleetwatch.operators.relational import first_per_key
from fleetwatch.sources.schemas import SCHEMAS
from fleetwatch.sources.tables import open_tables
from fleetwatch.streaming import streams
from fleetwatch.streaming.upsert import compact
from tests.rows import T0, hold, host, store

H = dt.timedelta(hours=1)


def _append(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{root}/{name}")


def _drain(spark, spec, root, base):
    q = streams.start_stream(spark, spec, root, f"{base}/table", f"{base}/ckpt")
    q.awaitTermination()
    return streams.read_stream_table(spark, spec, root, f"{base}/table")


def _bag(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_store_state_restart_and_older_rows(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    first = [store("h1", observed_at=100, num_files=5), store("h1", "/db/in/1", observed_at=100),
             store("h2", observed_at=50, total_size=None)]
    _append(spark, root, "store_dirs", first)
    _drain(spark, streams.store_state, root, base)
    # Second file: an older observation (must not win), a newer one, a repeat, a tie.
    second = [store("h1", observed_at=90, num_files=99), store("h1", "/db/in/1", observed_at=200),
              store("h2", observed_at=50, total_size=None), store("h2", observed_at=50, total_size=7)]
    _append(spark, root, "store_dirs", second)
    got = _drain(spark, streams.store_state, root, base)
    rows = spark.createDataFrame(first + second, SCHEMAS["store_dirs"])
    want = first_per_key(rows, ["ip", "directory"], list(streams.STORE_STATE_ORDER))
    cols = list(SCHEMAS["store_dirs"].fieldNames())
    assert _bag(got, cols) == _bag(want, cols)
    assert {r.observed_at for r in got.filter("ip = 'h1' AND directory = '/db/in/0'").collect()} == {100}


def test_heartbeat_hours_count_repeats_once(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    a = [("h1", T0, T0 + H, "4.2.0"), ("h1", T0 + dt.timedelta(minutes=10), T0 + H, "4.2.0")]
    _append(spark, root, "heartbeats", a)
    _drain(spark, streams.heartbeat_hourly, root, base)
    # Repeats of rows already seen, one report 5 hours late, one new hour.
    b = [("h1", T0, T0 + H, "4.2.0"), ("h1", T0 + dt.timedelta(minutes=20), T0 + 5 * H, "4.2.0"),
         ("h2", T0 + 3 * H, T0 + 3 * H, "4.2.1")]
    _append(spark, root, "heartbeats", b)
    got = _drain(spark, streams.heartbeat_hourly, root, base)
    assert _bag(got.select("ip", F.unix_micros("hour").alias("h"), "beats"), ["ip", "h", "beats"]) == [
        ("h1", int(T0.timestamp()) * 1_000_000, 3),
        ("h2", int((T0 + 3 * H).timestamp()) * 1_000_000, 1)]


def test_arrival_counts_fold_in_late_files(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    d = dt.date(2026, 11, 20)
    _append(spark, root, "arrivals", [("ma.web.1", d, T0, 10), ("ma.web.1", d, T0, None)])
    _drain(spark, streams.arrival_counts, root, base)
    late = [("ma.web.1", d, T0 + 96 * H, 5), ("ma.web.1", d + dt.timedelta(days=4), T0 + 96 * H, None)]
    _append(spark, root, "arrivals", late)
    got = _drain(spark, streams.arrival_counts, root, base)
    assert _bag(got, ["series", "day", "files", "bytes"]) == [
        ("ma.web.1", d, 3, 15), ("ma.web.1", d + dt.timedelta(days=4), 1, None)]


def test_current_holds_in_any_arrival_order(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    late_first = [hold("h1", "resume", "db", None, T0 + 2 * H)]
    early_later = [hold("h1", "suspend", "db", "TICKET-1", T0), hold("h1", "stop", "db", "x", T0 + 2 * H)]
    _append(spark, root, "holds", late_first)
    _drain(spark, streams.holds_current, root, base)
    _append(spark, root, "holds", early_later)
    got = _drain(spark, streams.holds_current, root, base)
    want = hold_ops.current_holds(spark.createDataFrame(late_first + early_later, SCHEMAS["holds"]))
    cols = ["ip", "service", "action", "reason", "held"]
    assert _bag(got, cols) == _bag(want, cols) == [("h1", "db", "resume", None, False)]


def test_store_backlog_stream_replaces_rows_and_drops_held_hosts(spark, scratch):
    gib = 1024 * 1024
    root, base = f"{scratch}/src", f"{scratch}/run"
    _append(spark, root, "machines", [host("h1"), host("h2")])
    _append(spark, root, "store_dirs", [store("h1", total_size=30 * gib, observed_at=100),
                                        store("h2", total_size=50 * gib, observed_at=100)])
    _append(spark, root, "holds", [hold("h1", action="resume", reason="TICKET-1")])
    first = streams.run_store_backlog_stream(spark, root, base)
    assert _bag(first, ["ip", "directory", "backlog_gb", "severity"]) == [
        ("h1", "/db/in/0", 30, "ok"), ("h2", "/db/in/0", 50, "warning")]
    # Later files: a newer, smaller observation; an older, larger one that must not win;
    # a new directory; and a ticketed hold on h2.  The second run resumes from the checkpoints.
    _append(spark, root, "store_dirs", [store("h1", total_size=10 * gib, observed_at=200),
                                        store("h1", total_size=99 * gib, observed_at=50),
                                        store("h1", "/db/in/1", total_size=90 * gib, observed_at=150)])
    _append(spark, root, "holds", [hold("h2", action="suspend", reason="TICKET-2")])
    second = streams.run_store_backlog_stream(spark, root, base)
    assert _bag(second, ["ip", "directory", "backlog_gb", "severity"]) == [
        ("h1", "/db/in/1", 90, "critical")]
    t = open_tables(spark, root)
    batch = storage.store_backlog_current(t.machines, t.store_dirs, t.holds)
    assert _bag(second, second.columns) == _bag(batch, second.columns)


def test_heartbeat_six_hours_late_is_counted(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    _append(spark, root, "heartbeats", [("h1", T0 + 10 * H, T0 + 10 * H, "4.2.0")])
    _drain(spark, streams.heartbeat_hourly, root, base)           # event time now at T0 + 10h
    _append(spark, root, "heartbeats", [("h2", T0 + 4 * H, T0 + 10 * H, "4.2.0")])   # 6 h late
    got = _drain(spark, streams.heartbeat_hourly, root, base)
    assert _bag(got.select("ip", F.unix_micros("hour").alias("h"), "beats"), ["ip", "h", "beats"]) == [
        ("h1", int((T0 + 10 * H).timestamp()) * 1_000_000, 1),
        ("h2", int((T0 + 4 * H).timestamp()) * 1_000_000, 1)]


def test_backlog_trend_stream_folds_in_late_observations(spark, scratch):
    gib = 1024 * 1024
    root, base = f"{scratch}/src", f"{scratch}/run"
    day0 = 1_795_000_000 - 1_795_000_000 % 86400
    _append(spark, root, "store_dirs", [store("h1", total_size=30 * gib, observed_at=day0),
                                        store("h1", total_size=25 * gib, observed_at=day0 + 60)])
    streams.run_backlog_trend_stream(spark, root, base)
    # Next day's rows, and a row for the first day that arrives a day late.
    _append(spark, root, "store_dirs", [store("h1", total_size=40 * gib, observed_at=day0 + 86400),
                                        store("h1", total_size=5 * gib, observed_at=day0 + 120)])
    got = streams.run_backlog_trend_stream(spark, root, base)
    cols = ["day", "observations", "min_gb", "max_gb", "stayed_over", "days_over"]
    want = storage.store_backlog_trend(open_tables(spark, root).store_dirs)
    assert _bag(got, cols) == _bag(want, cols)
    d0 = dt.date(1970, 1, 1) + dt.timedelta(days=day0 // 86400)
    assert _bag(got, cols) == sorted([(d0, 3, 5, 30, False, 1),
                                      (d0 + dt.timedelta(days=1), 1, 40, 40, True, 1)], key=repr)


def test_clock_ahead_costs_no_other_host_and_later_receipt_counts(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    _append(spark, root, "heartbeats", [("fast", T0 + 30 * H, T0, "1"), ("h1", T0, T0 + H, "1")])
    _drain(spark, streams.heartbeat_hourly, root, base)
    _append(spark, root, "heartbeats", [("h2", T0, T0, "1"), ("h1", T0, T0 + 3 * H, "1")])
    got = _drain(spark, streams.heartbeat_hourly, root, base).selectExpr(
        "ip", "beats", "unix_seconds(last_received) AS last")
    t = int(T0.timestamp())
    assert _bag(got, ["ip", "beats", "last"]) == [
        ("fast", 1, t), ("h1", 1, t + 3 * 3600), ("h2", 1, t)]


def test_restart_after_compaction_counts_nothing_twice(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    day = dt.date(2026, 11, 20)
    for size in (10, 20):
        _append(spark, root, "arrivals", [("ma.web.1", day, T0, size)])
        _drain(spark, streams.arrival_counts, root, base)
    assert compact(spark, f"{base}/table", streams.arrival_counts.merge) == 1
    _append(spark, root, "arrivals", [("ma.web.1", day, T0, 5)])
    got = _drain(spark, streams.arrival_counts, root, base)
    assert _bag(got, ["series", "files", "bytes"]) == [("ma.web.1", 3, 35)]


def test_unfinished_batches_are_not_read(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    for size in (10, 20):
        _append(spark, root, "arrivals", [("ma.web.1", dt.date(2026, 11, 20), T0, size)])
        _drain(spark, streams.arrival_counts, root, base)
    read = lambda: _bag(streams.read_stream_table(spark, streams.arrival_counts, root, f"{base}/table"),
                        ["files", "bytes"])
    assert read() == [(2, 30)]
    # A job's marker is written last: without it, the second batch is still being written.
    os.remove(f"{base}/table/batches/batch_id=1/_SUCCESS")
    assert read() == [(1, 10)]
    os.remove(f"{base}/table/batches/batch_id=0/_SUCCESS")
    assert read() == []


def test_latest_rows_survive_later_batches_and_compaction(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    for seen, files in ((200, 1), (100, 2)):
        _append(spark, root, "store_dirs", [store("h1", observed_at=seen, num_files=files)])
        _drain(spark, streams.store_backlog_state, root, base)
    assert compact(spark, f"{base}/table", streams.store_backlog_state.merge) == 1
    _append(spark, root, "store_dirs", [store("h1", observed_at=150, num_files=3)])
    got = _drain(spark, streams.store_backlog_state, root, base)
    assert _bag(got, ["observed_at", "num_files"]) == [(200, 1)]


def test_damaged_table_raises(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    _append(spark, root, "arrivals", [("ma.web.1", dt.date(2026, 11, 20), T0, 1)])
    _drain(spark, streams.arrival_counts, root, base)
    for part in glob.glob(f"{base}/table/batches/*/*.parquet"):
        with open(part, "wb") as file:
            file.write(b"not parquet")
    with pytest.raises(Exception):
        streams.read_stream_table(spark, streams.arrival_counts, root, f"{base}/table").collect()


def test_host_row_after_its_hold_gives_the_batch_result(spark, scratch):
    root, base = f"{scratch}/src", f"{scratch}/run"
    _append(spark, root, "store_dirs", [store("h1", total_size=30 * 1024 * 1024)])
    _append(spark, root, "holds", [hold("h1")])
    _append(spark, root, "machines", [host("h9")])
    streams.run_store_backlog_stream(spark, root, base)
    _append(spark, root, "machines", [host("h1")])
    t = open_tables(spark, root)
    assert streams.run_store_backlog_stream(spark, root, base).count() == 0
    assert storage.store_backlog_current(t.machines, t.store_dirs, t.holds).count() == 0


def test_folder_tables_open_and_stream_under_a_url_root(spark, scratch):
    _append(spark, f"{scratch}/src", "arrivals", [("ma.web.1", dt.date(2026, 11, 20), T0, 1)])
    root = f"file://{scratch}/src"
    assert open_tables(spark, root).arrivals.count() == 1
    assert _drain(spark, streams.arrival_counts, root, f"{scratch}/run").count() == 1
