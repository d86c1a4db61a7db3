"""Approximate summaries stay within their promised error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetwatch.plans import runs
from fleetwatch.sources.tables import read_table


def test_reporting_hosts_within_five_percent(spark, sf001):
    approx = {r.hour: r.hosts for r in runs.approx_reporting_hosts_per_hour(spark, sf001).collect()}
    hb = read_table(spark, sf001, "heartbeats")
    exact = {r.hour: r.n for r in hb.groupBy(F.date_trunc("hour", "seen_at").alias("hour"))
             .agg(F.countDistinct("ip").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_backlog_quantiles_within_one_percent_of_rank(spark, sf001):
    got = {r.replica: r for r in runs.backlog_quantiles_by_replica(spark, sf001).collect()}
    snap = runs.store_snapshot(spark, sf001).filter(F.col("total_size").isNotNull())
    values: dict = {}
    for r in snap.select("replica", "total_size").collect():
        values.setdefault(r.replica, []).append(r.total_size)
    assert set(got) == set(values)
    for replica, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[replica].dirs == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[replica][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (replica, col)
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n), (replica, col)
