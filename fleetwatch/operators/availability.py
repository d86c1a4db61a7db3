"""How reachable the fleet was, hour by hour and day by day.

A host's hours of one day fit the bits of one integer.  Heartbeats and holds
are reduced to such a number per host before anything is joined, so what moves
grows with the hosts, not with their reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import epoch_day
from fleetwatch.operators.holds import HOLD_ACTIONS
from fleetwatch.operators.relational import next_marked_time, union_all

HOURS = 24
ALL_HOURS = (1 << HOURS) - 1
MICROS_PER_HOUR = 3_600_000_000
# Log2 of the number of buckets in a sketch of hosts: a standard error of 0.6 percent.
SKETCH_SIZE = 14


def _hour_bits(first: Column, last: Column) -> Column:
    """A number whose bits ``first`` to ``last`` are set."""
    return F.call_function("shiftleft", F.lit(2).cast("long"), last) - F.call_function(
        "shiftleft", F.lit(1).cast("long"), first)


def _hours_since(start: dt.datetime, column: str) -> Column:
    micros = F.unix_micros(F.col(column).cast("timestamp")) - int(start.timestamp()) * 1_000_000
    return micros / MICROS_PER_HOUR


def reporting_hours(heartbeats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per host: ``hours``, whose bit h is set if it reported in hour h of the day before ``as_of``."""
    start = as_of - dt.timedelta(hours=HOURS)
    inside = (F.col("seen_at") >= F.lit(start)) & (F.col("seen_at") < F.lit(as_of))
    hour = F.floor(_hours_since(start, "seen_at")).cast("int")
    return heartbeats.filter(inside).groupBy("ip").agg(F.bit_or(_hour_bits(hour, hour)).alias("hours"))


def _each_hour(start: dt.datetime) -> tuple[Column, Column]:
    """One row per hour: its number, and the time it starts."""
    number = F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("_hour")
    return number, F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("_hour") * 3600).alias("hour")


def region_availability(machine_regions: DataFrame, heartbeats: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per region and hour of the day before ``as_of``: its hosts, and how many of them reported.

    A region that was silent throughout still has its 24 rows.
    """
    members = machine_regions.filter(F.col("region").isNotNull()).select("region", "ip").distinct()
    hours = members.join(reporting_hours(heartbeats, as_of), "ip", "left")
    reported = [F.count_if(F.coalesce(F.col("hours").bitwiseAND(1 << hour), F.lit(0)) != 0)
                for hour in range(HOURS)]
    per_region = hours.groupBy("region").agg(F.count("ip").alias("hosts"), F.array(*reported).alias("_reported"))
    number, hour = _each_hour(as_of - dt.timedelta(hours=HOURS))
    return (per_region.select("*", number)
            .select("region", hour, "hosts", F.get("_reported", F.col("_hour")).alias("reporting")))


def held_hours(holds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per host: ``hours``, with the bits of those that some hold covers, wholly or partly."""
    start = as_of - dt.timedelta(hours=HOURS)
    rows = holds.select("ip", "service", "action", "held_at").distinct()
    spans = next_marked_time(rows, ["ip", "service"], "held_at", F.col("action") == "resume", "resumed_at")
    first = F.greatest(F.floor(_hours_since(start, "held_at")), F.lit(0)).cast("int")
    # A hold that ends on the hour does not reach into the next one.
    last = F.least(F.coalesce(F.ceil(_hours_since(start, "resumed_at")) - 1, F.lit(HOURS - 1)),
                   F.lit(HOURS - 1)).cast("int")
    return (spans.filter(F.col("action").isin(*HOLD_ACTIONS)).select("ip", first.alias("first"), last.alias("last"))
            .filter("first <= last").groupBy("ip").agg(F.bit_or(_hour_bits(F.col("first"), F.col("last"))).alias("hours")))


def unexplained_silent_hours(machines: DataFrame, heartbeats: DataFrame, holds: DataFrame, as_of: dt.datetime,
                             role: str = "Storage") -> DataFrame:
    """Hours of the day before ``as_of`` in which a host was silent and no hold explains it."""
    hosts = machines.filter(F.col("role") == role).select("ip").distinct()
    seen = (hosts.join(reporting_hours(heartbeats, as_of).withColumnRenamed("hours", "_reported"), "ip", "left")
            .join(held_hours(holds, as_of).withColumnRenamed("hours", "_held"), "ip", "left"))
    accounted = F.coalesce("_reported", F.lit(0)).bitwiseOR(F.coalesce("_held", F.lit(0)))
    number, hour = _each_hour(as_of - dt.timedelta(hours=HOURS))
    return (seen.select("ip", accounted.alias("_accounted")).filter(F.col("_accounted") != ALL_HOURS)
            .select("*", number)
            .filter(F.call_function("shiftright", F.col("_accounted"), F.col("_hour")).bitwiseAND(1) == 0)
            .select("ip", hour))


def daily_host_sketches(heartbeats: DataFrame, store_dirs: DataFrame, input_scans: DataFrame) -> DataFrame:
    """Per UTC day: a sketch of the distinct hosts that reported, of a few KB at most."""
    reports = union_all([heartbeats.select(F.to_date("seen_at").alias("day"), "ip"),
                         store_dirs.select(epoch_day("observed_at").alias("day"), "ip"),
                         input_scans.select(epoch_day("observed_at").alias("day"), "ip")])
    return (reports.filter(F.col("day").isNotNull()).groupBy("day")
            .agg(F.hll_sketch_agg("ip", F.lit(SKETCH_SIZE)).alias("hosts")))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One sketch per day from any number of them, such as those of later loads."""
    return sketches.groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts"))


def reporting_hosts_by_period(sketches: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """For every period within the given days: about how many distinct hosts reported in it."""
    spark = sketches.sparkSession
    days = [first_day + dt.timedelta(days=n) for n in range((last_day - first_day).days + 1)]
    periods = spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "first_day date, last_day date")
    covered = periods.select("*", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return (covered.join(sketches, "day", "left").groupBy("first_day", "last_day")
            .agg(F.hll_union_agg("hosts").alias("_hosts"))
            .select("first_day", "last_day",
                    F.coalesce(F.hll_sketch_estimate("_hosts"), F.lit(0)).cast("double").alias("hosts")))
