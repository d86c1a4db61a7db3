"""Checks and summaries over operator holds (suspend, stop, resume)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import contains, full_match, like_any, seconds_between
from fleetwatch.operators.relational import (absent_from, first_per_key,
                                             next_marked_time, union_all,
                                             with_machine)

HOLD_ACTIONS = ("suspend", "stop")   # actions that take a service out
DB_SERVICE_REGEX = "^db.*$"          # database services: db, dbloader, ...
TICKET_REGEX = r"(?i)ticket-([0-9]+)"  # ticket references in hold reasons
STORE_HOLD_LABEL_LIKE = ("%DB%",)     # storage host labels whose holds explain a backlog
TICKETED_REASON_LIKE = ("%-%",)       # reasons naming a ticket (TICKET-123456)


def _qualifying_holds(machines: DataFrame, holds: DataFrame, label_like: Sequence[str],
                      service_regex: str, reason_like: Sequence[str],
                      machine_cols: Sequence[str]) -> DataFrame:
    joined = with_machine(holds.select("ip", "action", "service", "reason", "held_at"),
                          machines, sorted({"label", "role", *machine_cols}))
    return joined.filter((F.col("role") == "Storage")
                         & F.col("action").isin(*HOLD_ACTIONS)
                         & full_match("service", service_regex)
                         & like_any("label", label_like)
                         & ~contains("label", "SPARE")
                         & like_any("reason", reason_like))


def ticketed_database_holds(holds: DataFrame) -> DataFrame:
    """Holds that take a database service out for a ticketed reason, on any host."""
    return holds.filter(F.col("action").isin(*HOLD_ACTIONS) & full_match("service", DB_SERVICE_REGEX)
                        & like_any("reason", TICKETED_REASON_LIKE))


def holdable_hosts(machines: DataFrame) -> DataFrame:
    """Host rows of storage hosts whose ticketed holds explain a backlog."""
    return machines.filter((F.col("role") == "Storage") & like_any("label", STORE_HOLD_LABEL_LIKE)
                           & ~contains("label", "SPARE"))


def held_storage_hosts(machines: DataFrame, holds: DataFrame,
                       label_like: Sequence[str] = STORE_HOLD_LABEL_LIKE,
                       service_regex: str = DB_SERVICE_REGEX,
                       reason_like: Sequence[str] = TICKETED_REASON_LIKE) -> DataFrame:
    """Holds that take a storage host's database service out for a listed reason.

    Role ``Storage``, action suspend or stop, the whole service matching
    ``service_regex``, a label matching ``label_like`` but without ``SPARE``,
    and a reason matching any of ``reason_like`` (a NULL reason fails).  One
    row per joined row, repeats kept.
    """
    return (_qualifying_holds(machines, holds, label_like, service_regex, reason_like, [])
            .select("ip", "action", "service", "reason", "held_at", "label"))


def distinct_held_ips(machines: DataFrame, holds: DataFrame, **kw) -> DataFrame:
    """The distinct hosts with at least one qualifying ``held_storage_hosts`` row."""
    return held_storage_hosts(machines, holds, **kw).select("ip").distinct()


def held_fetchers(machines: DataFrame, holds: DataFrame, tag: str = "PROC::FETCH",
                  ignore_reason: str = "RoleSetup") -> DataFrame:
    """Download hosts on hold for a reason other than routine role setup.

    Tag equal to ``tag``; reason not containing ``ignore_reason`` (NULL drops,
    empty is kept).  One whole joined row per ip, the first by action,
    service, reason, label, replica, role, status and nwtag.
    """
    joined = with_machine(holds.select("ip", "action", "service", "reason"), machines,
                          ["label", "replica", "role", "status", "nwtag"])
    kept = joined.filter((F.col("nwtag") == tag) & ~contains("reason", ignore_reason))
    cols = ["ip", "action", "service", "reason", "label", "replica", "role", "status", "nwtag"]
    return first_per_key(kept, ["ip"], [(c, "asc") for c in cols[1:]], cols)


def unavailable_storage_hosts(machines: DataFrame, holds: DataFrame, heartbeats: DataFrame,
                              label_like: Sequence[str] = (r"%DB\_VD%",),
                              service_regex: str = DB_SERVICE_REGEX,
                              reason_like: Sequence[str] = ("%evicted%", "%-%"),
                              down_reason: str = "down", ordered: bool = True) -> DataFrame:
    """Storage hosts of one class that are held, or send no heartbeat, with why.

    Held rows come from ``held_storage_hosts`` with this check's label and
    reason patterns.  Down rows are host rows matching ``label_like`` with no
    heartbeat at all, with reason ``down_reason``; spares are not excluded
    there.  One row per ip: a held row beats a down row, then the smallest
    reason, label and datacenter.  Sorted by label.
    """
    held = (_qualifying_holds(machines, holds, label_like, service_regex, reason_like,
                              ["datacenter"])
            .select("ip", "datacenter", "label", "reason", F.lit(0).alias("_branch")))
    down = (absent_from(machines.filter(like_any("label", label_like)), heartbeats)
            .select("ip", "datacenter", "label", F.lit(down_reason).alias("reason"),
                    F.lit(1).alias("_branch")))
    both = union_all([held, down])
    one = first_per_key(both, ["ip"], [("_branch", "asc"), ("reason", "asc"),
                                       ("label", "asc"), ("datacenter", "asc")],
                        ["ip", "datacenter", "label", "reason"])
    if not ordered:
        return one
    return one.orderBy(F.col("label").asc_nulls_last(), F.col("ip").asc_nulls_last())


def current_holds(holds: DataFrame) -> DataFrame:
    """The latest action per (ip, service) and whether the service is still held.

    Latest by held_at, then the smallest action, then the smallest reason,
    nulls last.
    """
    latest = first_per_key(
        holds, ["ip", "service"],
        [("held_at", "desc"), ("action", "asc"), ("reason", "asc")])
    return latest.select("ip", "service", "action", "reason", "held_at",
                         F.col("action").isin(*HOLD_ACTIONS).alias("held"))


def hold_durations(holds: DataFrame) -> DataFrame:
    """How long each distinct suspend or stop lasted until the next resume.

    ``resumed_at`` is the earliest resume of the same (ip, service) strictly
    after the hold (``relational.next_marked_time``): no hold-resume pairs
    are formed, and a host service with a large share of all holds is
    spread over many tasks by time.
    """
    rows = holds.select("ip", "service", "action", "reason", "held_at").distinct()
    with_next = next_marked_time(rows, ["ip", "service"], "held_at",
                                 F.col("action") == "resume", "resumed_at")
    return (with_next.filter(F.col("action").isin(*HOLD_ACTIONS))
            .select("ip", "service", "action", "reason", "held_at", "resumed_at",
                    seconds_between("held_at", "resumed_at").alias("duration_s")))


def hold_activity_by_service(holds: DataFrame) -> DataFrame:
    """Holds per (service, action): rows, distinct hosts, rows without a reason."""
    no_reason = F.col("reason").isNull() | F.col("reason").rlike(r"\A\s*\z")
    return (holds.groupBy("service", "action")
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.countDistinct("ip").alias("hosts"),
                 F.sum(no_reason.cast("bigint")).alias("no_reason")))


def hold_reason_tickets(holds: DataFrame) -> DataFrame:
    """Tickets named in hold reasons, with the holds, hosts and services each touched.

    A ticket is ``TICKET-<digits>`` in any letter case, reported as
    ``TICKET-<digits>``; a reason naming one ticket twice counts once.  Per
    ticket: holds naming it (repeated rows included), distinct hosts and
    services, and the first and last hold time.  The counts are partial
    aggregates, so a ticket behind a large share of all holds is merged per
    map task before the shuffle.
    """
    numbers = F.array_distinct(F.regexp_extract_all(F.col("reason"), F.lit(TICKET_REGEX), 1))
    named = (holds.filter(F.col("reason").isNotNull())
             .select("ip", "service", "held_at", F.explode(numbers).alias("_number")))
    return (named.groupBy(F.concat(F.lit("TICKET-"), F.col("_number")).alias("ticket"))
            .agg(F.count(F.lit(1)).alias("holds"),
                 F.countDistinct("ip").alias("hosts"),
                 F.countDistinct("service").alias("services"),
                 F.min("held_at").alias("first_held_at"),
                 F.max("held_at").alias("last_held_at")))


def hold_reopen_rate(holds: DataFrame, within_s: int = 86400) -> DataFrame:
    """Per service: resumes, and how many were followed by a new hold within ``within_s``.

    Resumes and holds (suspend or stop) are taken as distinct (ip, service,
    time) instants.  A resume is reopened when the same host service has a
    hold strictly after it and at most ``within_s`` seconds later; the next
    hold is found with ``relational.next_marked_time``, so no resume-hold
    pairs are formed and a busy host service is spread over many tasks.
    """
    instants = (holds.filter(F.col("action").isin("resume", *HOLD_ACTIONS))
                .select("ip", "service", "held_at",
                        F.col("action").isin(*HOLD_ACTIONS).alias("is_hold"))
                .distinct())
    with_next = next_marked_time(instants, ["ip", "service"], "held_at", F.col("is_hold"),
                                 "next_hold_at")
    resumes = with_next.filter(~F.col("is_hold"))
    reopened = F.col("next_hold_at") <= F.timestamp_add("SECOND", F.lit(within_s), F.col("held_at"))
    return (resumes.groupBy("service")
            .agg(F.count(F.lit(1)).alias("resumes"),
                 F.count(F.when(reopened, 1)).alias("reopened_within_day")))
