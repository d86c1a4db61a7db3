"""Structured Streaming versions of the stateful summaries.

Each stream reads a fleet table's folder as a file stream with its declared
schema and stores every micro-batch under its batch id (``upsert``).  A
restart from the same checkpoint resumes at the last committed batch: no row
is lost, and a replayed batch overwrites its own folder, so none is counted
twice.

No stream keeps state: each batch stores its own partial result, and partials
merge when the table is read.  That works for sums, minima and maxima, and for
the latest row per key, which is the latest of the batches' latest rows.  No
watermark is involved, so a host whose clock runs ahead costs no other host a
row, however late.

* ``heartbeat_hourly`` - beats per (ip, hour).
* ``arrival_counts``   - files and bytes per (series, day).
* ``backlog_trend``    - rows and smallest and largest backlog per (ip,
  directory, day).
* ``store_state``      - latest observation per (ip, directory).
* ``holds_current``    - latest action per (ip, service).
* ``store_backlog``    - the current-state backlog check over two maintained
  tables (latest observations, hosts with a ticketed hold).

"Latest row per key" aggregates use the arg-min struct of
``relational.winner_struct``, so a late row replaces the stored one only if
it wins by the order, whatever order rows arrive in.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.functions.columns import epoch_day
from fleetwatch.operators import holds as holds_ops
from fleetwatch.operators import storage
from fleetwatch.operators.relational import present_in, winner_struct
from fleetwatch.session import pin_utc, scratch_path
from fleetwatch.sources.schemas import SCHEMAS
from fleetwatch.sources.tables import is_single_file, read_table, table_path
from fleetwatch.streaming.upsert import Merge, batch_writer, read_maintained

HOLD_ACTIONS = holds_ops.HOLD_ACTIONS


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """Path for a file stream over table ``name``.

    A folder is streamed as it is.  A single Parquet file is given as a glob
    that matches only itself, because a file stream needs a folder or a glob.
    """
    path = table_path(spark, root, name)
    return path[:-1] + "[" + path[-1] + "]" if is_single_file(spark, path) else path


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream with its declared schema."""
    pin_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, root, name))


def _latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                    columns: Sequence[str]) -> DataFrame:
    payload = [c for c in columns if c not in keys]
    tiebreak = [(c, "asc") for c in payload if c not in {o for o, _ in order}]
    st, agg = winner_struct(df, list(order) + tiebreak, payload)
    fn = F.min if agg == "min" else F.max
    return (df.groupBy(*keys).agg(fn(st).alias("_w"))
            .select(*keys, *[F.col(f"_w._p_{c}").alias(c) for c in payload]))


def distinct_beats(heartbeats: DataFrame) -> DataFrame:
    """Each distinct (ip, seen_at) with its latest receipt."""
    return heartbeats.groupBy("ip", "seen_at").agg(F.max("received_at").alias("received_at"))


def hourly_beats(beats: DataFrame) -> DataFrame:
    """Beats and last receipt per (ip, UTC hour) of distinct beats."""
    return (beats.groupBy("ip", F.date_trunc("hour", "seen_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("beats"), F.max("received_at").alias("last_received")))


# Latest observation per directory; an observation received twice keeps its
# latest receipt, so the stored row does not depend on arrival order.
STORE_STATE_ORDER = tuple(storage.SNAPSHOT_ORDER) + (("received_at", "desc"),)


def store_state_updates(store_dirs: DataFrame) -> DataFrame:
    """Latest observation per (ip, directory) of a store_dirs stream."""
    return _latest_per_key(store_dirs, ["ip", "directory"], STORE_STATE_ORDER,
                           storage.STORE_COLUMNS)


def current_backlog_state_updates(store_dirs: DataFrame) -> DataFrame:
    """Latest observation per directory, by the current-state backlog check's order."""
    return _latest_per_key(store_dirs, ["ip", "directory"], storage.CURRENT_BACKLOG_ORDER,
                           storage.STORE_COLUMNS)


def arrival_counts_partial(arrivals: DataFrame) -> DataFrame:
    """Files and bytes per (series, day) of one batch."""
    return (arrivals.groupBy("series", "day")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("file_bytes").alias("bytes")))


def merge_arrival_counts(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("series", "day")
            .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes")))


def backlog_trend_partial(store_dirs: DataFrame) -> DataFrame:
    """Rows, sized rows, smallest and largest KiB per (ip, directory, UTC day) of one batch."""
    return (store_dirs.groupBy("ip", "directory", epoch_day("observed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("observations"), F.count("total_size").alias("sized"),
                 F.min("total_size").alias("min_kib"), F.max("total_size").alias("max_kib")))


def merge_backlog_trend(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("ip", "directory", "day")
            .agg(F.sum("observations").alias("observations"), F.sum("sized").alias("sized"),
                 F.min("min_kib").alias("min_kib"), F.max("max_kib").alias("max_kib")))


def holds_current_updates(holds: DataFrame) -> DataFrame:
    """Latest action per (ip, service) of a holds stream, and whether it holds."""
    latest = _latest_per_key(holds, ["ip", "service"],
                             [("held_at", "desc"), ("action", "asc"), ("reason", "asc")],
                             ["ip", "service", "action", "reason", "held_at"])
    return latest.select("ip", "service", "action", "reason", "held_at",
                         F.col("action").isin(*HOLD_ACTIONS).alias("held"))


def held_ip_updates(holds: DataFrame) -> DataFrame:
    """Hosts with a ticketed database hold, of a holds stream, whatever the host table says."""
    return (holds_ops.ticketed_database_holds(holds).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("holds")))


def merge_held_ips(partials: DataFrame) -> DataFrame:
    return partials.groupBy("ip").agg(F.sum("holds").alias("holds"))


@dataclass(frozen=True)
class StreamSpec:
    """One stream: its source table, what each batch stores, and how batches merge.

    ``updates`` makes a batch's partial result, ``merge`` folds the partial
    results of all batches, and ``finish`` turns the merged rows into the result.
    """

    name: str
    source: str
    updates: Callable[[DataFrame], DataFrame]
    merge: Merge
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows


heartbeat_hourly = StreamSpec("heartbeat_hourly", "heartbeats", distinct_beats, distinct_beats,
                              finish=hourly_beats)
arrival_counts = StreamSpec("arrival_counts", "arrivals", arrival_counts_partial,
                            merge_arrival_counts)
backlog_trend = StreamSpec("backlog_trend", "store_dirs", backlog_trend_partial,
                           merge_backlog_trend)
store_state = StreamSpec("store_state", "store_dirs", store_state_updates, store_state_updates)
holds_current = StreamSpec("holds_current", "holds", holds_current_updates,
                           holds_current_updates)
store_backlog_state = StreamSpec("store_backlog_state", "store_dirs", current_backlog_state_updates,
                                 current_backlog_state_updates)
store_backlog_holds = StreamSpec("store_backlog_holds", "holds", held_ip_updates, merge_held_ips)


def read_stream_table(spark: SparkSession, spec: StreamSpec, source_root: str,
                      table: str) -> DataFrame:
    """The current result of the stream ``spec`` that maintains ``table``."""
    schema = spec.updates(read_table(spark, source_root, spec.source).limit(0)).schema
    return spec.finish(read_maintained(spark, table, spec.merge, schema))


def start_stream(spark: SparkSession, spec: StreamSpec, source_root: str, table: str,
                 checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start ``spec`` reading ``source_root`` and maintaining the table at ``table``.

    ``checkpoint`` must be on shared storage; restarting with the same
    checkpoint resumes where the stream stopped.  ``available_now`` drains
    what is there and stops; otherwise ``processing_time`` sets the trigger.
    ``max_files_per_trigger`` bounds a batch, so that a long backlog of files
    is taken in pieces.
    """
    src = read_stream(spark, source_root, spec.source, max_files_per_trigger)
    writer = (src.writeStream.outputMode("append")
              .foreachBatch(batch_writer(table, spec.updates))
              .option("checkpointLocation", checkpoint)
              .queryName(f"fleetwatch_{spec.name}_{os.path.basename(checkpoint.rstrip('/'))}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_table(spark: SparkSession, source_root: str, spec: StreamSpec) -> DataFrame:
    """Drain ``spec`` over everything under ``source_root``; return its maintained table."""
    base = scratch_path(spark, f"streams/{spec.name}")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    query = start_stream(spark, spec, source_root, table, checkpoint, available_now=True)
    query.awaitTermination()
    return read_stream_table(spark, spec, source_root, table)


def run_backlog_trend_stream(spark: SparkSession, source_root: str,
                             base: str | None = None) -> DataFrame:
    """Keep the daily backlog per directory from a store_dirs stream; return the trend rows.

    The stream maintains one row per (ip, directory, day); the trend's
    per-directory count of days over the limit is computed when the table
    is read, so it always reflects every day stored so far.
    """
    base = base or scratch_path(spark, "streams/backlog_trend")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    start_stream(spark, backlog_trend, source_root, table, checkpoint).awaitTermination()
    return storage.backlog_trend_from_daily(read_stream_table(spark, backlog_trend, source_root, table))


def run_store_backlog_stream(spark: SparkSession, source_root: str, base: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current-state backlog check up to date from store_dirs and holds streams.

    Two streams maintain two tables: each directory's latest observation and
    the set of hosts with a qualifying hold.  The check itself is a batch
    query over those tables and the host table, so a newer observation
    replaces its directory's row and a new hold removes its host.  ``base``
    holds the tables and checkpoints (a fresh folder under the checkpoint
    root by default); running again with the same ``base`` picks up only
    files that arrived since.
    """
    base = base or scratch_path(spark, "streams/store_backlog")
    machines = read_table(spark, source_root, "machines")
    q1 = start_stream(spark, store_backlog_state, source_root, f"{base}/state", f"{base}/state_ckpt",
                      max_files_per_trigger=max_files_per_trigger)
    q2 = start_stream(spark, store_backlog_holds, source_root, f"{base}/held", f"{base}/held_ckpt",
                      max_files_per_trigger=max_files_per_trigger)
    q1.awaitTermination()
    q2.awaitTermination()
    current = read_stream_table(spark, store_backlog_state, source_root, f"{base}/state")
    held = read_stream_table(spark, store_backlog_holds, source_root, f"{base}/held")
    # The host conditions are applied now, so a host row may arrive after its hold.
    return storage.store_backlog_from_state(
        machines, current, present_in(held, holds_ops.holdable_hosts(machines)))


__all__ = ["StreamSpec", "heartbeat_hourly", "store_state", "arrival_counts", "holds_current",
           "backlog_trend", "start_stream", "run_to_table", "run_store_backlog_stream",
           "run_backlog_trend_stream", "read_stream", "read_stream_table", "stream_path"]
