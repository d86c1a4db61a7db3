"""A table maintained from a stream, as one folder per micro-batch.

Batch ``n`` is written to ``<table>/batches/batch_id=<n>/`` with overwrite, so
replaying it after a restart rewrites the same folder and never doubles rows.
A batch holds partial results that merge in any order.  ``compact`` folds the
batches so far into ``<table>/snapshots/through=<n>/``; readers take the
latest complete snapshot and the complete batches after it, so a batch that is
being written counts as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwatch.sources.tables import complete_folders, path_exists

BATCH_COLUMN = "batch_id"
Merge = Callable[[DataFrame], DataFrame]


def batch_writer(table_path: str, prepare: Merge) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch, after ``prepare``, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(
            f"{table_path.rstrip('/')}/batches/{BATCH_COLUMN}={batch_id}")
    return write


def _complete(spark: SparkSession, table_path: str, kind: str, prefix: str) -> list[int]:
    """The numbers of the folders of one kind that were written to their end, ascending."""
    names = complete_folders(spark, f"{table_path.rstrip('/')}/{kind}", f"{prefix}=*")
    return sorted(int(name.removeprefix(f"{prefix}=")) for name in names)


def read_maintained(spark: SparkSession, table_path: str, merge: Merge,
                    schema: StructType | None = None) -> DataFrame:
    """The current table: the latest snapshot and all later complete batches, merged.

    With no complete batch yet, returns an empty frame of ``schema``; any other
    failure to read is raised.
    """
    base = table_path.rstrip("/")
    if schema is None and not path_exists(spark, f"{base}/batches"):
        raise FileNotFoundError(f"no table at {table_path}")
    through = max(_complete(spark, base, "snapshots", "through"), default=-1)
    folders = [f"{base}/batches/{BATCH_COLUMN}={n}"
               for n in _complete(spark, base, "batches", BATCH_COLUMN) if n > through]
    if through >= 0:
        folders.append(f"{base}/snapshots/through={through}")
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no complete batch at {table_path}")
        return spark.createDataFrame([], schema)
    # Each folder is its own root, so its number is not read as a column.
    return merge(spark.read.parquet(*folders))


def compact(spark: SparkSession, table_path: str, merge: Merge) -> int:
    """Fold all batches so far into a snapshot; return the last batch it holds.

    Run it between two triggers of the stream or while it is stopped.  Folded
    batches stay on disk and are no longer read.
    """
    base = table_path.rstrip("/")
    last = max(_complete(spark, base, "batches", BATCH_COLUMN))
    read_maintained(spark, base, merge).write.mode("overwrite").parquet(f"{base}/snapshots/through={last}")
    return last
