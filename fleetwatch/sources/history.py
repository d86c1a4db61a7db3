"""Storage observations filed by the day they were made, each once.

The history is a folder of loads.  A load holds whole days: every day that its
new rows touch, merged with what the history had for it.  Readers take each
day from the last complete load that has it, so

* a late observation joins its own day, whose other rows stay;
* a load that stops half-way is not read, and running it again loses and
  doubles nothing, since equal observations merge into one;
* one day is read from one folder, without looking at the others.

Loads run one at a time.  Earlier versions of a day stay on disk, where they
can be removed once no reader needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetwatch.functions.columns import epoch_day
from fleetwatch.sources.schemas import SCHEMAS
from fleetwatch.sources.tables import folder_names, path_exists

KEYS = ["ip", "directory", "observed_at"]
# Observations of one day that share a file, at most about this many.
ROWS_PER_FILE = 5_000_000

HISTORY_SCHEMA = StructType([*SCHEMAS["store_dirs"].fields, StructField("day", DateType())])


def _loads(spark: SparkSession, base: str) -> list[int]:
    """The complete loads, in order."""
    return sorted(int(name.removeprefix("load=")) for name in folder_names(spark, base)
                  if name.startswith("load=") and path_exists(spark, f"{base}/{name}/_SUCCESS"))


def day_folders(spark: SparkSession, base: str) -> dict[dt.date, str]:
    """The folder that holds each day's rows now."""
    base = base.rstrip("/")
    return {dt.date.fromisoformat(name.removeprefix("day=")): f"{base}/load={load}/{name}"
            for load in _loads(spark, base) for name in folder_names(spark, f"{base}/load={load}")
            if name.startswith("day=")}


def _read(spark: SparkSession, folders: dict[dt.date, str]) -> DataFrame:
    columns = ["day", *SCHEMAS["store_dirs"].fieldNames()]
    if not folders:
        return spark.createDataFrame([], HISTORY_SCHEMA).select(columns)
    base = next(iter(folders.values())).rsplit("/load=", 1)[0]
    return (spark.read.schema(HISTORY_SCHEMA).option("basePath", base).parquet(*folders.values())
            .select(columns))


def read_history(spark: SparkSession, base: str, first_day: dt.date | None = None,
                 last_day: dt.date | None = None) -> DataFrame:
    """The observations made from ``first_day`` to ``last_day``, with their ``day``."""
    return _read(spark, {day: folder for day, folder in day_folders(spark, base).items()
                         if (first_day or day) <= day <= (last_day or day)})


def load_history(spark: SparkSession, base: str, store_dirs: DataFrame) -> None:
    """Add observations to the history; of several for one directory and time, the last received counts."""
    base = base.rstrip("/")
    rows = store_dirs.select(*SCHEMAS["store_dirs"].fieldNames(), epoch_day("observed_at").alias("day"))
    counts = {row["day"]: row["count"] for row in rows.groupBy("day").count().collect()}
    if not counts:
        return
    loads = _loads(spark, base)
    known = {day: folder for day, folder in day_folders(spark, base).items() if day in counts}
    files = 1 + max(counts.values()) // ROWS_PER_FILE
    # One shuffle serves both the merge and the files: equal observations share a file.
    dealt = (rows.unionByName(_read(spark, known))
             .withColumn("file", F.pmod(F.xxhash64(*KEYS), F.lit(files))).repartition("day", "file"))
    newest = F.max(F.struct("received_at", "total_size", "num_files", "max_size")).alias("newest")
    (dealt.groupBy("day", "file", *KEYS).agg(newest).select(*KEYS, "newest.*", "day")
     .write.mode("overwrite").partitionBy("day").parquet(f"{base}/load={max(loads, default=0) + 1}"))
