"""Reading the fleet tables with their declared schemas.

A table named ``name`` lives under ``root`` either as ``name.parquet`` (a file
or a folder of part files) or as a folder ``name``.  Each reader selects the
declared columns with explicit casts, so a missing column or an incompatible
type fails at analysis time instead of producing wrong answers later.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructType,
                               TimestampNTZType, TimestampType, IntegerType,
                               ShortType, ByteType)

from fleetwatch.session import pin_utc
from fleetwatch.sources.schemas import EVENT_TIME_COLUMNS, FLEET_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it in another type."""


# Stored types that may be widened losslessly to each declared type.
_COMPATIBLE = {
    "string": (StringType,),
    "bigint": (LongType, IntegerType, ShortType, ByteType),
    "timestamp": (TimestampType, TimestampNTZType),
    "date": (DateType,),
}


def _opened(spark: SparkSession, path: str):
    """Spark's own file system for ``path``, and the path in its terms."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def path_exists(spark: SparkSession, path: str) -> bool:
    system, location = _opened(spark, path)
    return system.exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    system, location = _opened(spark, path)
    if not system.exists(location):
        return []
    return [status.getPath().getName() for status in system.listStatus(location)]


def complete_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the folders in ``path`` that match ``pattern`` and that a job wrote to its end."""
    system, location = _opened(spark, f"{path}/{pattern}/_SUCCESS")
    return [status.getPath().getParent().getName() for status in system.globStatus(location) or []]


def is_single_file(spark: SparkSession, path: str) -> bool:
    system, location = _opened(spark, path)
    return system.exists(location) and system.getFileStatus(location).isFile()


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if it exists, else ``name``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{root.rstrip('/')}/{name}"


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df`` in order, cast to their types.

    Raises ``SchemaMismatch`` when a column is missing or its stored type
    cannot be widened to the declared one.
    """
    stored = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        have = stored.get(field.name.lower())
        if have is None:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        allowed = _COMPATIBLE.get(field.dataType.simpleString(), (type(field.dataType),))
        if not isinstance(have.dataType, allowed):
            raise SchemaMismatch(
                f"{name}: column {field.name} is {have.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        col = F.col(have.name)
        if have.dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table from ``root`` with its declared schema."""
    pin_utc(spark)
    df = spark.read.parquet(table_path(spark, root, name))
    return conform(df, SCHEMAS[name], name)


def end_of_day(day: dt.date) -> dt.datetime:
    """The UTC midnight that ends ``day``."""
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


def before(df: DataFrame, name: str, until: dt.datetime) -> DataFrame:
    """Rows of table ``name`` whose event time is before ``until`` (tables without one: all).

    The bound is on the raw column, so it reaches the Parquet scan.  A row
    with a NULL event time is not known to be before ``until`` and is left out.
    """
    column = EVENT_TIME_COLUMNS.get(name)
    if column is None:
        return df
    if until.tzinfo is None:
        until = until.replace(tzinfo=dt.timezone.utc)
    if isinstance(df.schema[column].dataType, LongType):
        bound = F.lit(int(until.timestamp()))
    else:
        bound = F.lit(until).cast("timestamp")
    return df.filter(F.col(column) < bound)


@dataclass(frozen=True)
class FleetTables:
    """Lazily opened fleet tables under one root folder.

    With ``until`` set, each table keeps only the rows whose event time is
    before it (``before``), which gives the tables as they stood then.
    """

    spark: SparkSession
    root: str
    until: dt.datetime | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        return df if self.until is None else before(df, name, self.until)


def open_tables(spark: SparkSession, root: str, until: dt.datetime | None = None) -> FleetTables:
    return FleetTables(spark, root, until)


def load_fleet_tables(spark: SparkSession, root: str,
                      names: tuple[str, ...] = FLEET_TABLES) -> DataFrame:
    """Read each raw table with its declared schema; one summary row per table.

    ``rows`` counts every row read, repeats included; ``columns`` is the size of
    the declared schema.  The per-table counts run as one job: a union of
    global aggregates, each a partial count per file split.
    """
    parts = []
    for name in names:
        df = read_table(spark, root, name)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows"),
            F.lit(len(SCHEMAS[name].fields)).cast("int").alias("columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
