"""Shared pieces of the corpus operators: words, stored tables and per-text maps.

A word is a run of characters other than the six ASCII white-space characters;
comparisons ignore the case of A-Z only, so results do not depend on locale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, as UTF-8 (none for None)."""
    return text.encode().lower().split() if text else []


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def word_array(text: Column) -> Column:
    """The words of ``text`` as an array, empty for NULL or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)),
                      F.array().cast("array<string>"))


def count_kind(spans: str, kind: str) -> Column:
    """How many structs of the array column ``spans`` are of one ``kind``."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each struct in array order, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts lineage so that a lost executor costs no recomputation, and gives
    Spark the table's measured size when it plans later joins.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_whole(ids: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``ids``, a stored table of a column or two, to be broadcast if it is small.

    Up to ``max_rows`` rows (some 16 MB) it is cheaper to send it to every task
    than to shuffle the texts it is joined with; beyond that Spark chooses.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """``rows`` joined with a stored ``table`` that holds each of ``keys`` once.

    For keys of which a few serve a large share of the rows.  ``uses`` is the
    table's column that says how many rows want an entry.  Entries that more
    than one row in a million wants, a million at most, are sent to every
    task; only the rows of the others are shuffled.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) > total / 1_000_000
    sent = F.broadcast(table.where(common))
    rest = rows.join(F.broadcast(table.where(common).select(keys)), keys, "left_anti")
    return rows.join(sent, keys).unionByName(rest.join(table.where(~common), keys))


def map_texts(df: DataFrame, keys: list[str], text: str, fields: str,
              make: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """Apply a Python function to every text, one Arrow batch at a time.

    ``make`` runs once per task and returns the function; its tuples fill the
    columns declared in ``fields`` (SQL syntax) after the ``keys`` columns.
    """
    source = df.select(*keys, text)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in source.schema if f.name in keys)}, {fields}"
    width = len(keys)
    types = _arrow_types(df, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            rows = [function(value.as_py()) for value in batch.column(width)]
            columns = [pa.array([row[i] for row in rows], type=kind)
                       for i, (_, kind) in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns],
                                             names=[*keys, *(name for name, _ in types)])

    return source.mapInArrow(run, schema)


def _arrow_types(df: DataFrame, fields: str) -> list[tuple[str, pa.DataType]]:
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    return [(field.name, to_arrow_type(field.dataType)) for field in StructType.fromDDL(fields)]


def by_group(df: DataFrame, keys: list[str], function: Callable[..., dict], schema: str) -> DataFrame:
    """Apply ``function`` to the columns of each group, for a great many small groups.

    Rows are dealt and sorted by ``keys``; each task walks through its groups
    as they stream in, so only one group is held at a time.  ``function`` gets
    each column of ``df`` as a NumPy array and returns the result columns.
    """
    names = [field[0] for field in _arrow_types(df, schema)]
    types = dict(_arrow_types(df, schema))
    width = len(keys)
    columns = [*keys, *(name for name in df.columns if name not in keys)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        results: list[dict] = []

        def finish(values: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> None:
            for start, end in zip(starts, ends):
                result = function(*(value[start:end] for value in values))
                if len(result[names[0]]):
                    results.append(result)

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([r[name] for r in results]), type=types[name])
                 for name in names], names=names)
            results.clear()
            return batch

        for batch in batches:
            fresh = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            held = [np.concatenate(pair) for pair in zip(held, fresh)] if held else fresh
            changed = np.zeros(max(0, len(held[0]) - 1), dtype=bool)
            for key in held[:width]:
                changed |= key[1:] != key[:-1]
            starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
            # The last group may go on in the next batch.
            finish(held, starts[:-1], starts[1:])
            held = [value[starts[-1]:] for value in held]
            if results:
                yield flush()
        if held and len(held[0]):
            finish(held, np.array([0]), np.array([len(held[0])]))
            if results:
                yield flush()

    return (df.select(columns).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, schema))
