"""Reading saved text results of earlier check runs back into rows.

A saved result is one whitespace-aligned table per text: a header of column
names, a dashed rule, data rows, a blank line and an ``N rows selected``
footer.  Each text is handled inside its own row with Spark's array
functions (split, filter, transform, slice), so parsing needs no shuffle and
scales with the number of saved results; only the final rows are exploded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from fleetwatch.functions.columns import (extract_digits, parse_grouped_int,
                                          split_tokens)
from fleetwatch.sources.schemas import SAVED_RESULT_SCHEMA

# Columns whose cells are numbers written with thousands commas.
NUMERIC_COLUMNS = ("num_files", "backlog_gb")
# Trailing text columns that may hold several words.
FREE_TEXT_COLUMNS = ("reason", "replica")

_BLANK = r"^\s*$"
_RULE = r"^[- ]*-[- ]*$"
_FOOTER = r"^\s*[0-9]+\s+rows?\s+selected\s*$"


def _lines(text) -> Column:
    """The text's lines, with carriage returns removed."""
    return F.split(F.replace(text, F.lit("\r"), F.lit("")), "\n", -1)


def dump_lines(result_dumps: DataFrame) -> DataFrame:
    """One row per line of every non-null text: dump_id, line_no (from 1), line."""
    return (result_dumps.filter(F.col("text").isNotNull())
            .select("dump_id", F.posexplode(_lines(F.col("text"))).alias("_pos", "line"))
            .select("dump_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"))


def dump_tokens(result_dumps: DataFrame) -> DataFrame:
    """Every whitespace-separated token of every saved line, numbered within its line."""
    lines = dump_lines(result_dumps)
    return (lines.select("dump_id", "line_no",
                         F.posexplode(split_tokens(F.col("line"))).alias("_pos", "token"))
            .select("dump_id", "line_no", (F.col("_pos") + 1).cast("int").alias("tok_no"),
                    "token"))


def dump_token_numbers(result_dumps: DataFrame) -> DataFrame:
    """Tokens with two numeric readings: commas removed, and digits only."""
    return dump_tokens(result_dumps).select(
        "dump_id", "line_no", "tok_no", "token",
        parse_grouped_int("token").alias("grouped"),
        extract_digits("token").alias("digits"))


def _parsed(result_dumps: DataFrame, numeric_columns: Sequence[str],
            free_text_columns: Sequence[str]) -> DataFrame:
    """Every data row with its dump's other columns, the ``header``, ``values`` and ``corrupt``."""
    about = [c for c in result_dumps.columns if c != "text"]
    kept = F.filter(_lines(F.col("text")),
                    lambda l: ~(l.rlike(_BLANK) | l.rlike(_RULE) | l.rlike(_FOOTER)))
    staged = (result_dumps.filter(F.col("text").isNotNull())
              .select(*about, kept.alias("_kept"))
              .filter(F.size("_kept") > 0)
              .select(*about,
                      split_tokens(F.col("_kept")[0]).alias("_header"),
                      F.slice("_kept", 2, F.greatest(F.size("_kept") - 1, F.lit(1))).alias("_rows"),
                      (F.size("_kept") > 1).alias("_has_rows")))
    rows = (staged.filter("_has_rows")
            .select(*about, "_header",
                    F.posexplode("_rows").alias("_pos", "_line")))
    toks = split_tokens(F.col("_line"))
    h = F.size("_header")
    n = F.size(toks)
    last_is_text = F.element_at("_header", -1).isin(*free_text_columns)
    merged = F.when(n == h, toks).when(
        (n > h) & last_is_text & (h > 0),
        F.concat(F.slice(toks, 1, h - 1),
                 F.array(F.array_join(F.slice(toks, h, n - h + 1), " "))))
    numeric = F.array(*[F.lit(c) for c in numeric_columns])
    cleaned = F.transform(
        merged, lambda v, i: F.when(F.array_contains(numeric, F.col("_header")[i]),
                                    F.replace(v, F.lit(","), F.lit(""))).otherwise(v))
    bad_number = F.exists(
        F.arrays_zip(F.col("_header").alias("name"), cleaned.alias("value")),
        lambda z: F.array_contains(numeric, z["name"]) & ~z["value"].rlike(r"^[0-9]+$"))
    ok = merged.isNotNull() & ~F.coalesce(bad_number, F.lit(False))
    return rows.select(
        *about, (F.col("_pos") + 1).cast("int").alias("row_no"), F.col("_header").alias("header"),
        F.when(ok, cleaned).alias("values"), F.col("_line").alias("line"))


def parse_result_dumps(result_dumps: DataFrame,
                       numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
                       free_text_columns: Sequence[str] = FREE_TEXT_COLUMNS) -> DataFrame:
    """Turn saved text results back into rows, setting malformed lines aside.

    Blank lines, dashed rules and ``N rows selected`` footers are dropped; the
    first remaining line is the header and the rest are data rows, numbered
    from 1 per dump.  A trailing free-text column absorbs extra tokens.
    Numeric cells lose their commas and must then be all digits.  A row with
    the wrong token count or a bad number gets ``values`` NULL and the raw
    line in ``corrupt``.
    """
    rows = _parsed(result_dumps, numeric_columns, free_text_columns)
    return rows.select("dump_id", "row_no", "check_name", "values",
                       F.when(F.col("values").isNull(), F.col("line")).alias("corrupt"))


def typed_results(result_dumps: DataFrame, schema: StructType) -> DataFrame:
    """Saved results as rows of ``schema``, with malformed lines set aside in ``corrupt``.

    Each field goes to the column named like its header, the first one if a
    header repeats; columns without a header are NULL.  Integer columns are
    read as numbers written with thousands commas.  A line with a wrong number
    of fields, or a number that does not fit its column, has NULL in all of
    them and is returned whole in ``corrupt``.  ``headers`` names the dump's
    columns.
    """
    numbers = [field.name for field in schema if isinstance(field.dataType, IntegralType)]
    rows = _parsed(result_dumps, sorted({*numbers, *NUMERIC_COLUMNS}), FREE_TEXT_COLUMNS)

    def text(name: str) -> Column:
        return F.get("values", F.array_position("header", F.lit(name)).cast("int") - 1)

    typed = rows.withColumns({f"_{field.name}": text(field.name).try_cast(field.dataType) for field in schema})
    unfit = F.lit(False)
    for name in numbers:
        unfit = unfit | (text(name).isNotNull() & F.col(f"_{name}").isNull())
    good = F.col("values").isNotNull() & ~unfit
    return typed.select(
        "dump_id", "row_no", "check_name", "taken_at",
        *(F.when(good, F.col(f"_{field.name}")).alias(field.name) for field in schema),
        F.when(~good, F.col("line")).alias("corrupt"), F.col("header").alias("headers"))


def saved_backlog_lines(result_dumps: DataFrame) -> DataFrame:
    """The readable lines of the saved ``store_backlog`` results that name ip, directory and backlog."""
    schema = StructType([SAVED_RESULT_SCHEMA[name] for name in ("ip", "directory", "backlog_gb")])
    rows = typed_results(result_dumps.filter(F.col("check_name") == "store_backlog"), schema)
    complete = F.size(F.array_intersect("headers", F.array(*map(F.lit, schema.names)))) == len(schema)
    return rows.filter(F.col("corrupt").isNull() & complete)
