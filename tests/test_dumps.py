"""Saved text results: parsing rules and an exact round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetwatch.sources.dumps import dump_token_numbers, dump_tokens, parse_result_dumps
from fleetwatch.sources.tables import read_table
from tests.rows import table

# A saved result made up for the test: a leading blank line, CRLF ends, a
# multi-word reason, a reason holding '---' and one bad number.
SAMPLE = ("\r\nip   num_files  reason\r\n---  ---------  -------------------\r\n"
          "h1       1,234  evicted by operator\r\nh2           7  a---b\r\n"
          "h3        oops  TICKET-3\r\n\r\n3 rows selected\r\n")


def test_sample_dump(spark):
    dumps = table(spark, "result_dumps", [
        (1, "held_fetchers", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), SAMPLE),
        (2, "held_fetchers", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), None),
        (3, "store_backlog", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc),
         "ip  num_files\n--  ---------\n\n0 rows selected\n")])
    got = sorted(tuple(r) for r in parse_result_dumps(dumps).collect())
    assert got == [(1, 1, "held_fetchers", ["h1", "1234", "evicted by operator"], None),
                   (1, 2, "held_fetchers", ["h2", "7", "a---b"], None),
                   (1, 3, "held_fetchers", None, "h3        oops  TICKET-3")]


def test_tokens_number_every_line(spark):
    dumps = table(spark, "result_dumps", [
        (1, "x", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), "a  b\n\n-1.5 1,234\r\n")])
    toks = sorted(tuple(r) for r in dump_token_numbers(dumps).collect())
    assert toks == [(1, 1, 1, "a", None, None), (1, 1, 2, "b", None, None),
                    (1, 3, 1, "-1.5", None, 15), (1, 3, 2, "1,234", 1234, 1234)]
    assert dump_tokens(dumps).count() == 4


def _format_dump(rows, header):
    """Write rows as an aligned text table with comma-grouped numbers."""
    cells = [[f"{v:,}" if isinstance(v, int) else str(v) for v in r] for r in rows]
    widths = [max([len(h)] + [len(c[i]) for c in cells]) for i, h in enumerate(header)]
    lines = ["  ".join(h.ljust(w) for h, w in zip(header, widths)),
             "  ".join("-" * w for w in widths)]
    lines += ["  ".join(c.rjust(w) if c[:1].isdigit() else c.ljust(w) for c, w in zip(r, widths))
              for r in cells]
    return "\n".join(lines) + f"\n\n{len(rows)} rows selected\n"


def test_round_trip_of_store_rows(spark, sf0001):
    store = (read_table(spark, sf0001, "store_dirs")
             .filter(F.col("num_files").isNotNull() & F.col("total_size").isNotNull())
             .select("ip", "directory", "num_files",
                     F.expr("total_size div 1048576").alias("backlog_gb")))
    rows = [tuple(r) for r in store.collect()]
    text = _format_dump(rows, ["ip", "directory", "num_files", "backlog_gb"])
    dumps = table(spark, "result_dumps", [(7, "store_backlog",
                                           dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc), text)])
    parsed = parse_result_dumps(dumps).collect()
    assert all(r["corrupt"] is None for r in parsed)
    back = sorted((v[0], v[1], int(v[2]), int(v[3])) for v in (r["values"] for r in parsed))
    assert back == sorted(rows)
