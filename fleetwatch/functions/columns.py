"""Column expressions shared by the checks.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM.  Integer quotients truncate toward zero (Spark ``div``),
which is how the checks count whole GB, MB and hours.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit divisors used by the checks.
MB = 1000 * 1000          # input directory sizes are bytes, shown in MB
GIB_IN_KIB = 1024 * 1024  # storage sizes are KiB, shown in whole GB
HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator: Column | str, divisor: int | Column) -> Column:
    """Integer division truncated toward zero; NULL when an operand is NULL."""
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return F.call_function("div", _col(numerator), d)


def scale_size(c: Column | str, unit: int) -> Column:
    """Size in whole ``unit``s, e.g. ``scale_size("total_size", GIB_IN_KIB)``."""
    return int_div(c, unit)


def span_hours(oldest: Column | str, latest: Column | str) -> Column:
    """Whole hours between two epoch-second values, truncated toward zero."""
    return int_div(_col(latest) - _col(oldest), HOUR)


def epoch_seconds(ts: Column | str) -> Column:
    """A timestamp as whole epoch seconds, the fraction dropped toward the past."""
    return F.unix_seconds(_col(ts).cast("timestamp"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return int_div(micros, 1_000_000)


def format_epoch(c: Column | str) -> Column:
    """Epoch seconds as report text such as ``01-Nov-2026 03:05:00 PM`` (UTC)."""
    return F.date_format(F.timestamp_seconds(_col(c)), "dd-MMM-yyyy hh:mm:ss a")


def format_report_date(c: Column | str, style: str = "subject") -> Column:
    """A date as the mail subject text (``01 Nov 2026``) or file label (``2026-11-01``)."""
    pattern = {"subject": "dd MMM yyyy", "file": "yyyy-MM-dd"}[style]
    return F.date_format(_col(c), pattern)


def utc_hour(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def epoch_day(c: Column | str) -> Column:
    """The UTC date of an epoch-second value."""
    return F.to_date(F.timestamp_seconds(_col(c)))


def parse_grouped_int(c: Column | str) -> Column:
    """Text with thousands commas as a signed 64-bit integer, NULL if invalid."""
    cleaned = F.regexp_replace(_col(c), ",", "")
    valid = cleaned.rlike(r"^-?[0-9]+$")
    return F.when(valid, cleaned.try_cast("bigint"))


def extract_digits(c: Column | str) -> Column:
    """Only the digits of a text, read as an integer; NULL when none remain."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def split_tokens(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters; a blank text gives []."""
    return F.regexp_extract_all(_col(c), F.lit(r"(\S+)"), 1)


def severity_band(c: Column | str, warn_over: int, critical_from: int) -> Column:
    """``critical`` from ``critical_from`` up, ``warning`` above ``warn_over``, else ``ok``.

    The lower bound is strict and the upper inclusive; NULL is ``ok``.
    """
    x = _col(c)
    return (F.when(x >= critical_from, F.lit("critical"))
            .when(x > warn_over, F.lit("warning"))
            .otherwise(F.lit("ok")))


def contains(c: Column | str, text: str) -> Column:
    """Case-sensitive substring test (SQL ``LIKE '%text%'``)."""
    return _col(c).contains(text)


def like_any(c: Column | str, patterns: Iterable[str]) -> Column:
    """True when the column matches any of the SQL LIKE patterns."""
    cond = None
    for p in patterns:
        term = _col(c).like(p)
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def full_match(c: Column | str, regex: str) -> Column:
    """True when the whole text matches ``regex`` (anchors in it are allowed).

    The pattern is wrapped in ``\\A(?:...)\\z`` so that a trailing line break
    cannot satisfy ``$``.
    """
    core = regex
    if core.startswith("^"):
        core = core[1:]
    if core.endswith("$") and not core.endswith("\\$"):
        core = core[:-1]
    return _col(c).rlike(r"\A(?:" + core + r")\z")


def glob_to_regex(glob: str) -> str:
    """A shell-style glob where ``*`` is any run of characters, as a full regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        else:
            out.append(ch if ch.isalnum() else "\\" + ch)
    return r"\A(?s:" + "".join(out) + r")\z"


def html_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` for an HTML cell, in that order."""
    x = F.replace(_col(c), F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    return F.replace(x, F.lit('"'), F.lit("&quot;"))


def as_cell(c: Column | str) -> Column:
    """A value as report text: plain decimal for integers, '' for NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
