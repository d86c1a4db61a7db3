"""Column expressions at their boundaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetwatch.functions import columns as C


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_integer_division_truncates_toward_zero(spark):
    assert one(spark, lambda c: C.int_div(c, 3600), -7199, "bigint") == -1
    assert one(spark, lambda c: C.int_div(c, 3600), 7199, "bigint") == 1
    assert one(spark, lambda c: C.int_div(c, 3600), None, "bigint") is None


def test_severity_band_bounds(spark):
    got = [one(spark, lambda c: C.severity_band(c, 40, 80), v, "bigint")
           for v in (40, 41, 79, 80, None)]
    assert got == ["ok", "warning", "warning", "critical", "ok"]


def test_format_epoch_is_utc_twelve_hour(spark):
    assert one(spark, C.format_epoch, 0, "bigint") == "01-Jan-1970 12:00:00 AM"
    assert one(spark, C.format_epoch, 1704110400, "bigint") == "01-Jan-2024 12:00:00 PM"


def test_grouped_and_digit_readings(spark):
    assert [one(spark, C.parse_grouped_int, t) for t in ("1,234", "-1.5", "abc", "-12")] == \
        [1234, None, None, -12]
    assert [one(spark, C.extract_digits, t) for t in ("1,234", "-1.5", "abc")] == [1234, 15, None]
    assert one(spark, C.parse_grouped_int, "99999999999999999999") is None


def test_tokens_of_blank_text(spark):
    assert one(spark, C.split_tokens, "   ") == []
    assert one(spark, C.split_tokens, " a  b\tc ") == ["a", "b", "c"]


def test_glob_matches_whole_series_case_sensitively(spark):
    rx = C.glob_to_regex("ma.*.*")
    def match(s):
        return one(spark, lambda c: c.rlike(rx), s)
    assert match("ma.web.1") and match("ma..")
    assert not match("MA.web.1") and not match("ma2.web.1") and not match("ma.web")


def test_full_match_rejects_trailing_newline(spark):
    assert one(spark, lambda c: C.full_match(c, "^db.*$"), "dbloader")
    assert not one(spark, lambda c: C.full_match(c, "^db.*$"), "db\n")
    assert not one(spark, lambda c: C.full_match(c, "^db.*$"), "webdb")


def test_html_escape_order(spark):
    assert one(spark, C.html_escape, 'disk <sda> & "fan"') == \
        "disk &lt;sda&gt; &amp; &quot;fan&quot;"
