"""Column helpers: mixed date formats, amounts, exact half-up rounding, whitespace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from portolan.functions.dates import parse_mixed_date
from portolan.functions.numeric import parse_amount, pct_half_up, round_half_up_quotient
from portolan.functions.text import normalize_whitespace


def test_mixed_dates(spark):
    rows = [("2013-06-28T00:00:00Z",), ("6/30/2025 12:00:00 AM",), ("12/1/2019 1:05:00 PM",),
            ("2/30/2019 12:00:00 AM",), ("",), (None,), ("2013-06-28",), (" 6/30/2025 12:00:00 AM",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_mixed_date(F.col("s"))).collect()]
    assert got == [dt.date(2013, 6, 28), dt.date(2025, 6, 30), dt.date(2019, 12, 1), None, None, None, None, None]


def test_amounts(spark):
    rows = [("1,500",), ("23,000,000",), ("42",), ("",), ("NaN",), ("Infinity",), ("1e3",), ("12 USD",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_amount(F.col("s"))).collect()]
    assert got == [1500.0, 23000000.0, 42.0, None, None, None, 1000.0, None, None]


def test_half_up_on_exact_quotient(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(pct_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [6.3, 12.5, 66.7, 0.0, None]
    money = spark.createDataFrame([(1_005_000_000.0,), (4_994_999_999.0,)], "x double")
    got = [r[0] for r in money.select(round_half_up_quotient(F.col("x"), F.lit(10**9), 2)).collect()]
    assert got == [1.01, 4.99]


def test_whitespace(spark):
    # Made-up text mixing tabs, no-break spaces and information separators.
    df = spark.createDataFrame([("  a\tb c\u001cd\n\n e  ",), ("   ",)], "s string")
    got = [r[0] for r in df.select(normalize_whitespace(F.col("s"))).collect()]
    assert got == ["a b c d e", ""]


def test_amounts_beyond_all_bounds(spark):
    from portolan.functions.numeric import money, parse_amount

    rows = spark.createDataFrame([("1e400",), ("1e40",), ("12.5",)], "t string")
    found = rows.select(parse_amount(rows.t), money(parse_amount(rows.t)).cast("double")).collect()
    assert [tuple(r) for r in found] == [(None, None), (1e40, None), (12.5, 12.5)]
