"""Period arithmetic and text formatting."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterbill.functions import formatting
from meterbill.functions.periods import billing_period, containing_periods, cutover, month_number


@pytest.mark.parametrize("year", [2023, 2024])
def test_period_of_every_day_of_a_year(year):
    day = dt.date(year, 1, 1)
    while day.year == year:
        start, end = billing_period(day)
        assert end == dt.datetime(day.year, day.month, 26)
        prev_year, prev_month = (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)
        assert start == dt.datetime(prev_year, prev_month, 26)
        day += dt.timedelta(days=1)


def _periods(spark, pairs):
    df = spark.createDataFrame(
        [(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b in pairs],
        "s timestamp_ntz, e timestamp_ntz",
    )
    first, last = containing_periods(F.col("s"), F.col("e"))
    return [(r.f, r.l) for r in df.select(first.alias("f"), last.alias("l")).collect()]


def test_containing_periods(spark):
    mar = month_number("2024-03-27")
    got = _periods(spark, [
        ("2024-03-01 00:00", "2024-03-01 01:00"),   # inside March's period
        ("2024-02-26 00:00", "2024-02-26 01:00"),   # on the opening cut-over
        ("2024-03-25 23:00", "2024-03-26 00:00"),   # ends on the closing cut-over
        ("2024-03-25 23:30", "2024-03-26 00:30"),   # crosses a cut-over
        ("2024-03-26 00:00", "2024-03-26 00:00"),   # zero length on a cut-over
        ("2024-01-10 00:00", "2024-01-09 00:00"),   # ends before it starts
    ])
    assert got[0] == (mar, mar)
    assert got[1] == (mar, mar)
    assert got[2] == (mar, mar)
    assert got[3][0] > got[3][1]
    assert got[4] == (mar, mar + 1)
    assert got[5] == (month_number("2024-01-27"), month_number("2024-01-27"))
    assert cutover(mar) == dt.datetime(2024, 3, 26)


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).collect()[0].r


def test_formatting(spark):
    assert _one(spark, lambda c: formatting.format_de(c, 16), D("10000"), "decimal(20,10)") == "10.000,0000000000000000"
    assert _one(spark, lambda c: formatting.format_de(c, 7), D("0.1235"), "decimal(9,4)") == "0,1235000"
    assert _one(spark, lambda c: formatting.format_de(c, 2), D("0.125"), "decimal(9,4)") == "0,13"
    assert _one(spark, formatting.format_money, D("1.00496"), "decimal(38,16)") == "1.01"
    assert _one(spark, formatting.format_money, D("4027428.335"), "decimal(38,16)") == "4,027,428.34"
    assert _one(spark, formatting.format_amount, D("1016.898"), "decimal(38,20)") == "1016.90"
    assert _one(spark, formatting.format_amount, D("-0.005"), "decimal(38,20)") == "-0.01"
    assert _one(spark, formatting.discount_label, D("0.925"), "decimal(5,4)") == "7.50 %"
    assert _one(spark, formatting.discount_label, D("1.05"), "decimal(5,4)") == "-5.00 %"
    assert _one(spark, formatting.discount_label, None, "decimal(5,4)") is None
    assert _one(spark, formatting.short_date, dt.datetime(2024, 3, 5, 7), "timestamp_ntz") == "Mar  5 2024 "
