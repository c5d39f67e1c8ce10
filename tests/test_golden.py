"""Golden results on the hand-sized fixture."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterbill.functions.periods import as_date
from meterbill.operators import eligibility, totals
from meterbill.plans.context import BillingJob
from tests import fixtures


@pytest.fixture(scope="module")
def job(spark):
    return BillingJob(spark, fixtures.tables(spark), fixtures.POLICY, as_date(fixtures.RUN_DATE))


@pytest.fixture(scope="module")
def lines(job):
    return job.lines().cache()


def test_billable_subscriptions(job):
    rows = eligibility.billable_subscriptions(job.tables.subscriptions, job.policy).collect()
    assert sorted(r.subscription_id for r in rows) == ["s1", "s2", "s3", "s7", "s8"]


def test_bill_lines(lines):
    got = {r.usage_id: (r.subscription_id, r.price_book, r.base_cost, r.final_cost) for r in lines.collect()}
    assert got == {
        1: ("s1", "gen1", D("25"), D("22.5")),
        2: ("s1", "gen1", D("1234.56"), D("987.648")),
        3: ("s1", "gen1", D("7"), None),
        4: ("s1", "gen1", D("5"), D("4.5")),
        16: ("s1", "gen1", D("2.5"), D("2.25")),
        9: ("s2", "gen2", D("12"), D("6")),
        10: ("s2", "gen2", D("18"), D("9")),
        11: ("s2", "gen2", D("3"), D("1.5")),
        12: ("s3", "gen1", D("20"), D("20")),
    }


def test_bill_totals_and_subtotals(job, lines):
    got = {r.subscription_id: r.final_total for r in totals.bill_totals(lines, job.tables.subscriptions).collect()}
    assert got == {"s1": D("1016.898"), "s2": D("16.5"), "s3": D("20")}
    subs = {
        r.meter_id: r.final_subtotal
        for r in totals.meter_subtotals(lines).where(F.col("subscription_id") == "s1").collect()
    }
    assert subs == {"m1": D("24.75"), "m2": D("987.648"), "m3": None, "m4": D("4.5")}


def test_provider_total_without_gen2_usage_is_gen1_alone(spark, job):
    rows = [r for r in fixtures.USAGE if r[0] != 9]
    t = fixtures.tables(spark, rows)
    start, end = job.period
    row = totals.provider_totals(t, job.policy, start, end).collect()[0]
    assert (row.gen1_total, row.gen2_total, row.provider_total) == (D("1306.06"), D("0"), D("1306.06"))


def test_zero_length_row_on_cutover_is_in_both_periods(spark):
    t = fixtures.tables(spark)
    feb = BillingJob(spark, t, fixtures.POLICY, as_date("2024-02-27"))
    assert {r.usage_id for r in feb.lines().collect()} == {16}
