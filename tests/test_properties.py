"""Properties of rating on randomly generated usage (made-up rows, odd values included)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterbill.functions.periods import as_date
from meterbill.operators import totals
from meterbill.operators.rating import line_columns
from meterbill.plans.context import BillingJob
from tests import fixtures

SUBS = ["s1", "S1 ", "s2", "s3", "s7", "s8", "s4", "zz"]
METERS = [("m1", "VM"), ("M1", "vm "), ("m2", "Blob"), ("m3", "Egress"), ("m4", "VM"), ("m24", "VM"), (None, "VM")]
SKUS = ["A1", "a1 ", "LRS", "GB", "Z9", None]
LOCS = ["central", "East", "north ", "edge", None]
HOURS = [f"2023-12-{d:02d} {h:02d}:00" for d in (24, 26, 31) for h in (0, 23)] + [
    "2024-01-10 00:00", "2024-01-25 23:00", "2024-01-26 00:00", "2024-01-27 05:00",
]

row = st.tuples(
    st.sampled_from(SUBS), st.sampled_from(METERS), st.sampled_from(SKUS), st.sampled_from(LOCS),
    st.sampled_from(HOURS), st.sampled_from([0, 1, 24, -2]), st.sampled_from(["0", "1.5", "-3", "1000000.123"]),
)


def usage_rows(draw_rows):
    out = []
    for i, (sub, (meter, name), sku, loc, start, hours, qty) in enumerate(draw_rows):
        s = dt.datetime.fromisoformat(start)
        e = s + dt.timedelta(hours=hours)
        out.append((i, sub, meter, name, sku, f"r{i % 3}", loc, s.isoformat(sep=" ")[:16], e.isoformat(sep=" ")[:16], qty))
        if i % 5 == 0:
            out.append(out[-1])  # a re-delivered copy
    return out


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_rating_laws(spark, rows):
    t = fixtures.tables(spark, usage_rows(rows))
    job = BillingJob(spark, t, fixtures.POLICY, as_date(fixtures.RUN_DATE))
    lines = line_columns(job.lines()).cache()

    bills = {r.subscription_id: r.final_total for r in totals.bill_totals(lines, t.subscriptions).collect()}
    subs = {}
    for r in totals.meter_subtotals(lines).collect():
        if r.final_subtotal is not None:
            subs[r.subscription_id] = subs.get(r.subscription_id, 0) + r.final_subtotal
    assert {k: v for k, v in bills.items() if v is not None} == subs

    reshuffled = BillingJob(spark, t.with_usage(t.usage.repartition(3)), fixtures.POLICY, as_date(fixtures.RUN_DATE))
    assert bag(line_columns(reshuffled.lines())) == bag(lines)

    per_period = job.lines_by_period("2024-01-27", "2024-01-27")
    assert bag(line_columns(per_period)) == bag(lines)

    for sub in {r.subscription_id for r in lines.select("subscription_id").distinct().collect()}:
        only = t.with_usage(t.usage.where(F.lower(F.rtrim("subscription_id")) == sub))
        home = job.home.where(F.col("subscription_id") == sub)
        alone = line_columns(job.lines(tables=only, home=home))
        assert bag(alone) == bag(lines.where(F.col("subscription_id") == sub))
