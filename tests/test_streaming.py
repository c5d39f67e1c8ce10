"""Streaming rating corrects lines when a subscription's earliest row arrives late.

All usage rows are made up for the test.
"""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

from meterbill.functions.periods import as_date
from meterbill.operators.rating import line_columns
from meterbill.plans.context import BillingJob
from meterbill.schemas import TABLE_DDL, struct_of
from meterbill.streaming.rating import rate_usage_stream
from tests import fixtures


def _rows(spec):
    return [
        (i, s, m, n, k, r, loc, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), D(q),
         dt.datetime.fromisoformat(rep))
        for i, s, m, n, k, r, loc, a, b, q, rep in spec
    ]


# s2's later rows arrive first (its first arriving row is in a gen1 region);
# its earliest row, in a gen2 region, arrives in the second file.
FIRST_FILE = [
    (10, "s2", "m1", "VM", "A1", "r7", "central", "2024-01-03 00:00", "2024-01-03 01:00", "6", "2024-01-03 02:00"),
    (11, "s2", "m1", "VM", "A1", "r8", "edge", "2024-01-04 00:00", "2024-01-04 01:00", "1", "2024-01-04 02:00"),
    (1, "s1", "m1", "VM", "A1", "r1", "central", "2024-01-05 00:00", "2024-01-05 01:00", "10", "2024-01-05 02:00"),
]
SECOND_FILE = [
    (9, "s2", "m1", "VM", "A1", "r6", "East", "2024-01-02 00:00", "2024-01-02 01:00", "4", "2024-02-20 00:00"),
    (2, "s1", "m2", "Blob", "LRS", "r2", "central", "2024-01-20 00:00", "2024-01-20 01:00", "100", "2024-02-20 00:00"),
    (2, "s1", "m2", "Blob", "LRS", "r2", "central", "2024-01-20 00:00", "2024-01-20 01:00", "100", "2024-02-20 00:00"),
]


def _land(spark, folder, name, spec, stamp):
    staged = tempfile.mkdtemp(prefix="landing-part-")
    spark.createDataFrame(_rows(spec), struct_of(TABLE_DDL["usage_records"])).coalesce(1).write.mode(
        "overwrite"
    ).parquet(staged)
    part = [f for f in os.listdir(staged) if f.startswith("part-")][0]
    target = os.path.join(folder, name)
    os.link(os.path.join(staged, part), target)
    os.utime(target, (stamp, stamp))


def test_late_earliest_row_corrects_the_book_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-correct-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state, checkpoint = os.path.join(work, "state"), os.path.join(work, "checkpoint")
    all_rows = FIRST_FILE + SECOND_FILE
    tables = fixtures.tables(spark).with_usage(
        spark.createDataFrame(_rows(all_rows), struct_of(TABLE_DDL["usage_records"]))
    )

    def run():
        return rate_usage_stream(spark, landing, tables, state, checkpoint, fixtures.POLICY,
                                 max_files_per_trigger=1, first_run="2024-01-27", last_run="2024-01-27")

    _land(spark, landing, "usage-1.parquet", FIRST_FILE, 1_600_000_000)
    first = {r.usage_id: r.price_book for r in run().lines().collect()}
    assert first[10] == "gen1"

    _land(spark, landing, "usage-2.parquet", SECOND_FILE, 1_600_000_100)
    rater = run()
    got = Counter(tuple(r) for r in rater.lines().collect())
    job = BillingJob(spark, tables, fixtures.POLICY, as_date("2024-01-27"))
    expected = Counter(tuple(r) for r in line_columns(job.lines_by_period("2024-01-27", "2024-01-27"), "period_start").collect())
    assert got == expected
    assert {r.usage_id: r.price_book for r in rater.lines().collect()}[10] == "gen2"
    totals = {r.subscription_id: (r.lines, r.final_total) for r in rater.totals().collect()}
    assert totals["s2"] == (3, D("16.5"))
    assert totals["s1"][0] == 3


def test_only_subscriptions_whose_book_changes_are_rated_again(spark, monkeypatch):
    from meterbill.streaming import rating

    rated = []

    def counted(rows, *rest):
        rated.append(sorted(r.usage_id for r in rows.select("usage_id").collect()))
        return rate(rows, *rest)

    rate = rating.rate
    monkeypatch.setattr(rating, "rate", counted)
    others = [(100 + i, f"x{i}", *FIRST_FILE[0][2:]) for i in range(60)]
    # Its book changes to gen2, then back to gen1 with a still earlier row.
    earliest = (8, "s2", "m1", "VM", "A1", "r6", "central", "2024-01-01 00:00", "2024-01-01 01:00", "4", "2024-03-20 00:00")
    batches = [FIRST_FILE + others, SECOND_FILE, [earliest]]
    usage = [spark.createDataFrame(_rows(b), struct_of(TABLE_DDL["usage_records"])) for b in batches]
    tables = fixtures.tables(spark).with_usage(usage[0].union(usage[1]).union(usage[2]))
    rater = rating.StreamingRater(spark, tables, tempfile.mkdtemp(prefix="rater-"), fixtures.POLICY, "2024-01-27", "2024-01-27", budget="10")
    for number in (0, 1, 1, 2, 2):
        rater.process(usage[number], number)
    assert rated[1:] == [[2, 2, 9, 10, 11]] * 2 + [[8, 9, 10, 11]] * 2
    job = BillingJob(spark, tables, fixtures.POLICY, as_date("2024-01-27"))
    lines = job.lines_by_period("2024-01-27", "2024-01-27")
    assert Counter(map(tuple, rater.lines().collect())) == Counter(map(tuple, line_columns(lines, "period_start").collect()))
    assert Counter(map(tuple, rater.totals().collect())) == Counter(map(tuple, rating.month_to_date(lines).collect()))
    reported = tables.usage.select("usage_id", "reported_at").distinct()
    alerts = rating.budget_alerts(lines.drop("reported_at").join(reported, "usage_id"), "10").collect()
    assert alerts and Counter(map(tuple, rater.alerts().collect())) == Counter(map(tuple, alerts))


def test_ingest_stream_restarts_without_losing_or_repeating_rows(spark):
    from meterbill.streaming.ingest import ingest_usage_stream

    work = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    _land(spark, landing, "usage-1.parquet", FIRST_FILE, 1_600_000_000)
    assert ingest_usage_stream(spark, landing, table, checkpoint).count() == len(FIRST_FILE)
    _land(spark, landing, "usage-2.parquet", SECOND_FILE, 1_600_000_100)
    result = ingest_usage_stream(spark, landing, table, checkpoint)
    assert result.count() == len(FIRST_FILE) + len(SECOND_FILE)
    assert {r.subscription_id for r in result.collect()} == {"s1", "s2"}
