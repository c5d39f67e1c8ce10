"""Jobs without reference SQL checked against plain-Python brute force.

Input rows are made up for the tests and include odd rows: copies, NULL keys,
zero-length and inverted intervals.
"""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pandas as pd
from pyspark.sql import functions as F

from meterbill.operators import groups, intervals
from meterbill.plans import audit, monthly
from meterbill.schemas import TABLE_DDL, struct_of


def t(h: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)


ROWS = [
    # id, sub, meter, sku, resource, start h, end h
    (1, "a", "m1", "k", "r1", 0, 2),
    (2, "a", "m1", "k", "r1", 1, 3),
    (3, "A ", "M1", "K ", "r1", 2.5, 2.75),     # folds onto the same keys
    (4, "a", "m1", "k", "r1", 3, 4),            # touches 2 only at an end point
    (4, "a", "m1", "k", "r1", 3, 4),            # a copy
    (5, "a", "m1", "k", "R1", 0, 5),            # other resource (case matters)
    (6, "a", "m1", "k", "r1", 30, 30),          # zero length
    (7, "a", "m1", "k", "r1", 40, 39),          # inverted
    (8, "a", None, "k", "r1", 0, 10),           # NULL meter
    (9, "a", "m1", "k", "r1", 20, 60),          # spans days
    (10, "a", "m1", "k", "r1", 47, 48),         # inside 9
    (11, "b", "m1", "k", "r1", 0, 1),           # other subscription
]


def usage_frame(spark, rows=ROWS):
    data = [
        (i, s, m, "name", k, r, "stack-central", t(a), t(b), D("1.5"), t(b) + dt.timedelta(hours=1))
        for i, s, m, k, r, a, b in rows
    ]
    return spark.createDataFrame(data, struct_of(TABLE_DDL["usage_records"]))


def brute_overlaps(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    recs = [r for r in seen.values() if None not in r[1:5] and r[6] > r[5]]
    out = set()
    for x in recs:
        for y in recs:
            if x[0] >= y[0]:
                continue
            kx = (x[1].rstrip().lower(), x[2].rstrip().lower(), x[3].rstrip().lower(), x[4])
            ky = (y[1].rstrip().lower(), y[2].rstrip().lower(), y[3].rstrip().lower(), y[4])
            lo, hi = max(x[5], y[5]), min(x[6], y[6])
            if kx == ky and hi > lo:
                out.add((x[0], y[0], int((t(hi) - t(lo)).total_seconds())))
    return out


def test_overlapping_pairs(spark):
    got = {tuple(r) for r in intervals.overlapping_pairs(usage_frame(spark)).collect()}
    assert got == brute_overlaps(ROWS)
    assert (9, 10, 3600) in got and (1, 2, 3600) in got


def test_overlapping_pairs_in_day_pieces(spark):
    # A zero row bound forces the piecewise path used for very large keys.
    got = {tuple(r) for r in intervals.overlapping_pairs(usage_frame(spark), max_key_rows=0).collect()}
    assert got == brute_overlaps(ROWS)


def brute_runs(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    groups_ = defaultdict(list)
    for r in seen.values():
        if r[4] is None or r[2] is None or not r[6] > r[5]:
            continue
        groups_[(r[4], r[2].rstrip().lower())].append(r)
    out = set()
    for key, recs in groups_.items():
        recs.sort(key=lambda r: (r[5], r[0]))
        run = [recs[0]]
        reach = recs[0][6]
        for r in recs[1:]:
            if r[5] <= reach:
                run.append(r)
                reach = max(reach, r[6])
            else:
                out.add((*key, t(run[0][5]), t(reach), len(run)))
                run, reach = [r], r[6]
        out.add((*key, t(run[0][5]), t(reach), len(run)))
    return out


def test_activity_runs(spark):
    got = {
        (r.resource_id, r.meter_id, r.run_start, r.run_end, r.records)
        for r in intervals.activity_runs(usage_frame(spark)).collect()
    }
    assert got == brute_runs(ROWS)


def test_activity_runs_in_day_pieces(spark, sf001):
    from meterbill.sources.tables import read_table

    usage = read_table(spark, sf001, "usage_records")
    whole = {tuple(r) for r in intervals.activity_runs(usage).collect()}
    pieces = {tuple(r) for r in intervals.activity_runs(usage, max_key_rows=0).collect()}
    assert whole == pieces
    assert {tuple(r) for r in intervals.activity_runs(usage_frame(spark), max_key_rows=0).collect()} == {
        tuple(r) for r in intervals.activity_runs(usage_frame(spark)).collect()
    }


def test_connected_groups_follow_chains(spark):
    subs = spark.createDataFrame([(s, "x") for s in ["s1", "s2", "s3", "s4", "s5", "s6"]], "subscription_id string, n string")
    accounts = spark.createDataFrame(
        [
            ("s1", "AC-1", "Alpha"), ("s2", "ac-1 ", "Beta"),     # same account, folded
            ("s3", "AC-3", "Beta"),                              # linked to s2 by name
            ("s4", None, None),                                  # alone
            ("s5", "AC-5", "Gamma"), ("s6", "AC-6", "Gamma"),
        ],
        "subscription_id string, account_code string, description string",
    )
    got = {r.subscription_id: (r.group_id, r.group_size) for r in groups.customer_groups(subs, accounts).collect()}
    assert got == {
        "s1": ("s1", 3), "s2": ("s1", 3), "s3": ("s1", 3), "s4": ("s4", 1), "s5": ("s5", 2), "s6": ("s5", 2),
    }


def test_customer_groups_on_tables(spark, sf001):
    got = audit.customer_groups(spark, sf001).toPandas()
    acc = pd.read_parquet(f"{sf001}/subscription_accounts.parquet")
    billable = {r.subscription_id for r in monthly.billable_subscriptions(spark, sf001).collect()}
    parent = {s: s for s in billable}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for row in acc.itertuples():
        if row.subscription_id not in billable:
            continue
        if row.account_code is not None:
            by_key["a" + row.account_code.rstrip().lower()].append(row.subscription_id)
        if row.description is not None:
            by_key["d" + row.description].append(row.subscription_id)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    expected_groups = defaultdict(list)
    for s in billable:
        expected_groups[find(s)].append(s)
    expected = {s: (min(g), len(g)) for g in expected_groups.values() for s in g}
    assert {r.subscription_id: (r.group_id, r.group_size) for r in got.itertuples()} == expected


def test_estimates_within_tolerance(spark, sf001):
    u = pd.read_parquet(f"{sf001}/usage_records.parquet")
    u["sub"] = u.subscription_id.str.rstrip(" ").str.lower()
    exact = u.groupby("sub").resource_id.nunique()
    for r in audit.approx_distinct_resources(spark, sf001).collect():
        e = exact.get(r.subscription_id, 0)
        assert abs(r.resources - e) <= 0.05 * e
    days = u.groupby(u.usage_start.dt.date)["sub"].nunique()
    for r in audit.approx_daily_active_subscriptions(spark, sf001).collect():
        assert abs(r.active - days[r.usage_date]) <= 0.05 * days[r.usage_date]
    n = len(u)
    counts = Counter(u.resource_id.dropna())
    heavy = {r.resource_id: r.row_estimate for r in audit.approx_heavy_resources(spark, sf001).collect()}
    for res, c in counts.items():
        if c > 0.002 * n:
            assert res in heavy
        if c < 0.001 * n:
            assert res not in heavy
    for res, est in heavy.items():
        assert abs(est - counts[res]) <= 0.0005 * n


def test_cost_quantiles_within_rank_tolerance(spark, sf001):
    import math

    lines = monthly.rate_usage(spark, sf001).where(F.col("final_cost").isNotNull() & F.col("category").isNotNull())
    lines = lines.select(F.lower(F.rtrim("category")).alias("c"), F.col("final_cost").cast("double").alias("v")).toPandas()
    for r in monthly.approx_cost_quantiles(spark, sf001).collect():
        vals = sorted(lines[lines.c == r.category].v)
        n = len(vals)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
        assert r.p50 <= r.p90 <= r.p99


def test_anomaly_scores_flag_a_spike_day(spark):
    from meterbill.plans.insights import daily_features, robust_scores

    # Made-up usage: 30 ordinary days of 3 records, one day of 60 records.
    rows = []
    uid = 0
    for day in range(31):
        for k in range(60 if day == 15 else 3):
            uid += 1
            start = dt.datetime(2024, 3, 1) + dt.timedelta(days=day, hours=k % 24)
            rows.append((uid, "s1", f"m{k % 2}", "name", "k", "r", "stack-central", start,
                         start + dt.timedelta(hours=1), D("1"), start))
    usage = spark.createDataFrame(rows, struct_of(TABLE_DDL["usage_records"]))
    scored = {r.usage_date.day: (r.score, r.is_anomaly) for r in robust_scores(daily_features(usage)).collect()}
    flagged = {d for d, (_, a) in scored.items() if a}
    assert flagged == {16}
