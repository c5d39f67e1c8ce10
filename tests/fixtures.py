"""A hand-sized billing fixture whose results can be worked out by hand.

Every row is made up for the tests. Short ids stand in for GUIDs; the policy
below uses the same short ids and region names.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from meterbill.policy import BillingPolicy
from meterbill.schemas import TABLE_DDL, struct_of
from meterbill.sources.tables import BillingTables

POLICY = BillingPolicy(
    excluded_name_words=("evaluation", "test", "preview", "guest"),
    total_excluded_name_words=("disabled",),
    excluded_subscription_ids=("s9",),
    excluded_meter_ids=("m23", "m24"),
    gen1_locations=("central",),
    gen2_locations=("east", "north"),
    other_locations=("edge",),
)
RUN_DATE = "2024-01-27"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


USAGE = [
    (1, "s1", "m1", "VM", "A1", "r1", "central", "2023-12-26 00:00", "2023-12-26 01:00", "10"),
    (2, "s1", "m2", "Blob", "LRS", "r;2", "central", "2024-01-25 23:00", "2024-01-26 00:00", "10000"),
    (3, "s1", "m3", "Egress", "GB", "r3", "central", "2024-01-05 00:00", "2024-01-05 01:00", "7"),
    (4, "S1", "M4", "vm", "a1 ", "r4", "Central", "2024-01-05 00:00", "2024-01-05 01:00", "2"),
    (5, "s1", "m1", "VM", "A1", "r1", "central", "2024-01-25 23:30", "2024-01-26 00:30", "100"),
    (6, "s1", "m24", "VM", "A1", "r1", "central", "2024-01-06 00:00", "2024-01-06 01:00", "100"),
    (7, "s1", "m1", "VM", "Z9", "r1", "central", "2024-01-07 00:00", "2024-01-07 01:00", "100"),
    (8, "s1", "m5", "Sql", "S0", "r5", "central", "2024-01-08 00:00", "2024-01-08 01:00", "3"),
    (9, "s2", "m1", "VM", "A1", "r6", "East", "2024-01-02 00:00", "2024-01-02 01:00", "4"),
    (10, "s2", "m1", "VM", "A1", "r7", "central", "2024-01-03 00:00", "2024-01-03 01:00", "6"),
    (11, "s2", "m1", "VM", "A1", "r8", "edge", "2024-01-04 00:00", "2024-01-04 01:00", "1"),
    (12, "s3", "m1", "VM", "A1", "r9", "central", "2024-01-10 00:00", "2024-01-10 01:00", "8"),
    (13, "s8", "m1", "VM", "A1", "r10", "central", "2024-01-10 00:00", "2024-01-10 01:00", "2"),
    (14, "s4", "m1", "VM", "A1", "r11", "central", "2024-01-10 00:00", "2024-01-10 01:00", "100"),
    (15, "s1", None, "VM", "A1", "r1", "central", "2024-01-11 00:00", "2024-01-11 01:00", "100"),
    (16, "s1", "m1", "VM", "A1", "r1", "central", "2024-01-26 00:00", "2024-01-26 00:00", "1"),
]
SUBSCRIPTIONS = [
    ("s1", "Acme Prod", 0), ("s2", "Borealis", 0), ("s3", "Cobalt DISABLED", 0),
    ("s4", "Latest Apps", 0), ("s5", "Platform", 1), ("s6", None, 0), ("s7", "Dormant", 0),
    ("s8", "Nodisc", 0), ("S9", "House Account", 0), ("s10", "Unflagged", None),
]
ACCOUNTS = [
    ("s1", "C1", 'Acme "North" LLC'), ("s2", "C2", "Borealis JSC"), ("s3", "C3", "Cobalt/Юг"),
    ("s4", "C1", "Acme Labs"), ("s7", "C2", "Borealis JSC"), ("s8", "C8", "Nodisc"),
]
METERS = [("m1", "VM"), ("m2", "Blob"), ("m3", "Egress"), ("m4", "VM"), ("m5", "Sql"), ("m24", "VM")]
METER_INFO = [("VM", "Core hours"), ("Blob", "GB hours"), ("Egress", "GB sent")]
PRICES_GEN1 = [
    ("VM", "A1", "Compute", D("2.5")), ("Blob", "LRS", "Storage", D("0.123456")),
    ("Egress", "GB", "Network", D("1")), ("Sql", "S0", "Database", D("4")),
]
PRICES_GEN2 = [("VM", "A1", "compute", D("3"))]
DISCOUNTS = [
    ("C1", D("0.9"), D("0.8"), D("1"), D("1"), D("1"), D("1")),
    ("C2", D("0.5"), D("1"), D("1"), D("1"), D("1"), D("1")),
    ("C3", D("1"), D("1"), D("1"), D("1"), D("1"), None),
]


def tables(spark, usage_rows=None) -> BillingTables:
    usage = [
        (i, s, m, n, k, r, loc, ts(a), ts(b), D(q), ts(b) + dt.timedelta(hours=2))
        for i, s, m, n, k, r, loc, a, b, q in (usage_rows if usage_rows is not None else USAGE)
    ]

    def frame(rows, name):
        return spark.createDataFrame(rows, struct_of(TABLE_DDL[name]))

    return BillingTables(
        usage=frame(usage, "usage_records"),
        subscriptions=frame(SUBSCRIPTIONS, "subscriptions"),
        accounts=frame(ACCOUNTS, "subscription_accounts"),
        meters=frame(METERS, "meters"),
        meter_info=frame(METER_INFO, "meter_info"),
        prices_gen1=frame(PRICES_GEN1, "prices_gen1"),
        prices_gen2=frame(PRICES_GEN2, "prices_gen2"),
        discounts=frame([tuple(r) for r in DISCOUNTS], "discounts"),
    )
