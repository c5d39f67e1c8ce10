"""Redelivery, reissue and reading back of delivered months, on the hand-sized fixture."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterbill.functions.periods import as_date
from meterbill.plans import delivery
from meterbill.plans.context import BillingJob
from meterbill.sources import deliveries, sinks
from tests import fixtures


@pytest.fixture
def output(spark):
    folder = tempfile.mkdtemp(prefix="delivered-")
    spark.conf.set("spark.meterbill.outputUri", folder)
    yield folder
    spark.conf.unset("spark.meterbill.outputUri")


def job_of(spark, **tables):
    return BillingJob(spark, replace(fixtures.tables(spark), **tables), fixtures.POLICY, as_date(fixtures.RUN_DATE))


def files(output):
    found = {}
    for folder, _, names in os.walk(os.path.join(output, fixtures.RUN_DATE)):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                found[os.path.join(folder, name)] = file.read()
    return found


def test_renamed_and_lost_clients_leave_no_archives(spark, output):
    tables = fixtures.tables(spark)
    former = tables.accounts.withColumn("description", F.concat(F.lit("Former "), "description"))
    delivery.deliver_month(job_of(spark, accounts=former))
    before = files(output)
    left = job_of(spark, subscriptions=tables.subscriptions.where("subscription_id NOT IN ('s3', 'S3')"))
    objects = delivery.deliver_month(left).collect()
    assert sorted(files(output)) == sorted(r.object_name for r in objects)
    assert len(objects) == len(before) - 1
    assert not any("Former" in r.object_name for r in objects)


def test_failed_delivery_keeps_the_month(spark, output, monkeypatch):
    delivery.deliver_month(job_of(spark))
    before = files(output)
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "deliver_single_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            delivery.deliver_month(job_of(spark, accounts=fixtures.tables(spark).accounts.withColumn("description", F.lit("New"))))
    assert files(output) == before


def test_reissue_replaces_one_archive_under_its_name(spark, output):
    full = delivery.deliver_month(job_of(spark)).collect()
    before = files(output)
    renamed = job_of(spark, accounts=fixtures.tables(spark).accounts.withColumn("description", F.lit("New name")))
    (made,) = delivery.reissue(renamed, "S1  ").collect()
    after = files(output)
    assert set(after) == set(before)
    assert [name for name in after if after[name] != before[name]] == [made.object_name]
    assert b"New_name" in after[made.object_name]
    assert delivery.reissue(job_of(spark), "no such subscription").count() == 0
    assert files(output) == after
    assert sorted(r.object_name for r in full) == sorted(after)


def test_detail_files_are_read_back_in_order(spark, output):
    rows = [("s1", "f.csv", 0, "h"), ("s1", "f.csv", 1, '"a\nb";c'), ("s2", "f.csv", 0, "h")]
    sinks.write_bill_files(spark.createDataFrame(rows, "subscription_id string, file string, line_no int, line string"), output)
    named = spark.createDataFrame([(f"{output}/s1/f.csv",), (f"{output}/s2/f.csv",)], "object_name string")
    found = delivery.read_lines(named).select("line_no", "line").collect()
    assert sorted(map(tuple, found)) == [(1, "h"), (1, "h"), (2, '"a\nb";c')]
