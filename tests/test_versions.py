"""Versioned tables: atomic replacement, latest rows in any order of arrival, batch and stream in one table."""

import itertools
import os
import tempfile

import pytest

from meterbill.sources import stores
from meterbill.sources.tables import read_table
from meterbill.sources.versions import LatestRows, VersionedTable
from meterbill.streaming.ingest import current_usage_stream, ingest_usage_stream


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_parts_are_replaced_alone_and_by_nothing(spark):
    table = VersionedTable(spark, fresh("parts"), "x int, part string")
    assert table.read().count() == 0
    for part in "ab":
        table.replace(part, spark.range(3).selectExpr("int(id) AS x", f"'{part}' AS part"))
    table.replace("a", spark.range(1).selectExpr("int(7) AS x", "'a' AS part"))
    assert bag(table.read()) == [(0, "b"), (1, "b"), (2, "b"), (7, "a")]
    table.replace("a", table.read("a").limit(0))
    assert bag(table.read()) == [(0, "b"), (1, "b"), (2, "b")]


@pytest.mark.parametrize("step", ["write", "commit"])
def test_stopped_replacement_leaves_the_old_version(spark, monkeypatch, step):
    table = VersionedTable(spark, fresh("stopped"), "x long")
    table.replace("a", spark.range(3).toDF("x"))
    with monkeypatch.context() as patch:
        patch.setattr(table, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace("a", spark.range(9).toDF("x"))
    assert bag(table.read()) == [(0,), (1,), (2,)]


def test_latest_rows_do_not_depend_on_the_order_of_batches(spark):
    # Made-up versions of two records; the second version of record 1 has moved to another day.
    batches = [[(1, None, "day 1"), (2, None, "day 1")], [(1, 5, "day 2")], [(1, 3, "day 1"), (3, 4, "day 9")], [(1, None, "day 1")]]
    for order in itertools.permutations(range(4)):
        table = LatestRows(spark, fresh("latest"), "id long, version long, day string", "id", ["version"])
        for number, i in enumerate(order):
            rows = spark.createDataFrame(batches[i], "id long, version long, day string")
            table.merge(rows, "feed", number)
            table.merge(rows.limit(0), "feed", number)
        assert bag(table.read()) == [(1, 5, "day 2"), (2, None, "day 1"), (3, 4, "day 9")]
        if order[0]:
            break


def test_batches_are_stored_once_until_many_runs_are_merged(spark, monkeypatch):
    monkeypatch.setattr(LatestRows, "RUNS", 4)
    table = LatestRows(spark, fresh("runs"), "id long, version long", "id", ["version"])
    folders = []
    for number in range(17):
        table.merge(spark.createDataFrame([(number % 3, number), (9, -number)], "id long, version long"), "feed", number)
        folders.append(len(os.listdir(f"{table.path}/data")))
        assert len(table.current()["parts"]) <= 7
        assert bag(table.read())[-1] == (9, 0)
    assert folders[:4] == [1, 2, 3, 5] and folders[-1] == 17 + 4 + 1
    assert bag(table.read()) == [(0, 15), (1, 16), (2, 14), (9, 0)]


def test_corrections_and_records_stream_into_one_table(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    day = "timestamp_ntz'2024-01-0{}'"

    def land(feed, rows):
        values = ", ".join(
            f"({c}, {i}L, 's', 'm', 'VM', 'k', 'r', 'l', {day.format(d)}, {day.format(d)}, 1.0, {day.format(d)})" for c, i, d in rows)
        names = "correction_id, usage_id, subscription_id, meter_id, meter_name, sku, resource_id, location, usage_start, usage_end, quantity, reported_at"
        made = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})").withColumn("quantity", stores.F.col("quantity").cast("decimal(20,10)"))
        made.selectExpr(*(["CAST(correction_id AS BIGINT) AS correction_id"] if feed == "corrections" else []), *names.split(", ")[1:]).coalesce(
            1).write.mode("append").parquet(f"{folder}/{feed}")

    def current():
        found = current_usage_stream(spark, f"{folder}/records", f"{folder}/corrections", f"{folder}/table", f"{folder}/checkpoint")
        return bag(found.selectExpr("usage_id", "correction_id", "day(usage_start)"))

    land("corrections", [(7, 1, 3), (8, 9, 4)])
    land("records", [("NULL", 2, 1)])
    assert current() == [(1, 7, 3), (2, None, 1), (9, 8, 4)]
    # After a restart, the record arrives behind its correction, and an older correction behind a newer one.
    land("records", [("NULL", 1, 1), ("NULL", 2, 1)])
    land("corrections", [(6, 1, 5), (7, 1, 3), (9, 2, 6)])
    assert current() == [(1, 7, 3), (2, 9, 6), (9, 8, 4)]
    assert current() == [(1, 7, 3), (2, 9, 6), (9, 8, 4)]


def test_streamed_usage_joins_what_was_loaded_before(spark, sf001):
    folder = tempfile.mkdtemp(prefix="mixed-")
    usage = read_table(spark, sf001, "usage_records")
    usage.where("usage_id % 4 = 0").write.parquet(f"{folder}/old")
    usage.where("usage_id % 4 > 0").write.parquet(f"{folder}/landing")
    stores.ingest_usage_files(spark, f"{folder}/old", f"{folder}/table")
    for _ in range(2):
        found = ingest_usage_stream(spark, f"{folder}/landing", f"{folder}/table", f"{folder}/checkpoint")
        assert found.count() == usage.where("usage_id IS NOT NULL").count()
