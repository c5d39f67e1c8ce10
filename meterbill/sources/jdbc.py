"""Reading the billing tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbill.schemas import TABLE_DDL, struct_of
from meterbill.sources.tables import BillingTables

# Table names of the billing relations in the database, by relation.
DEFAULT_TABLE_NAMES = {
    "usage_records": "usage_records",
    "subscriptions": "subscriptions",
    "subscription_accounts": "subscription_accounts",
    "meters": "meters",
    "meter_info": "meter_info",
    "prices_gen1": "prices_gen1",
    "prices_gen2": "prices_gen2",
    "discounts": "discounts",
}


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Cast the columns read to the declared schema, in declared order."""
    schema = struct_of(TABLE_DDL[name])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_usage_jdbc(spark: SparkSession, url: str, properties: dict, table: str = "usage_records",
                    num_partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """Read the usage facts in ``num_partitions`` parallel range queries on ``usage_id``.

    The id bounds come from one small ``min``/``max`` query, so every executor
    reads its own slice of the table instead of one connection reading it all.
    """
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(usage_id) AS lo, MAX(usage_id) AS hi FROM {table}) b",
                        properties=properties)
        .collect()[0]
    )
    if bounds["lo"] is None:
        return spark.createDataFrame([], struct_of(TABLE_DDL["usage_records"]))
    props = dict(properties, fetchsize=str(fetch_size))
    df = spark.read.jdbc(
        url, table, column="usage_id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=props,
    )
    return _conform(df, "usage_records")


def read_billing_tables_jdbc(spark: SparkSession, url: str, properties: dict,
                             table_names: dict | None = None, num_partitions: int = 64) -> BillingTables:
    """All eight billing relations from a database; the usage table is read in parallel."""
    names = {**DEFAULT_TABLE_NAMES, **(table_names or {})}

    def small(name: str) -> DataFrame:
        return _conform(spark.read.jdbc(url, names[name], properties=properties), name)

    return BillingTables(
        usage=read_usage_jdbc(spark, url, properties, names["usage_records"], num_partitions),
        subscriptions=small("subscriptions"),
        accounts=small("subscription_accounts"),
        meters=small("meters"),
        meter_info=small("meter_info"),
        prices_gen1=small("prices_gen1"),
        prices_gen2=small("prices_gen2"),
        discounts=small("discounts"),
    )
