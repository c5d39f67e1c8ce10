"""Reading the billing tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from meterbill.schemas import TABLE_DDL, struct_of


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one billing table with its declared schema (no inference)."""
    return spark.read.schema(struct_of(TABLE_DDL[name])).parquet(table_path(tables_dir, name))


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    """Read usage records from a Parquet file or folder with the declared schema."""
    return spark.read.schema(struct_of(TABLE_DDL["usage_records"])).parquet(path)


@dataclass(frozen=True)
class BillingTables:
    """The eight relations a billing run reads."""

    usage: DataFrame
    subscriptions: DataFrame
    accounts: DataFrame
    meters: DataFrame
    meter_info: DataFrame
    prices_gen1: DataFrame
    prices_gen2: DataFrame
    discounts: DataFrame

    def with_usage(self, usage: DataFrame) -> "BillingTables":
        return replace(self, usage=usage)

    def with_prices(self, gen1: DataFrame, gen2: DataFrame) -> "BillingTables":
        return replace(self, prices_gen1=gen1, prices_gen2=gen2)


def load_tables(spark: SparkSession, tables_dir: str) -> BillingTables:
    """Load all billing tables of a folder holding one Parquet file per table."""

    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return BillingTables(
        usage=read("usage_records"),
        subscriptions=read("subscriptions"),
        accounts=read("subscription_accounts"),
        meters=read("meters"),
        meter_info=read("meter_info"),
        prices_gen1=read("prices_gen1"),
        prices_gen2=read("prices_gen2"),
        discounts=read("discounts"),
    )
