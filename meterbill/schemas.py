"""Declared schemas of the billing tables and of the rated bill lines."""

from __future__ import annotations

from pyspark.sql.types import StructType

USAGE_DDL = (
    "usage_id BIGINT, subscription_id STRING, meter_id STRING, meter_name STRING, "
    "sku STRING, resource_id STRING, location STRING, usage_start TIMESTAMP_NTZ, "
    "usage_end TIMESTAMP_NTZ, quantity DECIMAL(20,10), reported_at TIMESTAMP_NTZ"
)
SUBSCRIPTIONS_DDL = "subscription_id STRING, display_name STRING, is_system INT"
ACCOUNTS_DDL = "subscription_id STRING, account_code STRING, description STRING"
METERS_DDL = "meter_id STRING, meter_name STRING"
METER_INFO_DDL = "meter_name STRING, meter_desc STRING"
PRICES_DDL = "meter_name STRING, sku STRING, category STRING, unit_price DECIMAL(11,6)"
DISCOUNTS_DDL = (
    "account_code STRING, f_compute DECIMAL(5,4), f_storage DECIMAL(5,4), "
    "f_webapp DECIMAL(5,4), f_eventhubs DECIMAL(5,4), f_database DECIMAL(5,4), "
    "f_ip_address DECIMAL(5,4)"
)

TABLE_DDL = {
    "usage_records": USAGE_DDL,
    "subscriptions": SUBSCRIPTIONS_DDL,
    "subscription_accounts": ACCOUNTS_DDL,
    "meters": METERS_DDL,
    "meter_info": METER_INFO_DDL,
    "prices_gen1": PRICES_DDL,
    "prices_gen2": PRICES_DDL,
    "discounts": DISCOUNTS_DDL,
}

# Columns of a rated bill line, in output order.
BILL_LINE_COLUMNS = [
    "usage_id", "subscription_id", "account_code", "meter_id", "meter_name",
    "meter_desc", "category", "sku", "resource_id", "usage_start", "usage_end",
    "quantity", "list_price", "base_cost", "discount_label", "final_cost", "price_book",
]

INGESTED_USAGE_COLUMNS = [
    "usage_id", "subscription_id", "meter_id", "meter_name", "sku", "resource_id",
    "location", "usage_start", "usage_end", "quantity", "reported_at", "usage_date",
]


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
