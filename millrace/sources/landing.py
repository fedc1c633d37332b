"""Declared schemas of the landing tables and lazy readers for them.

Every table is read with its declared schema (never inferred), so a scan costs no
extra pass and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

LANDING_SCHEMAS: dict[str, str] = {
    "product_categories": "category_id bigint, name string, parent_category_id bigint",
    "catalog_products": (
        "product_id bigint, name string, description string, category_id bigint, "
        "price decimal(10,2), stock_quantity int, creation_date timestamp_ntz, listing_text string"),
    "shop_users": (
        "user_id bigint, first_name string, last_name string, email string, phone string, "
        "registration_date timestamp_ntz, loyalty_status string"),
    "shop_orders": (
        "order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2), "
        "status string, delivery_date timestamp_ntz"),
    "order_details": (
        "order_detail_id bigint, order_id bigint, product_id bigint, quantity int, "
        "price_per_unit decimal(10,2), total_price decimal(10,2)"),
    "broker_messages": (
        "topic string, kafka_partition int, kafka_offset bigint, arrival_time timestamp_ntz, "
        "msg_key string, payload string"),
    "card_holders": (
        "user_id bigint, name string, registration_address string, last_known_location string"),
    "device_sales": (
        "customer_id bigint, age int, gender string, loyalty_member string, product_type string, "
        "sku string, rating int, order_status string, payment_method string, total_price double, "
        "unit_price double, quantity int, purchase_date string, shipping_type string, addons string, "
        "addons_cnt double, addon_total double"),
    "weather_readings": "city string, observed_on string, temp_morning double, temp_evening double",
    "city_districts": "line_no int, federal_district string, city string",
    "customer_contacts": "customer_id bigint, contact_type string, position int",
    "customer_feedback": (
        "feedback_id bigint, kind string, purchase_ref string, customer_id bigint, rating int, "
        "comment string"),
}

# Batches that wait to be taken into the tables above, and exported files.
ARRIVAL_SCHEMAS: dict[str, str] = {
    "catalog_arrivals": (
        "arrival_no bigint, listing_text string, category_id bigint, price decimal(10,2), stock_quantity int, "
        "creation_date timestamp_ntz"),
    "card_holder_arrivals": (
        "arrival_no bigint, user_id bigint, name string, registration_address string, last_known_location string"),
    "purchase_exports": "file_id bigint, file_name string, separator string, content string",
}

# The five tables of the shop database, in load order (parents before children).
SHOP_TABLES = ["product_categories", "shop_users", "catalog_products", "shop_orders", "order_details"]

# All landing tables of the retail and event feeds.
LANDING_TABLES = list(LANDING_SCHEMAS)


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a landing table in declared order (no session needed)."""
    parts = re.split(r",\s*(?![^()]*\))", LANDING_SCHEMAS[name])
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def column_names(name: str) -> list[str]:
    """Column names of a landing table, in declared order."""
    return [c for c, _ in declared_columns(name)]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan one landing table of ``folder`` under its declared schema."""
    return spark.read.schema((LANDING_SCHEMAS | ARRIVAL_SCHEMAS)[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
