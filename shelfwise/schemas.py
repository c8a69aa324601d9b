"""Declared schemas of the stored tables.

The four stored tables (catalog, stock, sales log, supplier offers) and the raw
catalog delivery are flat relations keyed by their first column. Reading with
these schemas keeps scans typed and lets Parquet prune columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEDICINES = T.StructType(
    [
        T.StructField("medicine_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_inr", T.DoubleType()),
        T.StructField("is_discontinued", T.BooleanType()),
        T.StructField("manufacturer_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("pack_size_label", T.StringType()),
        T.StructField("short_composition1", T.StringType()),
        T.StructField("short_composition2", T.StringType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("inventory_id", T.LongType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("reorder_level", T.LongType()),
        T.StructField("last_restocked_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("warehouse_location", T.StringType()),
    ]
)

SALES_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("season", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SUPPLIER_OFFERS = T.StructType(
    [
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("medicine_id", T.LongType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

# The raw catalog delivery: every field is text exactly as delivered.
CATALOG_FEED_COLUMNS = [
    "id",
    "name",
    "price",
    "is_discontinued",
    "manufacturer_name",
    "type",
    "pack_size_label",
    "short_composition1",
    "short_composition2",
]
CATALOG_FEED = T.StructType([T.StructField(c, T.StringType()) for c in CATALOG_FEED_COLUMNS])

# The four stored tables, in load order (parents first).
STORED_TABLES = {
    "medicines": MEDICINES,
    "inventory": INVENTORY,
    "sales_transactions": SALES_TRANSACTIONS,
    "supplier_offers": SUPPLIER_OFFERS,
}

ALL_TABLES = {**STORED_TABLES, "catalog_feed": CATALOG_FEED}

# Each table's primary key is its first column.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in STORED_TABLES.items()}

# Tables that refer to the catalog through medicine_id.
CHILD_TABLES = ("inventory", "sales_transactions", "supplier_offers")
