"""Integrity checks: row rules, duplicate keys, orphans, row counts, cascade removal.

These restate the stored tables' constraints as queries over any DataFrame.
Each row check is one scan that builds the list of broken rule names per row;
key and reference checks aggregate before they join, so the largest table is
never shuffled row by row just to find a few bad keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import SEASONS, rule_list
from shelfwise.schemas import CHILD_TABLES, PRIMARY_KEYS, STORED_TABLES


def _null_rules(columns) -> dict[str, Column]:
    return {f"{c}_null": F.col(c).isNull() for c in columns}


def medicine_rules() -> dict[str, Column]:
    """Catalog rules: key and name are required; a NULL discontinued flag means false."""
    return _null_rules(["medicine_id", "name"])


def inventory_rules() -> dict[str, Column]:
    """Stock rules: required columns, and stock and reorder level are not negative."""
    rules = _null_rules(["medicine_id", "stock_quantity", "reorder_level", "expiry_date", "warehouse_location"])
    rules["stock_quantity_negative"] = F.col("stock_quantity") < 0
    rules["reorder_level_negative"] = F.col("reorder_level") < 0
    return rules


def sales_rules(seasons=SEASONS) -> dict[str, Column]:
    """Sales rules: required columns, positive quantity, and one of the four season labels."""
    rules = _null_rules(["medicine_id", "quantity_sold", "sale_date", "season"])
    rules["quantity_sold_not_positive"] = F.col("quantity_sold") <= 0
    rules["season_unknown"] = F.col("season").isNotNull() & ~F.col("season").isin(*seasons)
    return rules


def offer_rules() -> dict[str, Column]:
    """Offer rules: required columns, and lead time and cost are not negative."""
    rules = _null_rules(["supplier_name", "medicine_id", "lead_time_days", "unit_cost"])
    rules["lead_time_days_negative"] = F.col("lead_time_days") < 0
    rules["unit_cost_negative"] = F.col("unit_cost") < 0
    return rules


TABLE_RULES = {
    "medicines": medicine_rules,
    "inventory": inventory_rules,
    "sales_transactions": sales_rules,
    "supplier_offers": offer_rules,
}


def check_rows(df: DataFrame, key: str, rules: dict[str, Column]) -> DataFrame:
    """Rows breaking at least one rule: the row's key and the sorted names of the rules broken."""
    flagged = df.select(F.col(key), rule_list(rules).alias("rules"))
    return flagged.where(F.size("rules") > 0)


def check_medicine_rows(med: DataFrame) -> DataFrame:
    return check_rows(med, "medicine_id", medicine_rules())


def check_inventory_rows(inv: DataFrame) -> DataFrame:
    return check_rows(inv, "inventory_id", inventory_rules())


def check_sales_rows(sales: DataFrame) -> DataFrame:
    return check_rows(sales, "transaction_id", sales_rules())


def check_offer_rows(sup: DataFrame) -> DataFrame:
    return check_rows(sup, "supplier_id", offer_rules())


def _rules_sql(key: str, table: str, cases: list[str]) -> str:
    items = ",\n        ".join(cases)
    return f"""
SELECT {key}, rules FROM (
    SELECT {key}, list_sort(list_distinct(list_filter([
        {items}
    ], lambda x: x IS NOT NULL))) AS rules
    FROM {table}
) WHERE len(rules) > 0
"""


def _null_case(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN '{c}_null' END"


CHECK_MEDICINE_ROWS_SQL = _rules_sql("medicine_id", "medicines", [_null_case("medicine_id"), _null_case("name")])

CHECK_INVENTORY_ROWS_SQL = _rules_sql(
    "inventory_id",
    "inventory",
    [
        _null_case("medicine_id"),
        _null_case("stock_quantity"),
        _null_case("reorder_level"),
        _null_case("expiry_date"),
        _null_case("warehouse_location"),
        "CASE WHEN stock_quantity < 0 THEN 'stock_quantity_negative' END",
        "CASE WHEN reorder_level < 0 THEN 'reorder_level_negative' END",
    ],
)

CHECK_SALES_ROWS_SQL = _rules_sql(
    "transaction_id",
    "sales_transactions",
    [
        _null_case("medicine_id"),
        _null_case("quantity_sold"),
        _null_case("sale_date"),
        _null_case("season"),
        "CASE WHEN quantity_sold <= 0 THEN 'quantity_sold_not_positive' END",
        "CASE WHEN season NOT IN ('Winter', 'Spring', 'Summer', 'Monsoon') THEN 'season_unknown' END",
    ],
)

CHECK_OFFER_ROWS_SQL = _rules_sql(
    "supplier_id",
    "supplier_offers",
    [
        _null_case("supplier_name"),
        _null_case("medicine_id"),
        _null_case("lead_time_days"),
        _null_case("unit_cost"),
        "CASE WHEN lead_time_days < 0 THEN 'lead_time_days_negative' END",
        "CASE WHEN unit_cost < 0 THEN 'unit_cost_negative' END",
    ],
)


def duplicate_key_values(df: DataFrame, key) -> DataFrame:
    """Values of ``key`` (a column name or a list of them) held by two or more rows, with row counts.

    Keys with a NULL part are skipped. Counting is a partial aggregate, so a key
    repeated on a third of all rows is still combined map-side before it is
    shuffled.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values held by more than one row, per stored table (identical replays included)."""
    parts = [
        duplicate_key_values(tables[name], key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("long").alias("key_value"), "n_rows"
        )
        for name, key in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_KEYS_SQL = """
SELECT 'medicines' AS table_name, medicine_id AS key_value, count(*) AS n_rows
FROM medicines WHERE medicine_id IS NOT NULL GROUP BY medicine_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory', inventory_id, count(*)
FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_transactions', transaction_id, count(*)
FROM sales_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'supplier_offers', supplier_id, count(*)
FROM supplier_offers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
"""


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL medicine_id is missing from the catalog.

    Each child table is one anti join of its raw rows to the catalog; both sides
    come straight from their shuffles, so adaptive execution splits a hot SKU.
    """
    med = tables["medicines"].select("medicine_id")
    parts = []
    for name in CHILD_TABLES:
        rows = tables[name].where(F.col("medicine_id").isNotNull()).join(med, "medicine_id", "left_anti")
        parts.append(rows.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_id"), "medicine_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_ROWS_SQL = """
SELECT 'inventory' AS table_name, inventory_id AS row_id, medicine_id FROM inventory
WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
UNION ALL
SELECT 'sales_transactions', transaction_id, medicine_id FROM sales_transactions
WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
UNION ALL
SELECT 'supplier_offers', supplier_id, medicine_id FROM supplier_offers
WHERE medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM medicines WHERE medicine_id IS NOT NULL)
"""


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each table (repeats and rule-breaking rows included)."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
             for n in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = """
SELECT 'medicines' AS table_name, count(*) AS n_rows FROM medicines
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'sales_transactions', count(*) FROM sales_transactions
UNION ALL SELECT 'supplier_offers', count(*) FROM supplier_offers
"""


def remove_skus(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The four tables without the SKUs in ``ids`` (one ``medicine_id`` column) and their child rows.

    Every other row is kept unchanged, orphans, NULL ids and replayed copies
    included. Each table is one anti join to the ids as given;
    removing their repeats first would keep Spark from splitting a hot SKU.
    """
    ids = ids.select("medicine_id").where(F.col("medicine_id").isNotNull())
    return {name: df.join(ids, "medicine_id", "left_anti").select(*df.columns) for name, df in tables.items()}
