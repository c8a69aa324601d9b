"""Stock monitoring: low stock, stock value per manufacturer, dead stock.

Every report joins stock rows to the catalog on ``medicine_id`` (stock rows of
unknown SKUs drop out). Filters on the stock table run before the join so
the join sees only candidate rows; adaptive execution turns the join into a
broadcast at run time when the filtered side turns out small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money, price_dec, top_k


def _is_active(med: DataFrame):
    return ~F.coalesce(med["is_discontinued"], F.lit(False))


def low_stock_alert(inv: DataFrame, med: DataFrame, limit: int | None = 50) -> DataFrame:
    """Stock rows of active SKUs strictly below their reorder level, largest shortfall first.

    One row per stock row (a SKU low in two warehouses gives two rows); stored
    values are used as they are, negative stock included.
    """
    low = inv.where(F.col("stock_quantity") < F.col("reorder_level")).select(
        "inventory_id", "medicine_id", "warehouse_location", "stock_quantity", "reorder_level"
    )
    active = med.where(_is_active(med)).select("medicine_id", "name", "manufacturer_name")
    rows = low.join(active, "medicine_id").withColumn(
        "units_short", F.col("reorder_level") - F.col("stock_quantity")
    )
    cut = top_k(rows, [F.desc("units_short"), F.asc("medicine_id"), F.asc("inventory_id")], limit)
    return cut.select(
        "medicine_id",
        "name",
        "manufacturer_name",
        "warehouse_location",
        "stock_quantity",
        "reorder_level",
        "units_short",
    )


LOW_STOCK_ALERT_SQL = """
SELECT m.medicine_id, m.name, m.manufacturer_name, i.warehouse_location,
       i.stock_quantity, i.reorder_level,
       i.reorder_level - i.stock_quantity AS units_short
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE i.stock_quantity < i.reorder_level
  AND NOT coalesce(m.is_discontinued, false)
ORDER BY units_short DESC, m.medicine_id, i.inventory_id
LIMIT 50
"""


def _priced_units(inv: DataFrame, med: DataFrame) -> DataFrame:
    """Units on hand per priced catalog SKU, with the SKU's manufacturer and price.

    Stock is summed per SKU before the catalog join, so the join and the
    manufacturer aggregate see one row per SKU; because ``medicine_id`` is the
    catalog key, counting these rows counts distinct SKUs without a distinct
    aggregate.
    """
    units = inv.groupBy("medicine_id").agg(F.sum("stock_quantity").alias("units"))
    priced = med.where(F.col("price_inr").isNotNull()).select(
        "medicine_id", "manufacturer_name", price_dec("price_inr").alias("price")
    )
    return units.join(priced, "medicine_id")


def inventory_value_by_manufacturer(inv: DataFrame, med: DataFrame, limit: int | None = 20) -> DataFrame:
    """Distinct SKUs, units and list-price value of stock per manufacturer.

    Unpriced SKUs drop out of all three figures; a NULL manufacturer is a group
    of its own. Value is summed exactly on decimals and rounded half up.
    """
    per_maker = _priced_units(inv, med).groupBy("manufacturer_name").agg(
        F.count(F.lit(1)).alias("distinct_skus"),
        F.sum("units").alias("total_units"),
        money(F.sum(F.col("units") * F.col("price"))).alias("inventory_value_inr"),
    )
    cut = top_k(
        per_maker,
        [F.desc("inventory_value_inr"), F.asc_nulls_last("manufacturer_name")],
        limit,
    )
    return cut.select("manufacturer_name", "distinct_skus", "total_units", "inventory_value_inr")


INVENTORY_VALUE_BY_MANUFACTURER_SQL = """
SELECT m.manufacturer_name,
       count(DISTINCT m.medicine_id) AS distinct_skus,
       sum(i.stock_quantity)::BIGINT AS total_units,
       round(sum(i.stock_quantity * m.price_inr::DECIMAL(18, 4)), 2)::DOUBLE AS inventory_value_inr
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE m.price_inr IS NOT NULL
GROUP BY m.manufacturer_name
ORDER BY inventory_value_inr DESC, m.manufacturer_name NULLS LAST
LIMIT 20
"""


def approx_inventory_value_by_manufacturer(inv: DataFrame, med: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per-manufacturer stock value for every manufacturer, with an estimated SKU count.

    ``approx_distinct_skus`` is a HyperLogLog++ estimate over the joined stock
    rows (relative standard deviation ``rsd``); sketches merge map-side, so the
    estimate needs no distinct shuffle. Units and value stay exact.
    """
    rows = inv.select("medicine_id", "stock_quantity").join(
        med.where(F.col("price_inr").isNotNull()).select(
            "medicine_id", "manufacturer_name", price_dec("price_inr").alias("price")
        ),
        "medicine_id",
    )
    return rows.groupBy("manufacturer_name").agg(
        F.greatest(F.approx_count_distinct("medicine_id", rsd), F.lit(1)).cast("long").alias("approx_distinct_skus"),
        F.sum("stock_quantity").alias("total_units"),
        money(F.sum(F.col("stock_quantity") * F.col("price"))).alias("inventory_value_inr"),
    )


# Exact distinct priced SKUs per manufacturer: what approx_distinct_skus estimates.
EXACT_SKUS_PER_MANUFACTURER_SQL = """
SELECT m.manufacturer_name, count(DISTINCT m.medicine_id) AS distinct_skus
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE m.price_inr IS NOT NULL
GROUP BY m.manufacturer_name
"""


def discontinued_in_stock(inv: DataFrame, med: DataFrame, limit: int | None = 30) -> DataFrame:
    """Stock rows of discontinued SKUs that still hold units, valued at list price.

    A missing price counts as 0, so unpriced dead stock is listed with value 0.
    """
    held = inv.where(F.col("stock_quantity") > 0).select(
        "inventory_id", "medicine_id", "warehouse_location", "stock_quantity"
    )
    dead = med.where(F.coalesce(F.col("is_discontinued"), F.lit(False))).select(
        "medicine_id", "name", "manufacturer_name", "price_inr"
    )
    rows = held.join(dead, "medicine_id").withColumn(
        "deadstock_value_inr",
        money(F.col("stock_quantity") * F.coalesce(price_dec("price_inr"), F.lit(0).cast("decimal(20,4)"))),
    )
    cut = top_k(rows, [F.desc("deadstock_value_inr"), F.asc("medicine_id"), F.asc("inventory_id")], limit)
    return cut.select("name", "manufacturer_name", "warehouse_location", "stock_quantity", "deadstock_value_inr")


DISCONTINUED_IN_STOCK_SQL = """
SELECT m.name, m.manufacturer_name, i.warehouse_location, i.stock_quantity,
       round(i.stock_quantity * coalesce(m.price_inr::DECIMAL(18, 4), 0), 2)::DOUBLE AS deadstock_value_inr
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE coalesce(m.is_discontinued, false) AND i.stock_quantity > 0
ORDER BY deadstock_value_inr DESC, m.medicine_id, i.inventory_id
LIMIT 30
"""
