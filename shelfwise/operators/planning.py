"""Planning: what to move between warehouses, substitute, write off, order and expect to sell.

The allocation reports deal units out one after another (the first short row is
served first, the first lot to expire is sold first). They are written as running
sums over a SKU's rows, so nothing is dealt out in a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import Clock, money, price_dec
from shelfwise.operators.demand import sku_sales_totals


def _active(med: DataFrame) -> DataFrame:
    return med.where(~F.coalesce("is_discontinued", F.lit(False)))


def stock_transfers(inv: DataFrame, med: DataFrame, as_of=None) -> DataFrame:
    """Units to move from rows above their reorder level to rows of the same SKU below it.

    Only active SKUs and unexpired surplus count. Missing units of a SKU stand in
    line, largest shortage first, and so do its spare units; the nth spare unit goes
    to the nth missing one.
    Between two neighbouring ends of either line all units share one giver and one
    taker, so both lines are merged by their ends and never joined row by row.
    """
    rows = inv.join(_active(med).select("medicine_id"), "medicine_id", "left_semi")
    gap = F.col("stock_quantity") - F.col("reorder_level")
    place = F.struct("inventory_id", "warehouse_location")

    def line(rows: DataFrame, units: Column, name: str) -> DataFrame:
        order = Window.partitionBy("medicine_id").orderBy(F.desc("_units"), "inventory_id").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("_units", units).select("medicine_id", F.sum("_units").over(order).alias("end"), place.alias(name))

    takers = line(rows.where(gap < 0), -gap, "taker")
    givers = line(rows.where((gap > 0) & (F.col("expiry_date") >= F.lit(Clock.of(as_of).lo))), gap, "giver")
    ends = takers.unionByName(givers, allowMissingColumns=True).groupBy("medicine_id", "end").agg(F.max("taker").alias("taker"), F.max("giver").alias("giver"))
    by_end = Window.partitionBy("medicine_id").orderBy("end")
    from_last = Window.partitionBy("medicine_id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    parts = ends.select(
        "medicine_id",
        (F.col("end") - F.lag("end", 1, 0).over(by_end)).alias("units"),
        F.last("taker", ignorenulls=True).over(from_last).alias("taker"),
        F.last("giver", ignorenulls=True).over(from_last).alias("giver"),
    )
    return parts.where("taker is not null and giver is not null").select(
        "medicine_id",
        F.col("giver.inventory_id").alias("from_inventory_id"),
        F.col("taker.inventory_id").alias("to_inventory_id"),
        F.col("giver.warehouse_location").alias("from_warehouse"),
        F.col("taker.warehouse_location").alias("to_warehouse"),
        "units",
    )


STOCK_TRANSFERS_SQL = """
WITH places AS (
    SELECT inventory_id, medicine_id, warehouse_location, stock_quantity - reorder_level AS gap, expiry_date
    FROM inventory
    WHERE medicine_id IN (SELECT medicine_id FROM medicines WHERE NOT coalesce(is_discontinued, false))
),
takers AS (
    SELECT *, sum(-gap) OVER (PARTITION BY medicine_id ORDER BY gap, inventory_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM places WHERE gap < 0
),
givers AS (
    SELECT *, sum(gap) OVER (PARTITION BY medicine_id ORDER BY gap DESC, inventory_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM places WHERE gap > 0 AND expiry_date >= DATE '2026-03-16'
),
moved AS (
    SELECT g.medicine_id, g.inventory_id AS from_inventory_id, t.inventory_id AS to_inventory_id,
           g.warehouse_location AS from_warehouse, t.warehouse_location AS to_warehouse,
           (least(g.upto, t.upto) - greatest(g.upto - g.gap, t.upto + t.gap))::BIGINT AS units
    FROM givers g JOIN takers t ON t.medicine_id = g.medicine_id
)
SELECT * FROM moved WHERE units > 0
"""


def _plain(c: str) -> Column:
    """Text without regard to case, outer and repeated spaces; empty text for NULL."""
    return F.coalesce(F.lower(F.trim(F.regexp_replace(c, " +", " "))), F.lit(""))


def stock_substitutes(inv: DataFrame, med: DataFrame, as_of=None) -> DataFrame:
    """For each active SKU without sellable stock the cheapest active one with the same ingredients and pack.

    Sellable are unexpired units. Ingredients match in either order. SKUs without any
    ingredient or without a pack label have no substitute; nor may others find one.
    """
    units = inv.where((F.col("expiry_date") >= F.lit(Clock.of(as_of).lo)) & (F.col("stock_quantity") > 0))
    units = units.groupBy("medicine_id").agg(F.sum("stock_quantity").alias("units"))
    one, two = _plain("short_composition1"), _plain("short_composition2")
    content = F.struct(_plain("pack_size_label").alias("pack"), F.least(one, two).alias("low"), F.greatest(one, two).alias("high"))
    skus = _active(med).select("medicine_id", "name", "price_inr", content.alias("content")).join(units, "medicine_id", "left")
    comparable = (F.col("content.pack") != "") & (F.col("content.high") != "")
    choice = F.struct(F.col("price_inr").isNull().alias("unpriced"), "price_inr", "medicine_id", "name", "units")
    best = skus.where(F.col("units").isNotNull() & comparable).groupBy("content").agg(F.min(choice).alias("best"))
    out = skus.where("units is null")
    # rows that can match nothing stay out of the join, where they would meet in one task
    found = out.where(comparable).join(best, "content", "left").unionByName(out.where(~comparable), allowMissingColumns=True)
    return found.select(
        "medicine_id",
        "name",
        F.col("best.medicine_id").alias("substitute_id"),
        F.col("best.name").alias("substitute_name"),
        F.col("best.price_inr").alias("substitute_price_inr"),
        F.col("best.units").alias("substitute_units"),
    )


STOCK_SUBSTITUTES_SQL = r"""
WITH units AS (
    SELECT medicine_id, sum(stock_quantity)::BIGINT AS units FROM inventory
    WHERE expiry_date >= DATE '2026-03-16' AND stock_quantity > 0 GROUP BY 1
),
plain AS (
    SELECT m.medicine_id, m.name, m.price_inr, u.units,
           nullif(lower(trim(regexp_replace(pack_size_label, ' +', ' ', 'g'))), '') AS pack,
           nullif(lower(trim(regexp_replace(short_composition1, ' +', ' ', 'g'))), '') AS one,
           nullif(lower(trim(regexp_replace(short_composition2, ' +', ' ', 'g'))), '') AS two
    FROM medicines m LEFT JOIN units u ON u.medicine_id = m.medicine_id
    WHERE NOT coalesce(m.is_discontinued, false)
),
ranked AS (
    SELECT o.medicine_id, o.name, s.medicine_id AS substitute_id, s.name AS substitute_name,
           s.price_inr AS substitute_price_inr, s.units AS substitute_units,
           row_number() OVER (PARTITION BY o.medicine_id ORDER BY s.price_inr NULLS LAST, s.medicine_id) AS place
    FROM plain o LEFT JOIN plain s
      ON s.units IS NOT NULL AND s.pack = o.pack AND coalesce(o.one, o.two) IS NOT NULL
     AND ((s.one IS NOT DISTINCT FROM o.one AND s.two IS NOT DISTINCT FROM o.two)
          OR (s.one IS NOT DISTINCT FROM o.two AND s.two IS NOT DISTINCT FROM o.one))
    WHERE o.units IS NULL
)
SELECT medicine_id, name, substitute_id, substitute_name, substitute_price_inr, substitute_units
FROM ranked WHERE place = 1
"""


def expiry_waste_forecast(inv: DataFrame, sales: DataFrame, med: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Units of each stock row that will be unsold at its expiry, and their value at list price.

    A SKU goes on selling as in the last ``days`` days, from the lot that expires
    first. With D the demand up to a lot's expiry and Q the stock up to and with that
    lot, the units sold by then are the least of Q and of D + (Q - Q') over this and
    all earlier lots: a running sum and a running minimum give them.
    """
    clock = Clock.of(as_of)
    recent = sales.where(F.col("sale_date").between(F.lit(clock.minus(days - 1)), F.lit(clock.day)))
    demand = recent.groupBy("medicine_id").agg(F.greatest(F.sum("quantity_sold"), F.lit(0)).alias("_year"))
    lots = inv.where((F.col("stock_quantity") > 0) & (F.col("expiry_date") >= F.lit(clock.lo)))
    lots = lots.select("inventory_id", "medicine_id", "stock_quantity", F.datediff("expiry_date", F.lit(clock.lo)).cast("long").alias("days_to_expiry"))
    lots = lots.join(med.select("medicine_id", "price_inr"), "medicine_id").join(demand, "medicine_id", "left")
    by_expiry = Window.partitionBy("medicine_id").orderBy("days_to_expiry", "inventory_id")
    so_far = by_expiry.rowsBetween(Window.unboundedPreceding, 0)
    sellable = F.call_function("div", F.coalesce("_year", F.lit(0)) * F.col("days_to_expiry"), F.lit(days))
    lots = lots.withColumn("_stock", F.sum("stock_quantity").over(so_far))
    lots = lots.withColumn("_sold", F.col("_stock") + F.least(F.lit(0), F.min(sellable - F.col("_stock")).over(so_far)))
    lots = lots.withColumn("sold_units", (F.col("_sold") - F.lag("_sold", 1, 0).over(by_expiry)).cast("long"))
    unsold = F.col("stock_quantity") - F.col("sold_units")
    return lots.select(
        "inventory_id", "medicine_id", "days_to_expiry", "stock_quantity", "sold_units", unsold.alias("unsold_units"),
        money(unsold * price_dec("price_inr")).alias("unsold_value_inr"),
    )


def purchase_orders(
    med: DataFrame, inv: DataFrame, sales: DataFrame, sup: DataFrame, period_days: int = 365, safety_days: int = 7
) -> DataFrame:
    """One order line per active SKU with a short stock row, placed with its cheapest supplier.

    The quantity covers the mean daily demand over the supplier's lead time and
    ``safety_days``. Every line also gives the total ordered from its supplier.
    """
    short = inv.where(F.col("stock_quantity") < F.col("reorder_level")).select("medicine_id")
    offer = F.struct("unit_cost", "lead_time_days", "supplier_id", "supplier_name")
    best = sup.where("unit_cost >= 0 and lead_time_days >= 0").groupBy("medicine_id").agg(F.min(offer).alias("offer"))
    rows = _active(med).select("medicine_id", "name").join(short, "medicine_id", "left_semi").join(best, "medicine_id")
    rows = rows.join(sku_sales_totals(sales).select("medicine_id", "total_units"), "medicine_id").select("medicine_id", "name", "offer.*", "total_units")
    v = F.col("total_units").cast("double") / F.lit(float(period_days))
    quantity = (v * F.col("lead_time_days") + v * F.lit(float(safety_days))).cast("long")
    lines = rows.withColumn("order_quantity", quantity).where("order_quantity >= 1")
    lines = lines.withColumn("_cost", (F.col("order_quantity") * price_dec("unit_cost")).cast("decimal(38,4)"))
    totals = lines.groupBy(F.col("supplier_name").alias("_name")).agg(money(F.sum("_cost")).alias("supplier_total"))
    return lines.join(totals, F.col("supplier_name").eqNullSafe(F.col("_name"))).select(
        "medicine_id", "name", "supplier_id", "supplier_name", "lead_time_days", "unit_cost", "order_quantity",
        money(F.col("_cost")).alias("line_cost"), "supplier_total",
    )


PURCHASE_ORDERS_SQL = """
WITH offers AS (
    SELECT *, row_number() OVER (PARTITION BY medicine_id ORDER BY unit_cost, lead_time_days, supplier_id) AS place
    FROM supplier_offers WHERE unit_cost >= 0 AND lead_time_days >= 0
),
demand AS (SELECT medicine_id, sum(quantity_sold)::DOUBLE / 365 AS v FROM sales_transactions GROUP BY 1),
lines AS (
    SELECT m.medicine_id, m.name, o.supplier_id, o.supplier_name, o.lead_time_days, o.unit_cost,
           trunc(d.v * o.lead_time_days + d.v * 7)::BIGINT AS order_quantity
    FROM medicines m JOIN offers o ON o.medicine_id = m.medicine_id AND o.place = 1
    JOIN demand d ON d.medicine_id = m.medicine_id
    WHERE NOT coalesce(m.is_discontinued, false)
      AND m.medicine_id IN (SELECT medicine_id FROM inventory WHERE stock_quantity < reorder_level)
),
costs AS (
    SELECT *, order_quantity * unit_cost::DECIMAL(18, 2) AS cost FROM lines WHERE order_quantity >= 1
)
SELECT medicine_id, name, supplier_id, supplier_name, lead_time_days, unit_cost, order_quantity,
       cost::DOUBLE AS line_cost, (sum(cost) OVER (PARTITION BY supplier_name))::DOUBLE AS supplier_total
FROM costs
"""

# The season forecast by default: a whole Winter.
SEASON_START, SEASON_END = dt.date(2025, 12, 1), dt.date(2026, 2, 28)
# Weight of the SKU's own season a year ago against its even yearly demand.
SEASON_WEIGHT = 0.75


def season_demand_forecast(sales: DataFrame, first: dt.date = SEASON_START, last: dt.date = SEASON_END) -> DataFrame:
    """Units each SKU will sell from ``first`` to ``last``, beside what it sold and an even-demand baseline.

    The forecast weighs the units sold on the same dates a year earlier, which carry
    the SKU's own season but few sales, with the baseline, which rests on a full year.
    Only sales before ``first`` enter either.
    """
    year = dt.timedelta(days=365)
    n = (last - first).days + 1

    def units(start: dt.date, end: dt.date) -> Column:
        inside = F.col("sale_date").between(F.lit(start), F.lit(end))
        return F.coalesce(F.sum(F.when(inside, F.col("quantity_sold"))), F.lit(0))

    totals = sales.where(F.col("sale_date") <= F.lit(last)).groupBy("medicine_id").agg(
        F.min("sale_date").alias("since"),
        units(first, last).alias("actual_units"),
        units(first - year, min(last - year, first - dt.timedelta(days=1))).alias("season"),
        (units(first - year, first - dt.timedelta(days=1)) * F.lit(n) / F.lit(365.0)).alias("baseline_units"),
    )
    forecast = F.col("season") * F.lit(SEASON_WEIGHT) + F.col("baseline_units") * F.lit(1 - SEASON_WEIGHT)
    return totals.where(F.col("since") < F.lit(first)).select(
        "medicine_id", F.greatest(forecast, F.lit(0.0)).alias("forecast_units"), "actual_units", "baseline_units"
    )
