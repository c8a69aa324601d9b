"""Procurement: reorder quantities and supplier offer rankings.

Offer ranks are "1 + number of the SKU's offers with a strictly better value".
They are computed on a tally of offers pre-aggregated to distinct (SKU, cost,
lead time) triples, so a SKU with a very large number of offers still only
sorts its distinct values in one task; both ranks come from windows over the
tally (which share one shuffle by SKU) and join back to the offers once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import bounded, round_ratio, top_k
from shelfwise.operators.demand import sku_sales_totals, top_sellers


def rank_by_values(df: DataFrame, key: str, ranks: dict[str, str]) -> DataFrame:
    """Add one rank column per ``{value column: rank column}``: 1 + rows of the same ``key`` with a smaller value.

    Equal values share a rank and the next rank skips (14, 15, 14 give 1, 3, 1),
    as SQL ``RANK()`` with ascending order does (NULL values first).
    """
    values = list(ranks)
    tally = df.groupBy(key, *values).agg(F.count(F.lit(1)).alias("_n"))
    for value, out in ranks.items():
        upto = Window.partitionBy(key).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        same = Window.partitionBy(key, value)
        tally = tally.withColumn(out, (F.sum("_n").over(upto) - F.sum("_n").over(same) + 1).cast("long"))
    renamed = tally.select(
        F.col(key).alias("_k"), *[F.col(v).alias(f"_v{i}") for i, v in enumerate(values)], *ranks.values()
    )
    cond = F.col(key).eqNullSafe(F.col("_k"))
    for i, v in enumerate(values):
        cond = cond & F.col(v).eqNullSafe(F.col(f"_v{i}"))
    return df.join(renamed, cond).drop("_k", *[f"_v{i}" for i in range(len(values))])


def _ranked_offers(offers: DataFrame) -> DataFrame:
    return rank_by_values(offers, "medicine_id", {"unit_cost": "cost_rank", "lead_time_days": "speed_rank"})


def supplier_cost_ranking_all(sup: DataFrame, med: DataFrame) -> DataFrame:
    """Every offer of every catalogued SKU, ranked within its SKU by cost and, separately, by lead time."""
    return _ranked_offers(sup).join(med.select("medicine_id", "name"), "medicine_id").select(
        "supplier_id", "medicine_id", "name", "supplier_name", "unit_cost", "lead_time_days", "cost_rank", "speed_rank"
    )


SUPPLIER_COST_RANKING_ALL_SQL = """
SELECT o.supplier_id, o.medicine_id, m.name, o.supplier_name, o.unit_cost, o.lead_time_days,
       rank() OVER (PARTITION BY o.medicine_id ORDER BY o.unit_cost) AS cost_rank,
       rank() OVER (PARTITION BY o.medicine_id ORDER BY o.lead_time_days) AS speed_rank
FROM supplier_offers o JOIN medicines m ON m.medicine_id = o.medicine_id
"""


def supplier_cost_ranking(sup: DataFrame, sales: DataFrame, med: DataFrame, top_n: int = 10) -> DataFrame:
    """Offers of the ``top_n`` all-time best sellers with cost and speed ranks.

    The top sellers come from all sales, catalog match or not; the bounded id set
    is broadcast into a semi join before ranking.
    """
    offers = sup.join(bounded(top_sellers(sales, top_n), top_n), "medicine_id", "left_semi")
    ranked = _ranked_offers(offers).join(med.select("medicine_id", "name"), "medicine_id")
    return ranked.orderBy("medicine_id", "cost_rank", "supplier_id").select(
        "medicine_id", "name", "supplier_name", "unit_cost", "lead_time_days", "cost_rank", "speed_rank"
    )


SUPPLIER_COST_RANKING_SQL = """
WITH top AS (
    SELECT medicine_id FROM sales_transactions GROUP BY medicine_id
    ORDER BY sum(quantity_sold) DESC, medicine_id LIMIT 10
)
SELECT o.medicine_id, m.name, o.supplier_name, o.unit_cost, o.lead_time_days,
       rank() OVER (PARTITION BY o.medicine_id ORDER BY o.unit_cost) AS cost_rank,
       rank() OVER (PARTITION BY o.medicine_id ORDER BY o.lead_time_days) AS speed_rank
FROM supplier_offers o JOIN medicines m ON m.medicine_id = o.medicine_id
WHERE o.medicine_id IN (SELECT medicine_id FROM top)
ORDER BY o.medicine_id, cost_rank, o.supplier_id
"""


def _reorder_rows(
    sales: DataFrame, med: DataFrame, inv: DataFrame, sup: DataFrame, period_days: int, safety_days: int
) -> DataFrame:
    """Stock rows below their reorder level with demand rate, fastest lead and recommendation.

    v = all units / ``period_days`` (a double, whatever the history's length);
    the recommendation is ``v * lead + v * safety_days`` truncated toward zero.
    SKUs without sales or without offers drop out; current stock is not
    subtracted. Both per-SKU aggregates are computed before the joins.
    """
    low = inv.where(F.col("stock_quantity") < F.col("reorder_level")).select(
        "inventory_id", "medicine_id", "warehouse_location", "stock_quantity", "reorder_level"
    )
    lead = sup.groupBy("medicine_id").agg(F.min("lead_time_days").alias("lead_time_days"))
    totals = sku_sales_totals(sales).select("medicine_id", "total_units")
    rows = (
        low.join(med.select("medicine_id", "name"), "medicine_id")
        .join(lead, "medicine_id")
        .join(totals, "medicine_id")
    )
    v = F.col("total_units").cast("double") / F.lit(float(period_days))
    rec = v * F.col("lead_time_days") + v * F.lit(float(safety_days))
    return rows.select(
        "inventory_id",
        "medicine_id",
        "name",
        "warehouse_location",
        "stock_quantity",
        "reorder_level",
        round_ratio("total_units", F.lit(int(period_days)), 2).alias("avg_daily_sales"),
        "lead_time_days",
        rec.cast("long").alias("recommended_qty"),
    )


def reorder_quantity(
    sales: DataFrame,
    med: DataFrame,
    inv: DataFrame,
    sup: DataFrame,
    period_days: int = 365,
    safety_days: int = 7,
    limit: int | None = 30,
) -> DataFrame:
    """Largest reorder recommendations for stock rows below their reorder level."""
    rows = _reorder_rows(sales, med, inv, sup, period_days, safety_days)
    order = [F.desc("recommended_qty"), F.asc("medicine_id"), F.asc("inventory_id")]
    return top_k(rows, order, limit).select(
        "name", "stock_quantity", "reorder_level", "avg_daily_sales", "lead_time_days", "recommended_qty"
    )


def reorder_quantity_all(
    sales: DataFrame, med: DataFrame, inv: DataFrame, sup: DataFrame, period_days: int = 365, safety_days: int = 7
) -> DataFrame:
    """Reorder recommendations for every stock row below its reorder level, keyed by stock row."""
    return _reorder_rows(sales, med, inv, sup, period_days, safety_days)


_REORDER_SQL = """
WITH totals AS (
    SELECT medicine_id, sum(quantity_sold)::BIGINT AS total_units
    FROM sales_transactions GROUP BY medicine_id
),
lead AS (
    SELECT medicine_id, min(lead_time_days) AS lead_time_days
    FROM supplier_offers GROUP BY medicine_id
),
rows AS (
    SELECT i.inventory_id, i.medicine_id, m.name, i.warehouse_location, i.stock_quantity,
           i.reorder_level, t.total_units, l.lead_time_days,
           t.total_units::DOUBLE / 365 AS v
    FROM inventory i
    JOIN medicines m ON m.medicine_id = i.medicine_id
    JOIN lead l ON l.medicine_id = i.medicine_id
    JOIN totals t ON t.medicine_id = i.medicine_id
    WHERE i.stock_quantity < i.reorder_level
)
"""

REORDER_QUANTITY_ALL_SQL = (
    _REORDER_SQL
    + """
SELECT inventory_id, medicine_id, name, warehouse_location, stock_quantity, reorder_level,
       (sign(total_units) * ((200 * abs(total_units) + 365) // 730))::DOUBLE / 100 AS avg_daily_sales,
       lead_time_days,
       trunc(v * lead_time_days + v * 7)::BIGINT AS recommended_qty
FROM rows
"""
)

REORDER_QUANTITY_SQL = (
    _REORDER_SQL
    + """
SELECT name, stock_quantity, reorder_level,
       (sign(total_units) * ((200 * abs(total_units) + 365) // 730))::DOUBLE / 100 AS avg_daily_sales,
       lead_time_days,
       trunc(v * lead_time_days + v * 7)::BIGINT AS recommended_qty
FROM rows
ORDER BY recommended_qty DESC, medicine_id, inventory_id
LIMIT 30
"""
)
