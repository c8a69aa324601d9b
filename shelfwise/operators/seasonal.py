"""Seasonal demand: season tags, top sellers per season, seasonal lift and restocking.

Seasons are taken as stored on each sales row, so wrong or odd labels (and
NULL) form season groups of their own; :func:`tag_season` and
:func:`season_mismatches` derive the season from the date instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import SEASON_BY_MONTH, dec_lit, round_ratio, season_col, top_k, upcoming_season
from shelfwise.operators.demand import units_sum


def tag_season(sales: DataFrame, date_col: str = "sale_date", calendar=SEASON_BY_MONTH) -> DataFrame:
    """Season of each sale's date from the fixed month calendar, ignoring the stored label."""
    return sales.select("transaction_id", date_col, season_col(date_col, calendar).alias("season_tag"))


_SEASON_CASE = """CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(sale_date) IN (3, 4) THEN 'Spring'
            WHEN month(sale_date) IN (5, 6, 7) THEN 'Summer'
            ELSE 'Monsoon' END"""

TAG_SEASON_SQL = f"""
SELECT transaction_id, sale_date, {_SEASON_CASE} AS season_tag
FROM sales_transactions
"""


def season_mismatches(sales: DataFrame, calendar=SEASON_BY_MONTH) -> DataFrame:
    """Sales rows whose stored season is NULL or differs (as exact text) from their date's season."""
    tagged = sales.select(
        "transaction_id",
        "sale_date",
        F.col("season").alias("stored_season"),
        season_col("sale_date", calendar).alias("expected_season"),
    )
    return tagged.where(~F.col("stored_season").eqNullSafe(F.col("expected_season")))


SEASON_MISMATCHES_SQL = f"""
SELECT transaction_id, sale_date, season AS stored_season, expected_season
FROM (SELECT *, {_SEASON_CASE} AS expected_season FROM sales_transactions)
WHERE season IS DISTINCT FROM expected_season
"""


def _season_units(sales: DataFrame) -> DataFrame:
    return sales.groupBy("medicine_id", "season").agg(units_sum(sales).alias("season_units"))


def top_per_season(sales: DataFrame, med: DataFrame, k: int = 5) -> DataFrame:
    """SKUs ranked by units within each stored season (years pooled), rank <= ``k``, ties kept.

    Ranks are computed over all sales (catalog match or not) and then limited to
    catalogued SKUs, so ranks may show gaps. ``rank() <= k`` lets Spark insert a
    per-partition group limit before the season shuffle, so each season's
    window only sorts the few rows that can still reach the cut.
    """
    units = _season_units(sales)
    w = Window.partitionBy("season").orderBy(F.desc("season_units"))
    ranked = units.withColumn("rnk", F.rank().over(w).cast("long")).where(F.col("rnk") <= int(k))
    kept = ranked.join(med.select("medicine_id", "name"), "medicine_id")
    return kept.orderBy(F.asc_nulls_last("season"), "rnk", "medicine_id").select(
        "season", "rnk", "name", F.col("season_units").alias("units")
    )


TOP_PER_SEASON_SQL = """
WITH units AS (
    SELECT season, medicine_id, sum(quantity_sold)::BIGINT AS units
    FROM sales_transactions GROUP BY season, medicine_id
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY season ORDER BY units DESC) AS rnk FROM units
)
SELECT r.season, r.rnk::BIGINT AS rnk, m.name, r.units
FROM ranked r JOIN medicines m ON m.medicine_id = r.medicine_id
WHERE r.rnk <= 5
ORDER BY r.season NULLS LAST, r.rnk, r.medicine_id
"""


def season_demand(sales: DataFrame) -> DataFrame:
    """Units per (SKU, stored season) with the SKU's mean season and the season's lift over it.

    The mean is over the SKU's season groups only (seasons without sales are not
    zeros, and their unequal lengths are ignored), so a SKU sold in one season
    has lift 1. The lift is NULL when the mean is 0.
    """
    units = _season_units(sales)
    per_sku = Window.partitionBy("medicine_id")
    stats = units.withColumn("sku_units", F.sum("season_units").over(per_sku)).withColumn(
        "sku_seasons", F.count(F.lit(1)).over(per_sku)
    )
    return stats.select(
        "medicine_id",
        "season",
        "season_units",
        round_ratio("sku_units", "sku_seasons", 1).alias("avg_season_units"),
        round_ratio(F.col("season_units") * F.col("sku_seasons"), "sku_units", 2).alias("seasonal_lift"),
    )


SEASON_DEMAND_SQL = """
WITH units AS (
    SELECT medicine_id, season, sum(quantity_sold)::BIGINT AS season_units
    FROM sales_transactions GROUP BY medicine_id, season
),
stats AS (
    SELECT *, sum(season_units) OVER (PARTITION BY medicine_id) AS s,
              count(*) OVER (PARTITION BY medicine_id) AS c
    FROM units
)
SELECT medicine_id, season, season_units,
       (sign(s) * ((20 * abs(s) + c) // (2 * c)))::DOUBLE / 10 AS avg_season_units,
       CASE WHEN s <> 0 THEN
           (sign(season_units) * sign(s) * ((200 * abs(season_units * c) + abs(s)) // (2 * abs(s))))::DOUBLE / 100
       END AS seasonal_lift
FROM stats
"""


def seasonal_restocking_recs(
    sales: DataFrame,
    med: DataFrame,
    inv: DataFrame,
    as_of=None,
    lift=1.5,
    cover_div: int = 4,
    limit: int | None = 20,
    calendar=SEASON_BY_MONTH,
) -> DataFrame:
    """Stock rows of SKUs whose demand in next month's season is well above their average season.

    The upcoming season is a literal worked out on the driver (next month's same
    day, overflowing past short months). A SKU qualifies when its units in that
    season exceed ``lift`` x its mean season; each of its stock rows holding less
    than ``units div cover_div`` (truncated) becomes one recommendation.
    """
    season = upcoming_season(as_of, calendar)
    per_sku = (
        _season_units(sales)
        .groupBy("medicine_id")
        .agg(
            F.sum("season_units").alias("sku_units"),
            F.count(F.lit(1)).alias("sku_seasons"),
            F.max(F.when(F.col("season") == F.lit(season), F.col("season_units"))).alias("season_units"),
        )
        .where(
            F.col("season_units").isNotNull()
            & (F.col("season_units") * F.col("sku_seasons") > dec_lit(lift) * F.col("sku_units"))
        )
    )
    cover = F.col("season_units") - F.col("season_units") % F.lit(int(cover_div))
    stock = inv.select("inventory_id", "medicine_id", "stock_quantity")
    rows = (
        per_sku.join(stock, "medicine_id")
        .where(F.col("stock_quantity") * F.lit(int(cover_div)) < cover)
        .join(med.select("medicine_id", "name"), "medicine_id")
        .select(
            "inventory_id",
            "medicine_id",
            "name",
            F.lit(season).alias("upcoming_season"),
            "season_units",
            round_ratio("sku_units", "sku_seasons", 1).alias("avg_season_units"),
            round_ratio(F.col("season_units") * F.col("sku_seasons"), "sku_units", 2).alias("seasonal_lift"),
            "stock_quantity",
        )
    )
    order = [F.desc_nulls_last("seasonal_lift"), F.asc("medicine_id"), F.asc("inventory_id")]
    return top_k(rows, order, limit).select(
        "name", "upcoming_season", "season_units", "avg_season_units", "seasonal_lift", "stock_quantity"
    )


SEASONAL_RESTOCKING_RECS_SQL = """
WITH units AS (
    SELECT medicine_id, season, sum(quantity_sold)::BIGINT AS season_units
    FROM sales_transactions GROUP BY medicine_id, season
),
stats AS (
    SELECT *, sum(season_units) OVER (PARTITION BY medicine_id) AS s,
              count(*) OVER (PARTITION BY medicine_id) AS c
    FROM units
)
SELECT m.name, t.season AS upcoming_season, t.season_units,
       (sign(t.s) * ((20 * abs(t.s) + t.c) // (2 * t.c)))::DOUBLE / 10 AS avg_season_units,
       CASE WHEN t.s <> 0 THEN
           (sign(t.season_units) * sign(t.s)
            * ((200 * abs(t.season_units * t.c) + abs(t.s)) // (2 * abs(t.s))))::DOUBLE / 100
       END AS seasonal_lift,
       i.stock_quantity
FROM stats t
JOIN inventory i ON i.medicine_id = t.medicine_id
JOIN medicines m ON m.medicine_id = t.medicine_id
WHERE t.season = 'Spring'
  AND t.season_units * t.c > 1.5 * t.s
  AND i.stock_quantity < trunc(t.season_units / 4)
ORDER BY seasonal_lift DESC NULLS LAST, t.medicine_id, i.inventory_id
LIMIT 20
"""
