"""Expiry risk: stock expiring soon, overstock near expiry, expiry buckets.

Expiry is measured in whole days from ``lo`` (see :class:`Clock`): once a day
has started, stock expiring that day counts as expired. All bounds become date
literals, so range filters on ``expiry_date`` are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import Clock, money, price_dec, top_k

# Expiry bucket labels of the heat map, in display order.
RISK_BUCKETS = ("0_expired", "1_<=30d", "2_31-60d", "3_61-90d", "4_91-180d", "5_>180d")


def _days_left(clock: Clock) -> Column:
    return F.datediff(F.col("expiry_date"), F.lit(clock.lo)).cast("long")


def _within(clock: Clock, days: int) -> Column:
    return F.col("expiry_date").between(F.lit(clock.lo), F.lit(clock.plus(days)))


def expiring_soon(inv: DataFrame, med: DataFrame, as_of=None, edges=(30, 60, 90), limit: int | None = 100) -> DataFrame:
    """Stock rows expiring within ``edges[-1]`` days, with days left and a 30/60/90 bucket.

    Zero stock and discontinued SKUs are kept. A row with 30 days left reads
    ``31-60 days`` when ``as_of`` is past midnight, because buckets compare the
    expiry date with ``day + edge`` while days are counted from the next day.
    """
    clock = Clock.of(as_of)
    first, second, last = edges
    soon = inv.where(_within(clock, last)).select(
        "inventory_id", "medicine_id", "warehouse_location", "stock_quantity", "expiry_date"
    )
    rows = (
        soon.join(med.select("medicine_id", "name"), "medicine_id")
        .withColumn("days_to_expiry", _days_left(clock))
        .withColumn(
            "bucket",
            F.when(F.col("expiry_date") <= F.lit(clock.plus(first)), F.lit(f"0-{first} days"))
            .when(F.col("expiry_date") <= F.lit(clock.plus(second)), F.lit(f"{first + 1}-{second} days"))
            .otherwise(F.lit(f"{second + 1}-{last} days")),
        )
    )
    cut = top_k(rows, [F.asc("days_to_expiry"), F.asc("medicine_id"), F.asc("inventory_id")], limit)
    return cut.select("name", "warehouse_location", "stock_quantity", "expiry_date", "days_to_expiry", "bucket")


EXPIRING_SOON_SQL = """
SELECT m.name, i.warehouse_location, i.stock_quantity, i.expiry_date,
       (i.expiry_date - DATE '2026-03-16')::BIGINT AS days_to_expiry,
       CASE WHEN i.expiry_date <= DATE '2026-04-14' THEN '0-30 days'
            WHEN i.expiry_date <= DATE '2026-05-14' THEN '31-60 days'
            ELSE '61-90 days' END AS bucket
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE i.expiry_date BETWEEN DATE '2026-03-16' AND DATE '2026-06-13'
ORDER BY days_to_expiry, m.medicine_id, i.inventory_id
LIMIT 100
"""


def overstock_near_expiry(
    inv: DataFrame, med: DataFrame, as_of=None, days: int = 90, factor: int = 2, limit: int | None = 50
) -> DataFrame:
    """Priced stock rows expiring within ``days`` that hold more than ``factor`` x their reorder level.

    The whole stock is valued at list price (value at risk); discontinued SKUs
    are included and unpriced SKUs drop out.
    """
    clock = Clock.of(as_of)
    heavy = inv.where(_within(clock, days) & (F.col("stock_quantity") > F.lit(factor) * F.col("reorder_level"))).select(
        "inventory_id", "medicine_id", "warehouse_location", "stock_quantity", "reorder_level", "expiry_date"
    )
    priced = med.where(F.col("price_inr").isNotNull()).select("medicine_id", "name", "price_inr")
    rows = (
        heavy.join(priced, "medicine_id")
        .withColumn("days_to_expiry", _days_left(clock))
        .withColumn("value_at_risk_inr", money(F.col("stock_quantity") * price_dec("price_inr")))
    )
    cut = top_k(rows, [F.desc("value_at_risk_inr"), F.asc("medicine_id"), F.asc("inventory_id")], limit)
    return cut.select(
        "name",
        "warehouse_location",
        "stock_quantity",
        "reorder_level",
        "expiry_date",
        "days_to_expiry",
        "value_at_risk_inr",
    )


OVERSTOCK_NEAR_EXPIRY_SQL = """
SELECT m.name, i.warehouse_location, i.stock_quantity, i.reorder_level, i.expiry_date,
       (i.expiry_date - DATE '2026-03-16')::BIGINT AS days_to_expiry,
       round(i.stock_quantity * m.price_inr::DECIMAL(18, 4), 2)::DOUBLE AS value_at_risk_inr
FROM inventory i JOIN medicines m ON m.medicine_id = i.medicine_id
WHERE i.expiry_date BETWEEN DATE '2026-03-16' AND DATE '2026-06-13'
  AND i.stock_quantity > 2 * i.reorder_level
  AND m.price_inr IS NOT NULL
ORDER BY value_at_risk_inr DESC, m.medicine_id, i.inventory_id
LIMIT 50
"""


def risk_bucket(clock: Clock, edges=(30, 60, 90, 180)) -> Column:
    """Heat-map bucket of ``expiry_date``: expired, then the ``edges`` bands, then beyond."""
    a, b, c, d = edges
    return (
        F.when(F.col("expiry_date") < F.lit(clock.lo), F.lit(RISK_BUCKETS[0]))
        .when(F.col("expiry_date") <= F.lit(clock.plus(a)), F.lit(RISK_BUCKETS[1]))
        .when(F.col("expiry_date") <= F.lit(clock.plus(b)), F.lit(RISK_BUCKETS[2]))
        .when(F.col("expiry_date") <= F.lit(clock.plus(c)), F.lit(RISK_BUCKETS[3]))
        .when(F.col("expiry_date") <= F.lit(clock.plus(d)), F.lit(RISK_BUCKETS[4]))
        .otherwise(F.lit(RISK_BUCKETS[5]))
    )


def inventory_expiry_status(inv: DataFrame, as_of=None, edges=(30, 60, 90, 180)) -> DataFrame:
    """Every stock row with its whole days to expiry (negative once expired) and its bucket."""
    clock = Clock.of(as_of)
    return inv.select(
        "inventory_id",
        "medicine_id",
        "warehouse_location",
        "stock_quantity",
        "expiry_date",
        _days_left(clock).alias("days_to_expiry"),
        risk_bucket(clock, edges).alias("bucket"),
    )


INVENTORY_EXPIRY_STATUS_SQL = """
SELECT inventory_id, medicine_id, warehouse_location, stock_quantity, expiry_date,
       (expiry_date - DATE '2026-03-16')::BIGINT AS days_to_expiry,
       CASE WHEN expiry_date < DATE '2026-03-16' THEN '0_expired'
            WHEN expiry_date <= DATE '2026-04-14' THEN '1_<=30d'
            WHEN expiry_date <= DATE '2026-05-14' THEN '2_31-60d'
            WHEN expiry_date <= DATE '2026-06-13' THEN '3_61-90d'
            WHEN expiry_date <= DATE '2026-09-11' THEN '4_91-180d'
            ELSE '5_>180d' END AS bucket
FROM inventory
"""


def expiry_risk_buckets(inv: DataFrame, as_of=None, edges=(30, 60, 90, 180)) -> DataFrame:
    """Count of stock rows per (warehouse as stored, expiry bucket), expired stock included.

    Counts rows, not distinct SKUs; the counts add up to the stock row count.
    """
    clock = Clock.of(as_of)
    counts = inv.groupBy(F.col("warehouse_location"), risk_bucket(clock, edges).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_skus")
    )
    return counts.orderBy(F.asc_nulls_last("warehouse_location"), "bucket")


EXPIRY_RISK_BUCKETS_SQL = """
SELECT warehouse_location,
       CASE WHEN expiry_date < DATE '2026-03-16' THEN '0_expired'
            WHEN expiry_date <= DATE '2026-04-14' THEN '1_<=30d'
            WHEN expiry_date <= DATE '2026-05-14' THEN '2_31-60d'
            WHEN expiry_date <= DATE '2026-06-13' THEN '3_61-90d'
            WHEN expiry_date <= DATE '2026-09-11' THEN '4_91-180d'
            ELSE '5_>180d' END AS bucket,
       count(*) AS n_skus
FROM inventory
GROUP BY ALL
ORDER BY warehouse_location NULLS LAST, bucket
"""


def expiry_risk_matrix(inv: DataFrame, as_of=None, edges=(30, 60, 90, 180)) -> DataFrame:
    """The bucket counts pivoted to one row per warehouse and one column per bucket.

    All six bucket columns are always present, with 0 where a warehouse has no
    rows in a bucket. The pivot values are fixed, so no extra pass finds them.
    """
    clock = Clock.of(as_of)
    wide = (
        inv.select("warehouse_location", risk_bucket(clock, edges).alias("bucket"))
        .groupBy("warehouse_location")
        .pivot("bucket", list(RISK_BUCKETS))
        .agg(F.count(F.lit(1)))
    )
    filled = wide.select(
        "warehouse_location", *[F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("long").alias(b) for b in RISK_BUCKETS]
    )
    return filled.orderBy(F.asc_nulls_last("warehouse_location"))


EXPIRY_RISK_MATRIX_SQL = """
WITH b AS (
    SELECT warehouse_location,
           CASE WHEN expiry_date < DATE '2026-03-16' THEN '0_expired'
                WHEN expiry_date <= DATE '2026-04-14' THEN '1_<=30d'
                WHEN expiry_date <= DATE '2026-05-14' THEN '2_31-60d'
                WHEN expiry_date <= DATE '2026-06-13' THEN '3_61-90d'
                WHEN expiry_date <= DATE '2026-09-11' THEN '4_91-180d'
                ELSE '5_>180d' END AS bucket
    FROM inventory
)
SELECT warehouse_location,
       count(*) FILTER (WHERE bucket = '0_expired') AS "0_expired",
       count(*) FILTER (WHERE bucket = '1_<=30d') AS "1_<=30d",
       count(*) FILTER (WHERE bucket = '2_31-60d') AS "2_31-60d",
       count(*) FILTER (WHERE bucket = '3_61-90d') AS "3_61-90d",
       count(*) FILTER (WHERE bucket = '4_91-180d') AS "4_91-180d",
       count(*) FILTER (WHERE bucket = '5_>180d') AS "5_>180d"
FROM b
GROUP BY warehouse_location
ORDER BY warehouse_location NULLS LAST
"""
