"""Small hand-built tables for tests, with the stored tables' schemas.

All names, makers and quantities here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfwise import schemas


def D(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def TS(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def medicines(spark, rows):
    """Catalog rows as (medicine_id, name, price_inr, is_discontinued[, manufacturer_name])."""
    full = []
    for r in rows:
        mid, name, price, disc = r[:4]
        maker = r[4] if len(r) > 4 else "Acme Labs"
        full.append((mid, name, price, disc, maker, "allopathic", "strip of 10", "Compound (5mg)", None))
    return spark.createDataFrame(full, schemas.MEDICINES)


def inventory(spark, rows):
    """Stock rows as (inventory_id, medicine_id, stock, reorder_level, expiry_date[, warehouse])."""
    full = []
    for r in rows:
        iid, mid, stock, level, expiry = r[:5]
        wh = r[5] if len(r) > 5 else "North-WH"
        full.append((iid, mid, stock, level, D("2026-01-01"), D(expiry) if isinstance(expiry, str) else expiry, wh))
    return spark.createDataFrame(full, schemas.INVENTORY)


def sales(spark, rows, start_id=1):
    """Sales rows as (medicine_id, quantity_sold, sale_date[, season[, transaction_id]])."""
    from shelfwise.functions.calendar import SEASON_BY_MONTH

    full = []
    for i, r in enumerate(rows):
        mid, qty, day = r[:3]
        day = D(day) if isinstance(day, str) else day
        season = r[3] if len(r) > 3 else SEASON_BY_MONTH[day.month - 1]
        tid = r[4] if len(r) > 4 else start_id + i
        recorded = dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i)
        full.append((tid, mid, qty, day, season, recorded))
    return spark.createDataFrame(full, schemas.SALES_TRANSACTIONS)


def offers(spark, rows):
    """Offer rows as (supplier_id, supplier_name, medicine_id, lead_time_days, unit_cost)."""
    return spark.createDataFrame(rows, schemas.SUPPLIER_OFFERS)
