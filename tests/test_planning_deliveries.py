"""Planning reports against plain loops, and deliveries that are repeated or stopped.

All rows are made up for the tests, but for those read from the test data folder.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs, schemas
from shelfwise.operators import planning
from shelfwise.plans import deliveries, load
from shelfwise.session import ensure_checkpoint_root
from shelfwise.sources import read_table, read_tables, swap
import builders as b

AS_OF = dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc)


def test_waste_forecast_equals_selling_lot_by_lot(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r["inventory_id"]: r for r in jobs.expiry_waste_forecast(spark, root).collect()}
    year = defaultdict(int)
    for r in read_table(spark, root, "sales_transactions").collect():
        if dt.date(2025, 3, 16) <= r["sale_date"] <= dt.date(2026, 3, 15):
            year[r["medicine_id"]] += r["quantity_sold"]
    price = {r["medicine_id"]: r["price_inr"] for r in read_table(spark, root, "medicines").collect()}
    lots = [r for r in read_table(spark, root, "inventory").collect() if r["stock_quantity"] > 0 and r["expiry_date"] >= dt.date(2026, 3, 16) and r["medicine_id"] in price]
    assert len(lots) == len(got)
    sold = defaultdict(int)
    for r in sorted(lots, key=lambda r: (r["expiry_date"], r["inventory_id"])):
        sku, days = r["medicine_id"], (r["expiry_date"] - dt.date(2026, 3, 16)).days
        now = min(r["stock_quantity"], max(0, year[sku]) * days // 365 - sold[sku])
        sold[sku] += now
        out = got[r["inventory_id"]]
        assert (out["days_to_expiry"], out["sold_units"], out["unsold_units"]) == (days, now, r["stock_quantity"] - now)
        worth = None if price[sku] is None else round((r["stock_quantity"] - now) * round(price[sku] * 100)) / 100
        assert out["unsold_value_inr"] == worth


def test_transfers_serve_the_largest_shortage_first(spark):
    med = b.medicines(spark, [(1, "a", 1.0, False), (2, "gone", 1.0, True)])
    inv = b.inventory(spark, [
        (1, 1, 0, 50, "2026-09-01", "N"), (2, 1, 40, 50, "2026-09-01", "S"), (3, 1, 95, 50, "2026-09-01", "E"),
        (4, 1, 60, 50, "2026-09-01", "W"), (5, 1, 900, 50, "2026-03-15", "X"), (6, 2, 0, 9, "2026-09-01"), (7, 2, 90, 9, "2026-09-01"),
    ])
    got = {(r["from_inventory_id"], r["to_inventory_id"], r["units"]) for r in planning.stock_transfers(inv, med, AS_OF).collect()}
    assert got == {(3, 1, 45), (4, 1, 5), (4, 2, 5)}


def test_season_forecast_beats_even_demand_and_ignores_the_season_itself(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    sales = read_table(spark, root, "sales_transactions")
    rows = planning.season_demand_forecast(sales).collect()
    error = lambda c: sum(abs(r[c] - r["actual_units"]) for r in rows)
    assert error("forecast_units") <= 0.75 * error("baseline_units")
    before = planning.season_demand_forecast(sales.where("sale_date < '2025-12-01'")).collect()
    only = lambda rows: {(r["medicine_id"], r["forecast_units"], r["baseline_units"]) for r in rows}
    assert only(before) == only(rows) and all(r["actual_units"] == 0 for r in before)


def test_deliveries_stopped_half_way_are_completed_once(spark, scratch, monkeypatch):
    sales = b.sales(spark, [(1, 2, "2025-12-30"), (1, 2, "2026-01-05"), (1, 2, "2026-01-05", "Winter", 2), (2, 1, "2026-02-01")])
    move, moved = swap._move, []

    def stopping(spark_, source, target):
        if moved:
            raise KeyboardInterrupt
        moved.append(target)
        move(spark_, source, target)

    monkeypatch.setattr(swap, "_move", stopping)
    with pytest.raises(KeyboardInterrupt):
        deliveries.append_deliveries(spark, sales, scratch)
    monkeypatch.undo()
    assert read_table(spark, scratch, "sales_transactions").count() == 1
    want = [("2025-12", 0, 1, 1), ("2026-01", 1, 2, 3), ("2026-02", 3, 1, 4)]
    for _ in range(2):
        got = deliveries.append_deliveries(spark, sales, scratch)
        assert sorted(map(tuple, got.collect())) == want
        assert sorted(read_table(spark, scratch, "sales_transactions").collect()) == sorted(sales.collect())


def feed(spark, rows):
    return spark.createDataFrame([(i, n, p, "false", "M", "t", "pack", "c", "") for i, n, p in rows], schemas.CATALOG_FEED)


def test_merging_a_delivery_twice_changes_nothing(spark, scratch):
    med = b.medicines(spark, [(1, "old", 1.0, True), (2, "kept", 2.0, False), (5, "same", 1.0, False)])
    lines = feed(spark, [("1", "new", "NA"), ("1", "new", "-"), ("3", "a", "1"), ("4", "x", "1"), ("4", "y", "1"), ("", "z", "1"), ("5", "", "1")])
    once = deliveries.merge_catalog(spark, lines, med, scratch)
    want = {(1, "new", None), (2, "kept", 2.0), (3, "a", 1.0), (5, "same", 1.0)}
    content = lambda df: {(r["medicine_id"], r["name"], r["price_inr"]) for r in df.collect()}
    assert content(once) == want
    assert content(deliveries.merge_catalog(spark, lines, once, scratch)) == want
    bad = spark.read.parquet(f"{scratch}/catalog_quarantine.parquet").collect()
    assert sorted((r["name"] or "", r["rules"]) for r in bad) == [
        ("", ["name_missing"]), ("x", ["id_of_different_lines"]), ("y", ["id_of_different_lines"]), ("z", ["id_not_integer"]),
    ]


def test_repaired_tables_pass_the_reload_and_need_no_further_repair(spark, scratch):
    good = (1, 1, 2, b.D("2026-01-05"), "Winter", b.TS("2026-01-05 10:00:00"))
    wrong = (2, 1, 2, b.D("2026-01-05"), "winter", b.TS("2026-01-05 10:00:00"))
    bad = [(3, 1, 0, *good[3:]), (4, 9, 1, *good[3:]), (5, 1, 1, *good[3:]), (5, 1, 2, *good[3:]), (6, 2, 1, *good[3:]), (7, 1, 1, None, "Winter", good[5])]
    tables = {
        "medicines": b.medicines(spark, [(1, "a", 1.0, False), (1, "a", 1.0, False), (2, "b", 1.0, False), (2, "c", 1.0, False)]),
        "inventory": b.inventory(spark, [(1, 1, 5, 2, "2026-09-01"), (2, 1, -5, 2, "2026-09-01")]),
        "sales_transactions": spark.createDataFrame([good, wrong, (*good[:4], None, good[5]), *bad], schemas.SALES_TRANSACTIONS),
        "supplier_offers": b.offers(spark, []),
    }
    first = {r[0]: tuple(r[1:]) for r in deliveries.repair_tables(spark, tables, f"{scratch}/once").collect()}
    assert first == {"medicines": (4, 1, 2, 1, 0), "inventory": (2, 0, 1, 1, 0), "sales_transactions": (9, 1, 6, 2, 1), "supplier_offers": (0, 0, 0, 0, 0)}
    held = spark.read.parquet(f"{scratch}/once/sales_transactions_quarantine.parquet").collect()
    assert {(r["transaction_id"], *r["rules"]) for r in held} == {
        (3, "quantity_sold_not_positive"), (4, "unknown_medicine"), (5, "transaction_id_repeated"), (6, "unknown_medicine"), (7, "sale_date_null", "season_null"),
    }
    repaired = read_tables(spark, f"{scratch}/once")
    again = {r[0]: tuple(r[1:]) for r in deliveries.repair_tables(spark, repaired, f"{scratch}/twice").collect()}
    assert again == {name: (r[3], 0, 0, r[3], 0) for name, r in first.items()}
    assert all(r["written"] for r in load.reload_tables(spark, repaired, f"{scratch}/loaded").collect())


def test_repair_stores_sales_once_besides_the_repaired_table(spark, scratch):
    at = b.TS("2026-01-05 10:00:00")
    tables = {
        "medicines": b.medicines(spark, [(1, "a", 1.0, False)]), "inventory": b.inventory(spark, []), "supplier_offers": b.offers(spark, []),
        "sales_transactions": spark.range(50_000).selectExpr("id AS transaction_id", "1L AS medicine_id", "2L AS quantity_sold").select(
            "*", F.lit(b.D("2026-01-05")).alias("sale_date"), F.lit("Winter").alias("season"), F.lit(at).alias("recorded_at")),
    }
    kept = Path(ensure_checkpoint_root(spark).removeprefix("file:"))
    size = lambda folder: sum(p.stat().st_size for p in folder.rglob("*") if p.is_file())
    before = size(kept)
    deliveries.repair_tables(spark, tables, f"{scratch}/repaired").collect()
    assert size(kept) - before < 2 * size(Path(scratch))


def test_delivery_months_do_not_follow_the_session_time_zone(spark, scratch):
    at = dt.datetime(2026, 1, 1, 2, tzinfo=dt.timezone.utc)
    sales = spark.createDataFrame([(1, 1, 1, at.date(), "Winter", at)], schemas.SALES_TRANSACTIONS)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [tuple(r) for r in deliveries.append_deliveries(spark, sales, scratch).collect()] == [("2026-01", 0, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_purchase_orders_take_the_cheapest_valid_offer(spark):
    med = b.medicines(spark, [(1, "a", 1.0, False), (2, "b", 1.0, False), (3, "gone", 1.0, True), (4, "full", 1.0, False), (5, "no offer", 1.0, False)])
    inv = b.inventory(spark, [(k, k, 5 if k != 4 else 90, 50, "2026-09-01") for k in range(1, 6)] + [(9, 1, 0, 9, "2026-09-01", "S")])
    sup = b.offers(spark, [(1, "S", 1, 3, 2.5), (2, "T", 1, 3, 2.5), (3, "T", 1, 2, -1.0), (4, None, 2, 13, 0.1), (5, "S", 2, 1, 0.2), (6, "S", 3, 1, 1.0), (7, "S", 4, 1, 1.0)])
    sales = b.sales(spark, [(k, 365, "2026-01-05") for k in range(1, 6)])
    got = sorted(tuple(r) for r in planning.purchase_orders(med, inv, sales, sup).collect())
    assert got == [(1, "a", 1, "S", 3, 2.5, 10, 25.0, 25.0), (2, "b", 4, None, 13, 0.1, 20, 2.0, 2.0)]


def test_substitutes_are_the_cheapest_in_stock_with_the_same_ingredients(spark):
    row = lambda id_, price, gone=False, pack="strip", one="X (5mg)", two=None: (id_, f"m{id_}", price, gone, "A", "allo", pack, one, two)
    med = spark.createDataFrame(
        [row(1, 9.0), row(2, 3.0), row(3, 2.0), row(4, 1.0, gone=True), row(5, 1.0, pack="bottle"), row(6, 1.0, one="Y (5mg)"), row(7, 1.0, two="Z")], schemas.MEDICINES,
    )
    inv = b.inventory(spark, [(k, k, 0 if k == 1 else 7, 5, "2026-09-01") for k in (1, 2, 3, 4, 5, 6, 7)])
    got = {r["medicine_id"]: r for r in planning.stock_substitutes(inv, med, AS_OF).collect()}
    assert set(got) == {1} and 3 in tuple(got[1])
