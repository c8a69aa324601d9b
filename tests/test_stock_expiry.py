"""Stock and expiry reports on small hand-built tables: the day-boundary and pricing rules."""

from __future__ import annotations

from builders import D, inventory, medicines

from shelfwise.operators import expiry, stock

AS_OF = "2026-05-24 12:00:00"


def test_expiry_is_measured_from_the_next_day_after_midnight(spark):
    med = medicines(spark, [(1, "A", 10.0, False), (2, "B", 10.0, False), (3, "C", 10.0, False),
                            (4, "D", 10.0, False), (5, "E", 10.0, False)])
    inv = inventory(spark, [
        (1, 1, 5, 50, "2026-05-24"),   # expires today: already expired
        (2, 2, 0, 50, "2026-05-25"),   # tomorrow, zero stock: 0 days, first bucket
        (3, 3, 5, 50, "2026-06-24"),   # 30 days left but past day + 30
        (4, 4, 5, 50, "2026-08-22"),   # 89 days, last day in range
        (5, 5, 5, 50, "2026-08-23"),   # one day too late
    ])
    rows = {r["name"]: r for r in expiry.expiring_soon(inv, med, AS_OF).collect()}
    assert set(rows) == {"B", "C", "D"}
    assert (rows["B"]["days_to_expiry"], rows["B"]["bucket"]) == (0, "0-30 days")
    assert (rows["C"]["days_to_expiry"], rows["C"]["bucket"]) == (30, "31-60 days")
    assert (rows["D"]["days_to_expiry"], rows["D"]["bucket"]) == (89, "61-90 days")
    buckets = {r["inventory_id"]: r["bucket"] for r in expiry.inventory_expiry_status(inv, AS_OF).collect()}
    assert buckets[1] == "0_expired"


def test_midnight_as_of_keeps_todays_expiry(spark):
    med = medicines(spark, [(1, "A", 10.0, False)])
    inv = inventory(spark, [(1, 1, 5, 50, "2026-05-24")])
    rows = expiry.expiring_soon(inv, med, "2026-05-24 00:00:00").collect()
    assert [(r["days_to_expiry"], r["bucket"]) for r in rows] == [(0, "0-30 days")]


def test_expiring_soon_orders_by_days_then_sku_then_row(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, True)])
    inv = inventory(spark, [(9, 2, 1, 5, "2026-06-01"), (8, 1, 1, 5, "2026-06-01"), (7, 1, 1, 5, "2026-06-01"),
                            (6, 1, 1, 5, "2026-05-30")])
    names = [(r["name"], r["expiry_date"]) for r in expiry.expiring_soon(inv, med, AS_OF, limit=3).collect()]
    assert names == [("A", D("2026-05-30")), ("A", D("2026-06-01")), ("A", D("2026-06-01"))]


def test_discontinued_unpriced_stock(spark):
    med = medicines(spark, [(1, "Gone", None, True, "Maker"), (2, "Live", 2.5, False, "Maker")])
    inv = inventory(spark, [(1, 1, 40, 50, "2026-06-01"), (2, 2, 10, 5, "2026-06-01")])
    assert stock.low_stock_alert(inv, med).count() == 0
    assert expiry.overstock_near_expiry(inv, med, AS_OF).count() == 0
    value = stock.inventory_value_by_manufacturer(inv, med).collect()
    assert [(r["manufacturer_name"], r["distinct_skus"], r["total_units"], r["inventory_value_inr"]) for r in value] == [
        ("Maker", 1, 10, 25.0)
    ]
    dead = stock.discontinued_in_stock(inv, med).collect()
    assert [(r["name"], r["deadstock_value_inr"]) for r in dead] == [("Gone", 0.0)]


def test_reorder_level_edges(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False), (3, "C", 1.0, False)])
    inv = inventory(spark, [(1, 1, 100, 100, "2026-06-01"), (2, 2, 99, 100, "2026-06-01"),
                            (3, 3, -4, 100, "2026-06-01"), (4, 1, 200, 100, "2026-06-01"),
                            (5, 2, 201, 100, "2026-06-01")])
    low = [(r["medicine_id"], r["units_short"]) for r in stock.low_stock_alert(inv, med).collect()]
    assert low == [(3, 104), (2, 1)]
    over = [r["stock_quantity"] for r in expiry.overstock_near_expiry(inv, med, AS_OF).collect()]
    assert over == [201]


def test_value_counts_each_sku_once_across_warehouses(spark):
    med = medicines(spark, [(1, "A", 0.1, False, "M"), (2, "B", 0.2, False, "M"), (3, "C", 1.0, False, None)])
    inv = inventory(spark, [(1, 1, 3, 5, "2026-06-01", "North-WH"), (2, 1, 4, 5, "2026-06-01", "South-WH"),
                            (3, 2, 1, 5, "2026-06-01"), (4, 3, 7, 5, "2026-06-01")])
    rows = {r["manufacturer_name"]: r for r in stock.inventory_value_by_manufacturer(inv, med).collect()}
    assert rows["M"]["distinct_skus"] == 2 and rows["M"]["total_units"] == 8
    assert rows["M"]["inventory_value_inr"] == 0.9
    assert rows[None]["inventory_value_inr"] == 7.0
    approx = {r["manufacturer_name"]: r for r in stock.approx_inventory_value_by_manufacturer(inv, med).collect()}
    assert approx["M"]["approx_distinct_skus"] == 2 and approx["M"]["inventory_value_inr"] == 0.9


def test_matrix_has_every_bucket_and_totals_match(spark):
    inv = inventory(spark, [(1, 1, 1, 1, "2026-05-01", "North-WH"), (2, 1, 1, 1, "2027-01-01", "North-WH"),
                            (3, 2, 1, 1, "2026-06-01", "north-wh")])
    matrix = expiry.expiry_risk_matrix(inv, AS_OF)
    assert matrix.columns == ["warehouse_location", *expiry.RISK_BUCKETS]
    rows = {r["warehouse_location"]: r.asDict() for r in matrix.collect()}
    assert rows["North-WH"]["0_expired"] == 1 and rows["North-WH"]["5_>180d"] == 1
    assert rows["North-WH"]["2_31-60d"] == 0
    assert rows["north-wh"]["1_<=30d"] == 1
    buckets = expiry.expiry_risk_buckets(inv, AS_OF).collect()
    assert sum(r["n_skus"] for r in buckets) == 3
