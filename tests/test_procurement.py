"""Reorder quantities and supplier rankings on hand-built tables."""

from __future__ import annotations

from builders import inventory, medicines, offers, sales

from shelfwise.operators import procurement


def _units(spark, mid, total, start_id=1):
    """Sales of ``total`` units for one SKU, spread over rows of at most 19 units."""
    rows, left = [], total
    while left > 0:
        q = min(19, left)
        rows.append((mid, q, "2026-01-10"))
        left -= q
    return sales(spark, rows, start_id)


def test_recommendation_truncates_a_double_sum(spark):
    med = medicines(spark, [(1, "A", 1.0, False)])
    inv = inventory(spark, [(1, 1, 10, 50, "2027-01-01")])
    sup = offers(spark, [(1, "S1", 1, 3, 5.0), (2, "S2", 1, 9, 4.0)])
    rows = procurement.reorder_quantity(_units(spark, 1, 511), med, inv, sup).collect()
    assert [(r["avg_daily_sales"], r["lead_time_days"], r["recommended_qty"]) for r in rows] == [(1.4, 3, 13)]


def test_recommendation_from_the_shortest_of_several_leads(spark):
    med = medicines(spark, [(1, "A", 1.0, False)])
    inv = inventory(spark, [(1, 1, 10, 50, "2027-01-01")])
    sup = offers(spark, [(1, "S1", 1, 14, 5.0), (2, "S2", 1, 15, 4.0), (3, "S3", 1, 14, 6.0)])
    rows = procurement.reorder_quantity(_units(spark, 1, 5289), med, inv, sup).collect()
    assert [(r["avg_daily_sales"], r["recommended_qty"]) for r in rows] == [(14.49, 304)]


def test_one_row_per_low_stock_row_and_skus_without_offers_drop_out(spark):
    med = medicines(spark, [(1, "A", 1.0, True), (2, "B", 1.0, False)])
    inv = inventory(spark, [(1, 1, 10, 50, "2027-01-01", "North-WH"), (2, 1, 5, 50, "2027-01-01", "South-WH"),
                            (3, 1, 50, 50, "2027-01-01"), (4, 2, 1, 50, "2027-01-01")])
    sup = offers(spark, [(1, "S1", 1, 5, 5.0)])
    log = _units(spark, 1, 365).unionByName(_units(spark, 2, 365, start_id=100))
    rows = procurement.reorder_quantity_all(log, med, inv, sup).collect()
    assert sorted(r["inventory_id"] for r in rows) == [1, 2]
    assert {r["recommended_qty"] for r in rows} == {12}


def test_cost_and_speed_ranks_share_ties(spark):
    # Supplier names are made up for the test.
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False)])
    sup = offers(spark, [(1, "North, South and Sons Pharma", 1, 14, 95.96), (2, "S2", 1, 15, 116.25),
                         (3, "S3", 1, 14, 95.96), (4, "S2", 1, 3, 140.46), (5, "S9", 2, 7, 1.0), (6, "S9", 9, 1, 1.0)])
    rows = {r["supplier_id"]: (r["cost_rank"], r["speed_rank"]) for r in procurement.supplier_cost_ranking_all(sup, med).collect()}
    assert rows == {1: (1, 2), 2: (3, 4), 3: (1, 2), 4: (4, 1), 5: (1, 1)}


def test_cost_ranking_for_top_sellers_orders_by_cost_rank(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False)])
    sup = offers(spark, [(1, "S1", 1, 14, 3.0), (2, "S2", 1, 15, 2.0), (3, "S3", 2, 14, 1.0)])
    log = sales(spark, [(1, 9, "2026-01-01"), (2, 1, "2026-01-01")])
    rows = procurement.supplier_cost_ranking(sup, log, med, top_n=1).collect()
    assert [(r["supplier_name"], r["cost_rank"], r["speed_rank"]) for r in rows] == [("S2", 1, 2), ("S1", 2, 1)]
