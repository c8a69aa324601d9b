"""Catalog parsing, sampling, unit expansion, surrogate ids, row rules, keys and references."""

from __future__ import annotations

from builders import TS, inventory, medicines, offers, sales

from shelfwise import schemas
from shelfwise.operators import integrity, prepare


def _feed(spark, rows):
    """Raw catalog lines (id, name, price, flag); the other five fields are filled in."""
    full = [(i, n, p, f, "Maker", "allopathic", "strip of 10", "Compound (5mg)", "") for i, n, p, f in rows]
    return spark.createDataFrame(full, schemas.CATALOG_FEED)


def test_normalize_parses_ids_prices_and_flags(spark):
    # Dirty catalog lines made up for the test: junk prices, odd ids and mixed-case flags.
    feed = _feed(spark, [
        ("7", "Alpha  Tablet", "12.5", "true"),
        ("007", "Beta", "", "FALSE"),
        (" 7", "Gamma", "abc", "1"),
        ("12a", "Delta", "NaN", ""),
        ("N/A", "", "1,299.00", "yes"),
        ("99999999999999999999", "Eps", "120", "True"),
        ("8", "Zeta", "-3.5e2", "TRUE "),
        ("9", "Eta", "1e999", "tRuE"),
    ])
    rows = [tuple(r) for r in prepare.normalize_catalog(feed).select("medicine_id", "name", "price_inr", "is_discontinued").collect()]
    assert rows == [
        (7, "Alpha  Tablet", 12.5, True),
        (7, "Beta", None, False),
        (None, "Gamma", None, False),
        (None, "Delta", None, False),
        (None, None, None, False),
        (None, "Eps", 120.0, True),
        (8, "Zeta", -350.0, False),
        (9, "Eta", None, True),
    ]
    norm = prepare.normalize_catalog(feed).first()
    assert norm["short_composition2"] is None and norm["manufacturer_name"] == "Maker"


def test_feed_violations_name_every_broken_rule(spark):
    # Catalog lines made up for the test, with a reused id, a repeated line and bad keys.
    feed = _feed(spark, [
        ("1", "A", "1", "FALSE"), ("1", "A", "1", "FALSE"), ("2", "", "1", "FALSE"), ("x", "", "1", "FALSE"),
        ("3", "C", "1", "FALSE"), ("4", "D", "1", "FALSE"), ("4", "E", "2", "TRUE"),
    ])
    rows = sorted((r["id"], r["name"], tuple(r["rules"])) for r in prepare.catalog_feed_violations(feed).collect())
    assert rows == [
        ("1", "A", ("duplicate_id",)),
        ("1", "A", ("duplicate_id",)),
        ("2", "", ("name_missing",)),
        ("4", "D", ("duplicate_id",)),
        ("4", "E", ("duplicate_id",)),
        ("x", "", ("id_not_integer", "name_missing")),
    ]


def test_sample_is_exact_distinct_and_independent_of_layout(spark):
    med = medicines(spark, [(i, f"M{i}", 1.0, False) for i in range(1, 301)])
    first = prepare.sample_skus(med, n=40, seed=7).collect()
    ids = [r["medicine_id"] for r in first]
    assert len(ids) == 40 == len(set(ids))
    shuffled = med.repartition(7).orderBy("name")
    assert sorted(ids) == sorted(r["medicine_id"] for r in prepare.sample_skus(shuffled, n=40, seed=7).collect())
    assert sorted(ids) != sorted(r["medicine_id"] for r in prepare.sample_skus(med, n=40, seed=8).collect())
    assert prepare.sample_skus(med, n=1000).count() == 300


def test_expand_units_skips_non_positive_quantities(spark):
    log = sales(spark, [(1, 3, "2026-01-01"), (2, 0, "2026-01-01"), (3, -2, "2026-01-01"), (4, 1, "2026-01-01")])
    log = log.unionByName(log.where("transaction_id = 1"))
    rows = prepare.expand_sales_units(log).collect()
    assert len(rows) == 7
    assert sorted(r["unit_no"] for r in rows if r["transaction_id"] == 1) == [1, 1, 2, 2, 3, 3]


def test_cost_is_exact_decimal_half_up(spark):
    med = medicines(spark, [(1, "A", 1.005, False), (2, "B", None, False), (3, "C", 0.03, False)])
    rows = {r["medicine_id"]: r["unit_cost"] for r in prepare.cost_from_list_price(med, ratio="0.5").collect()}
    assert rows == {1: 0.5, 2: 25.0, 3: 0.02}
    rows = {r["medicine_id"]: r["unit_cost"] for r in prepare.cost_from_list_price(med, ratio="0.3", default_price=10).collect()}
    assert rows[2] == 3.0 and rows[1] == 0.3


def test_dense_ids_follow_arrival_order_whatever_the_partitioning(spark):
    base = [(10, TS("2026-01-01 10:00:03")), (11, TS("2026-01-01 10:00:01")), (12, TS("2026-01-01 10:00:02")),
            (13, TS("2026-01-01 10:00:01"))]
    copies = [(12, TS("2026-01-01 10:00:02"))] * 3
    df = spark.createDataFrame(base + copies, "transaction_id bigint, recorded_at timestamp")
    for layout in (df, df.repartition(5), df.coalesce(1)):
        rows = sorted(prepare.assign_ids(layout, ["recorded_at", "transaction_id"], partitions=3).collect(),
                      key=lambda r: r["new_id"])
        assert [r["new_id"] for r in rows] == list(range(1, 8))
        assert [r["transaction_id"] for r in rows] == [11, 13, 12, 12, 12, 12, 10]


def test_row_rules(spark):
    inv = spark.createDataFrame(
        [(1, 1, -1, 5, None, None, "W"), (2, None, 3, -2, None, None, None), (3, 1, 0, 0, None, None, "W")],
        schemas.INVENTORY,
    )
    rows = {r["inventory_id"]: r["rules"] for r in integrity.check_inventory_rows(inv).collect()}
    assert rows == {
        1: ["expiry_date_null", "stock_quantity_negative"],
        2: ["expiry_date_null", "medicine_id_null", "reorder_level_negative", "warehouse_location_null"],
        3: ["expiry_date_null"],
    }
    log = sales(spark, [(1, 0, "2026-01-01", "Autumn"), (1, 1, "2026-01-01", "winter"), (1, 2, "2026-01-01", None),
                        (1, 2, "2026-01-01", "Winter")])
    rows = {r["transaction_id"]: r["rules"] for r in integrity.check_sales_rows(log).collect()}
    assert rows == {1: ["quantity_sold_not_positive", "season_unknown"], 2: ["season_unknown"], 3: ["season_null"]}
    sup = offers(spark, [(1, None, 1, -1, 0.0), (2, "S", 1, 0, -0.5), (3, "S", 1, 0, 0.0)])
    rows = {r["supplier_id"]: r["rules"] for r in integrity.check_offer_rows(sup).collect()}
    assert rows == {1: ["lead_time_days_negative", "supplier_name_null"], 2: ["unit_cost_negative"]}
    med = spark.createDataFrame([(1, None, None, None, None, None, None, None, None)], schemas.MEDICINES)
    assert [r["rules"] for r in integrity.check_medicine_rows(med).collect()] == [["name_null"]]


def test_duplicate_keys_and_orphans(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False)])
    inv = inventory(spark, [(1, 1, 1, 1, "2027-01-01"), (1, 3, 1, 1, "2027-01-01"), (2, None, 1, 1, "2027-01-01")])
    log = sales(spark, [(1, 1, "2026-01-01", "Winter", 5), (3, 1, "2026-01-01", "Winter", 5), (2, 1, "2026-01-01")],
                start_id=10)
    sup = offers(spark, [(1, "S", 4, 2, 1.0)])
    tables = {"medicines": med, "inventory": inv, "sales_transactions": log, "supplier_offers": sup}
    dups = sorted(tuple(r) for r in integrity.duplicate_keys(tables).collect())
    assert dups == [("inventory", 1, 2), ("sales_transactions", 5, 2)]
    orphans = sorted(tuple(r) for r in integrity.orphan_rows(tables).collect())
    assert orphans == [("inventory", 1, 3), ("sales_transactions", 5, 3), ("supplier_offers", 1, 4)]
    counts = {r["table_name"]: r["n_rows"] for r in integrity.table_row_counts(tables).collect()}
    assert counts == {"medicines": 2, "inventory": 3, "sales_transactions": 3, "supplier_offers": 1}
