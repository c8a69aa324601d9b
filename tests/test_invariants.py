"""Laws between reports, and results that must not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import demand, expiry, integrity, procurement, seasonal, stock
from shelfwise.sources import read_tables

AS_OF = "2026-03-15 12:00:00"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, os.path.join(data_dir, "odd"))


def _reports(t):
    med, inv, sales, sup = t["medicines"], t["inventory"], t["sales_transactions"], t["supplier_offers"]
    return {
        "low_stock_alert": stock.low_stock_alert(inv, med),
        "inventory_value": stock.inventory_value_by_manufacturer(inv, med, None),
        "expiring_soon": expiry.expiring_soon(inv, med, AS_OF, limit=None),
        "risk_matrix": expiry.expiry_risk_matrix(inv, AS_OF),
        "fast_movers": demand.top_fast_movers(sales, med, AS_OF),
        "velocity": demand.sales_velocity(sales, med),
        "spikes": demand.sales_spikes(sales, med),
        "top_per_season": seasonal.top_per_season(sales, med),
        "restocking": seasonal.seasonal_restocking_recs(sales, med, inv, AS_OF),
        "reorder": procurement.reorder_quantity(sales, med, inv, sup),
        "ranking": procurement.supplier_cost_ranking(sup, sales, med),
        "orphans": integrity.orphan_rows(t),
    }


def test_results_do_not_depend_on_partitioning(tables):
    base = {k: v.collect() for k, v in _reports(tables).items()}
    shuffled = {n: df.repartition(7, F.rand(3)) for n, df in tables.items()}
    for name, df in _reports(shuffled).items():
        got = df.collect()
        if name == "orphans":
            assert sorted(got) == sorted(base[name]), name
        else:
            assert got == base[name], name


def test_monthly_totals_agree_with_the_log(tables):
    sales = tables["sales_transactions"]
    total = sales.agg(F.sum("quantity_sold")).first()[0]
    by_season = demand.monthly_sales_by_season(sales).agg(F.sum("units_sold"), F.sum("transactions")).first()
    trend = demand.monthly_sales_trend(sales).agg(F.sum("units_sold")).first()[0]
    assert by_season[0] == trend == total
    assert by_season[1] == sales.count()


def test_expiry_views_account_for_every_stock_row(tables):
    inv = tables["inventory"]
    n = inv.count()
    assert expiry.expiry_risk_buckets(inv, AS_OF).agg(F.sum("n_skus")).first()[0] == n
    matrix = expiry.expiry_risk_matrix(inv, AS_OF).collect()
    assert sum(r[b] for r in matrix for b in expiry.RISK_BUCKETS) == n


def test_chart_data_is_a_prefix_of_fast_movers(tables):
    med, sales = tables["medicines"], tables["sales_transactions"]
    full = [(r["name"], r["total_sold"]) for r in demand.top_fast_movers(sales, med, AS_OF).collect()]
    chart = [(r["name"], r["total_sold"]) for r in demand.fast_movers_chart_data(sales, med, AS_OF).collect()]
    assert chart == full[:10]


def test_daily_sums_add_up_to_sku_totals(tables):
    sales = tables["sales_transactions"]
    daily = demand.daily_sku_sales(sales).groupBy("medicine_id").agg(
        F.sum("units").alias("u"), F.sum("transactions").alias("t"))
    totals = demand.sku_sales_totals(sales)
    joined = daily.join(totals, "medicine_id", "full_outer")
    assert joined.where((F.col("u") != F.col("total_units")) | (F.col("t") != F.col("transactions"))).count() == 0
    assert joined.count() == totals.count()


def test_velocity_and_spikes_are_cuts_of_their_full_versions(tables):
    med, sales = tables["medicines"], tables["sales_transactions"]
    top = demand.sales_velocity(sales, med)
    ids = [r["medicine_id"] for r in top.select("medicine_id").distinct().collect()]
    every = demand.sales_velocity_all_skus(sales, med).where(F.col("medicine_id").isin(ids))
    assert sorted(every.collect()) == sorted(top.collect())
    cut = demand.sales_spikes(sales, med).collect()
    ordered = demand.sales_spikes_all(sales, med).orderBy(
        F.desc("spike_multiplier"), "medicine_id", "sale_date").limit(25).collect()
    assert cut == ordered


def test_ranking_agrees_with_the_full_ranking(tables):
    med, sales, sup = tables["medicines"], tables["sales_transactions"], tables["supplier_offers"]
    top = procurement.supplier_cost_ranking(sup, sales, med)
    ids = [r["medicine_id"] for r in top.select("medicine_id").distinct().collect()]
    full = procurement.supplier_cost_ranking_all(sup, med).where(F.col("medicine_id").isin(ids)).drop("supplier_id")
    assert sorted(full.collect()) == sorted(top.collect())


def test_estimated_sku_counts_are_within_ten_percent(tables):
    inv, med = tables["inventory"], tables["medicines"]
    exact = {r[0]: r[1] for r in inv.join(med.where("price_inr IS NOT NULL"), "medicine_id")
             .groupBy("manufacturer_name").agg(F.countDistinct("medicine_id")).collect()}
    approx = {r["manufacturer_name"]: r["approx_distinct_skus"]
              for r in stock.approx_inventory_value_by_manufacturer(inv, med).collect()}
    assert set(approx) == set(exact)
    assert all(1 <= v and abs(v - exact[k]) <= 0.1 * exact[k] for k, v in approx.items())


def test_multi_column_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a")], "k bigint, s string")
    assert [tuple(r) for r in integrity.duplicate_key_values(df, ["k", "s"]).collect()] == [(1, "a", 2)]
