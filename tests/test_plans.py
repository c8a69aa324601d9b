"""Physical-plan checks: filters reach the scan, no Python on executors, no cartesian products,
and no window over a whole table in one partition."""

from __future__ import annotations

import os
import re

import pytest

from shelfwise import jobs

READ_ONLY = [
    "low_stock_alert", "expiring_soon", "inventory_value_by_manufacturer", "approx_inventory_value_by_manufacturer",
    "overstock_near_expiry", "discontinued_in_stock", "expiry_risk_buckets", "expiry_risk_matrix",
    "inventory_expiry_status", "top_fast_movers", "fast_movers_chart_data", "sales_velocity",
    "sales_velocity_all_skus", "sales_spikes", "sales_spikes_all", "daily_sku_sales", "sku_sales_totals",
    "monthly_sales_by_season", "monthly_sales_trend", "top_per_season", "season_demand",
    "seasonal_restocking_recs", "tag_season", "season_mismatches", "reorder_quantity", "reorder_quantity_all",
    "supplier_cost_ranking", "supplier_cost_ranking_all", "check_medicine_rows", "check_inventory_rows",
    "check_sales_rows", "check_offer_rows", "duplicate_keys", "orphan_rows", "table_row_counts",
    "normalize_catalog", "catalog_feed_violations", "sample_skus", "expand_sales_units", "cost_from_list_price",
]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian_product(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize("name", READ_ONLY)
def test_every_window_is_partitioned(spark, root, name):
    plan = _plan(getattr(jobs, name)(spark, root))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        assert not spec.startswith("specifiedwindowframe") and not spec.lstrip().startswith(("ASC", "DESC")), spec


def test_date_filters_are_pushed_into_the_scan(spark, root):
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date,2025-12-15)" in _plan(
        jobs.top_fast_movers(spark, root)
    )
    plan = _plan(jobs.expiring_soon(spark, root))
    assert "GreaterThanOrEqual(expiry_date,2026-03-16)" in plan and "LessThanOrEqual(expiry_date,2026-06-13)" in plan


def test_scans_read_only_the_columns_a_report_uses(spark, root):
    plan = _plan(jobs.monthly_sales_trend(spark, root))
    assert "ReadSchema: struct<quantity_sold:bigint,sale_date:date>" in plan


def test_top_per_season_trims_groups_before_the_season_shuffle(spark, root):
    plan = _plan(jobs.top_per_season(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_seller_sets_are_broadcast_into_semi_joins(spark, root):
    plan = _plan(jobs.sales_velocity(spark, root))
    assert "LeftSemi" in plan and "TakeOrderedAndProject(limit=5" in plan


def test_stored_sales_are_pruned_by_date(spark, scratch):
    from builders import medicines, sales

    from shelfwise.operators import demand
    from shelfwise.sources import read_table, write_table

    log = sales(spark, [(1, 2, "2025-06-01"), (1, 3, "2026-01-10"), (2, 4, "2026-03-01")])
    write_table(log, scratch, "sales_transactions")
    stored = read_table(spark, scratch, "sales_transactions")
    report = demand.top_fast_movers(stored, medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False)]),
                                    "2026-03-15 12:00:00")
    plan = _plan(report)
    assert "PartitionFilters: [isnotnull(sale_date" in plan and "(sale_date" in plan.split("PartitionFilters: ")[1]
    assert sorted(tuple(r)[3:] for r in report.collect()) == [(3, 1), (4, 1)]


@pytest.fixture
def shuffle_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_velocity_sorts_daily_sums_once_and_without_names(spark, root, shuffle_joins):
    plan = _plan(jobs.sales_velocity_all_skus(spark, root))
    assert plan.count("Sort [") == 2, "one sort for the daily sums, one for the catalog"


def test_demand_shifts_sort_the_selling_days_once(spark, root):
    assert _plan(jobs.demand_shifts(spark, root)).count("Sort [") == 1
