"""Every job against its reference SQL in DuckDB, over the sf0.001 and odd table sets.

The odd set holds NULLs, replayed rows, repeated keys and dirty labels. Results
are compared as multisets; reports with a defined order are also compared in
order.
"""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from shelfwise import jobs
from shelfwise.operators import demand, expiry, integrity, matching, patterns, planning, prepare, procurement, seasonal, stock
from shelfwise.plans import deliveries, load, reports
from shelfwise.sources import tables
from shelfwise.streaming import sales_stream

TABLES = ["medicines", "inventory", "sales_transactions", "supplier_offers", "catalog_feed"]

# (job, reference SQL, whether the row order is part of the result)
CASES = {
    "low_stock_alert": (jobs.low_stock_alert, stock.LOW_STOCK_ALERT_SQL, True),
    "expiring_soon": (jobs.expiring_soon, expiry.EXPIRING_SOON_SQL, True),
    "inventory_value_by_manufacturer": (jobs.inventory_value_by_manufacturer, stock.INVENTORY_VALUE_BY_MANUFACTURER_SQL, True),
    "overstock_near_expiry": (jobs.overstock_near_expiry, expiry.OVERSTOCK_NEAR_EXPIRY_SQL, True),
    "discontinued_in_stock": (jobs.discontinued_in_stock, stock.DISCONTINUED_IN_STOCK_SQL, True),
    "expiry_risk_buckets": (jobs.expiry_risk_buckets, expiry.EXPIRY_RISK_BUCKETS_SQL, True),
    "expiry_risk_matrix": (jobs.expiry_risk_matrix, expiry.EXPIRY_RISK_MATRIX_SQL, True),
    "inventory_expiry_status": (jobs.inventory_expiry_status, expiry.INVENTORY_EXPIRY_STATUS_SQL, False),
    "top_fast_movers": (jobs.top_fast_movers, demand.TOP_FAST_MOVERS_SQL, True),
    "fast_movers_chart_data": (jobs.fast_movers_chart_data, demand.FAST_MOVERS_CHART_DATA_SQL, True),
    "sales_velocity": (jobs.sales_velocity, demand.SALES_VELOCITY_SQL, True),
    "sales_velocity_all_skus": (jobs.sales_velocity_all_skus, demand.SALES_VELOCITY_ALL_SKUS_SQL, False),
    "sales_spikes": (jobs.sales_spikes, demand.SALES_SPIKES_SQL, True),
    "sales_spikes_all": (jobs.sales_spikes_all, demand.SALES_SPIKES_ALL_SQL, False),
    "daily_sku_sales": (jobs.daily_sku_sales, demand.DAILY_SKU_SALES_SQL, False),
    "sales_rollup": (jobs.sales_rollup, demand.SALES_ROLLUP_SQL, False),
    "sku_sales_totals": (jobs.sku_sales_totals, demand.SKU_SALES_TOTALS_SQL, False),
    "monthly_sales_by_season": (jobs.monthly_sales_by_season, demand.MONTHLY_SALES_BY_SEASON_SQL, True),
    "monthly_sales_trend": (jobs.monthly_sales_trend, demand.MONTHLY_SALES_TREND_SQL, True),
    "top_per_season": (jobs.top_per_season, seasonal.TOP_PER_SEASON_SQL, True),
    "season_demand": (jobs.season_demand, seasonal.SEASON_DEMAND_SQL, False),
    "seasonal_restocking_recs": (jobs.seasonal_restocking_recs, seasonal.SEASONAL_RESTOCKING_RECS_SQL, True),
    "tag_season": (jobs.tag_season, seasonal.TAG_SEASON_SQL, False),
    "season_mismatches": (jobs.season_mismatches, seasonal.SEASON_MISMATCHES_SQL, False),
    "reorder_quantity": (jobs.reorder_quantity, procurement.REORDER_QUANTITY_SQL, True),
    "reorder_quantity_all": (jobs.reorder_quantity_all, procurement.REORDER_QUANTITY_ALL_SQL, False),
    "supplier_cost_ranking": (jobs.supplier_cost_ranking, procurement.SUPPLIER_COST_RANKING_SQL, True),
    "supplier_cost_ranking_all": (jobs.supplier_cost_ranking_all, procurement.SUPPLIER_COST_RANKING_ALL_SQL, False),
    "check_medicine_rows": (jobs.check_medicine_rows, integrity.CHECK_MEDICINE_ROWS_SQL, False),
    "check_inventory_rows": (jobs.check_inventory_rows, integrity.CHECK_INVENTORY_ROWS_SQL, False),
    "check_sales_rows": (jobs.check_sales_rows, integrity.CHECK_SALES_ROWS_SQL, False),
    "check_offer_rows": (jobs.check_offer_rows, integrity.CHECK_OFFER_ROWS_SQL, False),
    "duplicate_keys": (jobs.duplicate_keys, integrity.DUPLICATE_KEYS_SQL, False),
    "orphan_rows": (jobs.orphan_rows, integrity.ORPHAN_ROWS_SQL, False),
    "table_row_counts": (jobs.table_row_counts, integrity.TABLE_ROW_COUNTS_SQL, False),
    "normalize_catalog": (jobs.normalize_catalog, prepare.NORMALIZE_CATALOG_SQL, False),
    "catalog_feed_violations": (jobs.catalog_feed_violations, prepare.CATALOG_FEED_VIOLATIONS_SQL, False),
    "sample_skus": (jobs.sample_skus, prepare.SAMPLE_SKUS_SQL, False),
    "expand_sales_units": (jobs.expand_sales_units, prepare.EXPAND_SALES_UNITS_SQL, False),
    "cost_from_list_price": (jobs.cost_from_list_price, prepare.COST_FROM_LIST_PRICE_SQL, False),
    "assign_ids": (jobs.assign_ids, prepare.ASSIGN_IDS_SQL, False),
    "stock_transfers": (jobs.stock_transfers, planning.STOCK_TRANSFERS_SQL, False),
    "stock_substitutes": (jobs.stock_substitutes, planning.STOCK_SUBSTITUTES_SQL, False),
    "purchase_orders": (jobs.purchase_orders, planning.PURCHASE_ORDERS_SQL, False),
    "lead_time_stock_levels": (jobs.lead_time_stock_levels, patterns.LEAD_TIME_STOCK_LEVELS_SQL, False),
    "late_sales_estimate": (jobs.late_sales_estimate, patterns.LATE_SALES_ESTIMATE_SQL, False),
    "silent_periods": (jobs.silent_periods, patterns.SILENT_PERIODS_SQL, False),
    "sales_cube": (jobs.sales_cube, patterns.SALES_CUBE_SQL, False),
    "abc_classes": (jobs.abc_classes, patterns.ABC_CLASSES_SQL, False),
    "feed_matches": (jobs.feed_matches, matching.FEED_MATCHES_SQL, False),
    "stream_unique_sales": (jobs.stream_unique_sales, sales_stream.STREAM_UNIQUE_SALES_SQL, False),
    "append_sales_deliveries": (jobs.append_sales_deliveries, deliveries.APPEND_DELIVERIES_SQL, False),
    "repair_tables": (jobs.repair_tables, deliveries.REPAIR_TABLES_SQL, False),
    "cascade_delete": (jobs.cascade_delete, load.CASCADE_DELETE_SQL, False),
    "load_catalog_csv": (jobs.load_catalog_csv, load.LOAD_CATALOG_CSV_SQL, False),
    "reload_tables": (jobs.reload_tables, load.RELOAD_TABLES_SQL, False),
    "run_reports": (jobs.run_reports, reports.RUN_REPORTS_SQL, False),
    "export_report_csv": (jobs.export_report_csv, procurement.SUPPLIER_COST_RANKING_SQL, False),
    "register_views": (jobs.register_views, tables.REGISTER_VIEWS_SQL, False),
    "stream_sales_ingest": (jobs.stream_sales_ingest, sales_stream.STREAM_SALES_INGEST_SQL, False),
    "stream_sales_quarantine": (jobs.stream_sales_quarantine, sales_stream.STREAM_SALES_QUARANTINE_SQL, False),
    "stream_daily_sku_sales": (jobs.stream_daily_sku_sales, sales_stream.STREAM_DAILY_SKU_SALES_SQL, False),
    "stream_monthly_sales_by_season": (jobs.stream_monthly_sales_by_season,
                                       sales_stream.STREAM_MONTHLY_SALES_BY_SEASON_SQL, False),
}

# Jobs that write files are compared on one table set only, to keep the suite quick.
WRITERS = {"append_sales_deliveries", "repair_tables", "cascade_delete", "load_catalog_csv", "reload_tables", "run_reports", "export_report_csv",
           "stream_unique_sales", "stream_sales_ingest", "stream_sales_quarantine", "stream_daily_sku_sales", "stream_monthly_sales_by_season"}

# Results of powers and divisions that are not rounded may differ in the last digits.
UNROUNDED = {"late_sales_estimate", "silent_periods"}


def _norm(value):
    if isinstance(value, list):
        return tuple(value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_set(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield request.param, root, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, table_set, name):
    label, root, con = table_set
    if name in WRITERS and label != "sf0.001":
        pytest.skip("writers are compared on sf0.001")
    job, sql, ordered = CASES[name]
    got = [tuple(_norm(v) for v in r) for r in job(spark, root).collect()]
    want = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
    if name in UNROUNDED:
        got, want = ([tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r) for r in rows] for rows in (got, want))
    assert Counter(got) == Counter(want)
    if ordered:
        assert got == want
