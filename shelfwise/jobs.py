"""One job per report or table operation, over a folder of stored tables.

Each job takes a session and the ``root`` folder holding ``medicines``,
``inventory``, ``sales_transactions``, ``supplier_offers`` and (for catalog
ingest) ``catalog_feed`` as ``<name>.parquet``, runs one operator with its
default parameters and returns the result DataFrame. Jobs that write take an
output folder; when none is given they use a new folder inside the session's
shared checkpoint folder (``spark.checkpoint.dir``).

Reports default to the snapshot instant the stored tables describe
(:data:`SNAPSHOT_AS_OF`); pass ``as_of`` for another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions import SNAPSHOT_AS_OF
from shelfwise.operators import backtest, demand, expiry, integrity, matching, patterns, planning, prepare, procurement, seasonal, sourcing, stock
from shelfwise.plans import deliveries, load, reports
from shelfwise.session import work_dir
from shelfwise.sources import csv as csv_io
from shelfwise.sources.swap import finish_swaps
from shelfwise.sources.tables import init_tables as _init_tables
from shelfwise.sources.tables import read_table, read_tables
from shelfwise.sources.tables import register_views as _register
from shelfwise.streaming import sales_stream

SALES = "sales_transactions"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Stock and expiry ---------------------------------------------------------------------------


def low_stock_alert(spark: SparkSession, root: str, limit: int | None = 50) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return stock.low_stock_alert(inv, med, limit)


def expiring_soon(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, limit: int | None = 100) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return expiry.expiring_soon(inv, med, as_of, limit=limit)


def inventory_value_by_manufacturer(spark: SparkSession, root: str, limit: int | None = 20) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return stock.inventory_value_by_manufacturer(inv, med, limit)


def approx_inventory_value_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return stock.approx_inventory_value_by_manufacturer(inv, med)


def overstock_near_expiry(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, limit: int | None = 50) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return expiry.overstock_near_expiry(inv, med, as_of, limit=limit)


def discontinued_in_stock(spark: SparkSession, root: str, limit: int | None = 30) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return stock.discontinued_in_stock(inv, med, limit)


def expiry_risk_buckets(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return expiry.expiry_risk_buckets(read_table(spark, root, "inventory"), as_of)


def expiry_risk_matrix(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return expiry.expiry_risk_matrix(read_table(spark, root, "inventory"), as_of)


def inventory_expiry_status(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return expiry.inventory_expiry_status(read_table(spark, root, "inventory"), as_of)


# Demand -------------------------------------------------------------------------------------


def top_fast_movers(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, days: int = 90, limit: int | None = 20) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.top_fast_movers(sales, med, as_of, days, limit)


def fast_movers_chart_data(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, days: int = 90, limit: int | None = 10) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.fast_movers_chart_data(sales, med, as_of, days, limit)


def sales_velocity(spark: SparkSession, root: str, top_n: int = 5, window: int = 7) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.sales_velocity(sales, med, top_n, window)


def sales_velocity_all_skus(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.sales_velocity_all_skus(sales, med, window)


def sales_spikes(spark: SparkSession, root: str, factor=2, min_avg=1, limit: int | None = 25) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.sales_spikes(sales, med, factor, min_avg, limit)


def sales_spikes_all(spark: SparkSession, root: str, factor=2, min_avg=1) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return demand.sales_spikes_all(sales, med, factor, min_avg)


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    return demand.sales_rollup(read_table(spark, root, SALES))


def daily_sku_sales(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_sku_sales(read_table(spark, root, SALES))


def sku_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return demand.sku_sales_totals(read_table(spark, root, SALES))


def monthly_sales_by_season(spark: SparkSession, root: str) -> DataFrame:
    return demand.monthly_sales_by_season(read_table(spark, root, SALES))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return demand.monthly_sales_trend(read_table(spark, root, SALES))


# Seasonal -----------------------------------------------------------------------------------


def top_per_season(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return seasonal.top_per_season(sales, med, k)


def season_demand(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.season_demand(read_table(spark, root, SALES))


def seasonal_restocking_recs(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, lift=1.5, cover_div: int = 4,
                             limit: int | None = 20) -> DataFrame:
    sales, med, inv = _t(spark, root, SALES, "medicines", "inventory")
    return seasonal.seasonal_restocking_recs(sales, med, inv, as_of, lift, cover_div, limit)


def tag_season(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.tag_season(read_table(spark, root, SALES))


def season_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.season_mismatches(read_table(spark, root, SALES))


# Procurement --------------------------------------------------------------------------------


def reorder_quantity(spark: SparkSession, root: str, period_days: int = 365, safety_days: int = 7,
                     limit: int | None = 30) -> DataFrame:
    sales, med, inv, sup = _t(spark, root, SALES, "medicines", "inventory", "supplier_offers")
    return procurement.reorder_quantity(sales, med, inv, sup, period_days, safety_days, limit)


def reorder_quantity_all(spark: SparkSession, root: str, period_days: int = 365, safety_days: int = 7) -> DataFrame:
    sales, med, inv, sup = _t(spark, root, SALES, "medicines", "inventory", "supplier_offers")
    return procurement.reorder_quantity_all(sales, med, inv, sup, period_days, safety_days)


def supplier_cost_ranking(spark: SparkSession, root: str, top_n: int = 10) -> DataFrame:
    sup, sales, med = _t(spark, root, "supplier_offers", SALES, "medicines")
    return procurement.supplier_cost_ranking(sup, sales, med, top_n)


def supplier_cost_ranking_all(spark: SparkSession, root: str) -> DataFrame:
    sup, med = _t(spark, root, "supplier_offers", "medicines")
    return procurement.supplier_cost_ranking_all(sup, med)


# Planning -----------------------------------------------------------------------------------


def stock_transfers(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return planning.stock_transfers(inv, med, as_of)


def stock_substitutes(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    inv, med = _t(spark, root, "inventory", "medicines")
    return planning.stock_substitutes(inv, med, as_of)


def expiry_waste_forecast(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    inv, sales, med = _t(spark, root, "inventory", SALES, "medicines")
    return planning.expiry_waste_forecast(inv, sales, med, as_of)


def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    med, inv, sales, sup = _t(spark, root, "medicines", "inventory", SALES, "supplier_offers")
    return planning.purchase_orders(med, inv, sales, sup)


def season_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return planning.season_demand_forecast(read_table(spark, root, SALES))


def supplier_cover(spark: SparkSession, root: str) -> DataFrame:
    med, inv, sup = _t(spark, root, "medicines", "inventory", "supplier_offers")
    return sourcing.supplier_cover(med, inv, sup)


# Demand patterns ----------------------------------------------------------------------------


def lead_time_stock_levels(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, percent: int = 95) -> DataFrame:
    med, sup, sales, inv = _t(spark, root, "medicines", "supplier_offers", SALES, "inventory")
    return patterns.lead_time_stock_levels(med, sup, sales, inv, as_of, percent)


def intermittent_demand(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, alpha: float = 0.1) -> DataFrame:
    return patterns.intermittent_demand(read_table(spark, root, SALES), as_of, alpha)


def late_sales_estimate(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return patterns.late_sales_estimate(read_table(spark, root, SALES), as_of)


def demand_shifts(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return patterns.demand_shifts(read_table(spark, root, SALES), as_of)


def silent_periods(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    return patterns.silent_periods(read_table(spark, root, SALES), as_of)


def season_profiles(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF, groups: int = 5) -> DataFrame:
    return patterns.season_profiles(read_table(spark, root, SALES), as_of, groups)


def abc_classes(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    med, sales = _t(spark, root, "medicines", SALES)
    return patterns.abc_classes(med, sales, as_of)


def reorder_backtest(spark: SparkSession, root: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    med, inv, sup, sales = _t(spark, root, "medicines", "inventory", "supplier_offers", SALES)
    return backtest.reorder_backtest(med, inv, sup, sales, as_of)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    sales, med = _t(spark, root, SALES, "medicines")
    return patterns.sales_cube(sales, med)


# Integrity ----------------------------------------------------------------------------------


def check_medicine_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_medicine_rows(read_table(spark, root, "medicines"))


def check_inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_inventory_rows(read_table(spark, root, "inventory"))


def check_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_sales_rows(read_table(spark, root, SALES))


def check_offer_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_offer_rows(read_table(spark, root, "supplier_offers"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_keys(read_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_rows(read_tables(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return integrity.table_row_counts(read_tables(spark, root))


def cascade_delete(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Drop every discontinued SKU with its child rows; the reduced tables go to ``out``."""
    return load.cascade_delete(spark, read_tables(spark, root), out or work_dir(spark, "cascade-delete"))


# Preparation --------------------------------------------------------------------------------


def normalize_catalog(spark: SparkSession, root: str) -> DataFrame:
    return prepare.normalize_catalog(read_table(spark, root, "catalog_feed"))


def feed_matches(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    feed, med = _t(spark, root, "catalog_feed", "medicines")
    return matching.feed_matches(feed, med, max_distance)


def catalog_feed_violations(spark: SparkSession, root: str) -> DataFrame:
    return prepare.catalog_feed_violations(read_table(spark, root, "catalog_feed"))


def sample_skus(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    return prepare.sample_skus(read_table(spark, root, "medicines"), n, seed)


def expand_sales_units(spark: SparkSession, root: str) -> DataFrame:
    return prepare.expand_sales_units(read_table(spark, root, SALES))


def cost_from_list_price(spark: SparkSession, root: str, ratio="0.5", default_price=50) -> DataFrame:
    return prepare.cost_from_list_price(read_table(spark, root, "medicines"), ratio, default_price)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return prepare.assign_sales_ids(read_table(spark, root, SALES))


# Loads, exports and views -------------------------------------------------------------------


def load_catalog_csv(spark: SparkSession, root: str, target: str | None = None, feed_path: str | None = None) -> DataFrame:
    """Ingest a catalog delivery into ``target`` (a new work folder by default).

    ``feed_path`` may name a CSV delivery; by default the delivery stored as
    ``catalog_feed`` under ``root`` is used.
    """
    raw = csv_io.read_catalog_csv(spark, feed_path) if feed_path else read_table(spark, root, "catalog_feed")
    return load.load_catalog(spark, raw, target or work_dir(spark, "catalog-load"))


def reload_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    if target:
        finish_swaps(spark, target)  # ``target`` may be ``root``
    return load.reload_tables(spark, read_tables(spark, root), target or work_dir(spark, "reload"))


def append_sales_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the sales log to the sales table at ``target``, one month of recording after another."""
    return deliveries.append_deliveries(spark, read_table(spark, root, SALES), target or work_dir(spark, "sales-deliveries"))


def repair_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write repaired copies of the four stored tables to ``target`` and account for every row."""
    return deliveries.repair_tables(spark, read_tables(spark, root), target or work_dir(spark, "repaired"))


def run_reports(spark: SparkSession, root: str, out: str | None = None, as_of=SNAPSHOT_AS_OF, names=None) -> DataFrame:
    return reports.run_reports(spark, read_tables(spark, root), out or work_dir(spark, "reports"), as_of, names)


def export_report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the supplier cost ranking as CSV and return it as read back."""
    df = supplier_cost_ranking(spark, root)
    path = f"{(out or work_dir(spark, 'export')).rstrip('/')}/E2_supplier_cost_ranking"
    csv_io.export_csv(df, path, single_file=True)
    return csv_io.read_export(spark, path, df.schema)


def init_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the four stored tables under ``root`` as empty typed tables (replacing any contents)."""
    return _init_tables(spark, root)


def register_views(spark: SparkSession, root: str) -> DataFrame:
    return _register(spark, read_tables(spark, root))


# Streams ------------------------------------------------------------------------------------


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{SALES}.parquet"


def stream_sales_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the sales log into an appended sales table and return that table."""
    work = work or work_dir(spark, "sales-ingest")
    sales_stream.start_sales_ingest(spark, _log_path(root), f"{work}/sales", f"{work}/_checkpoint")
    return sales_stream.read_ingested(spark, f"{work}/sales")


def stream_unique_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the sales log into a table that holds every sale once and return that table."""
    work = work or work_dir(spark, "unique-sales")
    sales_stream.start_unique_sales(spark, _log_path(root), f"{work}/sales", f"{work}/_checkpoint")
    return sales_stream.read_ingested(spark, f"{work}/sales")


def stream_sales_quarantine(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the sales log through validation and return the quarantine."""
    work = work or work_dir(spark, "sales-quarantine")
    sales_stream.start_sales_quarantine(
        spark, _log_path(root), read_table(spark, root, "medicines"), f"{work}/clean", f"{work}/quarantine",
        f"{work}/_checkpoint",
    )
    return sales_stream.read_batches(spark, f"{work}/quarantine", ["transaction_id", "medicine_id", "rules"])


def stream_daily_sku_sales(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "daily-sku-sales")
    sales_stream.start_daily_sku_sales(spark, _log_path(root), f"{work}/changes", f"{work}/_checkpoint")
    return sales_stream.read_daily_sku_sales(spark, f"{work}/changes")


def stream_monthly_sales_by_season(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "monthly-by-season")
    sales_stream.start_monthly_sales_by_season(spark, _log_path(root), f"{work}/changes", f"{work}/_checkpoint")
    return sales_stream.read_monthly_sales_by_season(spark, f"{work}/changes")
