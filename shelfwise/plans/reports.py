"""The tagged report run: thirteen stock, demand and procurement reports exported as CSV.

The sales log is aggregated once into a (SKU, day, season) rollup that every
demand report reads. The rollup is written as a Parquet table in a work folder
inside the shared checkpoint folder, which cuts the lineage (a lost executor
never forces a rescan of the log) and lets each report read only the columns
it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import to_instant
from shelfwise.operators import demand, expiry, procurement, seasonal, stock
from shelfwise.session import work_dir
from shelfwise.sources.csv import export_csv, read_export

Tables = dict[str, DataFrame]
Report = Callable[[Tables, DataFrame, object], DataFrame]

# Export name of each report -> function of (tables, sales rollup, as_of).
REPORTS: dict[str, Report] = {
    "A1_low_stock_alert": lambda t, s, a: stock.low_stock_alert(t["inventory"], t["medicines"]),
    "A2_expiring_soon": lambda t, s, a: expiry.expiring_soon(t["inventory"], t["medicines"], a),
    "A3_inventory_value_by_manufacturer": lambda t, s, a: stock.inventory_value_by_manufacturer(
        t["inventory"], t["medicines"]
    ),
    "B1_top_fast_movers_90d": lambda t, s, a: demand.top_fast_movers(s, t["medicines"], a),
    "B2_sales_velocity": lambda t, s, a: demand.sales_velocity(s, t["medicines"]),
    "B3_sales_spikes": lambda t, s, a: demand.sales_spikes(s, t["medicines"]),
    "C1_overstock_near_expiry": lambda t, s, a: expiry.overstock_near_expiry(t["inventory"], t["medicines"], a),
    "C2_discontinued_in_stock": lambda t, s, a: stock.discontinued_in_stock(t["inventory"], t["medicines"]),
    "D1_monthly_sales_by_season": lambda t, s, a: demand.monthly_sales_by_season(s),
    "D2_top_per_season": lambda t, s, a: seasonal.top_per_season(s, t["medicines"]),
    "D3_seasonal_restocking_recs": lambda t, s, a: seasonal.seasonal_restocking_recs(
        s, t["medicines"], t["inventory"], a
    ),
    "E1_reorder_quantity": lambda t, s, a: procurement.reorder_quantity(
        s, t["medicines"], t["inventory"], t["supplier_offers"]
    ),
    "E2_supplier_cost_ranking": lambda t, s, a: procurement.supplier_cost_ranking(
        t["supplier_offers"], s, t["medicines"]
    ),
}

_SALES_REPORTS = {"B1_top_fast_movers_90d", "B2_sales_velocity", "B3_sales_spikes", "D1_monthly_sales_by_season",
                  "D2_top_per_season", "D3_seasonal_restocking_recs", "E1_reorder_quantity",
                  "E2_supplier_cost_ranking"}


def shared_rollup(spark: SparkSession, sales: DataFrame, folder: str | None = None) -> DataFrame:
    """The sales rollup, written once for all reports of a run and read back.

    Rows are written as they are summed: sorting them first would hold each
    task's rows twice, in the sums and in the sort.
    """
    path = folder or f"{work_dir(spark, 'sales-rollup')}/rollup.parquet"
    demand.sales_rollup(sales).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_frames(spark: SparkSession, tables: Tables, as_of=None, names=None) -> dict[str, DataFrame]:
    """The requested reports as DataFrames (all thirteen by default), sharing one sales rollup."""
    names = list(REPORTS) if names is None else list(names)
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}")
    needs_sales = any(n in _SALES_REPORTS for n in names)
    rollup = shared_rollup(spark, tables["sales_transactions"]) if needs_sales else None
    return {n: REPORTS[n](tables, rollup, as_of) for n in names}


def run_reports(
    spark: SparkSession, tables: Tables, out: str, as_of=None, names=None, concurrent_jobs: int = 4
) -> DataFrame:
    """Run the reports and export each as a headed CSV folder ``<out>/<export name>``.

    Each export replaces the previous one in full (Spark commits the folder at
    job end), so rerunning after a stop leaves every export complete, none
    doubled and none stale. Reports are bounded (top-k cuts or small groupings),
    so each export is a single part file. The exports are independent Spark
    jobs; up to ``concurrent_jobs`` are submitted at once so their small final
    stages overlap. Returns (report, n_rows), counted from the exports as read
    back.
    """
    frames = report_frames(spark, tables, to_instant(as_of), names)  # one instant for all reports

    def export(item):
        name, df = item
        path = f"{out.rstrip('/')}/{name}"
        export_csv(df, path, single_file=True)
        back = read_export(spark, path, df.schema)
        return back.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("report"), "n_rows")

    with ThreadPoolExecutor(max_workers=max(1, int(concurrent_jobs))) as pool:
        counts = list(pool.map(export, frames.items()))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _report_sql() -> dict[str, str]:
    return {
        "A1_low_stock_alert": stock.LOW_STOCK_ALERT_SQL,
        "A2_expiring_soon": expiry.EXPIRING_SOON_SQL,
        "A3_inventory_value_by_manufacturer": stock.INVENTORY_VALUE_BY_MANUFACTURER_SQL,
        "B1_top_fast_movers_90d": demand.TOP_FAST_MOVERS_SQL,
        "B2_sales_velocity": demand.SALES_VELOCITY_SQL,
        "B3_sales_spikes": demand.SALES_SPIKES_SQL,
        "C1_overstock_near_expiry": expiry.OVERSTOCK_NEAR_EXPIRY_SQL,
        "C2_discontinued_in_stock": stock.DISCONTINUED_IN_STOCK_SQL,
        "D1_monthly_sales_by_season": demand.MONTHLY_SALES_BY_SEASON_SQL,
        "D2_top_per_season": seasonal.TOP_PER_SEASON_SQL,
        "D3_seasonal_restocking_recs": seasonal.SEASONAL_RESTOCKING_RECS_SQL,
        "E1_reorder_quantity": procurement.REORDER_QUANTITY_SQL,
        "E2_supplier_cost_ranking": procurement.SUPPLIER_COST_RANKING_SQL,
    }


# Row count of every tagged report for the snapshot as_of, from each report's reference SQL.
RUN_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({sql})" for name, sql in _report_sql().items()
)
