"""Replay past sales against the reorder rule.

What is in stock on a day depends on the orders of earlier days, and these on the
stock then, which no window function can follow. Days are therefore replayed one after
another, for thousands of SKUs at a time as numpy columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import Clock
from shelfwise.operators.patterns import selling_days

RESULT = ("demand_units", "served_units", "lost_units", "stockout_days", "orders", "closing_stock", "on_order_units")


def replay(demand: np.ndarray, level: np.ndarray, lead: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
    """Sell ``demand`` (a row for each day, a column for each SKU) from a stock that starts at ``level`` and is reordered below it."""
    n_days, n = demand.shape
    stock, on_order, sku = level.copy(), np.zeros(n, np.int64), np.arange(n)
    out = {name: np.zeros(n, np.int64) for name in RESULT} | {"demand_units": demand.sum(axis=0)}
    placed = np.zeros((n_days, n), bool)
    for day in range(n_days):
        arrived = np.where((day >= lead) & placed[np.maximum(day - lead, 0), sku], size, 0)
        stock += arrived
        on_order -= arrived
        served = np.minimum(stock, demand[day])
        lost = demand[day] - served
        stock -= served
        placed[day] = (stock + on_order < level) & (size > 0)
        on_order += placed[day] * size
        out["served_units"] += served
        out["lost_units"] += lost
        out["stockout_days"] += lost > 0
    return out | {"orders": placed.sum(axis=0), "closing_stock": stock, "on_order_units": on_order}


def reorder_backtest(med: DataFrame, inv: DataFrame, sup: DataFrame, sales: DataFrame, as_of=None, days: int = 365, safety_days: int = 7) -> DataFrame:
    """Units each SKU would have sold and missed over the last ``days`` under the reorder rule.

    Covers catalog SKUs with stock rows and offers; warehouses are pooled. Stock starts at the sum of reorder
    levels. An order is placed on any day that ends with stock and orders below that, and arrives after the shortest lead
    time. It holds the demand over the lead time and ``safety_days``, going by the ``days`` before the test.
    """
    clock = Clock.of(as_of)
    levels = inv.groupBy("medicine_id").agg(F.greatest(F.sum("reorder_level"), F.lit(0)).alias("level"))
    leads = sup.groupBy("medicine_id").agg(F.greatest(F.min("lead_time_days"), F.lit(1)).alias("lead"))
    skus = levels.join(leads, "medicine_id").join(med.select("medicine_id"), "medicine_id", "left_semi")
    sold = selling_days(sales, clock.minus(2 * days - 1), clock.day).withColumn("day", F.datediff("sale_date", F.lit(clock.minus(days - 1))))
    history = sold.groupBy("medicine_id").agg(
        F.coalesce(F.sum(F.when(F.col("day") < 0, F.col("units"))), F.lit(0)).alias("before"),
        F.collect_list(F.when(F.col("day") >= 0, F.struct("day", "units"))).alias("test"),  # one entry a day
    )
    rows = skus.join(history, "medicine_id", "left").select(
        "medicine_id", "level", "lead", F.expr(f"coalesce(before, 0) * (lead + {int(safety_days)}) div {int(days)}").alias("size"),
        F.coalesce(F.transform("test", lambda x: x["day"]), F.array().cast("array<int>")).alias("day"),
        F.coalesce(F.transform("test", lambda x: x["units"]), F.array().cast("array<bigint>")).alias("units"),
    )

    def run(batches):
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            demand = np.zeros((days, batch.num_rows), np.int64)
            day = batch.column("day")
            sku = np.repeat(np.arange(batch.num_rows), day.value_lengths().to_numpy())
            demand[day.flatten().to_numpy(), sku] = batch.column("units").flatten().to_numpy()
            found = replay(demand, *(column(c).astype(np.int64) for c in ("level", "lead", "size")))
            yield pa.RecordBatch.from_arrays([batch.column("medicine_id"), *(pa.array(found[c]) for c in RESULT)], names=["medicine_id", *RESULT])

    return rows.mapInArrow(run, "medicine_id long, " + ", ".join(f"{c} long" for c in RESULT))
