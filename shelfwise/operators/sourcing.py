"""Sourcing: which few suppliers can serve everything that is short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_root


def supplier_cover(med: DataFrame, inv: DataFrame, sup: DataFrame) -> DataFrame:
    """Suppliers picked one after another, each adding most short SKUs, and what to buy from whom.

    Short are active SKUs with a stock row below its reorder level. Each pick takes the supplier that offers
    most of the SKUs left (ties: the first name), until all are covered. Offers with a negative cost or lead
    time are ignored; short SKUs without any other are left out.

    What matters about a SKU is only the set of its suppliers. SKUs are counted by that set
    once, and every pick is decided on these counts.
    """
    ensure_checkpoint_root(med.sparkSession)
    active = med.where(~F.coalesce("is_discontinued", F.lit(False))).select("medicine_id")
    short = inv.where(F.col("stock_quantity") < F.col("reorder_level")).select("medicine_id")
    offers = sup.where("unit_cost >= 0 and lead_time_days >= 0").join(active, "medicine_id", "left_semi").join(short, "medicine_id", "left_semi")
    offers = offers.groupBy("medicine_id", "supplier_name").agg(F.min("unit_cost").alias("unit_cost")).checkpoint()
    # a missing name is a supplier like any other
    name = F.struct(F.col("supplier_name").isNotNull().alias("named"), F.coalesce("supplier_name", F.lit("")).alias("name"))
    sets = offers.groupBy("medicine_id").agg(F.array_sort(F.collect_set(name)).alias("suppliers")).groupBy("suppliers").agg(F.count("*").alias("n_skus")).checkpoint()

    picks, left = [], sets
    while True:
        best = left.select(F.explode("suppliers").alias("s"), "n_skus").groupBy("s").agg(F.sum("n_skus").alias("n_skus")).orderBy(F.desc("n_skus"), "s").first()
        if best is None:
            break
        picks.append((best["s"]["name"] if best["s"]["named"] else None, len(picks) + 1))
        left = left.where(~F.array_contains("suppliers", F.struct(F.lit(best["s"]["named"]).alias("named"), F.lit(best["s"]["name"]).alias("name"))))
    order = med.sparkSession.createDataFrame(picks, "picked string, pick long")
    served = offers.join(order, F.col("supplier_name").eqNullSafe(F.col("picked")))
    first = F.min_by(F.struct("supplier_name", "pick", "unit_cost"), "pick")
    return served.groupBy("medicine_id").agg(first.alias("p")).select("medicine_id", "p.*")
