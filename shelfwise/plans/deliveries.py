"""Deliveries: append the sales log month by month, merge catalog deliveries, repair stored tables.

Each job can be started again after a stop: a delivery is moved into the stored
table in one rename, and tables are swapped in together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import rule_list, season_col, utc_date
from shelfwise.operators.integrity import TABLE_RULES
from shelfwise.operators.prepare import normalize_catalog
from shelfwise.schemas import CHILD_TABLES, PRIMARY_KEYS, SALES_TRANSACTIONS, STORED_TABLES
from shelfwise.session import ensure_checkpoint_root, work_dir
from shelfwise.sources.swap import add_folders, exists, folders
from shelfwise.sources.tables import read_table, table_path, write_tables


def append_deliveries(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Append ``sales`` to the sales table at ``root``, one calendar month (UTC) of ``recorded_at`` after another.

    A delivery is a folder of the stored table. All that are not yet stored are
    written beside it in one pass, then each is moved in whole, oldest first; the
    folder itself is the lasting record that the delivery is stored, so offering it
    again adds nothing. The file system must rename folders atomically. Returns per
    delivery the rows it added and the table's rows before and after it.
    """
    table = table_path(root, "sales_transactions")
    stored = folders(spark, table)
    if other := [name for name in stored if not name.startswith("delivery=")]:
        raise ValueError(f"{table!r} was not built from deliveries: it has a folder {other[0]!r}")
    months = sales.withColumn("delivery", F.date_format(utc_date("recorded_at"), "yyyy-MM"))
    new = months.where(~F.coalesce(F.col("delivery").isin([name.partition("=")[2] for name in stored]), F.lit(False)))
    staged = f"{root.rstrip('/')}/_deliveries-{uuid.uuid4().hex[:12]}"
    new.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(staged)
    add_folders(spark, staged, table)
    return _delivery_counts(spark, table)


def _delivery_counts(spark: SparkSession, table: str) -> DataFrame:
    schema = "delivery string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_TRANSACTIONS)
    counts = spark.read.schema(schema).parquet(table).groupBy("delivery").agg(F.count("*").alias("rows_appended"))
    after = F.sum("rows_appended").over(Window.orderBy(F.asc_nulls_last("delivery")))  # one row per month
    return counts.withColumn("rows_after", after).select(
        "delivery", (F.col("rows_after") - F.col("rows_appended")).alias("rows_before"), "rows_appended", "rows_after"
    )


def merge_catalog(spark: SparkSession, raw: DataFrame, med: DataFrame, root: str) -> DataFrame:
    """Insert or replace the good lines of a raw delivery in the catalog ``med``; returns the merged catalog.

    Lines that are equal once normalized count once. Lines without id or name, and
    different lines with one id, go to the table ``catalog_quarantine`` with the rules
    they break. Both tables are swapped in together at ``root``, where ``med`` may lie.
    """
    ensure_checkpoint_root(spark)
    lines = normalize_catalog(raw).distinct().checkpoint()
    unclear = lines.groupBy("medicine_id").agg(F.count("*").alias("n")).where("n > 1 and medicine_id is not null")
    known = lines.where("medicine_id is not null").join(unclear, "medicine_id", "left")
    ruled = known.unionByName(lines.where("medicine_id is null"), allowMissingColumns=True).withColumn(
        "rules",
        rule_list({"id_not_integer": F.col("medicine_id").isNull(), "name_missing": F.col("name").isNull(), "id_of_different_lines": F.col("n").isNotNull()}),
    )
    columns = STORED_TABLES["medicines"].fieldNames()
    good = ruled.where(F.size("rules") == 0).select(columns)
    merged = med.join(good, "medicine_id", "left_anti").select(columns).unionByName(good)
    write_tables({"medicines": merged, "catalog_quarantine": ruled.where(F.size("rules") > 0).select(*columns, "rules")}, root)
    return read_table(spark, root, "medicines")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back; Spark then knows its size and sends a small table to every task."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ruled(table: DataFrame, name: str, catalog: DataFrame | None, folder: str) -> DataFrame:
    """Distinct rows with their number of copies, whether the season was corrected, and the rules they break.

    Only the distinct rows are shuffled and stored whole. Repeated keys and unknown SKUs
    are found on the ids alone, and are few as a rule, so the rows stay where they are to meet them.
    """
    columns, key = STORED_TABLES[name].fieldNames(), PRIMARY_KEYS[name]
    table, season = table.select(columns).withColumn("_corrected", F.lit(0)), season_col("sale_date")
    if name == "sales_transactions":  # the season follows from the date
        table = table.withColumn("_corrected", (~season.eqNullSafe(F.col("season"))).cast("int")).drop("season")
    copies = table.groupBy([c for c in table.columns if c != "_corrected"])
    rows = _stored(copies.agg(F.count("*").alias("_copies"), F.min("_corrected").alias("_corrected")), f"{folder}/{name}")
    if name == "sales_transactions":
        rows = rows.withColumn("season", season)
    doubled = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1 and _key is not null")
    ids = rows.select("medicine_id").where("medicine_id is not null").distinct()
    rows = rows.join(_stored(doubled, f"{folder}/{name}_repeated"), F.col(key) == F.col("_key"), "left")
    rules = TABLE_RULES[name]() | {f"{key}_repeated": F.col("_n").isNotNull()}
    if catalog is not None:
        unknown = ids.join(catalog.select("medicine_id"), "medicine_id", "left_anti").withColumn("_unknown", F.lit(True))
        rows = rows.join(_stored(unknown, f"{folder}/{name}_unknown"), "medicine_id", "left")
        rules["unknown_medicine"] = F.col("_unknown").isNotNull()
    return rows.select(*columns, "_copies", "_corrected", rule_list(rules).alias("rules"))


def repair_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write tables that keep every key, rule and reference to ``root``, which must not hold any yet.

    Seasons are set from the sale date and replayed copies dropped. Rows that then
    break a rule, share their key with another row or name a SKU missing from the
    repaired catalog go to ``<table>_quarantine`` with the names of the rules. Of
    copies whose stored seasons differ, a right one stays. Returns, per table, how
    many rows went where.
    """
    for name in STORED_TABLES:
        if exists(spark, table_path(root, name)):
            raise ValueError(f"root {root!r} already holds the table {name!r}; choose a new root")
    folder = work_dir(spark, "repair")
    good = F.size("rules") == 0
    ruled = {"medicines": _ruled(tables["medicines"], "medicines", None, folder)}
    catalog = ruled["medicines"].where(good)
    ruled |= {name: _ruled(tables[name], name, catalog, folder) for name in CHILD_TABLES}
    out, counts = {}, None
    for name, rows in ruled.items():
        columns = STORED_TABLES[name].fieldNames()
        out[name] = rows.where(good).select(columns)
        out[f"{name}_quarantine"] = rows.where(~good).select(*columns, "rules")
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        part = rows.agg(
            total("_copies").alias("rows_read"),
            total(F.col("_copies") - 1).alias("copies_dropped"),
            total((~good).cast("int")).alias("rows_quarantined"),
            total(good.cast("int")).alias("rows_written"),
            total(F.when(good, F.col("_corrected"))).alias("seasons_corrected"),
        ).select(F.lit(name).alias("table_name"), "*")
        counts = part if counts is None else counts.unionByName(part)
    write_tables(out, root)
    return counts


APPEND_DELIVERIES_SQL = """
SELECT strftime(recorded_at AT TIME ZONE 'UTC', '%Y-%m') AS delivery,
       (sum(count(*)) OVER (ORDER BY delivery) - count(*))::BIGINT AS rows_before,
       count(*) AS rows_appended, (sum(count(*)) OVER (ORDER BY delivery))::BIGINT AS rows_after
FROM sales_transactions GROUP BY delivery
"""

# Distinct rows, then those that keep the rules of their table; counts of all steps.
REPAIR_TABLES_SQL = """
WITH m AS (SELECT *, count(*) AS copies FROM medicines GROUP BY ALL),
m_ok AS (
    SELECT * FROM m WHERE medicine_id IS NOT NULL AND name IS NOT NULL
    AND medicine_id NOT IN (SELECT medicine_id FROM m WHERE medicine_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
),
i AS (SELECT *, count(*) AS copies FROM inventory GROUP BY ALL),
i_ok AS (
    SELECT * FROM i WHERE stock_quantity >= 0 AND reorder_level >= 0 AND expiry_date IS NOT NULL
    AND warehouse_location IS NOT NULL AND medicine_id IN (SELECT medicine_id FROM m_ok)
    AND (inventory_id IS NULL OR inventory_id NOT IN
         (SELECT inventory_id FROM i WHERE inventory_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
),
tagged AS (
    SELECT transaction_id, medicine_id, quantity_sold, sale_date, recorded_at, season AS stored,
           CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter' WHEN month(sale_date) IN (3, 4) THEN 'Spring'
                WHEN month(sale_date) IN (5, 6, 7) THEN 'Summer' WHEN sale_date IS NOT NULL THEN 'Monsoon' END AS season
    FROM sales_transactions
),
s AS (
    SELECT transaction_id, medicine_id, quantity_sold, sale_date, recorded_at, season, count(*) AS copies,
           min((stored IS DISTINCT FROM season)::INT) AS corrected
    FROM tagged GROUP BY 1, 2, 3, 4, 5, 6
),
s_ok AS (
    SELECT * FROM s WHERE quantity_sold > 0 AND sale_date IS NOT NULL AND medicine_id IN (SELECT medicine_id FROM m_ok)
    AND (transaction_id IS NULL OR transaction_id NOT IN
         (SELECT transaction_id FROM s WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
),
o AS (SELECT *, count(*) AS copies FROM supplier_offers GROUP BY ALL),
o_ok AS (
    SELECT * FROM o WHERE supplier_name IS NOT NULL AND lead_time_days >= 0 AND unit_cost >= 0
    AND medicine_id IN (SELECT medicine_id FROM m_ok)
    AND (supplier_id IS NULL OR supplier_id NOT IN
         (SELECT supplier_id FROM o WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
),
counts AS (
    SELECT 'medicines' AS table_name, (SELECT count(*) FROM medicines) AS n_read, (SELECT count(*) FROM m) AS n_distinct,
           (SELECT count(*) FROM m_ok) AS n_ok, 0 AS corrected
    UNION ALL SELECT 'inventory', (SELECT count(*) FROM inventory), (SELECT count(*) FROM i), (SELECT count(*) FROM i_ok), 0
    UNION ALL SELECT 'sales_transactions', (SELECT count(*) FROM sales_transactions), (SELECT count(*) FROM s),
           (SELECT count(*) FROM s_ok), (SELECT coalesce(sum(corrected), 0) FROM s_ok)
    UNION ALL SELECT 'supplier_offers', (SELECT count(*) FROM supplier_offers), (SELECT count(*) FROM o), (SELECT count(*) FROM o_ok), 0
)
SELECT table_name, n_read AS rows_read, n_read - n_distinct AS copies_dropped, n_distinct - n_ok AS rows_quarantined,
       n_ok AS rows_written, corrected::BIGINT AS seasons_corrected
FROM counts
"""
