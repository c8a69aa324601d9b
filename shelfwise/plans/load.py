"""Load jobs: catalog ingest, validated reload of the stored tables, cascading SKU removal.

Each job validates completely before it writes anything, so a failed check
leaves the target root exactly as it was. Validation is one aggregate pass per
table whose few result rows come back to the driver to decide; no data rows
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import rule_list
from shelfwise.operators.integrity import TABLE_RULES, remove_skus, table_row_counts
from shelfwise.operators.prepare import feed_with_rules, normalize_catalog
from shelfwise.schemas import CHILD_TABLES, PRIMARY_KEYS, STORED_TABLES
from shelfwise.sources.swap import exists
from shelfwise.sources.tables import read_table, table_path, write_table, write_tables

LOAD_RESULT = T.StructType(
    [
        T.StructField("rows_read", T.LongType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("duplicate_ids", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)

RELOAD_RESULT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("violating_rows", T.LongType()),
        T.StructField("written", T.BooleanType()),
    ]
)


def load_catalog(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Normalize and validate a raw catalog delivery; replace ``root``'s catalog only if every line is clean.

    Returns one row: lines read (repeats included), lines breaking a rule,
    distinct integer ids found on more than one line, and whether the catalog
    was written. On any violation nothing under ``root`` changes.
    """
    ruled = feed_with_rules(raw)
    stats = ruled.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(F.size("rules") > 0, 1).otherwise(0)).cast("long").alias("bad_rows"),
        F.count_distinct(F.when(F.array_contains("rules", "duplicate_id"), F.col("medicine_id"))).alias("duplicate_ids"),
    ).first()
    rows_read, bad_rows, dup_ids = int(stats["rows_read"]), int(stats["bad_rows"] or 0), int(stats["duplicate_ids"])
    written = bad_rows == 0
    if written:
        write_table(normalize_catalog(raw), root, "medicines")
    return spark.createDataFrame([(rows_read, bad_rows, dup_ids, written)], LOAD_RESULT)


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and violating rows per stored table.

    A row violates when it breaks one of its table's row rules, when its key
    occurs on more than one row of its table (every such row counts), or, in
    the child tables, when its non-NULL medicine_id is missing from the catalog.

    Clean rows are counted and taken from the total. The reference check is a
    semi join of raw rows, which adaptive execution splits at a hot SKU.
    """
    med = tables["medicines"].select("medicine_id")
    parts = []
    for name in STORED_TABLES:
        df, key = tables[name], F.col(PRIMARY_KEYS[name]).alias("key")
        good = df.where(F.size(rule_list(TABLE_RULES[name]())) == 0)
        if name in CHILD_TABLES:
            good = good.join(med, "medicine_id", "left_semi")
        both = df.select(key, F.lit(1).alias("n"), F.lit(0).alias("good")).unionByName(good.select(key, F.lit(0).alias("n"), F.lit(1).alias("good")))
        by_key = both.groupBy("key").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        clean = F.when(F.col("key").isNull() | (F.col("n") == 1), F.col("good")).otherwise(0)
        total = by_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(clean), F.lit(0)).alias("clean"))
        parts.append(total.select(F.lit(name).alias("table_name"), "n_rows", (F.col("n_rows") - F.col("clean")).alias("violating_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reload_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate the four tables together, then replace all four at ``root`` only if nothing violates.

    Every rule, key and reference is checked first, and the new tables are swapped
    in together, so the root holds either the old four or the new four. ``tables``
    may be the ones stored at ``root``. Returns per table its rows (counted in the
    written table if there is one), violating rows and whether the tables were written.
    """
    counts = {r["table_name"]: (int(r["n_rows"]), int(r["violating_rows"])) for r in violation_counts(tables).collect()}
    written = all(v == 0 for _, v in counts.values())
    rows = {name: n for name, (n, _) in counts.items()}
    if written:
        write_tables({name: tables[name].select(*STORED_TABLES[name].fieldNames()) for name in STORED_TABLES}, root)
        stored = table_row_counts({n: read_table(spark, root, n) for n in STORED_TABLES})
        rows = {r["table_name"]: r["n_rows"] for r in stored.collect()}
    return spark.createDataFrame([(name, rows[name], counts[name][1], written) for name in STORED_TABLES], RELOAD_RESULT)


def cascade_delete(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, ids: DataFrame | None = None) -> DataFrame:
    """Remove SKUs with all their stock, sales and offer rows, writing the reduced tables to ``out_root``.

    ``ids`` holds a ``medicine_id`` column; by default it is every discontinued
    SKU. ``out_root`` must hold no stored table yet, so no input can be overwritten.
    Returns per-table row counts before, and after as read back from ``out_root``.
    """
    for name in STORED_TABLES:
        if exists(spark, table_path(out_root, name)):
            raise ValueError(f"out_root {out_root!r} already holds the table {name!r}; choose a new root")
    if ids is None:
        med = tables["medicines"]
        ids = med.where(F.coalesce(F.col("is_discontinued"), F.lit(False))).select("medicine_id")
    reduced = remove_skus(tables, ids)
    write_tables({name: reduced[name] for name in STORED_TABLES}, out_root)
    before = table_row_counts(tables).withColumnRenamed("n_rows", "rows_before")
    after = table_row_counts({n: read_table(spark, out_root, n) for n in STORED_TABLES}).withColumnRenamed(
        "n_rows", "rows_after"
    )
    return before.join(after, "table_name").select("table_name", "rows_before", "rows_after")



LOAD_CATALOG_CSV_SQL = """
WITH parsed AS (
    SELECT name, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS mid
    FROM catalog_feed
),
dups AS (SELECT mid FROM parsed WHERE mid IS NOT NULL GROUP BY mid HAVING count(*) > 1),
stats AS (
    SELECT count(*) AS rows_read,
           count(*) FILTER (WHERE mid IS NULL OR coalesce(name, '') = '' OR mid IN (SELECT mid FROM dups)) AS bad_rows,
           (SELECT count(*) FROM dups) AS duplicate_ids
    FROM parsed
)
SELECT rows_read, bad_rows, duplicate_ids, bad_rows = 0 AS written FROM stats
"""

CASCADE_DELETE_SQL = """
WITH gone AS (
    SELECT medicine_id FROM medicines WHERE coalesce(is_discontinued, false) AND medicine_id IS NOT NULL
)
SELECT 'medicines' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE medicine_id IS NULL OR medicine_id NOT IN (SELECT medicine_id FROM gone)) AS rows_after
FROM medicines
UNION ALL
SELECT 'inventory', count(*),
       count(*) FILTER (WHERE medicine_id IS NULL OR medicine_id NOT IN (SELECT medicine_id FROM gone))
FROM inventory
UNION ALL
SELECT 'sales_transactions', count(*),
       count(*) FILTER (WHERE medicine_id IS NULL OR medicine_id NOT IN (SELECT medicine_id FROM gone))
FROM sales_transactions
UNION ALL
SELECT 'supplier_offers', count(*),
       count(*) FILTER (WHERE medicine_id IS NULL OR medicine_id NOT IN (SELECT medicine_id FROM gone))
FROM supplier_offers
"""

RELOAD_TABLES_SQL = """
WITH known AS (SELECT DISTINCT medicine_id FROM medicines WHERE medicine_id IS NOT NULL),
counts AS (
    SELECT 'medicines' AS table_name, count(*) AS n_rows,
           count(*) FILTER (WHERE medicine_id IS NULL OR name IS NULL
               OR medicine_id IN (SELECT medicine_id FROM medicines GROUP BY 1 HAVING count(*) > 1)) AS violating_rows
    FROM medicines
    UNION ALL
    SELECT 'inventory', count(*),
           count(*) FILTER (WHERE medicine_id IS NULL OR stock_quantity IS NULL OR reorder_level IS NULL
               OR expiry_date IS NULL OR warehouse_location IS NULL OR stock_quantity < 0 OR reorder_level < 0
               OR inventory_id IN (SELECT inventory_id FROM inventory GROUP BY 1 HAVING count(*) > 1)
               OR (medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM known)))
    FROM inventory
    UNION ALL
    SELECT 'sales_transactions', count(*),
           count(*) FILTER (WHERE medicine_id IS NULL OR quantity_sold IS NULL OR sale_date IS NULL
               OR season IS NULL OR quantity_sold <= 0
               OR season NOT IN ('Winter', 'Spring', 'Summer', 'Monsoon')
               OR transaction_id IN (SELECT transaction_id FROM sales_transactions GROUP BY 1 HAVING count(*) > 1)
               OR (medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM known)))
    FROM sales_transactions
    UNION ALL
    SELECT 'supplier_offers', count(*),
           count(*) FILTER (WHERE supplier_name IS NULL OR medicine_id IS NULL OR lead_time_days IS NULL
               OR unit_cost IS NULL OR lead_time_days < 0 OR unit_cost < 0
               OR supplier_id IN (SELECT supplier_id FROM supplier_offers GROUP BY 1 HAVING count(*) > 1)
               OR (medicine_id IS NOT NULL AND medicine_id NOT IN (SELECT medicine_id FROM known)))
    FROM supplier_offers
)
SELECT table_name, n_rows, violating_rows, (SELECT max(violating_rows) FROM counts) = 0 AS written
FROM counts
"""
