"""Preparation: raw catalog parsing, sampling, unit expansion, derived costs, surrogate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dec_lit, price_dec, rule_list
from shelfwise.session import ensure_checkpoint_root

# Text that is an integer key: ASCII digits only, no sign or spaces.
ID_PATTERN = r"\A[0-9]+\z"
# Text that is a plain decimal number: optional minus, digits, optional fraction and exponent.
PRICE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"

_TEXT_COLUMNS = ["name", "manufacturer_name", "type", "pack_size_label", "short_composition1", "short_composition2"]


def _blank_to_null(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def parse_id(c: str = "id") -> Column:
    """The id text as a bigint when it is digits only and fits, else NULL."""
    return F.when(F.col(c).rlike(ID_PATTERN), F.col(c).try_cast("long"))


def parse_price(c: str = "price") -> Column:
    """The price text as a finite double when it is a plain decimal number, else NULL.

    'NA', 'NaN', 'null', '-', '1,299.00' and blanks all become NULL.
    """
    value = F.col(c).try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(F.col(c).rlike(PRICE_PATTERN) & finite, value)


def parse_flag(c: str = "is_discontinued") -> Column:
    """True exactly when the text upper-cased is 'TRUE'; never NULL."""
    return F.coalesce(F.upper(F.col(c)) == F.lit("TRUE"), F.lit(False))


def normalize_catalog(raw: DataFrame) -> DataFrame:
    """Raw catalog lines (all text) as typed catalog rows, one per line, repeats kept."""
    return raw.select(
        parse_id("id").alias("medicine_id"),
        _blank_to_null("name").alias("name"),
        parse_price("price").alias("price_inr"),
        parse_flag("is_discontinued").alias("is_discontinued"),
        *[_blank_to_null(c).alias(c) for c in _TEXT_COLUMNS[1:]],
    )


NORMALIZE_CATALOG_SQL = """
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS medicine_id,
       nullif(name, '') AS name,
       CASE WHEN regexp_full_match(price, '-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?')
                 AND isfinite(TRY_CAST(price AS DOUBLE))
            THEN TRY_CAST(price AS DOUBLE) END AS price_inr,
       coalesce(upper(is_discontinued) = 'TRUE', false) AS is_discontinued,
       nullif(manufacturer_name, '') AS manufacturer_name,
       nullif(type, '') AS type,
       nullif(pack_size_label, '') AS pack_size_label,
       nullif(short_composition1, '') AS short_composition1,
       nullif(short_composition2, '') AS short_composition2
FROM catalog_feed
"""


def feed_with_rules(raw: DataFrame) -> DataFrame:
    """Raw lines with their parsed id and the sorted names of the catalog rules they break.

    Rules: ``id_not_integer`` (the id does not parse), ``name_missing`` (empty
    name) and ``duplicate_id`` (the parsed id occurs on more than one line, exact
    repeats included). Repeated ids are found by a partial-aggregated count and
    joined back, so a hot id never lands whole in one window partition.
    """
    parsed = raw.withColumn("medicine_id", parse_id("id"))
    repeated = (
        parsed.where(F.col("medicine_id").isNotNull())
        .groupBy("medicine_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("medicine_id", F.lit(True).alias("_dup"))
    )
    # lines without an id have nothing to look up and would all meet in one task
    marked = parsed.where("medicine_id is not null").join(repeated, "medicine_id", "left").unionByName(
        parsed.where("medicine_id is null"), allowMissingColumns=True
    )
    rules = {
        "id_not_integer": F.col("medicine_id").isNull(),
        "name_missing": F.coalesce(F.col("name"), F.lit("")) == F.lit(""),
        "duplicate_id": F.coalesce(F.col("_dup"), F.lit(False)),
    }
    return marked.withColumn("rules", rule_list(rules)).drop("_dup")


def catalog_feed_violations(raw: DataFrame) -> DataFrame:
    """Each raw line that would break a catalog rule on load: raw id, raw name and rule names."""
    return feed_with_rules(raw).where(F.size("rules") > 0).select("id", "name", "rules")


CATALOG_FEED_VIOLATIONS_SQL = """
WITH parsed AS (
    SELECT id, name, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS mid
    FROM catalog_feed
),
dups AS (SELECT mid FROM parsed WHERE mid IS NOT NULL GROUP BY mid HAVING count(*) > 1),
ruled AS (
    SELECT id, name, list_sort(list_filter([
        CASE WHEN mid IN (SELECT mid FROM dups) THEN 'duplicate_id' END,
        CASE WHEN mid IS NULL THEN 'id_not_integer' END,
        CASE WHEN coalesce(name, '') = '' THEN 'name_missing' END
    ], lambda x: x IS NOT NULL)) AS rules
    FROM parsed
)
SELECT id, name, rules FROM ruled WHERE len(rules) > 0
"""


def sku_hash(seed, c: str = "medicine_id") -> Column:
    """A repeatable 32-bit hash of ``seed:id`` (first eight hex digits of its MD5)."""
    text = F.concat(F.lit(f"{seed}:"), F.col(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def sample_skus(med: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(n, catalog rows) SKUs, without replacement, repeatable for a seed.

    SKUs are ordered by a seeded hash of their id (ties by id) and the first
    ``n`` kept. The order is a pure function of the id, so partitioning and
    row order cannot change the sample; each partition keeps only its own top
    ``n`` before the final merge.
    """
    keyed = med.where(F.col("medicine_id").isNotNull()).select("medicine_id", sku_hash(seed).alias("_h"))
    return keyed.orderBy("_h", "medicine_id").limit(int(n)).select("medicine_id")


SAMPLE_SKUS_SQL = """
SELECT medicine_id FROM medicines
WHERE medicine_id IS NOT NULL
ORDER BY ('0x' || substr(md5('42:' || medicine_id::VARCHAR), 1, 8))::BIGINT, medicine_id
LIMIT 5000
"""


def expand_by_count(df: DataFrame, count: Column | str | int, name: str = "unit_no") -> DataFrame:
    """Repeat each row ``count`` times (a column or a constant), numbering the copies 1..count.

    Rows with a count of 0 or less give no rows.
    """
    n = F.lit(int(count)) if isinstance(count, int) else (F.col(count) if isinstance(count, str) else count)
    n = n.cast("long")
    kept = df.where(n > 0)
    return kept.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), n)))


def expand_sales_units(sales: DataFrame) -> DataFrame:
    """One row per unit sold, numbered within the sale; replayed copies expand again."""
    units = expand_by_count(sales.select("transaction_id", "medicine_id", "sale_date", "quantity_sold"), "quantity_sold")
    return units.select("transaction_id", "medicine_id", "sale_date", "unit_no")


EXPAND_SALES_UNITS_SQL = """
SELECT transaction_id, medicine_id, sale_date, unnest(generate_series(1, quantity_sold)) AS unit_no
FROM sales_transactions
WHERE quantity_sold > 0
"""


def cost_from_list_price(med: DataFrame, ratio="0.5", default_price=50) -> DataFrame:
    """Unit cost per SKU = (list price, or ``default_price`` when NULL) x ``ratio``, exact, half up to 2 dp.

    ``ratio`` may also be a column name holding a per-row ratio.
    """
    ratio_col = F.col(ratio).cast("decimal(20,6)") if isinstance(ratio, str) and ratio in med.columns else dec_lit(ratio)
    price = F.coalesce(price_dec("price_inr"), dec_lit(default_price))
    return med.select("medicine_id", F.round(price * ratio_col, 2).cast("double").alias("unit_cost"))


COST_FROM_LIST_PRICE_SQL = """
SELECT medicine_id, round(coalesce(price_inr::DECIMAL(18, 4), 50) * 0.5, 2)::DOUBLE AS unit_cost
FROM medicines
"""


def assign_ids(df: DataFrame, order_cols, name: str = "new_id", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Dense surrogate ids ``start``, ``start + 1``, ... in ascending ``order_cols`` order.

    Rows are range-partitioned on the order columns plus a hash of the row (so a
    heavily repeated key spreads over several partitions), sorted within each
    partition and checkpointed. Each row's id is then its partition's offset,
    from a small table of per-partition counts, plus its position in the
    partition. No global window or single-task sort is involved. Rows equal in
    every order column take consecutive ids in an arbitrary order.

    Needs the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    ensure_checkpoint_root(spark)
    order_cols = list(order_cols)
    salted = df.withColumn("_salt", F.xxhash64(*df.columns))
    ranged = (
        salted.repartitionByRange(*([partitions] if partitions else []), *order_cols, "_salt")
        .sortWithinPartitions(*order_cols, "_salt")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.lit(int(start)) + F.col("_offset") + (F.col("_pos") - F.col("_first"))
    )
    return numbered.drop("_salt", "_pid", "_pos", "_first", "_offset")


def assign_sales_ids(sales: DataFrame) -> DataFrame:
    """Sales rows numbered 1..n in arrival order (recorded_at, then transaction_id)."""
    slim = sales.select("transaction_id", "recorded_at")
    return assign_ids(slim, ["recorded_at", "transaction_id"]).select("new_id", "transaction_id", "recorded_at")


ASSIGN_IDS_SQL = """
SELECT row_number() OVER (ORDER BY recorded_at, transaction_id) AS new_id, transaction_id,
       recorded_at AT TIME ZONE 'UTC' AS recorded_at
FROM sales_transactions
"""
