"""Demand: sales totals, fast movers, velocity, spikes and monthly trends.

Every report here aggregates the sales log before doing anything else, so
shuffles carry partial aggregates (one row per key per map task) rather than
raw sales rows. That bounds the cost of hot SKUs: a SKU holding a tenth of
all sales still reaches the reducers as one row per day.

Each function accepts either the raw log or its rollup from
:func:`sales_rollup` (one row per SKU, day and stored season with summed
quantities and a row count), so a run of many reports can aggregate the log
once and share the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import Clock, bounded, dec_lit, round_ratio, top_k

ROLLUP_ROWS = "n_rows"


def sales_rollup(sales: DataFrame) -> DataFrame:
    """One row per (medicine_id, sale_date, season as stored): summed quantity and row count."""
    if ROLLUP_ROWS in sales.columns:
        return sales
    return sales.groupBy("medicine_id", "sale_date", "season").agg(
        F.sum("quantity_sold").alias("quantity_sold"), F.count(F.lit(1)).alias(ROLLUP_ROWS)
    )


SALES_ROLLUP_SQL = """
SELECT medicine_id, sale_date, season, sum(quantity_sold)::BIGINT AS quantity_sold, count(*) AS n_rows
FROM sales_transactions
GROUP BY ALL
"""


def units_sum(sales: DataFrame) -> Column:
    """Sum of units sold, for raw or rolled-up sales."""
    return F.sum("quantity_sold")


def rows_count(sales: DataFrame) -> Column:
    """Number of sales rows, for raw or rolled-up sales."""
    if ROLLUP_ROWS in sales.columns:
        return F.sum(ROLLUP_ROWS)
    return F.count(F.lit(1))


def daily_sku_sales(sales: DataFrame) -> DataFrame:
    """Units and transactions per (medicine_id, sale_date) over the whole log.

    Every stored row counts, replayed copies and zero or negative quantities
    included; days without rows are absent.
    """
    return sales.groupBy("medicine_id", "sale_date").agg(
        units_sum(sales).alias("units"), rows_count(sales).alias("transactions")
    )


DAILY_SKU_SALES_SQL = """
SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS units, count(*) AS transactions
FROM sales_transactions
GROUP BY medicine_id, sale_date
"""


def sku_sales_totals(sales: DataFrame) -> DataFrame:
    """All-time units and transactions per medicine_id, catalog match or not."""
    return sales.groupBy("medicine_id").agg(
        units_sum(sales).alias("total_units"), rows_count(sales).alias("transactions")
    )


SKU_SALES_TOTALS_SQL = """
SELECT medicine_id, sum(quantity_sold)::BIGINT AS total_units, count(*) AS transactions
FROM sales_transactions
GROUP BY medicine_id
"""


def top_sellers(sales: DataFrame, n: int) -> DataFrame:
    """The ``n`` all-time best-selling medicine_id values (ties go to the smaller id).

    At most ``n`` rows, so callers may broadcast it.
    """
    totals = sku_sales_totals(sales)
    return totals.orderBy(F.desc("total_units"), F.asc("medicine_id")).limit(int(n)).select("medicine_id")


def _fast_movers(sales: DataFrame, med: DataFrame, as_of, days: int) -> DataFrame:
    since = Clock.of(as_of).minus(days)
    recent = sales.where(F.col("sale_date") >= F.lit(since))
    per_sku = recent.groupBy("medicine_id").agg(
        units_sum(recent).alias("total_sold"), rows_count(recent).alias("n_transactions")
    )
    return per_sku.join(med.select("medicine_id", "name", "manufacturer_name"), "medicine_id")


def _fast_order() -> list[Column]:
    return [F.desc("total_sold"), F.asc("medicine_id")]


def top_fast_movers(sales: DataFrame, med: DataFrame, as_of=None, days: int = 90, limit: int | None = 20) -> DataFrame:
    """Best sellers by units since ``days`` before the as_of date (``days + 1`` dates, no upper bound).

    Grouped by medicine_id, never by name; post-dated rows count.
    """
    cut = top_k(_fast_movers(sales, med, as_of, days), _fast_order(), limit)
    return cut.select("medicine_id", "name", "manufacturer_name", "total_sold", "n_transactions")


TOP_FAST_MOVERS_SQL = """
SELECT m.medicine_id, m.name, m.manufacturer_name,
       sum(s.quantity_sold)::BIGINT AS total_sold, count(*) AS n_transactions
FROM sales_transactions s JOIN medicines m ON m.medicine_id = s.medicine_id
WHERE s.sale_date >= DATE '2025-12-15'
GROUP BY m.medicine_id, m.name, m.manufacturer_name
ORDER BY total_sold DESC, m.medicine_id
LIMIT 20
"""


def fast_movers_chart_data(sales: DataFrame, med: DataFrame, as_of=None, days: int = 90, limit: int | None = 10) -> DataFrame:
    """The first ``limit`` fast movers as (name, total_sold); equal names stay separate rows."""
    cut = top_k(_fast_movers(sales, med, as_of, days), _fast_order(), limit)
    return cut.select("name", "total_sold")


FAST_MOVERS_CHART_DATA_SQL = """
SELECT m.name, sum(s.quantity_sold)::BIGINT AS total_sold
FROM sales_transactions s JOIN medicines m ON m.medicine_id = s.medicine_id
WHERE s.sale_date >= DATE '2025-12-15'
GROUP BY m.medicine_id, m.name
ORDER BY total_sold DESC, m.medicine_id
LIMIT 10
"""


def _with_rolling_mean(daily: DataFrame, window: int) -> DataFrame:
    """Mean of day_qty over each selling day and up to ``window - 1`` earlier selling days.

    The window is partitioned by SKU over daily sums, so one partition holds at
    most one row per calendar day of the SKU's history.
    """
    w = Window.partitionBy("medicine_id").orderBy("sale_date").rowsBetween(-(int(window) - 1), 0)
    framed = daily.withColumn("_s", F.sum("day_qty").over(w)).withColumn("_c", F.count(F.lit(1)).over(w))
    return framed.withColumn("rolling_7d_avg", round_ratio("_s", "_c", 2)).drop("_s", "_c")


def _daily_qty(sales: DataFrame) -> DataFrame:
    return sales.groupBy("medicine_id", "sale_date").agg(units_sum(sales).alias("day_qty"))


def sales_velocity(sales: DataFrame, med: DataFrame, top_n: int = 5, window: int = 7) -> DataFrame:
    """Daily units of the all-time top sellers with their mean over the last ``window`` selling days.

    The top-``top_n`` id set is bounded by ``top_n`` and broadcast into a semi
    join, so only the top sellers' rows are aggregated and windowed. The log is
    read twice, but each read projects two or three columns and only the
    per-SKU totals and the top sellers' days are shuffled, far less than a
    shuffle of every SKU-day. Days with no sales are skipped, not counted as
    zero.
    """
    top = bounded(top_sellers(sales, top_n), top_n)
    picked = sales.join(top, "medicine_id", "left_semi")
    names = med.select("medicine_id", "name").join(top, "medicine_id", "left_semi")
    rolled = _with_rolling_mean(_daily_qty(picked), window)
    out = rolled.join(bounded(names, top_n), "medicine_id")
    return out.select("medicine_id", "name", "sale_date", "day_qty", "rolling_7d_avg").orderBy(
        "medicine_id", "sale_date"
    )


_ROLLING_SQL = """
daily AS (
    SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS day_qty
    FROM sales_transactions GROUP BY medicine_id, sale_date
),
rolled AS (
    SELECT medicine_id, sale_date, day_qty,
           sum(day_qty) OVER w AS s, count(*) OVER w AS c
    FROM daily
    WINDOW w AS (PARTITION BY medicine_id ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)"""

SALES_VELOCITY_SQL = (
    "WITH top AS (SELECT medicine_id FROM sales_transactions GROUP BY medicine_id"
    " ORDER BY sum(quantity_sold) DESC, medicine_id LIMIT 5),"
    + _ROLLING_SQL
    + """
SELECT r.medicine_id, m.name, r.sale_date, r.day_qty,
       (sign(r.s) * ((200 * abs(r.s) + r.c) // (2 * r.c)))::DOUBLE / 100 AS rolling_7d_avg
FROM rolled r JOIN medicines m ON m.medicine_id = r.medicine_id
WHERE r.medicine_id IN (SELECT medicine_id FROM top)
ORDER BY r.medicine_id, r.sale_date
"""
)


def sales_velocity_all_skus(sales: DataFrame, med: DataFrame, window: int = 7) -> DataFrame:
    """Daily units and rolling selling-day mean for every catalogued SKU.

    Names are joined after the window: its rows are sorted by SKU already, so
    the daily sums are sorted once, as three numbers each, without their names.
    """
    rolled = _with_rolling_mean(_daily_qty(sales), window)
    named = rolled.join(med.select("medicine_id", "name"), "medicine_id")
    return named.select("medicine_id", "name", "sale_date", "day_qty", "rolling_7d_avg")


SALES_VELOCITY_ALL_SKUS_SQL = (
    "WITH"
    + _ROLLING_SQL
    + """
SELECT r.medicine_id, m.name, r.sale_date, r.day_qty,
       (sign(r.s) * ((200 * abs(r.s) + r.c) // (2 * r.c)))::DOUBLE / 100 AS rolling_7d_avg
FROM rolled r JOIN medicines m ON m.medicine_id = r.medicine_id
"""
)


def _spike_days(sales: DataFrame, med: DataFrame, factor, min_avg) -> DataFrame:
    """Selling days whose units exceed ``factor`` x the SKU's mean selling day.

    The mean covers every selling day of the SKU (the spike day and later days
    included). Thresholds are compared exactly, as integers or decimals:
    ``day_qty * days > factor * units`` and ``units > min_avg * days``.
    """
    daily = _daily_qty(sales)
    per_sku = Window.partitionBy("medicine_id")
    stats = daily.withColumn("sku_units", F.sum("day_qty").over(per_sku)).withColumn(
        "sku_days", F.count(F.lit(1)).over(per_sku)
    )
    spikes = stats.where(
        (F.col("day_qty") * F.col("sku_days") > dec_lit(factor) * F.col("sku_units"))
        & (F.col("sku_units") > dec_lit(min_avg) * F.col("sku_days"))
    )
    return spikes.join(med.select("medicine_id", "name"), "medicine_id").select(
        "medicine_id",
        "name",
        "sale_date",
        "day_qty",
        round_ratio("sku_units", "sku_days", 2).alias("daily_avg"),
        round_ratio(F.col("day_qty") * F.col("sku_days"), "sku_units", 2).alias("spike_multiplier"),
    )


def sales_spikes(sales: DataFrame, med: DataFrame, factor=2, min_avg=1, limit: int | None = 25) -> DataFrame:
    """Largest daily spikes over each SKU's mean selling day, by rounded multiplier."""
    order = [F.desc("spike_multiplier"), F.asc("medicine_id"), F.asc("sale_date")]
    return top_k(_spike_days(sales, med, factor, min_avg), order, limit)


def sales_spikes_all(sales: DataFrame, med: DataFrame, factor=2, min_avg=1) -> DataFrame:
    """Every spike day, unordered."""
    return _spike_days(sales, med, factor, min_avg)


_SPIKES_SQL = """
WITH daily AS (
    SELECT medicine_id, sale_date, sum(quantity_sold)::BIGINT AS day_qty
    FROM sales_transactions GROUP BY medicine_id, sale_date
),
stats AS (
    SELECT *, sum(day_qty) OVER (PARTITION BY medicine_id) AS s,
              count(*) OVER (PARTITION BY medicine_id) AS c
    FROM daily
)
SELECT t.medicine_id, m.name, t.sale_date, t.day_qty,
       ((200 * t.s + t.c) // (2 * t.c))::DOUBLE / 100 AS daily_avg,
       ((200 * t.day_qty * t.c + t.s) // (2 * t.s))::DOUBLE / 100 AS spike_multiplier
FROM stats t JOIN medicines m ON m.medicine_id = t.medicine_id
WHERE t.day_qty * t.c > 2 * t.s AND t.s > t.c
"""

SALES_SPIKES_ALL_SQL = _SPIKES_SQL
SALES_SPIKES_SQL = _SPIKES_SQL + "ORDER BY spike_multiplier DESC, medicine_id, sale_date\nLIMIT 25\n"


def month_start(c: str = "sale_date") -> Column:
    """First day of the date's month: a cheap grouping key, formatted as text only after grouping."""
    return F.trunc(F.col(c), "MM")


def month_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def monthly_sales_by_season(sales: DataFrame) -> DataFrame:
    """Units and transactions per ('yyyy-MM', season as stored); odd and NULL labels are groups."""
    grouped = sales.groupBy(month_start().alias("_m"), F.col("season")).agg(
        units_sum(sales).alias("units_sold"), rows_count(sales).alias("transactions")
    )
    out = grouped.select(month_text(F.col("_m")).alias("month"), "season", "units_sold", "transactions")
    return out.orderBy("month", F.asc_nulls_last("season"))


MONTHLY_SALES_BY_SEASON_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, season,
       sum(quantity_sold)::BIGINT AS units_sold, count(*) AS transactions
FROM sales_transactions
GROUP BY ALL
ORDER BY month, season NULLS LAST
"""


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Units sold per 'yyyy-MM' month; months without sales are absent."""
    grouped = sales.groupBy(month_start().alias("_m")).agg(units_sum(sales).alias("units_sold"))
    return grouped.select(month_text(F.col("_m")).alias("month"), "units_sold").orderBy("month")


MONTHLY_SALES_TREND_SQL = """
SELECT strftime(sale_date, '%Y-%m') AS month, sum(quantity_sold)::BIGINT AS units_sold
FROM sales_transactions
GROUP BY ALL
ORDER BY month
"""
