"""Demand patterns: how sales of a SKU are spread over time, and what that asks of its stock.

All reports start from units per SKU and day, so a busy SKU is never more than one
row a day. Days without sales have no rows either: sums over spans of days change
only where a sale enters or leaves them, and that is where they are looked at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import Clock, money, price_dec, utc_date
from shelfwise.operators.demand import rows_count, units_sum
from shelfwise.operators.prepare import assign_ids
from shelfwise.session import ensure_checkpoint_root

UNTIL_NOW = (Window.unboundedPreceding, 0)


def selling_days(sales: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Units per medicine_id and sale_date from ``first`` (or the beginning) to ``last``; days whose sum is not positive are left out."""
    inside = F.col("sale_date") <= F.lit(last)
    if first is not None:
        inside &= F.col("sale_date") >= F.lit(first)
    return sales.where(inside).groupBy("medicine_id", "sale_date").agg(units_sum(sales).alias("units")).where("units > 0")


def lead_time_stock_levels(
    med: DataFrame, sup: DataFrame, sales: DataFrame, inv: DataFrame, as_of=None, percent: int = 95, days: int = 365
) -> DataFrame:
    """Stock that covers demand until a new order arrives on ``percent`` of a hundred occasions, per SKU with an offer.

    An occasion is a run of lead_time_days consecutive days within the last ``days``.
    The lead time is the SKU's shortest, at least a day. The stored reorder levels of all its
    warehouses are given for comparison; SKUs without sales need 0.
    """
    clock = Clock.of(as_of)
    lead = F.least(F.greatest(F.min("lead_time_days"), F.lit(1)), F.lit(days)).cast("long")
    skus = sup.groupBy("medicine_id").agg(lead.alias("lead_time_days")).join(med.select("medicine_id"), "medicine_id", "left_semi")
    skus = skus.withColumn("occasions", F.lit(days) - F.col("lead_time_days") + 1)
    day = F.datediff("sale_date", F.lit(clock.minus(days))).cast("long")
    sold = selling_days(sales, clock.minus(days - 1), clock.day).withColumn("day", day).join(skus, "medicine_id")
    # the units of a day are in every occasion that starts from lead_time_days - 1 days before it to the day itself
    change = lambda start, units: F.struct(start.alias("start"), units.alias("units"))
    changes = F.array(change(F.greatest(F.col("day") - F.col("lead_time_days") + 1, F.lit(1)), F.col("units")), change(F.col("day") + 1, -F.col("units")))
    starts = skus.select("medicine_id", "occasions", change(F.lit(1).cast("long"), F.lit(0).cast("long")).alias("c"))
    starts = starts.unionByName(sold.select("medicine_id", "occasions", F.explode(changes).alias("c"))).where("c.start <= occasions")
    levels = starts.groupBy("medicine_id", "occasions", "c.start").agg(F.sum("c.units").alias("change"))
    in_order = Window.partitionBy("medicine_id").orderBy("start")
    levels = levels.select(
        "medicine_id", "occasions", F.sum("change").over(in_order.rowsBetween(*UNTIL_NOW)).alias("level"),
        (F.lead("start", 1).over(in_order) - F.col("start")).alias("span"), "start",
    ).withColumn("span", F.coalesce("span", F.col("occasions") - F.col("start") + 1))
    by_level = Window.partitionBy("medicine_id").orderBy("level").rangeBetween(*UNTIL_NOW)
    enough = F.sum("span").over(by_level) * 100 >= F.col("occasions") * F.lit(percent)
    needed = levels.withColumn("enough", enough).where("enough").groupBy("medicine_id").agg(F.min("level").alias("needed_level"))
    stored = inv.groupBy("medicine_id").agg(F.sum("reorder_level").alias("stored_level"))
    return skus.join(needed, "medicine_id").join(stored, "medicine_id", "left").select("medicine_id", "lead_time_days", "needed_level", "stored_level")


LEAD_TIME_STOCK_LEVELS_SQL = """
WITH skus AS (
    SELECT medicine_id, least(greatest(min(lead_time_days), 1), 365) AS lead
    FROM supplier_offers WHERE medicine_id IN (SELECT medicine_id FROM medicines) GROUP BY 1
),
days AS (SELECT unnest(range(DATE '2025-03-16', DATE '2026-03-16', INTERVAL 1 DAY))::DATE AS day),
demand AS (SELECT medicine_id, sale_date, greatest(sum(quantity_sold), 0) AS units FROM sales_transactions GROUP BY ALL),
filled AS (
    SELECT k.medicine_id, k.lead, d.day, coalesce(s.units, 0) AS units
    FROM skus k CROSS JOIN days d LEFT JOIN demand s ON s.medicine_id = k.medicine_id AND s.sale_date = d.day
),
sums AS (SELECT *, sum(units) OVER (PARTITION BY medicine_id ORDER BY day) AS total, row_number() OVER (PARTITION BY medicine_id ORDER BY day) AS n FROM filled),
occasions AS (
    SELECT a.medicine_id, a.lead, a.total - coalesce(b.total, 0) AS units
    FROM sums a LEFT JOIN sums b ON b.medicine_id = a.medicine_id AND b.n = a.n - a.lead WHERE a.n >= a.lead
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY medicine_id ORDER BY units) AS place, count(*) OVER (PARTITION BY medicine_id) AS n FROM occasions
)
SELECT medicine_id, lead AS lead_time_days, min(units)::BIGINT AS needed_level,
       (SELECT sum(reorder_level)::BIGINT FROM inventory i WHERE i.medicine_id = p.medicine_id) AS stored_level
FROM placed p WHERE place * 100 >= 95 * n GROUP BY medicine_id, lead
"""


def intermittent_demand(sales: DataFrame, as_of=None, alpha: float = 0.1, least_interval: float = 1.32) -> DataFrame:
    """Daily demand of SKUs that sell on some days only: smoothed units of a selling day over smoothed days between them.

    Covers SKUs with at least two selling days that lie ``least_interval`` days or more
    apart on average. Both series move by ``alpha`` of each new difference, in date order.
    """
    days = selling_days(sales, None, Clock.of(as_of).day)
    before = F.lag("sale_date").over(Window.partitionBy("medicine_id").orderBy("sale_date"))
    steps = days.withColumn("gap", F.datediff("sale_date", before))
    history = steps.groupBy("medicine_id").agg(F.avg("gap").alias("mean_interval"), F.array_sort(F.collect_list(F.struct("sale_date", "units", "gap"))).alias("days"))  # one entry a day

    def smoothed(first: Column, values: Column) -> Column:
        return F.aggregate(values, first.cast("double"), lambda s, x: s + F.lit(float(alpha)) * (x.cast("double") - s))

    later = F.slice("days", 2, F.size("days"))
    slow = history.where(F.col("mean_interval") >= F.lit(float(least_interval))).select(
        "medicine_id", "mean_interval",
        smoothed(F.col("days")[0]["units"], later["units"]).alias("smoothed_size"),
        smoothed(F.col("days")[1]["gap"], later["gap"]).alias("smoothed_interval"),
    )
    return slow.withColumn("daily_demand", F.col("smoothed_size") / F.col("smoothed_interval"))


def late_sales_estimate(sales: DataFrame, as_of=None, days: int = 120, learn_days: int = 365) -> DataFrame:
    """Units sold on each of the last ``days`` but not recorded yet, from how late older sales were recorded.

    Only rows recorded before the as_of date count. The share of units recorded at
    a certain age comes from the ``learn_days`` before the ones estimated.
    """
    clock = Clock.of(as_of)
    now = dt.datetime(clock.day.year, clock.day.month, clock.day.day, tzinfo=dt.timezone.utc)
    known = sales.where((F.col("recorded_at") < F.lit(now)) & F.col("sale_date").between(F.lit(clock.minus(days + learn_days)), F.lit(clock.minus(1))))
    delay = F.greatest(F.datediff(utc_date("recorded_at"), "sale_date"), F.lit(0))
    # ages beyond ``days`` are never asked for
    sums = known.groupBy("sale_date", F.least(delay, F.lit(days)).alias("delay")).agg(F.sum("quantity_sold").alias("units"))
    recent = sums.where(F.col("sale_date") >= F.lit(clock.minus(days))).groupBy("sale_date").agg(F.sum("units").alias("units"))
    learned = sums.where(F.col("sale_date") < F.lit(clock.minus(days))).groupBy("delay").agg(F.sum("units").alias("units"))
    ages = sales.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("age"))
    by_age = Window.orderBy("age")  # one row for each age
    shares = ages.join(learned, F.col("age") == F.col("delay"), "left").select(
        "age", F.coalesce(F.sum("units").over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("by_then"),
        F.sum("units").over(by_age.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    ).where("age > 0")
    shares = shares.withColumn("sale_date", F.date_sub(F.lit(clock.day), F.col("age")))
    share, units = F.when(F.col("total") > 0, F.col("by_then") / F.col("total")), F.coalesce("units", F.lit(0)).cast("long")
    out = shares.join(recent, "sale_date", "left").select("sale_date", units.alias("known_units"), share.alias("recorded_share"))
    return out.withColumn("missing_units", F.when(F.col("recorded_share") > 0, F.col("known_units") / F.col("recorded_share") - F.col("known_units")))


LATE_SALES_ESTIMATE_SQL = """
WITH known AS (
    SELECT *, greatest((recorded_at AT TIME ZONE 'UTC')::DATE - sale_date, 0) AS delay
    FROM (SELECT sale_date, quantity_sold, recorded_at::TIMESTAMPTZ AS recorded_at FROM sales_transactions)
    WHERE recorded_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'
),
days AS (SELECT unnest(range(1, 121)) AS age),
counted AS (
    SELECT (DATE '2026-03-15' - age::INTEGER) AS sale_date, age,
           coalesce((SELECT sum(quantity_sold) FROM known k WHERE k.sale_date = DATE '2026-03-15' - age::INTEGER), 0)::BIGINT AS known_units,
           (SELECT CASE WHEN sum(quantity_sold) > 0 THEN coalesce(sum(quantity_sold) FILTER (delay < age), 0)::DOUBLE / sum(quantity_sold) END
            FROM known WHERE sale_date BETWEEN DATE '2026-03-15' - 485 AND DATE '2026-03-15' - 121) AS recorded_share
    FROM days
)
SELECT sale_date, known_units, recorded_share,
       CASE WHEN recorded_share > 0 THEN known_units / recorded_share - known_units END AS missing_units
FROM counted
"""


def demand_shifts(sales: DataFrame, as_of=None, days: int = 730, least: float = 1.36) -> DataFrame:
    """SKUs whose demand moved to another level within the last ``days``, with the day of the change and the demand on either side.

    The sum of demand so far is compared with an even share of the total. Its largest
    distance from that marks the change, and counts if steady random demand would reach it
    in one case of twenty only. Between two selling days the distance moves in a straight
    line, so only the days at both ends are compared, in whole numbers.
    """
    clock = Clock.of(as_of)
    sold = selling_days(sales, clock.minus(days - 1), clock.day).withColumn("day", F.datediff("sale_date", F.lit(clock.minus(days))).cast("long"))
    in_order = Window.partitionBy("medicine_id").orderBy("day")
    # both sums in one order, and one group per SKU, so the days are sorted once
    sums = sold.select(
        "medicine_id", "day", "units", F.sum("units").over(in_order.rowsBetween(*UNTIL_NOW)).alias("so_far"),
        F.sum("units").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )

    def place(day: Column, units: Column) -> Column:
        drift = F.abs(units * F.lit(days) - day * F.col("total"))
        return F.when(day.between(1, days - 1), F.struct(drift.alias("drift"), (-day).alias("back"), units.alias("before")))

    ends = F.greatest(place(F.col("day"), F.col("so_far")), place(F.col("day") - 1, F.col("so_far") - F.col("units")))
    square = F.col("units").cast("decimal(19,0)") * F.col("units")
    best = sums.groupBy("medicine_id").agg(F.max(ends).alias("p"), F.max("total").alias("total"), F.sum(square).alias("squares"))
    best = best.select("medicine_id", "total", "squares", "p.*", (-F.col("p.back")).alias("day"))
    total = F.col("total").cast("decimal(19,0)")
    spread = (F.col("squares").cast("decimal(34,0)") * F.lit(days) - total * total).cast("double")  # days * days * variance
    strength = F.when(spread > 0, F.col("drift") / (F.sqrt(spread) * F.sqrt(F.lit(float(days)))))
    return best.withColumn("strength", strength).where(F.col("strength") > F.lit(float(least))).select(
        "medicine_id", F.date_add(F.lit(clock.minus(days - 1)), F.col("day").cast("int")).alias("shift_date"),
        (F.col("before") / F.col("day")).alias("mean_before"), ((F.col("total") - F.col("before")) / (F.lit(days) - F.col("day"))).alias("mean_after"), "strength",
    )


def silent_periods(sales: DataFrame, as_of=None, chance: float = 0.01) -> DataFrame:
    """Stretches without sales that are too long to be chance, per SKU: first and last day, length and chance.

    With sales on a share r of the n days since the first one, a gap of g days at a given
    place has the chance (1 - r)^g, and one anywhere at most n times that. A gap that
    is still open ends on the as_of date.
    """
    clock = Clock.of(as_of)
    sku = Window.partitionBy("medicine_id")
    days = selling_days(sales, None, clock.day).select(
        "medicine_id", F.date_add("sale_date", 1).alias("first_date"),
        F.date_sub(F.coalesce(F.lead("sale_date").over(sku.orderBy("sale_date")), F.lit(clock.plus(1))), 1).alias("last_date"),
        (F.datediff(F.lit(clock.day), F.min("sale_date").over(sku)) + 1).alias("n"), F.count("*").over(sku).alias("n_selling"),
    )
    gaps = days.withColumn("days", (F.datediff("last_date", "first_date") + 1).cast("long")).where("days >= 1")
    odds = F.col("n") * F.pow(F.lit(1.0) - F.col("n_selling") / F.col("n"), F.col("days"))
    return gaps.withColumn("chance", odds).where(F.col("chance") <= F.lit(float(chance))).select("medicine_id", "first_date", "last_date", "days", "chance")


SILENT_PERIODS_SQL = """
WITH days AS (
    SELECT medicine_id, sale_date FROM sales_transactions WHERE sale_date <= DATE '2026-03-15'
    GROUP BY ALL HAVING sum(quantity_sold) > 0
),
gaps AS (
    SELECT medicine_id, sale_date + 1 AS first_date,
           coalesce(lead(sale_date) OVER (PARTITION BY medicine_id ORDER BY sale_date), DATE '2026-03-16') - 1 AS last_date,
           DATE '2026-03-15' - min(sale_date) OVER (PARTITION BY medicine_id) + 1 AS n, count(*) OVER (PARTITION BY medicine_id) AS n_selling
    FROM days
)
SELECT medicine_id, first_date, last_date, last_date - first_date + 1 AS days, n * pow(1 - n_selling / n, last_date - first_date + 1) AS chance
FROM gaps WHERE last_date >= first_date AND n * pow(1 - n_selling / n, last_date - first_date + 1) <= 0.01
"""


def sales_cube(sales: DataFrame, med: DataFrame) -> DataFrame:
    """Units and transactions by manufacturer, stored season and month, with all subtotals and the grand total.

    The three flags say which columns are totalled in a row; such a column is NULL.
    Sales are summed per SKU, season and month before they meet the catalog and are
    copied to the eight levels.
    """
    month = F.date_format("sale_date", "yyyy-MM")
    sums = sales.groupBy("medicine_id", "season", month.alias("month")).agg(units_sum(sales).alias("units"), rows_count(sales).alias("n"))
    makers = sums.join(med.select("medicine_id", "manufacturer_name"), "medicine_id", "left")
    cube = makers.cube("manufacturer_name", "season", "month").agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in (("manufacturer_name", "all_manufacturers"), ("season", "all_seasons"), ("month", "all_months"))],
        F.sum("units").alias("units_sold"), F.sum("n").alias("transactions"),
    )
    # without any sale Spark still gives the grand total
    return cube.where("transactions > 0")


SALES_CUBE_SQL = """
SELECT m.manufacturer_name, s.season, strftime(s.sale_date, '%Y-%m') AS month,
       grouping(m.manufacturer_name) = 1 AS all_manufacturers, grouping(s.season) = 1 AS all_seasons,
       grouping(strftime(s.sale_date, '%Y-%m')) = 1 AS all_months,
       sum(s.quantity_sold)::BIGINT AS units_sold, count(*) AS transactions
FROM sales_transactions s LEFT JOIN medicines m ON m.medicine_id = s.medicine_id
GROUP BY CUBE (m.manufacturer_name, s.season, strftime(s.sale_date, '%Y-%m'))
"""


MONTHS = [f"m{k}" for k in range(1, 13)]


def season_profiles(sales: DataFrame, as_of=None, groups: int = 5, days: int = 730, rounds: int = 30) -> DataFrame:
    """SKUs grouped by the months in which they sell: medicine_id, units and group_no.

    A SKU's profile is each calendar month's share of its units. A group's profile is
    that of all its units together, and every SKU joins the group nearest to it until no group
    changes. Groups start from the SKUs that are worst served so far. Group profiles
    come from whole-number sums, so the same sales give the same groups however they are stored.
    """
    ensure_checkpoint_root(sales.sparkSession)
    clock = Clock.of(as_of)
    inside = sales.where(F.col("sale_date").between(F.lit(clock.minus(days - 1)), F.lit(clock.day)))
    month = lambda k: F.greatest(F.coalesce(F.sum(F.when(F.month("sale_date") == k, F.col("quantity_sold"))), F.lit(0)), F.lit(0))
    skus = inside.groupBy("medicine_id").agg(*[month(k).alias(f"m{k}") for k in range(1, 13)])
    skus = skus.withColumn("units", sum((F.col(m) for m in MONTHS), F.lit(0))).where("units > 0").checkpoint()

    def far(profile: list[int]) -> Column:
        total = float(sum(profile))
        return sum(((F.col(m) / F.col("units") - F.lit(x / total)) ** 2 for m, x in zip(MONTHS, profile, strict=True)), F.lit(0.0))

    def nearest(profiles: list[list[int]]) -> Column:
        return F.array_min(F.array(*[F.struct(far(p).alias("far"), F.lit(k).cast("long").alias("group_no")) for k, p in enumerate(profiles, 1)]))

    sums = [F.sum(m).alias(m) for m in MONTHS]
    whole = skus.agg(*sums).first()
    if whole["m1"] is None:
        return skus.select("medicine_id", "units", F.lit(1).cast("long").alias("group_no"))
    profiles = [list(whole)]
    while len(profiles) < groups:
        worst = skus.orderBy(F.desc(nearest(profiles)["far"] * F.col("units")), "medicine_id").first()
        profiles.append([worst[m] for m in MONTHS])
    for _ in range(rounds):
        found = {x["group_no"]: [x[m] for m in MONTHS] for x in skus.groupBy(nearest(profiles)["group_no"].alias("group_no")).agg(*sums).collect()}  # one row for each group
        new = [found.get(k, p) for k, p in enumerate(profiles, 1)]
        if new == profiles:
            break
        profiles = new
    return skus.select("medicine_id", "units", nearest(profiles)["group_no"].alias("group_no"))


RANKS_TOGETHER = 100_000


def abc_classes(med: DataFrame, sales: DataFrame, as_of=None, days: int = 365, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every catalog SKU's class by sales value over the last ``days``: the few that bring most (A), the next (B), the rest (C).

    Valued at list price. A SKU is in class A while the ones ranked before it hold less than ``a_percent`` of
    all value, in B below ``b_percent``; without value it is in C. Ranks and values before a rank come from
    sums of blocks of ranks, so the catalog is never sorted in one task.
    """
    clock = Clock.of(as_of)
    recent = sales.where(F.col("sale_date").between(F.lit(clock.minus(days - 1)), F.lit(clock.day)))
    sold = recent.groupBy("medicine_id").agg(F.greatest(F.sum("quantity_sold"), F.lit(0)).alias("units_sold"))
    value = F.greatest(F.coalesce(price_dec("price_inr"), F.lit(0)), F.lit(0)) * F.col("units_sold")
    skus = med.select("medicine_id", "price_inr").join(sold, "medicine_id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    ranked = assign_ids(skus.select("medicine_id", "units_sold", value.cast("decimal(34,4)").alias("value")), [F.desc("value"), F.asc("medicine_id")], "value_rank")
    ranked = ranked.withColumn("block", F.expr(f"(value_rank - 1) div {RANKS_TOGETHER}"))
    blocks = ranked.groupBy("block").agg(F.sum("value").alias("value"))
    before = F.coalesce(F.sum("value").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row for each block
    offsets = blocks.select("block", before.alias("offset"), F.sum("value").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("block").orderBy("value_rank").rowsBetween(Window.unboundedPreceding, -1)
    held = ranked.withColumn("held", F.coalesce(F.sum("value").over(inside), F.lit(0))).join(offsets, "block")
    held = held.withColumn("held", (F.col("held") + F.col("offset")).cast("decimal(35,4)"))
    below = lambda percent: F.col("held") * F.lit(100) < F.col("total") * F.lit(percent)
    label = F.when(F.col("value") == 0, "C").when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C")
    return held.select("medicine_id", "units_sold", money(F.col("value")).alias("sales_value_inr"), "value_rank", label.alias("abc_class"))


ABC_CLASSES_SQL = """
WITH sold AS (
    SELECT medicine_id, greatest(sum(quantity_sold), 0) AS units FROM sales_transactions
    WHERE sale_date BETWEEN DATE '2026-03-15' - 364 AND DATE '2026-03-15' GROUP BY 1
),
valued AS (
    SELECT m.medicine_id, coalesce(s.units, 0)::BIGINT AS units_sold,
           coalesce(s.units, 0)::DECIMAL(18, 0) * greatest(coalesce(m.price_inr, 0), 0)::DECIMAL(18, 2) AS value
    FROM medicines m LEFT JOIN sold s ON s.medicine_id = m.medicine_id
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY value DESC, medicine_id) AS value_rank, sum(value) OVER () AS total,
           coalesce(sum(value) OVER (ORDER BY value DESC, medicine_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS held
    FROM valued
)
SELECT medicine_id, units_sold, value::DOUBLE AS sales_value_inr, value_rank,
       CASE WHEN value = 0 THEN 'C' WHEN held * 100 < total * 80 THEN 'A' WHEN held * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""
