"""Demand and seasonal reports on hand-built sales: windows, means over selling days, lifts and ranks."""

from __future__ import annotations

import datetime as dt

from builders import D, inventory, medicines, sales

from shelfwise.functions import next_month_target, upcoming_season
from shelfwise.operators import demand, seasonal

AS_OF = "2026-05-24 12:00:00"


def test_last_90_days_span_91_dates_without_upper_bound(spark):
    med = medicines(spark, [(1, "A", 1.0, False)])
    log = sales(spark, [(1, 5, "2026-02-22"), (1, 7, "2026-02-23"), (1, 11, "2026-06-01")])
    rows = demand.top_fast_movers(log, med, AS_OF).collect()
    assert [(r["total_sold"], r["n_transactions"]) for r in rows] == [(18, 2)]


def test_fast_movers_group_by_id_not_name_and_chart_is_a_prefix(spark):
    med = medicines(spark, [(1, "Same", 1.0, False), (2, "Same", 1.0, False), (3, "Other", 1.0, False)])
    log = sales(spark, [(1, 5, "2026-05-01"), (2, 5, "2026-05-01"), (3, 9, "2026-05-01"), (4, 50, "2026-05-01")])
    full = [(r["name"], r["total_sold"]) for r in demand.top_fast_movers(log, med, AS_OF).collect()]
    assert full == [("Other", 9), ("Same", 5), ("Same", 5)]
    chart = [(r["name"], r["total_sold"]) for r in demand.fast_movers_chart_data(log, med, AS_OF, limit=2).collect()]
    assert chart == full[:2]


def test_rolling_mean_skips_days_without_sales(spark):
    med = medicines(spark, [(1, "A", 1.0, False)])
    log = sales(spark, [(1, 10, "2026-01-01"), (1, 20, "2026-03-01")])
    rows = demand.sales_velocity(log, med).collect()
    assert [(r["sale_date"], r["day_qty"], r["rolling_7d_avg"]) for r in rows] == [
        (D("2026-01-01"), 10, 10.0),
        (D("2026-03-01"), 20, 15.0),
    ]


def test_rolling_mean_covers_seven_selling_days_and_rounds_half_up(spark):
    med = medicines(spark, [(1, "A", 1.0, False)])
    days = [(1, q, dt.date(2026, 1, 1) + dt.timedelta(days=i)) for i, q in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 1])]
    rows = demand.sales_velocity(sales(spark, days), med).collect()
    means = [r["rolling_7d_avg"] for r in rows]
    assert means[6] == 4.0 and means[7] == 5.0
    assert means[8] == 4.86  # (3+4+5+6+7+8+1) / 7 = 4.857...


def test_top_sellers_include_unknown_skus_and_break_ties_by_id(spark):
    med = medicines(spark, [(2, "B", 1.0, False), (3, "C", 1.0, False)])
    log = sales(spark, [(9, 100, "2026-01-01"), (3, 10, "2026-01-01"), (2, 10, "2026-01-01")])
    rows = demand.sales_velocity(log, med, top_n=2).collect()
    assert [r["medicine_id"] for r in rows] == [2]


def test_spike_needs_more_than_factor_times_the_mean(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False), (3, "C", 1.0, False)])
    log = sales(spark, [
        (1, 1, "2026-01-01"), (1, 1, "2026-01-02"), (1, 4, "2026-01-03"),
        (2, 1, "2026-01-01"), (2, 1, "2026-01-02"), (2, 10, "2026-01-03"),
        (3, 1, "2026-01-01"), (3, 1, "2026-01-02"),
    ])
    rows = demand.sales_spikes(log, med).collect()
    assert [(r["medicine_id"], r["day_qty"], r["daily_avg"], r["spike_multiplier"]) for r in rows] == [
        (2, 10, 4.0, 2.5)
    ]
    assert demand.sales_spikes_all(log, med).count() == 1


def test_monthly_totals_agree_and_odd_labels_group(spark):
    log = sales(spark, [(1, 3, "2026-01-05"), (1, 4, "2026-01-06", "winter"), (2, 5, "2026-02-01", None)])
    by_season = demand.monthly_sales_by_season(log).collect()
    assert [(r["month"], r["season"], r["units_sold"]) for r in by_season] == [
        ("2026-01", "Winter", 3), ("2026-01", "winter", 4), ("2026-02", None, 5)
    ]
    trend = demand.monthly_sales_trend(log).collect()
    assert sum(r["units_sold"] for r in trend) == sum(r["units_sold"] for r in by_season) == 12


def test_rollup_gives_the_same_reports_as_raw_sales(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False)])
    log = sales(spark, [(1, 3, "2026-01-05"), (1, 4, "2026-01-05"), (2, 5, "2026-02-01", None), (2, 1, "2026-05-20")])
    rollup = demand.sales_rollup(log)
    for fn in (lambda s: demand.monthly_sales_by_season(s), lambda s: demand.sku_sales_totals(s),
               lambda s: demand.top_fast_movers(s, med, AS_OF, days=200), lambda s: demand.daily_sku_sales(s)):
        assert sorted(fn(log).collect()) == sorted(fn(rollup).collect())


def test_next_month_overflows_past_short_months():
    assert next_month_target(dt.date(2026, 1, 31)) == dt.date(2026, 3, 3)
    assert next_month_target(dt.date(2024, 1, 31)) == dt.date(2024, 3, 2)
    assert upcoming_season("2026-01-31 10:00:00") == "Spring"
    assert upcoming_season("2026-03-31 10:00:00") == "Summer"
    assert upcoming_season("2026-10-31 10:00:00") == "Winter"
    assert upcoming_season("2026-12-15 10:00:00") == "Winter"


def test_ranks_keep_ties_and_gaps(spark):
    med = medicines(spark, [(i, f"M{i}", 1.0, False) for i in range(1, 8)])
    units = [1069, 1009, 930, 930, 900, 800]
    log = sales(spark, [(i + 1, q, "2026-06-10") for i, q in enumerate(units)])
    rows = seasonal.top_per_season(log, med).collect()
    assert [r["rnk"] for r in rows] == [1, 2, 3, 3, 5]
    tie_log = sales(spark, [(i + 1, q, "2026-06-10") for i, q in enumerate([1325, 1299, 1276, 1238, 1225, 1225])])
    assert seasonal.top_per_season(tie_log, med).count() == 6


def test_ranks_are_taken_before_the_catalog_filter(spark):
    med = medicines(spark, [(2, "B", 1.0, False)])
    log = sales(spark, [(1, 50, "2026-06-10"), (2, 40, "2026-06-10")])
    rows = seasonal.top_per_season(log, med, k=2).collect()
    assert [(r["name"], r["rnk"]) for r in rows] == [("B", 2)]


def test_season_lift_uses_only_seasons_with_sales(spark):
    log = sales(spark, [(1, 268, "2026-04-01"), (1, 200, "2026-06-01"), (1, 145, "2026-09-01"),
                        (1, 100, "2026-01-01"), (2, 30, "2026-06-01")])
    rows = {(r["medicine_id"], r["season"]): r for r in seasonal.season_demand(log).collect()}
    assert rows[(1, "Spring")]["avg_season_units"] == 178.3
    assert rows[(1, "Spring")]["seasonal_lift"] == 1.5
    assert rows[(2, "Summer")]["seasonal_lift"] == 1.0


def test_restocking_keeps_a_lift_shown_as_1_5_and_divides_stock_as_integers(spark):
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False), (3, "C", 1.0, False)])
    log = sales(spark, [
        (1, 268, "2026-04-01"), (1, 200, "2026-06-01"), (1, 145, "2026-09-01"), (1, 100, "2026-01-01"),
        (2, 86, "2026-04-01"), (2, 10, "2026-06-01"),
        (3, 70, "2026-04-01"),
    ])
    inv = inventory(spark, [(1, 1, 54, 10, "2027-01-01"), (2, 2, 20, 10, "2027-01-01"), (3, 2, 21, 10, "2027-01-01"),
                            (4, 3, 0, 10, "2027-01-01")])
    rows = seasonal.seasonal_restocking_recs(log, med, inv, "2026-03-15 12:00:00").collect()
    got = [(r["name"], r["upcoming_season"], r["season_units"], r["avg_season_units"], r["seasonal_lift"],
            r["stock_quantity"]) for r in rows]
    assert got == [("B", "Spring", 86, 48.0, 1.79, 20), ("A", "Spring", 268, 178.3, 1.5, 54)]


def test_tag_season_and_mismatches(spark):
    log = sales(spark, [(1, 1, "2026-12-01", "Winter"), (1, 1, "2026-08-01", "MONSOON"), (1, 1, "2026-05-01", None),
                        (1, 1, "2026-06-01", " Summer")])
    tags = [r["season_tag"] for r in seasonal.tag_season(log).orderBy("transaction_id").collect()]
    assert tags == ["Winter", "Monsoon", "Summer", "Summer"]
    bad = [(r["stored_season"], r["expected_season"]) for r in seasonal.season_mismatches(log).orderBy("transaction_id").collect()]
    assert bad == [("MONSOON", "Monsoon"), (None, "Summer"), (" Summer", "Summer")]
