"""Demand patterns, supplier picks and name matching against plain loops.

All rows are made up for the tests, but for those read from the test data folder.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from shelfwise import jobs, schemas
from shelfwise.operators import backtest, matching, patterns, sourcing
from shelfwise.sources import read_table
import builders as b

AS_OF = dt.datetime(2026, 3, 15, 12, tzinfo=dt.timezone.utc)
TODAY = AS_OF.date()


def daily_units(sales, first=None, last=TODAY):
    """Positive units per SKU and day, in date order."""
    sums = defaultdict(int)
    for r in sales.collect():
        if r["sale_date"] <= last and (first is None or r["sale_date"] >= first):
            sums[r["medicine_id"], r["sale_date"]] += r["quantity_sold"]
    out = defaultdict(list)
    for (sku, day), units in sorted(sums.items()):
        if units > 0:
            out[sku].append((day, units))
    return out


def test_intermittent_demand_smooths_size_and_interval_apart(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = {r["medicine_id"]: r for r in jobs.intermittent_demand(spark, root).collect()}
    want = {}
    for sku, days in daily_units(read_table(spark, root, "sales_transactions")).items():
        gaps = [(y[0] - x[0]).days for x, y in zip(days, days[1:])]
        if gaps and sum(gaps) / len(gaps) >= 1.32:
            size, interval = days[0][1], gaps[0]
            for (_, units), gap in zip(days[1:], gaps):
                size, interval = size + 0.1 * (units - size), interval + 0.1 * (gap - interval)
            want[sku] = (sum(gaps) / len(gaps), size, interval, size / interval)
    assert set(got) == set(want) and len(want) > 100
    for sku, values in want.items():
        assert tuple(got[sku])[1:] == pytest.approx(values, rel=1e-12)


def test_steady_demand_every_third_day(spark):
    sales = b.sales(spark, [(1, 6, dt.date(2026, 1, 1) + dt.timedelta(days=3 * k)) for k in range(20)] + [(2, 5, "2026-01-01"), (3, 1, "2026-01-01"), (3, 1, "2026-01-02")])
    (row,) = patterns.intermittent_demand(sales, AS_OF).collect()
    assert row["medicine_id"] == 1 and row["daily_demand"] == 2


def test_demand_shifts_equal_a_search_over_all_days(spark, data_dir):
    root, first = os.path.join(data_dir, "odd"), TODAY - dt.timedelta(days=729)
    got = {r["medicine_id"]: r for r in jobs.demand_shifts(spark, root).collect()}
    want = {}
    for sku, days in daily_units(read_table(spark, root, "sales_transactions"), first).items():
        by_day, total = {(d - first).days: u for d, u in days}, sum(u for _, u in days)
        deviation = math.sqrt(sum(u * u for _, u in days) / 730 - (total / 730) ** 2)
        so_far, best = 0, (-1, 0, 0)
        for k in range(1, 730):
            so_far += by_day.get(k - 1, 0)
            best = max(best, (abs(730 * so_far - k * total), -k, so_far))
        strength = best[0] / 730 / (deviation * math.sqrt(730)) if deviation else 0
        if strength > 1.36:
            k = -best[1]
            want[sku] = (first + dt.timedelta(days=k), best[2] / k, (total - best[2]) / (730 - k), strength)
    assert set(got) == set(want) and len(want) > 10
    for sku, (day, *values) in want.items():
        assert got[sku]["shift_date"] == day and tuple(got[sku])[2:] == pytest.approx(values, rel=1e-9)


def test_lead_time_levels_cover_enough_occasions(spark):
    med = b.medicines(spark, [(1, "a", 1.0, False), (2, "unsold", 1.0, False), (3, "no offer", 1.0, False)])
    offers = b.offers(spark, [(1, "S", 1, 10, 1.0), (2, "T", 1, 4, 2.0), (3, "S", 2, 0, 1.0), (4, "S", 9, 3, 1.0), (5, "S", 1, 900, 1.0)])
    rng = random.Random(3)
    rows = [(1, rng.randint(-2, 9), TODAY - dt.timedelta(days=rng.randint(-3, 380))) for _ in range(300)]
    inv = b.inventory(spark, [(1, 1, 5, 50, "2026-09-01", "N"), (2, 1, 5, 60, "2026-09-01", "S")])
    units = {d: u for d, u in daily_units(b.sales(spark, rows), TODAY - dt.timedelta(days=364))[1]}
    days = [units.get(TODAY - dt.timedelta(days=364 - k), 0) for k in range(365)]
    totals = sorted(sum(days[k : k + 4]) for k in range(362))
    levels = []
    for percent in (1, 50, 95, 100):
        got = {r["medicine_id"]: tuple(r)[1:] for r in patterns.lead_time_stock_levels(med, offers, b.sales(spark, rows), inv, AS_OF, percent).collect()}
        needed = next(n for n in range(10**6) if sum(t <= n for t in totals) * 100 >= percent * len(totals))
        assert got == {1: (4, needed, 110), 2: (1, 0, None)}
        levels.append(needed)
    assert levels == sorted(levels)


def test_late_sales_follow_the_recorded_share(spark):
    at = lambda day, delay: dt.datetime.combine(day + dt.timedelta(days=delay), dt.time(23, 30), dt.timezone.utc)
    old, new = TODAY - dt.timedelta(days=200), TODAY - dt.timedelta(days=2)
    rows = [(1, 1, 30, old, "Monsoon", at(old, 0)), (2, 1, 10, old, "Monsoon", at(old, 5)), (3, 1, 60, new, "Spring", at(new, 1)), (4, 1, 99, new, "Spring", at(new, 2))]
    sales = spark.createDataFrame(rows, schemas.SALES_TRANSACTIONS)
    got = {r["sale_date"]: tuple(r)[1:] for r in patterns.late_sales_estimate(sales, AS_OF).collect()}
    assert len(got) == 120 and got[new] == (60, 0.75, 20.0) and got[TODAY - dt.timedelta(days=6)] == (0, 1.0, 0.0)
    nothing = patterns.late_sales_estimate(sales.where("quantity_sold = 0"), AS_OF).collect()
    assert len(nothing) == 120 and {tuple(r)[1:] for r in nothing} == {(0, None, None)}


def test_open_gaps_end_today(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=k) for k in range(200)]
    (gap,) = patterns.silent_periods(b.sales(spark, [(1, 3, d) for d in days]), AS_OF).collect()
    n = (TODAY - days[0]).days + 1
    assert (gap["first_date"], gap["last_date"], gap["days"]) == (dt.date(2025, 7, 20), TODAY, n - 200)
    assert gap["chance"] == pytest.approx(n * (1 - 200 / n) ** (n - 200))


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_season_groups_explain_much_of_the_spread(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    months = defaultdict(lambda: [0] * 12)
    for r in read_table(spark, root, "sales_transactions").groupBy("medicine_id", "sale_date").sum("quantity_sold").collect():
        if TODAY - dt.timedelta(days=729) <= r["sale_date"] <= TODAY:
            months[r["medicine_id"]][r["sale_date"].month - 1] += r[2]
    months = {sku: [max(0, x) for x in m] for sku, m in months.items()}
    got = {r["medicine_id"]: (r["units"], r["group_no"]) for r in jobs.season_profiles(spark, root).collect()}
    assert {sku: u for sku, (u, _) in got.items()} == {sku: sum(m) for sku, m in months.items() if sum(m) > 0}

    def spread(group):
        members = defaultdict(list)
        for sku in got:
            members[group(sku)].append(months[sku])
        out = 0
        for rows in members.values():
            total = [sum(c) for c in zip(*rows)]
            mean = [t / sum(total) for t in total]
            out += sum(sum(m) * sum((x / sum(m) - y) ** 2 for x, y in zip(m, mean)) for m in rows)
        return out

    assert spread(lambda sku: got[sku][1]) <= 0.65 * spread(lambda sku: 0)
    assert {g for _, g in got.values()} <= set(range(1, 6))
    groups = defaultdict(set)
    for sku, (units, g) in got.items():
        groups[tuple(x / units for x in months[sku])].add(g)
    assert all(len(g) == 1 for g in groups.values())


def test_suppliers_are_picked_by_what_they_add(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    med, inv, sup = (read_table(spark, root, t) for t in ("medicines", "inventory", "supplier_offers"))
    short = {r["medicine_id"] for r in inv.where("stock_quantity < reorder_level").collect()} & {r["medicine_id"] for r in med.where("not is_discontinued").collect()}
    offers = defaultdict(dict)
    for r in sup.where("unit_cost >= 0 and lead_time_days >= 0").collect():
        if r["medicine_id"] in short:
            costs = offers[r["supplier_name"]]
            costs[r["medicine_id"]] = min(r["unit_cost"], costs.get(r["medicine_id"], math.inf))
    want, left = set(), set().union(*offers.values())
    for pick in range(1, 1000):
        if not left:
            break
        best = min(offers, key=lambda s: (-len(left & set(offers[s])), s))
        want |= {(sku, best, pick, offers[best][sku]) for sku in left & set(offers[best])}
        left -= set(offers[best])
    assert {tuple(r) for r in sourcing.supplier_cover(med, inv, sup).collect()} == want and len(want) > 50


def test_nothing_short_needs_no_supplier(spark):
    med, inv = b.medicines(spark, [(1, "a", 1.0, False)]), b.inventory(spark, [(1, 1, 90, 50, "2026-09-01")])
    assert sourcing.supplier_cover(med, inv, b.offers(spark, [(1, "S", 1, 1, 1.0)])).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_no_similar_name_is_missed(spark, distance):
    rng = random.Random(distance)
    names = {"".join(rng.choices("abé 5", k=rng.randint(1, 9))).strip() or "a" for _ in range(60)}
    names |= {"".join(rng.choices("aeinorst", k=20)) for _ in range(20)} | {"aaaaaaaaaaaa", "aaaaaaaaaa", "abababababab", "babababababa"}
    for name in sorted(names):
        text = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "5"])
        names.add("".join(text).strip() or "b")
    names = sorted(names)
    rng.shuffle(names)
    left, right = names[::2], names[1::2] + names[:5]
    numbers = lambda t: "".join(c if c == "5" else " " for c in t).split()
    want = {(x, y, edits(x, y)) for x in left for y in right if numbers(x) == numbers(y) and edits(x, y) <= distance}
    as_names = lambda rows: spark.createDataFrame([(n,) for n in rows], "name string")
    got = [tuple(r) for r in matching.similar_names(as_names(left), as_names(right), distance).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_feed_lines_prefer_near_names_then_their_maker(spark):
    med = b.medicines(spark, [(9, "Paracip 500 Tablet", 1.0, False, "A"), (3, "PARACIP  500 tablet", 1.0, False, "B"), (1, "Paracip 50 Tablet", 1.0, False, "A"), (5, " ", 1.0, False, "A"), (7, "Paracyp 500 Tablet", 1.0, False, "C")])
    line = lambda id_, name, maker: (id_, name, "", "", maker, "", "", "", "")
    feed = spark.createDataFrame(
        [line("x", " paracip 500  tablet", "A"), line("x", " paracip 500  tablet", "A"), line("y", "Paracip 500 Tablet", ""), line("z", "Paracip 500 Tablett", "C"), line("w", "Paracip 5000 Tablet", "A"), line("v", "  ", "A"), line("u", "Parasyp 500 Tablet", "Z")],
        schemas.CATALOG_FEED,
    )
    got = Counter(tuple(r) for r in matching.feed_matches(feed, med).collect())
    assert got == Counter({
        ("x", " paracip 500  tablet", 9, "Paracip 500 Tablet", 0): 2, ("y", "Paracip 500 Tablet", 3, "PARACIP  500 tablet", 0): 1,
        ("z", "Paracip 500 Tablett", 3, "PARACIP  500 tablet", 1): 1, ("w", "Paracip 5000 Tablet", None, None, None): 1,
        ("v", "  ", None, None, None): 1, ("u", "Parasyp 500 Tablet", 7, "Paracyp 500 Tablet", 1): 1,
    })


def test_classes_count_ranks_across_blocks(spark, monkeypatch):
    med = b.medicines(spark, [(k, "m", p, False) for k, p in enumerate([10.0, 10.0, 5.0, 1.0, None, -3.0, 2.0], 1)])
    sales = b.sales(spark, [(1, 60, "2026-01-05"), (2, 20, "2026-01-05"), (3, 30, "2026-03-15"), (4, 50, "2025-03-16"), (5, 9, "2026-01-05"), (6, 9, "2026-01-05"), (7, 9, "2025-03-15"), (7, -4, "2026-01-01")])
    want = {1: (60, 600.0, 1, "A"), 2: (20, 200.0, 2, "A"), 3: (30, 150.0, 3, "B"), 4: (50, 50.0, 4, "C"), 5: (9, 0.0, 5, "C"), 6: (9, 0.0, 6, "C"), 7: (0, 0.0, 7, "C")}
    for together in (100_000, 2):
        monkeypatch.setattr(patterns, "RANKS_TOGETHER", together)
        assert {r["medicine_id"]: tuple(r)[1:] for r in patterns.abc_classes(med, sales, AS_OF).collect()} == want


def test_backtest_equals_a_day_by_day_loop(spark, data_dir):
    root, first = os.path.join(data_dir, "odd"), TODAY - dt.timedelta(days=364)
    levels, leads = defaultdict(int), {}
    for r in read_table(spark, root, "inventory").collect():
        levels[r["medicine_id"]] += r["reorder_level"]
    for r in read_table(spark, root, "supplier_offers").collect():
        leads[r["medicine_id"]] = min(r["lead_time_days"], leads.get(r["medicine_id"], 999))
    known = {r["medicine_id"] for r in read_table(spark, root, "medicines").collect()}
    units = {sku: dict(days) for sku, days in daily_units(read_table(spark, root, "sales_transactions"), first - dt.timedelta(days=365)).items()}
    want = {}
    for sku in set(levels) & set(leads) & known:
        level, lead, sold = max(0, levels[sku]), max(1, leads[sku]), units.get(sku, {})
        size = sum(u for d, u in sold.items() if d < first) * (lead + 7) // 365
        stock, coming, out = level, {}, [0] * 5
        for k in range(365):
            stock += coming.pop(k, 0)
            demand = sold.get(first + dt.timedelta(days=k), 0)
            served = min(stock, demand)
            stock -= served
            out = [out[0] + demand, out[1] + served, out[2] + demand - served, out[3] + (served < demand), out[4]]
            if stock + sum(coming.values()) < level and size:
                coming[k + lead] = size
                out[4] += 1
        want[sku] = (*out, stock, sum(coming.values()))
    got = {r["medicine_id"]: tuple(r)[1:] for r in jobs.reorder_backtest(spark, root).collect()}
    assert got == want and sum(w[2] for w in want.values()) > 0
    assert backtest.RESULT == tuple(jobs.reorder_backtest(spark, root).columns[1:])
