"""Loads that fail or stop, deliveries in another column order, old stream files, and exact numbers.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions.exact import round_ratio
from shelfwise.operators.integrity import orphan_rows
from shelfwise.operators.prepare import normalize_catalog
from shelfwise.plans import load
from shelfwise.sources import read_catalog_csv, read_table, read_tables, write_table
from shelfwise.sources import swap
from shelfwise.sources.csv import plain_number
from shelfwise.sources.tables import write_tables
from shelfwise.streaming import sales_stream
import builders as b


def four(spark, n=3):
    return {
        "medicines": b.medicines(spark, [(i, f"m{i}", 1.5, i == 1) for i in range(1, n + 1)]),
        "inventory": b.inventory(spark, [(i, i, 5, 2, "2026-09-01") for i in range(1, n + 1)]),
        "sales_transactions": b.sales(spark, [(i, 2, "2026-01-05") for i in range(1, n + 1)]),
        "supplier_offers": b.offers(spark, [(i, "S", i, 3, 1.0) for i in range(1, n + 1)]),
    }


def sizes(spark, root):
    return {n: df.count() for n, df in read_tables(spark, root).items()}


def test_a_write_that_fails_midway_leaves_the_old_table(spark, scratch):
    write_table(four(spark)["medicines"], scratch, "medicines")
    broken = four(spark)["medicines"].withColumn("name", F.when(F.col("medicine_id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("name")))
    with pytest.raises(Exception, match="stop"):
        write_table(broken, scratch, "medicines")
    assert read_table(spark, scratch, "medicines").count() == 3


def test_a_swap_stopped_between_two_tables_is_completed(spark, scratch, monkeypatch):
    load.reload_tables(spark, four(spark, 3), scratch)
    moves, move = [], swap._move

    def stopping(spark_, source, target):
        moves.append(target)
        if len(moves) == 5:
            raise KeyboardInterrupt
        move(spark_, source, target)

    monkeypatch.setattr(swap, "_move", stopping)
    with pytest.raises(KeyboardInterrupt):
        load.reload_tables(spark, four(spark, 2), scratch)
    monkeypatch.setattr(swap, "_move", move)
    assert set(sizes(spark, scratch).values()) == {2}  # readers already find all the new tables
    swap.finish_swaps(spark, scratch)
    assert set(sizes(spark, scratch).values()) == {2}
    assert sorted(os.listdir(scratch)) == sorted(f"{n}.parquet" for n in schemas.STORED_TABLES)


def test_a_loaded_root_holds_the_four_tables_only(spark, scratch):
    root = f"{scratch}/tables"
    for n in (3, 2):
        load.reload_tables(spark, four(spark, n), root)
        assert sorted(os.listdir(root)) == sorted(f"{name}.parquet" for name in schemas.STORED_TABLES)
        assert set(sizes(spark, root).values()) == {n}
    (aside,) = [x for x in os.listdir(scratch) if x != "tables"]
    assert aside.startswith("tables.replaced-") and read_table(spark, f"{scratch}/{aside}", "medicines").count() == 3


def test_a_stop_at_any_move_leaves_readable_tables(spark, scratch, monkeypatch):
    move, root, names = swap._move, f"{scratch}/tables", ("medicines", "inventory")
    stored = lambda n: {name: four(spark, n)[name] for name in names}
    for stop in range(1, 6):
        write_tables(stored(3), root)
        moves = []

        def stopping(spark_, source, target):
            moves.append(target)
            if len(moves) == stop:
                raise KeyboardInterrupt
            move(spark_, source, target)

        monkeypatch.setattr(swap, "_move", stopping)
        with pytest.raises(KeyboardInterrupt):
            write_tables(stored(2), root)
        monkeypatch.setattr(swap, "_move", move)
        assert {df.count() for df in read_tables(spark, root, names).values()} == {3 if stop == 1 else 2}


def test_reload_in_place_through_a_relative_path(spark, scratch):
    load.reload_tables(spark, four(spark), scratch)
    result = load.reload_tables(spark, read_tables(spark, os.path.relpath(scratch)), scratch).collect()
    assert {r.n_rows for r in result} == {3} and set(sizes(spark, scratch).values()) == {3}


def test_cascade_delete_refuses_its_own_input(spark, scratch):
    load.reload_tables(spark, four(spark), scratch)
    with pytest.raises(ValueError, match="already holds"):
        load.cascade_delete(spark, read_tables(spark, scratch), os.path.relpath(scratch))
    assert set(sizes(spark, scratch).values()) == {3}


def test_delivery_columns_are_found_by_name(spark, scratch):
    header = "type,price(₹),id,extra,name,Is_discontinued,manufacturer_name,pack_size_label,short_composition1,short_composition2"
    with open(f"{scratch}/a.csv", "w", encoding="utf-8") as f:
        f.write(f'{header}\nallo,12.5,7,x,"Syrup, ""red""",TRUE,Acme,strip,c1,\n')
    row = normalize_catalog(read_catalog_csv(spark, f"{scratch}/a.csv")).first()
    assert (row.medicine_id, row.name, row.price_inr, row.is_discontinued, row.short_composition2) == (7, 'Syrup, "red"', 12.5, True, None)
    with open(f"{scratch}/b.csv", "w", encoding="utf-8") as f:
        f.write("id,name\n1,x\n")
    with pytest.raises(ValueError, match="price"):
        read_catalog_csv(spark, f"{scratch}/b.csv")


def test_numbers_ending_in_a_line_break_are_no_numbers(spark):
    raw = spark.createDataFrame([("12\n", "x", "12.5\n", "", "", "", "", "", "")], schemas.CATALOG_FEED_COLUMNS)
    assert normalize_catalog(raw).select("medicine_id", "price_inr").first() == (None, None)


def test_large_ratios_and_small_numbers_are_exact(spark):
    rows = [(100000000000084, 15), (9 * 10**18, 7), (-1, 8), (1, 0), (5, 2)]
    found = [r[0] for r in spark.createDataFrame(rows, "n long, d long").select(round_ratio("n", "d", 2)).collect()]
    assert found == [6666666666672.27, 1285714285714285714.29, -0.13, None, 2.5]
    numbers = [1e-20, -1.25e-7, 12345678.5, 1e300, 0.0, 3.5, 1e7]
    texts = [r[0] for r in spark.createDataFrame([(x,) for x in numbers], "x double").select(plain_number(F.col("x"))).collect()]
    assert [float(t) for t in texts] == numbers and not any("E" in t for t in texts)


def test_streams_read_old_files(spark, scratch):
    for k in range(2):
        b.sales(spark, [(1, 1, "2026-01-05")] * 3, start_id=10 * k).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        if k == 0:
            old = time.time() - 10 * 86400
            sales_stream.start_sales_ingest(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/cp")
            before = set(os.listdir(f"{scratch}/log"))
    for name in set(os.listdir(f"{scratch}/log")) - before:
        os.utime(f"{scratch}/log/{name}", (old, old))
    sales_stream.start_sales_ingest(spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/cp")
    assert sales_stream.read_ingested(spark, f"{scratch}/table").count() == 6


@pytest.mark.parametrize("known", [[1], [2]])
def test_quarantine_of_all_clean_and_all_bad_rows(spark, scratch, known):
    b.sales(spark, [(1, 1, "2026-01-05")] * 3).write.parquet(f"{scratch}/log")
    med = b.medicines(spark, [(i, "m", 1.0, False) for i in known])
    sales_stream.start_sales_quarantine(spark, f"{scratch}/log", med, f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/cp")
    count = lambda name: sales_stream.read_batches(spark, f"{scratch}/{name}", ["transaction_id"]).count()
    assert (count("clean"), count("bad")) == ((3, 0) if known == [1] else (0, 3))


def test_a_hot_sku_is_split_in_reference_checks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1", "spark.sql.shuffle.partitions": "16"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        day = dt.date(2026, 1, 5)
        sales = spark.range(200_000).select(F.col("id").alias("transaction_id"), F.when(F.col("id") % 10 > 0, 17).otherwise(F.col("id") % 500).alias("medicine_id"), F.lit(1).alias("quantity_sold"), F.lit(day).alias("sale_date")).repartition(8)
        found = orphan_rows({**four(spark), "sales_transactions": sales})
        found.collect()
        assert "SortMergeJoin(skew=true)" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
