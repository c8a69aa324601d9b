"""Streaming jobs: exactly-once appends and running totals across stops, restarts and a lost commit."""

from __future__ import annotations

import glob
import os
from collections import Counter

from builders import medicines, sales

from shelfwise.streaming import sales_stream


def _log_rows():
    rows = []
    for day in range(1, 29):
        rows.append((1 + day % 3, 1 + day % 5, f"2026-02-{day:02d}"))
    rows.append((9, 4, "2026-01-15", "winter"))
    rows.append((2, 0, "2026-02-10", None))
    return rows


def _append_file(spark, folder, df, n):
    """Add one Parquet file to the log folder, as an upstream writer would."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_part{n}"))
    part = glob.glob(os.path.join(folder, f"_part{n}", "*.parquet"))[0]
    os.rename(part, os.path.join(folder, f"log-{n:03d}.parquet"))


def _drop_last_commit(checkpoint):
    """Forget the newest batch's commit, as if the job stopped after writing it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _split(spark):
    log = sales(spark, _log_rows())
    # A replayed copy of an earlier row, arriving in the last file.
    replay = log.where("transaction_id = 3")
    return [log.where("transaction_id <= 10"), log.where("transaction_id > 10 AND transaction_id <= 20"),
            log.where("transaction_id > 20").unionByName(replay)], log.unionByName(replay)


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    parts, everything = _split(spark)
    folder, table, ck = (os.path.join(scratch, x) for x in ("log", "sales", "ck"))
    os.makedirs(folder)
    _append_file(spark, folder, parts[0], 1)
    sales_stream.start_sales_ingest(spark, folder, table, ck, max_files_per_trigger=1)
    assert sales_stream.read_ingested(spark, table).count() == parts[0].count()
    _append_file(spark, folder, parts[1], 2)
    _append_file(spark, folder, parts[2], 3)
    sales_stream.start_sales_ingest(spark, folder, table, ck, max_files_per_trigger=1)
    _drop_last_commit(ck)
    sales_stream.start_sales_ingest(spark, folder, table, ck, max_files_per_trigger=1)
    got = Counter(tuple(r) for r in sales_stream.read_ingested(spark, table).collect())
    assert got == Counter(tuple(r) for r in everything.collect())


def test_every_sale_is_stored_once_however_late_its_copy(spark, scratch):
    parts, everything = _split(spark)
    folder, table, ck = (os.path.join(scratch, x) for x in ("log", "sales", "ck"))
    os.makedirs(folder)
    run = lambda: sales_stream.start_unique_sales(spark, folder, table, ck, max_files_per_trigger=1)
    _append_file(spark, folder, parts[0].unionByName(parts[0].where("transaction_id < 4")), 1)
    run()
    _append_file(spark, folder, parts[1], 2)
    _append_file(spark, folder, parts[2], 3)  # holds a copy of a sale stored in the first run
    run()
    _drop_last_commit(ck)
    run()
    _append_file(spark, folder, everything, 4)  # the whole log again
    run()
    got = Counter(tuple(r) for r in sales_stream.read_ingested(spark, table).collect())
    assert got == Counter(set(tuple(r) for r in everything.collect()))


def test_quarantine_splits_each_row_once(spark, scratch):
    parts, everything = _split(spark)
    med = medicines(spark, [(1, "A", 1.0, False), (2, "B", 1.0, False), (3, "C", 1.0, False)])
    folder, clean, bad, ck = (os.path.join(scratch, x) for x in ("log", "clean", "bad", "ck"))
    os.makedirs(folder)
    for i, p in enumerate(parts, start=1):
        _append_file(spark, folder, p, i)
    sales_stream.start_sales_quarantine(spark, folder, med, clean, bad, ck, max_files_per_trigger=1)
    _drop_last_commit(ck)
    sales_stream.start_sales_quarantine(spark, folder, med, clean, bad, ck, max_files_per_trigger=1)
    quarantined = sales_stream.read_batches(spark, bad, ["transaction_id", "medicine_id", "rules"]).collect()
    assert sorted((r["transaction_id"], tuple(r["rules"])) for r in quarantined) == [
        (29, ("season_unknown", "unknown_medicine")),
        (30, ("quantity_sold_not_positive", "season_null")),
    ]
    kept = sales_stream.read_batches(spark, clean, everything.columns).count()
    assert kept + len(quarantined) == everything.count()


def test_running_totals_absorb_late_rows_and_restarts(spark, scratch):
    parts, everything = _split(spark)
    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    _append_file(spark, folder, parts[0], 1)
    daily, monthly = os.path.join(scratch, "daily"), os.path.join(scratch, "monthly")
    sales_stream.start_daily_sku_sales(spark, folder, daily, os.path.join(scratch, "ck1"), max_files_per_trigger=1)
    sales_stream.start_monthly_sales_by_season(spark, folder, monthly, os.path.join(scratch, "ck2"), max_files_per_trigger=1)
    _append_file(spark, folder, parts[1], 2)
    _append_file(spark, folder, parts[2], 3)
    sales_stream.start_daily_sku_sales(spark, folder, daily, os.path.join(scratch, "ck1"), max_files_per_trigger=1)
    _drop_last_commit(os.path.join(scratch, "ck1"))
    sales_stream.start_daily_sku_sales(spark, folder, daily, os.path.join(scratch, "ck1"), max_files_per_trigger=1)
    sales_stream.start_monthly_sales_by_season(spark, folder, monthly, os.path.join(scratch, "ck2"), max_files_per_trigger=1)

    want = {(r[0], r[1]): (r[2], r[3]) for r in everything.groupBy("medicine_id", "sale_date")
            .agg({"quantity_sold": "sum", "*": "count"}).collect()}
    got = {(r["medicine_id"], r["sale_date"]): (r["units"], r["transactions"])
           for r in sales_stream.read_daily_sku_sales(spark, daily).collect()}
    assert got == want
    months = {(r["month"], r["season"]): (r["units_sold"], r["transactions"])
              for r in sales_stream.read_monthly_sales_by_season(spark, monthly).collect()}
    assert months[("2026-01", "winter")] == (4, 1)
    assert sum(v[1] for v in months.values()) == everything.count()


def test_totals_are_read_from_the_merged_table_and_newer_batches_only(spark, scratch):
    changes, keys = os.path.join(scratch, "totals"), ["medicine_id"]

    def write(batch, rows):
        df = spark.createDataFrame(rows, "medicine_id long, units long, transactions long")
        df.write.parquet(f"{changes}/batch_id={batch}")

    def read():
        return sales_stream.latest_totals(spark, changes, keys)

    write(0, [(1, 5, 1), (2, 7, 1), (None, 1, 1)])
    write(1, [(1, 9, 2)])
    assert sorted(map(tuple, read().collect()), key=str) == [(1, 9, 2), (2, 7, 1), (None, 1, 1)]
    sales_stream.merge_totals(spark, changes, keys)
    assert all("/_merged/batch_id=1/" in f for f in read().inputFiles())
    write(2, [(2, 8, 2)])
    os.makedirs(f"{changes}/_merged/batch_id=2")  # a merge that stopped halfway
    assert {f.split("/totals/")[1].rsplit("/", 1)[0] for f in read().inputFiles()} == {"_merged/batch_id=1", "batch_id=2"}
    assert sorted(map(tuple, read().collect()), key=str) == [(1, 9, 2), (2, 8, 2), (None, 1, 1)]
    sales_stream.merge_totals(spark, changes, keys)
    assert sorted(map(tuple, read().collect()), key=str) == [(1, 9, 2), (2, 8, 2), (None, 1, 1)]
    assert all("/_merged/batch_id=2/" in f for f in read().inputFiles())
