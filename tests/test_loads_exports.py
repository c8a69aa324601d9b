"""Loads, cascading removal, CSV exports, the report run and SQL views, written to scratch folders."""

from __future__ import annotations

import glob
import os

from builders import inventory, medicines, offers, sales

from shelfwise import schemas
from shelfwise.operators import procurement
from shelfwise.plans import load, reports
from shelfwise.sources import export_csv, read_catalog_csv, read_export, read_table, read_tables, register_views


def _tables(spark):
    # Product and supplier names are made up for the test; some hold commas and quotes on purpose.
    med = medicines(spark, [(1, "A", 2.0, False), (2, "B, the second", 3.0, True), (3, "C", None, False)])
    inv = inventory(spark, [(1, 1, 5, 50, "2026-04-01"), (2, 2, 500, 50, "2026-04-01"), (3, 3, 60, 50, "2027-01-01")])
    log = sales(spark, [(1, 5, "2026-03-01"), (2, 7, "2026-03-02"), (3, 2, "2026-02-01"), (1, 3, "2026-01-20")])
    sup = offers(spark, [(1, 'Quote "Q" Pharma', 1, 4, 1.0), (2, "Comma, Ltd", 2, 5, 2.0), (3, "S", 1, 9, 0.5)])
    return {"medicines": med, "inventory": inv, "sales_transactions": log, "supplier_offers": sup}


def _write_all(tables, root):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_reload_writes_all_four_tables_and_a_rerun_adds_nothing(spark, scratch):
    tables = _tables(spark)
    result = {r["table_name"]: r for r in load.reload_tables(spark, tables, scratch).collect()}
    assert all(r["written"] and r["violating_rows"] == 0 for r in result.values())
    load.reload_tables(spark, read_tables(spark, scratch), scratch).collect()
    counts = {n: read_table(spark, scratch, n).count() for n in schemas.STORED_TABLES}
    assert counts == {"medicines": 3, "inventory": 3, "sales_transactions": 4, "supplier_offers": 3}


def test_reload_refuses_to_write_anything_on_a_violation(spark, scratch):
    tables = _tables(spark)
    _write_all(tables, scratch)
    bad = dict(tables)
    bad["sales_transactions"] = tables["sales_transactions"].unionByName(
        sales(spark, [(9, 1, "2026-01-01", "Autumn")], start_id=1)
    )
    result = {r["table_name"]: (r["violating_rows"], r["written"]) for r in load.reload_tables(spark, bad, scratch).collect()}
    # Row 1 is repeated, the new row names an unknown SKU and an unknown season.
    assert result["sales_transactions"] == (2, False)
    assert result["medicines"] == (0, False)
    assert read_table(spark, scratch, "sales_transactions").count() == 4


def test_catalog_load_writes_only_a_clean_delivery(spark, scratch):
    # Catalog lines made up for the test.
    clean = spark.createDataFrame(
        [("1", "A", "2.5", "TRUE", "M", "t", "p", "c1", ""), ("2", "B", "x", "no", "M", "t", "p", "c1", "c2")],
        schemas.CATALOG_FEED,
    )
    first = load.load_catalog(spark, clean, scratch).first()
    assert (first["rows_read"], first["bad_rows"], first["duplicate_ids"], first["written"]) == (2, 0, 0, True)
    dirty = clean.unionByName(clean.limit(1))
    second = load.load_catalog(spark, dirty, scratch).first()
    assert (second["rows_read"], second["bad_rows"], second["duplicate_ids"], second["written"]) == (3, 2, 1, False)
    stored = sorted(tuple(r) for r in read_table(spark, scratch, "medicines").select("medicine_id", "price_inr").collect())
    assert stored == [(1, 2.5), (2, None)]


def test_catalog_csv_reads_every_field_as_text(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as f:
        # A delivery made up for the test, with a quoted comma and a header holding a currency sign.
        f.write("id,name,price(₹),Is_discontinued,manufacturer_name,type,pack_size_label,"
                "short_composition1,short_composition2\n")
        f.write('1,"Alpha, 5mg",12.50,TRUE,Maker  Ltd,allopathic,strip of 10,X (5mg),\n')
    raw = read_catalog_csv(spark, path)
    row = raw.first()
    assert raw.columns == schemas.CATALOG_FEED_COLUMNS
    assert (row["id"], row["name"], row["price"], row["manufacturer_name"], row["short_composition2"]) == (
        "1", "Alpha, 5mg", "12.50", "Maker  Ltd", ""
    )


def test_cascade_delete_writes_reduced_tables_to_a_new_root(spark, scratch):
    src = os.path.join(scratch, "src")
    _write_all(_tables(spark), src)
    tables = read_tables(spark, src)
    out = os.path.join(scratch, "out")
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in load.cascade_delete(spark, tables, out).collect()}
    assert counts == {"medicines": (3, 2), "inventory": (3, 2), "sales_transactions": (4, 3), "supplier_offers": (3, 2)}
    assert read_table(spark, src, "medicines").count() == 3
    assert sorted(r["medicine_id"] for r in read_table(spark, out, "medicines").collect()) == [1, 3]


def test_export_reads_back_to_the_same_rows(spark, scratch):
    t = _tables(spark)
    ranked = procurement.supplier_cost_ranking(t["supplier_offers"], t["sales_transactions"], t["medicines"])
    path = os.path.join(scratch, "E2")
    export_csv(ranked, path, single_file=True)
    back = read_export(spark, path, ranked.schema)
    assert sorted(back.collect()) == sorted(ranked.collect())
    text = open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(ranked.columns)
    assert '"Comma, Ltd"' in text and '"Quote ""Q"" Pharma"' in text


def test_large_and_small_numbers_are_written_in_plain_decimal(spark, scratch):
    df = spark.createDataFrame([(1, 613998202.25), (2, 1e-5), (3, 1.5e22), (4, None), (5, 0.0)], "k bigint, v double")
    path = os.path.join(scratch, "numbers")
    export_csv(df.coalesce(1).orderBy("k"), path, single_file=True)
    lines = open(glob.glob(os.path.join(path, "part-*"))[0]).read().splitlines()
    assert lines == ["k,v", "1,613998202.25", "2,0.00001", "3,15000000000000000000000", "4,", "5,0.0"]
    assert sorted(read_export(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_report_run_is_idempotent(spark, scratch):
    tables = _tables(spark)
    out = os.path.join(scratch, "reports")
    first = {r["report"]: r["n_rows"] for r in reports.run_reports(spark, tables, out, "2026-03-15 12:00:00").collect()}
    assert set(first) == set(reports.REPORTS)
    again = {r["report"]: r["n_rows"] for r in reports.run_reports(spark, tables, out, "2026-03-15 12:00:00").collect()}
    assert again == first
    assert sorted(os.listdir(out)) == sorted(reports.REPORTS)
    assert len(glob.glob(os.path.join(out, "A1_low_stock_alert", "part-*"))) == 1
    assert first["C2_discontinued_in_stock"] == 1 and first["A1_low_stock_alert"] == 1


def test_views_expose_the_tables_to_sql(spark):
    cols = register_views(spark, _tables(spark)).collect()
    assert spark.sql("SELECT count(*) AS n FROM inventory").first()["n"] == 3
    by_view = {}
    for r in cols:
        by_view.setdefault(r["view_name"], []).append((r["ordinal"], r["column_name"], r["data_type"]))
    assert sorted(by_view["sales_transactions"])[-1] == (6, "recorded_at", "timestamp")
    assert sorted(by_view["medicines"])[3] == (4, "is_discontinued", "boolean")


def test_report_rerun_replaces_a_half_written_export(spark, scratch):
    tables = _tables(spark)
    out = os.path.join(scratch, "reports")
    names = ["A1_low_stock_alert", "C2_discontinued_in_stock"]
    reports.run_reports(spark, tables, out, "2026-03-15 12:00:00", names=names).collect()
    # Leftovers of a stopped run: a stray part file and an uncommitted temporary folder.
    stray = os.path.join(out, "A1_low_stock_alert", "part-99999-stray.csv")
    with open(stray, "w") as f:
        f.write("medicine_id,name\n999,Stray\n")
    os.makedirs(os.path.join(out, "C2_discontinued_in_stock", "_temporary", "0"))
    counts = {r["report"]: r["n_rows"] for r in reports.run_reports(spark, tables, out, "2026-03-15 12:00:00",
                                                                     names=names).collect()}
    assert counts == {"A1_low_stock_alert": 1, "C2_discontinued_in_stock": 1}
    assert not os.path.exists(stray)
    assert not os.path.exists(os.path.join(out, "C2_discontinued_in_stock", "_temporary"))


def test_appends_add_rows_to_the_stored_layout(spark, scratch):
    from shelfwise.sources import append_table, init_tables

    init_tables(spark, scratch).collect()
    batch = sales(spark, [(1, 2, "2026-01-05"), (2, 3, "2026-02-07")])
    append_table(batch, scratch, "sales_transactions")
    append_table(batch, scratch, "sales_transactions")
    stored = read_table(spark, scratch, "sales_transactions")
    assert stored.columns == schemas.SALES_TRANSACTIONS.fieldNames()
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in batch.unionByName(batch).collect())
    assert os.path.isdir(os.path.join(scratch, "sales_transactions.parquet", "sale_date=2026-01-05"))


def test_the_shared_rollup_is_written_as_it_is_summed(spark, scratch, monkeypatch):
    log = sales(spark, [(1, 2, "2026-01-05"), (1, 3, "2026-01-05"), (2, 4, "2025-06-01")])
    asked = []
    for name in ("sort", "orderBy", "sortWithinPartitions"):
        monkeypatch.setattr(type(log), name, lambda df, *columns, **_: asked.append(columns) or df)
    rollup = reports.shared_rollup(spark, log, f"{scratch}/rollup")
    assert not asked and sorted((r["medicine_id"], r["quantity_sold"], r["n_rows"]) for r in rollup.collect()) == [(1, 5, 2), (2, 4, 1)]
