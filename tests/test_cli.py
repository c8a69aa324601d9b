"""The command-line entry point runs a job over a table folder and can export its result."""

from __future__ import annotations

import glob
import os

from shelfwise.__main__ import main


def test_cli_runs_a_job_and_exports_it(spark, data_dir, scratch, capsys):
    out = os.path.join(scratch, "counts")
    assert main(["table_row_counts", "--root", os.path.join(data_dir, "sf0.001"), "--csv", out, "--show", "4"]) == 0
    printed = capsys.readouterr().out
    assert "sales_transactions" in printed and "7500" in printed
    lines = open(glob.glob(os.path.join(out, "part-*"))[0]).read().splitlines()
    assert lines[0] == "table_name,n_rows"


def test_cli_passes_as_of_and_limit(spark, data_dir, capsys):
    root = os.path.join(data_dir, "sf0.001")
    assert main(["expiring_soon", "--root", root, "--as-of", "2026-03-15 12:00:00", "--limit", "3", "--show", "10"]) == 0
    table = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert len(table) == 4


def test_cli_creates_empty_tables_that_reports_accept(spark, scratch, capsys):
    from shelfwise import jobs

    assert main(["init_tables", "--root", scratch, "--show", "0"]) == 0
    assert jobs.table_row_counts(spark, scratch).where("n_rows > 0").count() == 0
    assert jobs.low_stock_alert(spark, scratch).count() == 0
    assert jobs.reorder_quantity(spark, scratch).count() == 0
