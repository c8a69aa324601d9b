"""Run one job from the command line.

    python -m shelfwise low_stock_alert --root /data/stock --show 20
    python -m shelfwise run_reports --root /data/stock --out /data/exports --as-of "2026-03-15 12:00:00"
    python -m shelfwise daily_sku_sales --root /data/stock --csv /data/exports/daily

Under spark-submit the cluster's settings apply; run locally, a session with
the recommended settings is created. Options not accepted by a job are ignored.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shelfwise import jobs
from shelfwise.session import build_session
from shelfwise.sources.csv import export_csv


def _job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--root", required=True, help="folder holding the stored tables as <name>.parquet")
    parser.add_argument("--as-of", help="report instant in UTC, e.g. '2026-03-15 12:00:00'")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--limit", type=int, help="row limit for top-k reports")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--csv", help="also export the result as a headed CSV folder")
    parser.add_argument("--master", help="Spark master when run outside spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    job = getattr(jobs, args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    for option, name in (("as_of", "as_of"), ("out", "out"), ("limit", "limit")):
        value = getattr(args, option)
        if value is not None and name in params:
            kwargs[name] = value
    result = job(spark, args.root, **kwargs)
    if args.csv:
        export_csv(result, args.csv)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
