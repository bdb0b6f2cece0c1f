"""Run one job over an input folder, build or load a named warehouse, or report from it.

    python -m crashcube JOB INPUT_DIR [--show N] [--out PATH]
    python -m crashcube build INPUT_DIR --db NAME [--raw]
    python -m crashcube load_TABLE INPUT_DIR --db NAME [--raw]
    python -m crashcube REPORT --db NAME [--show N] [--out PATH]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashcube.catalog import JOBS
from crashcube.plans.loads import SINGLE_LOADS, Store, build_warehouse, load_into
from crashcube.plans.reports import GROUPINGS, stored_report
from crashcube.plans.rollup import rollup
from crashcube.session import configure


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="crashcube", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS) + ["build"])
    parser.add_argument("input_dir", nargs="?", help="folder holding accident_reports, zip_places and weather_log")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--db", help="the warehouse to build, load into or report from")
    parser.add_argument("--raw", action="store_true", help="read raw CSV files and text logs (with --db)")
    args = parser.parse_args(argv)

    stored = args.job in (*GROUPINGS, "stored_warehouse_rollup") and args.db and not args.input_dir
    if not stored and not args.input_dir:
        parser.error("an input folder is needed")
    if args.job == "build" and not args.db:
        parser.error("build needs --db")
    if args.db and not stored and args.job != "build" and args.job not in SINGLE_LOADS:
        parser.error("--db goes with build, the loads, and reports without an input folder")

    spark = configure(SparkSession.builder.appName(f"crashcube-{args.job}").getOrCreate())
    if stored:
        store = Store(spark, args.db)
        dims = store.dimensions()
        result = (stored_report(store.read("Accident"), dims, args.job) if args.job in GROUPINGS
                  else rollup(store.read("Accident"), dims["Location"], dims["Time"]))
    elif args.job == "build":
        result = build_warehouse(spark, args.input_dir, args.db, raw_files=args.raw)
    elif args.db:
        result = load_into(spark, args.job, args.input_dir, args.db, raw_files=args.raw)
    else:
        result = JOBS[args.job](spark, args.input_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
