"""Run one job from the command line.

    python -m tablewash <job> <data_dir> [--dataset NAME] [--quarantine PATH] [--output PATH] [--show N]
    python -m tablewash --list

``data_dir`` holds the input tables as ``<table>.parquet``.  Jobs that store
tables put them into the database ``--dataset`` (created if absent), or into a
new one; jobs that set rows aside write them under ``--quarantine``.  With
``--output`` the job's result is written there as Parquet (the folder must
not exist); otherwise the first rows are printed.  ``--list`` prints the job
names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans.catalog_of_jobs import JOBS
from .session import configure
from .sources.catalog import create_dataset


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablewash", description="Run a tablewash job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--dataset", help="database for the tables that the job stores")
    parser.add_argument("--quarantine", dest="quarantine_dir", help="folder for the rows that the job sets aside")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job name and a data folder (see --list)")
    job = JOBS[args.job]
    places = {name: getattr(args, name) for name in ("dataset", "quarantine_dir") if getattr(args, name)}
    unknown = set(places) - set(inspect.signature(job).parameters)
    if unknown:
        parser.error(f"{args.job} does not use {' or '.join(sorted(unknown))}")
    spark = configure(SparkSession.builder.appName(f"tablewash-{args.job}").getOrCreate())
    if args.dataset:
        create_dataset(spark, args.dataset, if_not_exists=True)
    result = job(spark, args.data_dir, **places)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
