"""Run one job from the command line and write its result, or store CSV files as the tables that jobs read.

    python -m countyscope.cli load /downloads/atlas /data/atlas
    python -m countyscope.cli load /downloads/supplement /data/atlas --table supplement_values
    spark-submit countyscope/cli.py top_change_distinct_county /data/atlas /data/out/top_change
    python -m countyscope.cli --list

The result is written as Parquet to the output path (``--format csv`` writes
CSV with a header); the write fails if the path exists unless ``--overwrite``
is given. Without an output path the first rows are printed. ``load`` reads every file
below its first folder; names may run over several lines inside quotes.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from countyscope import catalog
from countyscope.plans.release import LINES_OF, store_release
from countyscope.sources.tables import COUNTY_VALUES


def jobs() -> dict:
    """Every runnable job of the catalog, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_")
    }


def load(argv: list[str]) -> int:
    """Store a folder of CSV files as tables in a data folder."""
    parser = argparse.ArgumentParser(prog="countyscope load", description=load.__doc__)
    parser.add_argument("files", help="folder of indicator or supplemental CSV files, each with a header line")
    parser.add_argument("data_dir", help="folder to store the tables in")
    parser.add_argument("--table", default=COUNTY_VALUES, choices=sorted(LINES_OF), help="what the files hold")
    args = parser.parse_args(argv)
    store_release(SparkSession.builder.appName("countyscope-load").getOrCreate(), args.files, args.data_dir, args.table)
    return 0


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load"]:
        return load(argv[1:])
    parser = argparse.ArgumentParser(description="Run a countyscope job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(sorted(available))}")

    spark = SparkSession.builder.appName(f"countyscope-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output is None:
        result.show(20, truncate=False)
        return 0
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
