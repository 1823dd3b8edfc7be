"""Run one job, or the study on two source files, from the command line.

    python -m ashfall JOB FOLDER [--rows N] [--save PATH]
    python -m ashfall study_from_files FIRES.csv READINGS.csv

FOLDER holds the input tables as ``fires.parquet``, ``readings.parquet``,
``fire_updates.parquet`` and ``reading_updates.parquet``.  Jobs that store
tables write below ``spark.checkpoint.dir``.  The second form takes the two CSV
files with their original headers and prints where the published CSV files lie.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ashfall.catalog import JOBS
from ashfall.plans.common import output_root
from ashfall.plans.run import study_from_files


def main() -> None:
    parser = argparse.ArgumentParser(prog="ashfall")
    parser.add_argument("job", choices=[*sorted(JOBS), "study_from_files"])
    parser.add_argument("folder", help="folder of the input tables, or the fires file")
    parser.add_argument("readings", nargs="?", help="the readings file, for study_from_files")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="also write the result as Parquet to this new folder")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"ashfall-{args.job}").getOrCreate()
    if args.job == "study_from_files":
        if not args.readings:
            parser.error("study_from_files needs the fires file and the readings file")
        result = study_from_files(spark, args.folder, args.readings, output_root(spark, "study"))
    else:
        result = JOBS[args.job](spark, args.folder)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
