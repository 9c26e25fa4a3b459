"""Command line: ``python -m topicpulse JOB TABLES_DIR [--out PATH] [--show N]``.

Runs one job over a folder of landed tables and either writes its result as
Parquet to ``--out`` or prints the first rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topicpulse.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topicpulse")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"topicpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
