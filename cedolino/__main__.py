"""Command line: ``python -m cedolino JOB --tables DIR [--start DAY --end DAY] [--out DIR] ...``.

Runs one job over the programme's tables and writes (or shows) its result.
Days are given as YYYY-MM-DD or M/D/YY and begin at midnight UTC; a period's end
is not part of it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cedolino.catalog import JOBS, run_job
from cedolino.config import day
from cedolino.session import RECOMMENDED

PARAMETERS = {
    "start": "first day of the period",
    "end": "day after the period",
    "as_of": "day that the job looks back from",
    "school_year": "school year label, such as 2627",
}


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="cedolino", description=__doc__)
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    ap.add_argument("--out", help="folder to write the result to")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--show", type=int, default=0, help="print this many rows")
    for name, meaning in PARAMETERS.items():
        ap.add_argument(f"--{name.replace('_', '-')}", type=int if name == "school_year" else day, help=meaning)
    args = ap.parse_args(argv)
    params = {name: getattr(args, name) for name in PARAMETERS if getattr(args, name) is not None}
    if unknown := params.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        ap.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")

    builder = SparkSession.builder.appName(f"cedolino-{args.job}")
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = run_job(spark, args.job, args.tables, **params)
    if args.out:
        w = df.write.mode("overwrite")
        if args.format == "csv":
            w.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
                "ignoreTrailingWhiteSpace", False
            ).csv(args.out)
        else:
            w.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
