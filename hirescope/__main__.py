"""Command line: run one job over a folder of tables, or the nightly refresh.

    python -m hirescope list
    python -m hirescope run ttf_by_department --tables /data/recruiting --out /data/out/ttf_by_department
    python -m hirescope nightly --tables /data/recruiting --out /data/out/nightly

``run`` writes the job's result as Parquet (or CSV with ``--csv``) to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hirescope import entrypoints, jobs
from hirescope.session import prepare_session
from hirescope.sources.tables import CSV_OPTIONS


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == entrypoints.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hirescope", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    nightly = sub.add_parser("nightly", help="ingest the stage feed, score the rules, export reports and tables")
    nightly.add_argument("--tables", required=True)
    nightly.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = prepare_session(SparkSession.builder.appName(f"hirescope-{args.command}").getOrCreate())
    if args.command == "nightly":
        jobs.nightly_refresh(spark, args.tables, args.out).show(truncate=False)
        return 0
    result = getattr(entrypoints, args.job)(spark, args.tables)
    writer = result.write.mode("errorifexists")
    if args.csv:
        writer.options(**CSV_OPTIONS).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
