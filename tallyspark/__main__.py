"""Command-line runner: ``python -m tallyspark list`` or ``python -m tallyspark run JOB DATA_DIR``.

``run`` builds the job's plan over the tables in ``DATA_DIR`` and either
writes the result as Parquet to ``--out`` (a path that must not exist yet) or
prints its first ``--show`` rows. Under spark-submit the cluster decides the
master; locally pass ``--master local[*]``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyspark import jobs

_HELPERS = {"read_table", "run_dir", "read_innings_totals", "start_innings_totals", "read_latest_reports",
            "start_latest_reports"}


def job_names() -> list[str]:
    """Every job of ``tallyspark.jobs`` that takes (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _HELPERS or fn.__module__ != jobs.__name__:
            continue
        names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[*]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    own_session = spark is None
    if own_session:
        from tallyspark.session import build_session

        spark = build_session(args.master)
    try:
        result = getattr(jobs, args.job)(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        if own_session:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
