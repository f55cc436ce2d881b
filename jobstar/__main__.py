"""Run one job by name on a data folder: ``python -m jobstar JOB DATA_DIR [--show N | --output PATH]``.

With ``--warehouse``, DATA_DIR is the folder of a stored warehouse and JOB one of
its role views.

``python -m jobstar --list`` prints the job names.  Jobs are the functions of
the ``jobstar.jobs`` modules that take (spark, data_dir).
"""

from __future__ import annotations

import argparse
import inspect

from jobstar.jobs import capture_jobs, field_jobs, landing_jobs, market_jobs, report_jobs, stream_jobs, warehouse_jobs
from jobstar.plans import views
from jobstar.plans.warehouse import open_warehouse
from jobstar.session import build_session

MODULES = (warehouse_jobs, field_jobs, report_jobs, market_jobs, landing_jobs, capture_jobs, stream_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules with the (spark, data_dir) signature."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m jobstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet table per source")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--warehouse", action="store_true", help="query a role view of a stored warehouse")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in (views.ROLE_VIEWS if args.warehouse else jobs) or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    spark = build_session(f"jobstar-{args.job}", master=args.master)
    if args.warehouse:
        open_warehouse(spark, args.data_dir)
        result = spark.table(args.job)
    else:
        result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
