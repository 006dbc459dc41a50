"""Command line: list the jobs, run one over a folder of input tables, or load policy CSV files.

    python -m annuitas list
    python -m annuitas run portfolio_kpis --tables /data/annuity --show 20
    python -m annuitas run merge_policy_feed --tables /data/annuity --output /data/out/book --format parquet
    python -m annuitas run policy_details --tables /data/annuity --param statuses=deferred,payout --param age_lo=60
    python -m annuitas load /deliveries/policies --table policies --location /data/book

Jobs that write tables put them below ``spark.checkpoint.dir`` (set it with ``--conf``).
"""

from __future__ import annotations

import argparse
import sys

from annuitas.jobs import available_jobs, job_parameters
from annuitas.plans.loads import load_csv_folder
from annuitas.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m annuitas", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding policies.parquet, policy_feed.parquet, ...")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    run.add_argument("--param", action="append", default=[], help="parameter of the job, name=value")
    load = sub.add_parser("load", help="load the valid lines of policy CSV files into a table")
    load.add_argument("path", help="a CSV file with a header and 16 columns, or a folder of them")
    load.add_argument("--table", required=True, help="catalog table; failed fields go to <table>_rejects")
    load.add_argument("--location", required=True, help="folder that gets the tables' data")
    load.add_argument("--mode", default="replace", choices=["replace", "append"])
    for command in (run, load):
        command.add_argument("--master", help="Spark master; spark-submit decides when omitted")
        command.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    conf = dict(item.split("=", 1) for item in args.conf)
    if args.command == "load":
        session = build_session("annuitas-load", args.master, conf)
        print(load_csv_folder(session, args.path, args.table, args.location, args.mode))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m annuitas list'")
    try:
        parameters = job_parameters(jobs[args.job], dict(item.split("=", 1) for item in args.param))
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"annuitas-{args.job}", args.master, conf)
    result = jobs[args.job](spark, args.tables, **parameters)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
