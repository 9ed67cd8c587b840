"""Run a named job: ``python -m wayfare run JOB INPUT OUTPUT [--format csv]``.

``--set holiday=2027-05-01 --set old=2027-04-10,2027-04-17,2027-04-24`` passes
parameters of the job; a value with a comma is a list. OUTPUT must not exist.

``python -m wayfare list`` prints the job names with their first doc line.
"""

from __future__ import annotations

import argparse
import sys

from wayfare.jobs import catalogue
from wayfare.session import build_session


def _parameter(text: str) -> tuple[str, str | list[str]]:
    name, _, value = text.partition("=")
    return name, [v for v in value.split(",") if v] if "," in value else value


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="wayfare")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("input", help="folder holding <table>.parquet for each feed")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="parameter of the job")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m wayfare list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, app_name=f"wayfare-{args.job}")
    result = jobs[args.job](spark, args.input, **dict(map(_parameter, args.set)))
    writer = result.write
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
