"""Command-line interface for listing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from rostrum.catalogue import Job, discover_jobs
from rostrum.session import build_session
from rostrum.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return

    job, options = jobs[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(job_params)):
        parser.error(
            f"{args.job} has no parameter {', '.join(unknown)}; it takes {job_params}"
        )
    if args.save_as and not args.warehouse:
        parser.error("--save-as needs --warehouse")
    if args.warehouse and "warehouse_dir" in job_params:
        options["warehouse_dir"] = args.warehouse

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rostrum").setLevel(logging.INFO)
    spark = build_session(args.master)
    result_df = job(spark, args.data, **options)
    if args.save_as:
        result_df = Warehouse(spark, args.warehouse).materialize(
            result_df, args.save_as
        )
    result_df.show(args.show, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rostrum", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--warehouse", help="folder for stored tables")
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result under this name"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is read as JSON, or else as text",
    )
    return parser


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
