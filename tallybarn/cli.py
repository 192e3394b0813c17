"""The command line: list the jobs, run one, and show or export a published table."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from tallybarn.catalog import discover_jobs
from tallybarn.session import build_session
from tallybarn.settings import DEFAULT_SETTINGS
from tallybarn.sources.files import write_csv
from tallybarn.sources.upkeep import RetentionPolicy
from tallybarn.sources.warehouse import Warehouse

_SETTING_OPTIONS = ("as_of", "fx_rate", "allocate_cattle", "withdraw_missing")
_RETENTION_OPTIONS = ("days", "months", "years")
_JOB_OPTIONS = (
    "output_dir",
    "write",
    "light",
    "only",
    "force",
    "block",
    "dashboards_only",
    "files_per_batch",
    "fiscal_year",
    "quarters",
    "tenants",
    "target_bytes",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybarn", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name all jobs and reports")

    run = commands.add_parser(
        "run", help="run a job or report", argument_default=argparse.SUPPRESS
    )
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from 'tallybarn list'",
    )
    run.add_argument("--source", required=True, help="folder of the landed tables")
    run.add_argument(
        "--output",
        dest="output_dir",
        help="folder to publish to; a report is saved under its name",
    )
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"the day of the run (default {DEFAULT_SETTINGS.as_of})",
    )
    run.add_argument(
        "--fx-rate",
        type=Decimal,
        help=f"Canadian dollars per US dollar (default {DEFAULT_SETTINGS.fx_rate})",
    )
    run.add_argument(
        "--allocate-cattle",
        action="store_true",
        help="report mixed sites as cow-calf and feedlot",
    )
    run.add_argument(
        "--no-write",
        dest="write",
        action="store_false",
        help="run the checks but publish nothing",
    )
    run.add_argument(
        "--light",
        action="store_true",
        help="merge only the recent quarters into the ledgers",
    )
    run.add_argument(
        "--only",
        choices=["profit_loss", "payables"],
        help="refresh one part of the accounting tables",
    )
    run.add_argument(
        "--if-due",
        dest="force",
        action="store_false",
        help="skip time tracking on its days off",
    )
    run.add_argument(
        "--block",
        action="store_true",
        help="hold back the dashboard tables that fail a check",
    )
    run.add_argument(
        "--dashboards-only",
        action="store_true",
        help="build on the silver tables already published",
    )
    run.add_argument(
        "--files-per-batch", type=int, help="bound the batches of a streaming job"
    )
    run.add_argument(
        "--withdraw-missing",
        action="store_true",
        help="take out pulls that have left the source folder",
    )
    run.add_argument(
        "--quarters",
        nargs="+",
        type=date.fromisoformat,
        help="a day of each quarter to restate",
    )
    run.add_argument("--tenants", nargs="+", help="the tenants to restate")
    run.add_argument(
        "--keep-days",
        dest="days",
        type=int,
        help="keep all snapshots of this many days",
    )
    run.add_argument(
        "--keep-months",
        dest="months",
        type=int,
        help="keep the last snapshot of this many months",
    )
    run.add_argument(
        "--keep-years",
        dest="years",
        type=int,
        help="keep the last snapshot of this many years",
    )
    run.add_argument(
        "--target-bytes", type=int, help="the size that small files are merged to"
    )
    run.add_argument(
        "--fail-on",
        nargs="+",
        metavar="FINDING",
        help="exit with an error if these found anything",
    )
    run.add_argument("--fiscal-year", type=int, help="the year to forecast")

    show = commands.add_parser("show", help="print a published table")
    export = commands.add_parser("export", help="copy a published table to CSV files")
    export.add_argument("--to", required=True, help="a new folder for the files")
    superseded = commands.add_parser(
        "superseded", help="list the folders that a published table no longer uses"
    )
    for command in (show, export, superseded):
        command.add_argument("table")
        command.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder it was published to",
        )
    for command in (run, show):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    for command in (run, show, export, superseded):
        command.add_argument(
            "--master", default=None, help="Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallybarn").setLevel(logging.INFO)
    if args["command"] == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args["command"] == "run":
        _run_job(parser, args)
    elif args["command"] == "superseded":
        for folder in Warehouse(
            build_session(args["master"]), args["output_dir"]
        ).superseded(args["table"]):
            print(folder)
    else:
        table = Warehouse(build_session(args["master"]), args["output_dir"]).read(
            args["table"]
        )
        if args["command"] == "show":
            table.show(args["rows"])
        else:
            write_csv(table, args["to"])


def _run_job(parser: argparse.ArgumentParser, args: dict) -> None:
    job = discover_jobs()[args["job"]]
    job_params = inspect.signature(job).parameters
    options = {name: args[name] for name in _JOB_OPTIONS if name in args}
    if setting_overrides := {
        name: args[name] for name in _SETTING_OPTIONS if name in args
    }:
        options["settings"] = dataclasses.replace(DEFAULT_SETTINGS, **setting_overrides)
    if retention_options := {
        name: args[name] for name in _RETENTION_OPTIONS if name in args
    }:
        options["retention"] = RetentionPolicy(**retention_options)
    report_dir = None if "output_dir" in job_params else options.pop("output_dir", None)
    if unsupported_options := sorted(options.keys() - job_params.keys()):
        parser.error(f"{args['job']} takes no {', '.join(unsupported_options)}")
    if "fail_on" in args and not (
        "output_dir" in options and options.get("write", True)
    ):
        parser.error("--fail-on needs a job that publishes to --output")

    spark = build_session(args["master"])
    result = job(spark, args["source"], **options)
    if report_dir:
        result = Warehouse(spark, report_dir).replace(args["job"], result)
    result.show(args["rows"])
    if failed_checks := [
        name
        for name in args.get("fail_on", ())
        if Warehouse(spark, args["output_dir"]).found(name)
    ]:
        raise SystemExit(f"{args['job']} has findings: {', '.join(failed_checks)}")
