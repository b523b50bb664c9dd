"""The command line: plan a run, export its reports, take a snapshot, or write one job's result."""

import argparse
import importlib
import inspect
import os
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from types import ModuleType

from stitchplan.plans.database_run import run_from_live_tables
from stitchplan.plans.report_export import export_reports
from stitchplan.plans.run import Run
from stitchplan.rules import Rules
from stitchplan.session import build_session
from stitchplan.sources.database import Database, open_database
from stitchplan.sources.erp import Erp
from stitchplan.sources.schemas import ALL_SCHEMAS, SourceError
from stitchplan.sources.snapshot import open_snapshot, take_snapshot
from stitchplan.streaming.feed import Feed

# Read credentials from the environment to keep them out of other users' process listings.
_CREDENTIAL_ENV_VARS = {
    "user": "STITCHPLAN_DB_USER",
    "password": "STITCHPLAN_DB_PASSWORD",
}

_JOB_PACKAGES = (
    "allocation audits catalog extracts inventory models planning plans purchasing reports"
    " sources streaming"
).split()


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs by name. A job takes ``(spark, source)`` and returns a DataFrame."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            takes_source = list(signature.parameters)[:2] == ["spark", "source"]
            if takes_source and signature.return_annotation is not Erp:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except SourceError as error:
        print(error, *getattr(error, "__notes__", ()), sep="\n", file=sys.stderr)
        return 1
    return 0


def _run(options: argparse.Namespace) -> None:
    with _open_source(options) as erp:
        run = Run(erp.spark, options.output, options.run_id)
        print(f"Run folder: {run.folder}", flush=True)
        if options.jdbc:
            run_from_live_tables(run, erp)
        else:
            run.complete(erp)


def _export(options: argparse.Namespace) -> None:
    parent, _, run_id = options.run.rstrip("/").rpartition("/")
    export_reports(Run(build_session(), parent or ".", run_id), options.output)


def _snapshot(options: argparse.Namespace) -> None:
    with _open_source(options) as erp:
        take_snapshot(erp, options.output)


def _job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    with _open_source(options) as erp:
        job(erp.spark, erp, **_get_output_kwargs(job, options.keep)).write.parquet(
            options.output
        )


def _list(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


@contextmanager
def _open_source(options: argparse.Namespace) -> Iterator[Erp]:
    """Open the ERP source specified by the options, with its code ids validated."""

    def validate_codes(erp: Erp) -> Erp:
        return erp.with_code_lists() if options.code_lists else erp.with_checked_codes()

    spark, rules = build_session(), options.rules
    if options.jdbc:
        credentials = {
            key: os.environ[name]
            for key, name in _CREDENTIAL_ENV_VARS.items()
            if name in os.environ
        }
        database = Database(options.jdbc, credentials, dict(options.table))
        with database.explaining_failure("The job failed on the tables"):
            yield validate_codes(open_database(spark, database, rules))
    elif options.snapshot:
        yield open_snapshot(spark, options.snapshot, rules.as_of.date())
    elif options.catalog:
        yield validate_codes(Erp.from_catalog(spark, options.catalog, rules))
    else:
        yield validate_codes(Erp.from_folder(spark, options.source, rules))


def _iter_job_modules() -> Iterator[ModuleType]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"stitchplan.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _get_output_kwargs(job: Callable, folder: str | None) -> dict:
    """Return the keyword arguments that set a job's output folder, if it accepts any."""
    kwargs = {"output": folder, "feed": Feed(folder)}
    return {
        name: kwargs[name] for name in kwargs.keys() & inspect.signature(job).parameters
    }


def _rules_as_of(text: str) -> Rules:
    try:
        return Rules(as_of=datetime.fromisoformat(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _table_name(text: str) -> tuple[str, str]:
    table, _, relation = text.partition("=")
    if table not in ALL_SCHEMAS or not relation:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME for one of {', '.join(ALL_SCHEMAS)}"
        )
    return table, relation


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="folder of <table>.parquet"
    )
    source_group.add_argument(
        "--catalog", metavar="DATABASE", help="database in Spark's catalog"
    )
    source_group.add_argument(
        "--snapshot",
        metavar="FOLDER",
        help="the as-of day's snapshot there, with its own rules",
    )
    source_group.add_argument(
        "--jdbc",
        metavar="URL",
        help=f"the live database; see {', '.join(_CREDENTIAL_ENV_VARS.values())}",
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_name,
        metavar="TABLE=NAME",
        help="what the live database calls a table; may be repeated",
    )
    parser.add_argument(
        "--code-lists",
        action="store_true",
        help="read five tables <kind>_codes, not code_names",
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    parser.add_argument(
        "--as-of",
        required=True,
        type=_rules_as_of,
        dest="rules",
        metavar="TIME",
        help="when the tables were copied, such as 2024-10-01T12:00",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stitchplan", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    source_parser = _build_source_parser()

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=help_text)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run, "plan a whole run", source_parser)
    run_parser.add_argument(
        "--run-id", help="a name for the run, or that of a stopped run to finish"
    )
    export_parser = add_command(
        "export", _export, "write a finished run's reports as CSV"
    )
    export_parser.add_argument(
        "--run", required=True, metavar="FOLDER", help="the run's folder"
    )
    export_parser.add_argument("--output", required=True, help="new folder to write to")
    add_command(
        "snapshot",
        _snapshot,
        "copy the tables once, under the as-of day",
        source_parser,
    )
    job_parser = add_command(
        "job", _job, "write one job's result as Parquet", source_parser
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--keep",
        metavar="FOLDER",
        help="where the job keeps files of its own: an export, a snapshot, a stream's progress",
    )
    add_command("list", _list, "list the jobs")
    return parser
