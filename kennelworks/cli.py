"""Command-line interface. Exits with 1 if a data test fails and 2 if an input or option is invalid."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from kennelworks import catalog
from kennelworks.batches import TriggerConfig
from kennelworks.datasets import DATASETS, Dataset
from kennelworks.plans.ingest.bronze import (
    SOURCE_NAMES,
    load_exports,
    load_folder,
    load_large_files,
)
from kennelworks.plans.learning.predictions import TARGETS, score_intakes
from kennelworks.plans.models import builds
from kennelworks.plans.models.tables import run_sql
from kennelworks.session import build_session
from kennelworks.shelter import Shelter
from kennelworks.storage import Location, MissingInputError
from kennelworks.warehouse import Warehouse


class UsageError(ValueError):
    """Raised when a command's options are missing or invalid."""


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    if not args.warehouse:
        raise UsageError("This command needs --warehouse.")
    warehouse = Warehouse(build_session(), args.warehouse)
    for name in args.section:
        warehouse = warehouse.section(name)
    return warehouse


def _open_shelter(args: argparse.Namespace) -> Shelter:
    if not args.tables and not args.warehouse:
        raise UsageError("This command needs --tables, --warehouse or both.")
    warehouse = _open_warehouse(args) if args.use_built or not args.tables else None
    return Shelter(build_session(), args.tables, warehouse)


def _show_report(args: argparse.Namespace, df: DataFrame) -> None:
    if args.save_as:
        df = _open_warehouse(args).replace(args.save_as, df)
    (df.orderBy(*args.order_by) if args.order_by else df).show(args.limit, truncate=60)


def _print_load_summary(
    warehouse: Warehouse, dataset: Dataset, loaded_df: DataFrame
) -> None:
    malformed_df = warehouse.read(dataset.malformed_table)
    print(
        f"{dataset.bronze_table}: {loaded_df.count()} records loaded, {malformed_df.count()} malformed"
    )


def _parse_option_value(raw_value: str, default: object) -> object:
    """Parse a job option based on the type of its default. Lists are comma-separated."""
    if isinstance(default, str):
        return raw_value
    if isinstance(default, datetime.date):
        return datetime.date.fromisoformat(raw_value)
    if default is None or isinstance(default, tuple):
        return [
            _parse_option_value(item, default[0] if default else "")
            for item in raw_value.split(",")
            if item
        ]
    return json.loads(raw_value)


def describe_jobs(args: argparse.Namespace) -> None:
    """List all jobs, or describe one job and its options."""
    if args.job is None:
        for name, job in catalog.jobs().items():
            print(f"{name:30}{catalog.summary(job)}")
        return
    job = catalog.jobs()[args.job]
    print(inspect.getdoc(job), end="\n\n")
    for name, default in catalog.options(job).items():
        print(f"  --set {name}=...  (default: {default!r})")


def load(args: argparse.Namespace) -> None:
    """Overwrite the bronze tables with the CSV exports from one source."""
    warehouse = _open_warehouse(args)
    for dataset in DATASETS:
        if args.csv:
            loaded_df = load_folder(
                args.csv, args.source, dataset, warehouse, large_files=args.large_files
            )
        else:
            loaded_df = load_exports(
                _open_shelter(args), args.source, dataset, warehouse
            )
        _print_load_summary(warehouse, dataset, loaded_df)


def load_file(args: argparse.Namespace) -> None:
    """Overwrite one bronze table with a single CSV export of any size."""
    warehouse = _open_warehouse(args)
    dataset = next(dataset for dataset in DATASETS if dataset.name == args.dataset)
    if not Location(warehouse.spark, args.file).exists():
        raise MissingInputError(f"The export {args.file} was not found.")
    _print_load_summary(
        warehouse, dataset, load_large_files([args.file], dataset, warehouse)
    )


def build(args: argparse.Namespace) -> None:
    """Build and test the models in dependency order, skipping those downstream of a failure."""
    shelter = _open_shelter(args)
    warehouse = _open_warehouse(args)
    raw_dfs = {dataset: shelter.raw(dataset) for dataset in DATASETS}
    if args.strict:
        builds.require_no_rejected_rows(raw_dfs)
    if args.no_tests:
        builds.build_models(raw_dfs, warehouse)
        return
    report = builds.build_and_test_models(raw_dfs, warehouse, args.exclude_tag)
    report.as_table(warehouse.spark).show(truncate=False)
    report.raise_on_failure()


def check(args: argparse.Namespace) -> None:
    """Run the data tests on the materialized models and save the results."""
    warehouse = _open_warehouse(args)
    results_df = builds.check_models(warehouse, exclude_tags=args.exclude_tag)
    # Safe to collect: there is one row per declared test.
    results = sorted(warehouse.replace(builds.RESULTS_TABLE, results_df).collect())
    for result in results:
        print(
            f"{'PASS' if result.passed else 'FAIL'} {result.model}.{result.test_name}: {result.failures} failures"
        )
    failed_count = sum(not result.passed for result in results)
    if failed_count:
        raise builds.BuildFailedError(
            f"{failed_count} of {len(results)} data tests failed."
        )


def run(args: argparse.Namespace) -> None:
    """Run one job and show the first rows of its result."""
    job = catalog.jobs()[args.job]
    defaults = catalog.options(job)
    parameters = inspect.signature(job).parameters
    # In the CLI, jobs that support it raise on failed checks by default.
    job_kwargs = {"raise_on_failure": True} if "raise_on_failure" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise UsageError(
                f"Job '{args.job}' has no option '{name}'; see 'kennelworks jobs {args.job}'."
            )
        try:
            job_kwargs[name] = _parse_option_value(raw_value, defaults[name])
        except ValueError as error:
            raise UsageError(
                f"Option '{name}' takes a value like {defaults[name]!r}, not '{raw_value}'."
            ) from error
    if "warehouse" in parameters and args.warehouse:
        job_kwargs["warehouse"] = _open_warehouse(args)
    if "pace" in parameters:
        job_kwargs["pace"] = TriggerConfig(args.files_per_batch, args.poll_every)
    shelter = _open_shelter(args)
    _show_report(args, job(shelter.spark, shelter, **job_kwargs))


def query(args: argparse.Namespace) -> None:
    """Run a SQL query that references models by name and show the first rows."""
    run_sql(_open_shelter(args), args.query, args.limit).show(args.limit, truncate=60)


def show(args: argparse.Namespace) -> None:
    """Show the schema and first rows of a warehouse table."""
    df = _open_warehouse(args).read(args.table)
    df.printSchema()
    df.show(args.limit, truncate=60)


def score(args: argparse.Namespace) -> None:
    """Score recent intakes with a saved prediction model."""
    _show_report(
        args,
        score_intakes(
            _open_shelter(args), _open_warehouse(args), TARGETS[args.model], args.since
        ),
    )


def compact(args: argparse.Namespace) -> None:
    """Compact a table into a single plain Parquet directory and print its path."""
    warehouse = _open_warehouse(args)
    warehouse.compact(args.table)
    print(warehouse.location(args.table))


def list_superseded(args: argparse.Namespace) -> None:
    """List the warehouse directories that a retention job can safely delete."""
    for path in _open_warehouse(args).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    storage_opts = argparse.ArgumentParser(add_help=False)
    storage_opts.add_argument(
        "--warehouse", metavar="FOLDER", help="where the built tables are kept"
    )
    storage_opts.add_argument(
        "--section",
        action="append",
        default=[],
        help="work in this section of the warehouse",
    )
    input_opts = argparse.ArgumentParser(add_help=False, parents=[storage_opts])
    input_opts.add_argument(
        "--tables",
        metavar="FOLDER",
        help="the source tables; without it, the warehouse is read",
    )
    input_opts.add_argument(
        "--use-built",
        action="store_true",
        help="read built models even though --tables is given",
    )
    display_opts = argparse.ArgumentParser(add_help=False)
    display_opts.add_argument(
        "--limit", type=int, default=20, help="how many rows to show (default: 20)"
    )
    output_opts = argparse.ArgumentParser(add_help=False, parents=[display_opts])
    output_opts.add_argument(
        "--save-as",
        metavar="TABLE",
        help="also store the whole result in the warehouse",
    )
    output_opts.add_argument(
        "--order-by",
        action="append",
        metavar="COLUMN",
        help="sort the rows that are shown",
    )
    test_opts = argparse.ArgumentParser(add_help=False)
    test_opts.add_argument(
        "--exclude-tag",
        action="append",
        default=[],
        metavar="TAG",
        help="such as full_data",
    )

    parser = argparse.ArgumentParser(
        prog="kennelworks",
        description="Analytics for animal-shelter records, on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    load_parser = add_command("load", load, input_opts)
    load_parser.add_argument("--source", required=True, choices=SOURCE_NAMES)
    load_parser.add_argument(
        "--csv",
        metavar="FOLDER",
        help="read FOLDER/SOURCE/ instead of the table csv_exports",
    )
    load_parser.add_argument(
        "--large-files",
        action="store_true",
        help="split even small files between tasks",
    )
    load_file_parser = add_command("load-file", load_file, storage_opts)
    load_file_parser.add_argument("file")
    load_file_parser.add_argument(
        "--dataset", required=True, choices=[dataset.name for dataset in DATASETS]
    )

    build_parser = add_command("build", build, input_opts, test_opts)
    build_parser.add_argument(
        "--no-tests", action="store_true", help="build every model without testing any"
    )
    build_parser.add_argument(
        "--strict",
        action="store_true",
        help="build nothing if any raw row cannot be read",
    )
    add_command("test", check, storage_opts, test_opts)

    add_command("jobs", describe_jobs).add_argument(
        "job", nargs="?", choices=catalog.jobs(), metavar="JOB"
    )
    run_parser = add_command("run", run, input_opts, output_opts)
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run_parser.add_argument(
        "--set", action="append", default=[], metavar="OPTION=VALUE"
    )
    run_parser.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="keep a stream running, such as '1 minute'",
    )
    run_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=TriggerConfig.files_per_batch,
        metavar="COUNT",
    )

    add_command("sql", query, input_opts, display_opts).add_argument("query")
    add_command("show", show, storage_opts, display_opts).add_argument("table")
    score_parser = add_command("score", score, input_opts, output_opts)
    score_parser.add_argument("model", choices=TARGETS)
    score_parser.add_argument(
        "--since", required=True, type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("compact", compact, storage_opts).add_argument("table")
    add_command("superseded", list_superseded, storage_opts)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kennelworks").setLevel(logging.INFO)
    try:
        args.action(args)
    except (builds.BuildFailedError, MissingInputError, UsageError) as error:
        print(f"kennelworks: {error}", file=sys.stderr)
        return 1 if isinstance(error, builds.BuildFailedError) else 2
    return 0
