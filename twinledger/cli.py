"""Load, validate and reconcile subscription records from an app and its payment provider."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from twinledger.functions.stamps import DEFAULT_MODIFIED_BY
from twinledger.jobs import discover_jobs
from twinledger.model import POLICIES, STANDARD_POLICY, TimingRule
from twinledger.operators.checks import RAW_CHECKS, parse_checks
from twinledger.operators.crosschecks import run_cross_checks
from twinledger.plans import ingestion, layers, validation
from twinledger.plans.full_run import STEPS, FullRun
from twinledger.session import build_session
from twinledger.sources import catalog
from twinledger.sources.database import FORMAT_OPTIONS, Warehouse
from twinledger.sources.dataset import LOADED_DATABASES
from twinledger.sources.exports import ExportFormat
from twinledger.streaming.runner import Pace

EXIT_CHECKS_FAILED = 1
EXIT_BAD_INPUT = 2

_POLICIES = {policy.name: policy for policy in POLICIES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return 0, :data:`EXIT_CHECKS_FAILED` or :data:`EXIT_BAD_INPUT`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("twinledger").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, ValueError) as error:
        print(f"twinledger: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _run_pipeline(options: Namespace) -> None:
    """Run the pipeline from CSV exports to the issue summary, resuming any interrupted run."""
    pipeline = FullRun(
        _open_warehouse(options),
        options.export_dir,
        options.lookup_dir,
        ExportFormat(multiline=options.multiline),
        policy=_POLICIES.get(options.policy, STANDARD_POLICY),
        timing=_build_timing_rule(options),
        strict=options.strict,
    )
    if options.step:
        pipeline.run_step(options.step)
    else:
        _write_or_show(pipeline.run(options.restart), options)


def _ingest(options: Namespace) -> None:
    """Overwrite the two raw subscription tables from a directory of CSV exports."""
    _load(ingestion.ingest_subscriptions, options)


def _append(options: Namespace) -> None:
    """Append each sheet in a directory of CSV exports to its own table."""
    _load(ingestion.load_all_sheets, options)


def _replace(options: Namespace) -> None:
    """Overwrite the table for each sheet in a directory of CSV exports."""
    _load(partial(ingestion.load_all_sheets, replacing=True), options)


def _replace_lookups(options: Namespace) -> None:
    """Overwrite the plan, status and issue lookup tables."""
    warehouse = _open_warehouse(options)
    ingestion.load_lookups(warehouse.spark, options.lookup_dir, warehouse.lookups)


def _check_raw(options: Namespace) -> int:
    """Validate the raw tables or any loaded sheets; exit with status 1 if any check fails."""
    checks = RAW_CHECKS
    if options.checks:
        checks = parse_checks(json.loads(options.checks.read_text(encoding="utf-8")))
    databases = [options.database] if options.database else LOADED_DATABASES
    results_df = validation.validate_raw_sources(
        build_session(), options.data_dir, checks, databases
    )
    return _report_check_results(results_df)


def _check_staged(options: Namespace) -> int:
    """Cross-check the two staging tables; exit with status 1 if any check fails."""
    comparison = layers.compare_staged(
        _open_warehouse(options).staging, _build_timing_rule(options)
    )
    return _report_check_results(run_cross_checks(comparison))


def _list_jobs(options: Namespace) -> None:
    """List the available jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    print(
        "".join(f"{name:32}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _run_job(options: Namespace) -> None:
    """Run a single job on a data directory or a warehouse."""
    job = discover_jobs().get(options.name)
    if job is None:
        raise ValueError(
            f"there is no job {options.name}; 'twinledger jobs' lists them"
        )
    timing = _build_timing_rule(options)
    trigger = Pace(options.files_per_batch, options.every)
    # Map each CLI option to the keyword arguments a job may accept for it.
    kwargs_by_option = {
        "warehouse": {"warehouse_dir": options.warehouse},
        "policy": {"policy": _POLICIES.get(options.policy)},
        "tolerance_seconds": {
            "timing": timing,
            "tolerance_seconds": timing.tolerance_seconds,
        },
        "day_offset_hours": {"timing": timing},
        "export_date": {"export_date": options.export_date},
        "files_per_batch": {"pace": trigger},
        "every": {"pace": trigger},
    }
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for option in _get_provided_options(options, *kwargs_by_option):
        accepted = {
            name: value
            for name, value in kwargs_by_option[option].items()
            if name in parameters
        }
        if not accepted:
            raise ValueError(
                f"{options.name} does not take --{option.replace('_', '-')}"
            )
        job_kwargs |= accepted
    _write_or_show(job(build_session(), options.data_dir, **job_kwargs), options)


def _tables(options: Namespace) -> None:
    """List warehouse tables by SQL name, with row and subscriber counts."""
    warehouse = _open_warehouse(options)
    view_names = catalog.create_temporary_views(warehouse).values()
    _write_or_show(catalog.describe_views(warehouse.spark, view_names), options)


def _run_sql(options: Namespace) -> None:
    """Query a warehouse with Spark SQL, using table names such as core_user_issues."""
    warehouse = _open_warehouse(options)
    catalog.create_temporary_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _register_views(options: Namespace) -> None:
    """Register views over the current warehouse tables in the session catalog."""
    print(*catalog.register_views(_open_warehouse(options), options.prefix), sep="\n")


def _load(loader: Callable[..., dict[str, int]], options: Namespace) -> None:
    database = _open_warehouse(options).database(options.database)
    export_format = ExportFormat(multiline=options.multiline)
    print(
        json.dumps(
            loader(options.export_dir, database, options.modified_by, export_format)
        )
    )


def _report_check_results(results_df: DataFrame) -> int:
    rows = results_df.collect()
    for row in rows:
        check_label = " ".join(value for value in row if isinstance(value, str))
        failures = "no such table or column" if row.failures is None else row.failures
        print(
            f"PASS {check_label}" if row.passed else f"FAIL {check_label}: {failures}"
        )
    return 0 if all(row.passed for row in rows) else EXIT_CHECKS_FAILED


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        writer = df.write.options(**FORMAT_OPTIONS[options.format])
        writer.save(options.output, options.format)
    else:
        df.show(options.show, truncate=False)


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _build_timing_rule(options: Namespace) -> TimingRule:
    return TimingRule(
        **_get_provided_options(options, "tolerance_seconds", "day_offset_hours")
    )


def _get_provided_options(options: Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(options, name)
        for name in names
        if getattr(options, name) is not None
    }


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "export_dir": {"help": "folder of <sheet>.csv files or <sheet>/ folders"},
        "warehouse": {"help": "folder that holds the databases"},
        "data_dir": {"help": "a warehouse, or a folder of <table>.parquet"},
        "name": {"help": "the job"},
        "statement": {"help": "the query"},
        "prefix": {
            "help": "start of the catalog's database names, as in <prefix>_core"
        },
        "--warehouse": {"help": "where the job keeps its tables; needed to resume it"},
        "--database": {"help": "database in the warehouse (default: %(default)s)"},
        "--modified-by": {
            "default": DEFAULT_MODIFIED_BY,
            "help": "name to stamp on the rows",
        },
        "--multiline": {
            "action": "store_true",
            "help": "quoted cells may hold line breaks",
        },
        "--lookup-dir": {
            "help": "folder of <lookup>.csv files to use instead of standard entries"
        },
        "--checks": {"type": Path, "help": "JSON file of checks per table and column"},
        "--step": {"choices": STEPS, "help": "run only this step"},
        "--restart": {
            "action": "store_true",
            "help": "do not resume an unfinished run",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail on time text that cannot be read",
        },
        "--policy": {
            "choices": _POLICIES,
            "help": "rules for status and timing issues",
        },
        "--tolerance-seconds": {
            "type": int,
            "help": "longest delay that counts as in sync",
        },
        "--day-offset-hours": {
            "type": int,
            "help": "zone of 'the same day', east of UTC",
        },
        "--export-date": {
            "type": date.fromisoformat,
            "help": "day the exports were taken",
        },
        "--files-per-batch": {
            "type": int,
            "help": "most files in a stream's micro-batch",
        },
        "--every": {
            "help": "keep a stream running at this interval, such as '1 minute'"
        },
        "--output": {
            "help": "new folder for the whole result (default: show its first rows)"
        },
        "--format": {
            "choices": FORMAT_OPTIONS,
            "default": "parquet",
            "help": "of --output",
        },
        "--show": {"type": int, "default": 50, "help": "number of rows to show"},
    }
    timing_args = ("--tolerance-seconds", "--day-offset-hours")
    output_args = ("--output", "--format", "--show")
    load_args = (
        "export_dir",
        "warehouse",
        "--database",
        "--modified-by",
        "--multiline",
    )
    run_args = (
        "--lookup-dir",
        "--step",
        "--restart",
        "--strict",
        "--policy",
        *timing_args,
    )
    job_args = (
        "--policy",
        *timing_args,
        "--export-date",
        "--files-per-batch",
        "--every",
    )

    parser = ArgumentParser(prog="twinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *arg_names: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
        subparser.set_defaults(command=command, **defaults)

    add_command(
        "run",
        _run_pipeline,
        "export_dir",
        "warehouse",
        "--multiline",
        *run_args,
        *output_args,
    )
    add_command("ingest", _ingest, *load_args, database="raw")
    add_command("append", _append, *load_args, database="sheets")
    add_command("replace", _replace, *load_args, database="sheets")
    add_command("lookups", _replace_lookups, "warehouse", "--lookup-dir")
    add_command("check-raw", _check_raw, "data_dir", "--checks", "--database")
    add_command("check-staged", _check_staged, "warehouse", *timing_args)
    add_command("jobs", _list_jobs)
    add_command(
        "job", _run_job, "name", "data_dir", "--warehouse", *job_args, *output_args
    )
    add_command("tables", _tables, "warehouse", *output_args)
    add_command("sql", _run_sql, "warehouse", "statement", *output_args)
    add_command("register", _register_views, "warehouse", "prefix")
    return parser
