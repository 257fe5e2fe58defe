"""Data quality checks on each export (first level) and across the two systems (second level)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinledger.model import STANDARD_TIMING, TimingRule
from twinledger.operators import checks, crosschecks, profiling
from twinledger.operators.frames import create_literal_df, union_by_name
from twinledger.plans import layers
from twinledger.plans.inputs import Inputs
from twinledger.session import run_concurrently
from twinledger.sources.database import Warehouse
from twinledger.sources.dataset import LOADED_DATABASES

SCREENED = "screened"
QUARANTINE = "quarantined_rows"
_QUARANTINE_COLUMNS = (
    "user_id",
    "plan",
    "status",
    "start_text",
    "end_text",
    "event_text",
)
_CHECK_RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


def validate_raw_sources(
    spark: SparkSession,
    data_dir: str,
    check_suite: checks.Checks = checks.RAW_CHECKS,
    databases: Sequence[str] = LOADED_DATABASES,
) -> DataFrame:
    """Run checks on the two raw tables or any loaded sheet and return one result per check.

    A check on a missing table or column is reported as failed, with null ``failures``.
    """
    tables, runnable, skipped = _resolve_runnable_checks(
        Inputs(spark, data_dir), check_suite, databases
    )
    result_dfs = [checks.run_checks(tables, runnable)] if runnable else []
    if skipped or not runnable:
        rows = [
            (table, check.column, check.name, None, False)
            for table, table_checks in skipped.items()
            for check in table_checks
        ]
        result_dfs.append(create_literal_df(spark, rows, _CHECK_RESULT_SCHEMA))
    return union_by_name(result_dfs)


def find_raw_check_violations(
    spark: SparkSession,
    data_dir: str,
    check_suite: checks.Checks = checks.RAW_CHECKS,
    databases: Sequence[str] = LOADED_DATABASES,
) -> DataFrame:
    """List the values that fail the raw checks, so that data owners can correct them."""
    tables, runnable, skipped = _resolve_runnable_checks(
        Inputs(spark, data_dir), check_suite, databases
    )
    if skipped:
        raise FileNotFoundError(
            f"{data_dir} lacks checked tables or columns of {sorted(skipped)}"
        )
    return checks.find_failing_values(tables, runnable)


def validate_cross_system(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    timing: TimingRule = STANDARD_TIMING,
) -> DataFrame:
    """Stage both exports and run the existence, status agreement and timing checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    layers.build_staging(warehouse, Inputs(spark, data_dir))
    return crosschecks.run_cross_checks(
        layers.compare_staged(warehouse.staging, timing)
    )


def check_subscriber_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that exist in only one system."""
    return Inputs(spark, data_dir).unmatched_ids()


def check_status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the billing rows whose standardized status differs from the internal status."""
    return crosschecks.find_status_mismatches(Inputs(spark, data_dir).compared_rows())


def check_activation_timing(
    spark: SparkSession, data_dir: str, timing: TimingRule = STANDARD_TIMING
) -> DataFrame:
    """List the subscriptions not activated on the day of payment and within the tolerance."""
    return crosschecks.find_untimely_activations(
        Inputs(spark, data_dir).compared_rows(timing)
    )


def check_record_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that end before they start, or are canceled without a date."""
    inputs = Inputs(spark, data_dir)
    return profiling.find_inconsistent_records(inputs.exports, inputs.vocabulary)


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid raw rows separately; return quarantined rows with failure reasons."""
    tables, invalid_dfs = {}, []
    for system, df in Inputs(spark, data_dir).exports.items():
        tables[system.export], invalid_df = checks.validate_rows(
            df, checks.get_row_checks(system)
        )
        labeled_df = invalid_df.select(lit(system.name), *system.columns, "reasons")
        invalid_dfs.append(labeled_df.toDF("source", *_QUARANTINE_COLUMNS, "reasons"))
    tables[QUARANTINE] = union_by_name(invalid_dfs)
    with Warehouse(spark, warehouse_dir).database(
        SCREENED
    ).transaction() as transaction:
        run_concurrently(
            spark, (partial(transaction.replace, *table) for table in tables.items())
        )
        return transaction.read(QUARANTINE)


def _resolve_runnable_checks(
    inputs: Inputs, check_suite: checks.Checks, databases: Sequence[str]
) -> tuple[dict[str, DataFrame], checks.Checks, checks.Checks]:
    """Return the tables to check, the runnable checks and those missing a table or column."""
    if not inputs.folder.exists():
        raise FileNotFoundError(f"no data folder {inputs.folder.path}")
    tables = {
        name: df
        for name in check_suite
        if (df := inputs.find(name, databases)) is not None
    }
    runnable, skipped = checks.split_runnable_checks(tables, check_suite)
    return {name: tables[name] for name in runnable}, runnable, skipped
