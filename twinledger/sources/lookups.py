"""CSV reader and default entries for the three manually maintained lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from twinledger.operators.frames import create_literal_df
from twinledger.sources.database import CSV_OPTIONS
from twinledger.sources.folder import Folder
from twinledger.sources.schemas import (
    ISSUE_CATEGORIES,
    LOOKUP_COLUMNS,
    PLAN_MAPPING,
    SCHEMAS,
    STATUS_MAPPING,
    build_string_schema,
)

# The standard plan codes, statuses and issue severities, in the column order of LOOKUP_COLUMNS.
DEFAULT_ENTRIES = {
    PLAN_MAPPING: (
        ("Trial", "TRIAL"),
        ("Basic Monthly", "BASIC_MONTHLY"),
        ("Pro Monthly", "PRO_MONTHLY"),
        ("Pro Annual", "PRO_ANNUAL"),
    ),
    STATUS_MAPPING: (
        ("active", "ACTIVE"),
        ("trial", "TRIAL"),
        ("canceled", "CANCELED"),
        ("past_due", "PAST_DUE"),
    ),
    ISSUE_CATEGORIES: (
        ("missing_in_billing", "p1", "major_business_impact", "missing_in_billing"),
        ("missing_in_internal", "p1", "major_business_impact", "missing_in_internal"),
        ("status_mismatch", "p1", "major_business_impact", "mismatched_status"),
        (
            "timestamp_difference",
            "p1",
            "major_business_impact",
            "activation_speed__activation_timeliness",
        ),
        (
            "duplicate_in_billing",
            "p1",
            "major_business_impact",
            "duplicate_billing_record",
        ),
        (
            "duplicate_in_internal",
            "p2",
            "major_internal_impact",
            "duplicate_internal_record",
        ),
        ("null_values_in_internal", "p2", "minor_internal_impact", "-"),
        ("null_values_in_billing", "p2", "minor_business_impact", "-"),
        ("column_names_misaligned", "p2", "minor_business_impact", "-"),
        ("plan_values_misaligned", "p3", "minor_internal_impact", "-"),
        ("status_values_misaligned", "p3", "minor_internal_impact", "-"),
    ),
}


def build_default_lookup(spark: SparkSession, name: str) -> DataFrame:
    return create_literal_df(spark, DEFAULT_ENTRIES[name], SCHEMAS[name])


def read_lookup_csv(spark: SparkSession, lookup_dir: str, name: str) -> DataFrame:
    """Read ``<name>.csv`` as raw strings, in any column order. Nulls become empty strings."""
    folder = Folder(spark, lookup_dir)
    path = folder.child(f"{name}.csv")
    if not folder.exists(f"{name}.csv"):
        raise FileNotFoundError(path)
    columns = LOOKUP_COLUMNS[name]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if sorted(header) != sorted(columns):
        raise ValueError(f"{path} has the columns {header}, not {list(columns)}")
    df = (
        spark.read.options(mode="FAILFAST", **CSV_OPTIONS)
        .schema(build_string_schema(*header))
        .csv(path)
    )
    return df.select(*(coalesce(column, lit("")).alias(column) for column in columns))
