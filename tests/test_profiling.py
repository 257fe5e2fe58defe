"""Tests that column profiles are exact and that each task processes a single column."""

import re

from tests.support import (
    app_row,
    assert_same_rows,
    billing_row,
    get_physical_plan,
    write_tables,
)
from twinledger.model import BILLING, INTERNAL
from twinledger.operators import profiling
from twinledger.plans import diagnosis


def test_each_column_is_scanned_once_and_aggregated_separately_without_sort(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        internal_subscriptions=[app_row("A")],
        billing_subscriptions=[billing_row("A")],
    )
    plan = get_physical_plan(diagnosis.profile_raw_columns(spark, data_dir))
    assert not re.search(r"\bSort \[", plan)
    columns = sorted([*INTERNAL.columns, *BILLING.columns])
    assert sorted(re.findall(r"ReadSchema: struct<(.*):string>", plan)) == columns
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(value#\d+, \d+\).*\n(.*)", plan
    )
    assert len(shuffle_inputs) == len(columns) and all(
        "partial_count" in node for node in shuffle_inputs
    )


def test_profiles_handle_ties_blanks_nulls_and_empty_tables(spark):
    values = [
        "b",
        "b",
        "a",
        "a",
        "A",
        "",
        "\u3000 ",
        "\U0001f600" * 3,
        None,
        None,
        None,
    ]
    df = spark.createDataFrame(
        [(value, None) for value in values], "count string, value string"
    )
    assert_same_rows(
        profiling.profile_columns({"full": df, "empty": df.limit(0)}).collect(),
        [
            ("full", "count", 11, 3, 2, 6, 0, 3, "a", 2),
            ("full", "value", 11, 11, 0, 0, None, None, None, 0),
            ("empty", "count", 0, 0, 0, 0, None, None, None, 0),
            ("empty", "value", 0, 0, 0, 0, None, None, None, 0),
        ],
    )
