"""Detect data quality issues for each user and assign a severity to them.

*Issue flags* have one row per ``user_id`` and a boolean column per issue. *Issues* have one row per
user and detected ``dq_issue``. In both formats, all null ids are grouped as one user.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    struct,
    when,
)

from twinledger.functions.columns import collection_literal, is_true, labels_where
from twinledger.functions.times import local_date, seconds
from twinledger.model import (
    BILLING,
    INTERNAL,
    STANDARD_POLICY,
    STANDARD_TIMING,
    IssuePolicy,
    System,
    TimingRule,
)
from twinledger.operators import staging
from twinledger.operators.frames import union_by_name
from twinledger.operators.reconcile import (
    activation_time,
    is_late,
    is_mismatched,
    is_prompt,
)
from twinledger.operators.vocabulary import Vocabulary

# Every issue that a rule below can raise.
ISSUES = (
    "missing_in_billing",
    "missing_in_internal",
    "duplicate_in_billing",
    "duplicate_in_internal",
    "status_mismatch",
    "timestamp_difference",
    "null_values_in_internal",
    "null_values_in_billing",
    "plan_values_misaligned",
    "status_values_misaligned",
)

# Per-user aggregates over raw rows, used by the rules: name -> (SQL aggregate, SQL input).
_EVIDENCE_AGGREGATES = {
    INTERNAL: {
        "internal_rows": ("count", "1"),
        "kept": ("max", "precedence"),
        "lacks_end": ("bool_or", "end_date IS NULL"),
    },
    BILLING: {
        "billing_rows": ("count", "1"),
        "mapped_rows": ("count", "if(status IS NULL, NULL, 1)"),
        "timed_rows": ("count", "if(payment IS NULL, NULL, 1)"),
        "latest_period": ("max", "recency"),
        "lacks_cancellation": ("bool_or", "canceled_at IS NULL"),
        **{
            f"{prefix}_{column}": (agg_func, column)
            for column in ("plan_name", "spelt_status", "status", "payment")
            for prefix, agg_func in (("least", "min"), ("greatest", "max"))
        },
    },
}


class Severity(NamedTuple):
    category: str
    dq_issue_risk_level: str


Severities = Mapping[str, Severity]


def read_severities(lookup_df: DataFrame) -> Severities:
    """Read the severities of :data:`ISSUES`. Issues missing from the lookup are not reported."""
    known_df = lookup_df.filter(col("dq_issue").isin(*ISSUES)).select(
        "dq_issue", *Severity._fields
    )
    return {
        issue: Severity(*severity) for issue, *severity in sorted(known_df.collect())
    }


def aggregate_evidence(
    exports: Mapping[System, DataFrame], vocabulary: Vocabulary, *flagged_dfs: DataFrame
) -> DataFrame:
    """Aggregate the inputs of the issue rules to one row per user in a single shuffle.

    Each rule checks whether *any* billing row differs from the user's latest internal row. This
    holds exactly when the minimum or maximum differs, so billing rows are aggregated instead of
    joined, however many a customer has. Rows in ``flagged_dfs`` go through the same shuffle, and
    a user gets every issue flagged on any of their rows.
    """
    aggregates = _EVIDENCE_AGGREGATES[INTERNAL] | _EVIDENCE_AGGREGATES[BILLING]
    evidence_dfs = [
        _build_row_evidence(df, system, vocabulary) for system, df in exports.items()
    ]
    combined_df = union_by_name([*evidence_dfs, *flagged_dfs])
    users_df = combined_df.groupBy("user_id").agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in aggregates.items()
        ),
        *(
            bool_or(issue).alias(issue)
            for issue in ISSUES
            if issue in combined_df.columns
        ),
        # Only standardized statuses are collected, so the set is no larger than the lookup.
        collect_set("least_status").alias("billing_statuses"),
    )
    return _with_latest_internal_row(users_df, vocabulary)


def replace_evidence(
    evidence_df: DataFrame,
    latest_changes: Mapping[System, DataFrame],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Replace each user's evidence for a system with their latest change in that system.

    Other columns pass through. The result supports every policy except the inverted status rule.
    """
    users_df = evidence_df.drop("billing_statuses")
    for system, changes_df in latest_changes.items():
        row_evidence_df = _build_row_evidence(
            changes_df, system, vocabulary, "is_deleted"
        )
        columns, change = _EVIDENCE_AGGREGATES[system], col("change")
        updates_df = row_evidence_df.select(
            "user_id", struct("is_deleted", *columns).alias("change")
        )
        updated_columns = {
            column: when(change.isNull(), col(column)).when(
                ~change.is_deleted, change[column]
            )
            for column in columns
        }
        users_df = (
            users_df.join(updates_df, "user_id", "full")
            .withColumns(updated_columns)
            .drop("change")
        )
    return _with_latest_internal_row(users_df.fillna(0), vocabulary)


def raw_rules() -> dict[str, Column]:
    """Return the rules for raw export values, as conditions on :func:`aggregate_evidence` output."""
    is_unpaired = ~_is_paired()
    return {
        "null_values_in_internal": col("lacks_end"),
        "null_values_in_billing": col("lacks_cancellation"),
        "plan_values_misaligned": is_unpaired
        | _any_differs("plan_name", col("kept.plan")),
        "status_values_misaligned": is_unpaired
        | _any_differs("spelt_status", col("kept.status")),
    }


def all_rules(
    policy: IssuePolicy = STANDARD_POLICY, timing: TimingRule = STANDARD_TIMING
) -> dict[str, Column]:
    """Return all issue rules, as conditions on :func:`aggregate_evidence` output."""
    has_id = col("user_id").isNotNull()
    return {
        "missing_in_billing": has_id & (col("billing_rows") == 0),
        "missing_in_internal": has_id & (col("internal_rows") == 0),
        "duplicate_in_billing": has_id & (col("billing_rows") > 1),
        "duplicate_in_internal": has_id & (col("internal_rows") > 1),
        "status_mismatch": _status_rule(policy),
        "timestamp_difference": _timing_rule(policy, timing),
        **raw_rules(),
    }


def build_flag_columns(rules: Mapping[str, Column]) -> list[Column]:
    """Build one boolean issue flag column per rule."""
    return [is_true(rule).alias(issue) for issue, rule in rules.items()]


def flag_row_issues(
    reconciled_df: DataFrame, policy: IssuePolicy = STANDARD_POLICY
) -> DataFrame:
    """Flag the issues on each reconciled row, except those in :func:`raw_rules`."""
    rules = {
        "missing_in_billing": col("missing_in_billing"),
        "missing_in_internal": col("missing_in_internal"),
        "duplicate_in_billing": col("duplicate_billing_record"),
        "duplicate_in_internal": col("duplicate_internal_record"),
        "status_mismatch": (
            ~is_mismatched() if policy.invert_status else is_mismatched()
        ),
        "timestamp_difference": is_late() if policy.tolerance_only else ~is_prompt(),
    }
    return reconciled_df.select("user_id", *build_flag_columns(rules))


def unpivot_issues(flags_df: DataFrame) -> DataFrame:
    """Unpivot the issue flags into a ``dq_issue`` column, with one row per true flag."""
    flag_columns = {issue: col(issue) for issue in ISSUES if issue in flags_df.columns}
    return (
        flags_df.withColumn("dq_issue", explode(labels_where(flag_columns)))
        .filter(col("dq_issue").isNotNull())
        .drop(*flag_columns)
    )


def categorize(issues_df: DataFrame, severities: Severities) -> DataFrame:
    """Add ``category`` and ``dq_issue_risk_level``, dropping issues that have no severity."""
    severity = collection_literal(severities, "map<string, array<string>>")[
        col("dq_issue")
    ]
    fields = {field: severity[index] for index, field in enumerate(Severity._fields)}
    return issues_df.filter(severity.isNotNull()).withColumns(fields)


def _build_row_evidence(
    df: DataFrame, system: System, vocabulary: Vocabulary, *passthrough_columns: str
) -> DataFrame:
    """Build the evidence columns for each raw row, as if it were the user's only row."""
    if system == INTERNAL:
        df = df.withColumn("precedence", staging.precedence())
    else:
        raw_status_df = df.withColumn("spelt_status", col("status"))
        df = staging.standardize_billing(raw_status_df, vocabulary).withColumns(
            {
                "payment": col("current_period_start_timestamp"),
                "recency": staging.recency(),
            }
        )
    input_exprs = [
        f"{expr} AS {name}" for name, (_, expr) in _EVIDENCE_AGGREGATES[system].items()
    ]
    return df.selectExpr("user_id", *input_exprs, *passthrough_columns)


def _with_latest_internal_row(users_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the latest internal row's staged ``status`` and ``activation``, and the user's ``plan``."""
    latest_df = users_df.withColumns(
        {name: col("kept")[name] for name in staging.PRECEDENCE_COLUMNS}
    )
    return staging.standardize_internal(latest_df, vocabulary).withColumns(
        {
            "activation": activation_time(),
            "plan": coalesce("plan", "latest_period.plan"),
        }
    )


def _is_paired() -> Column:
    return col("user_id").isNotNull() & (least("internal_rows", "billing_rows") > 0)


def _any_differs(column: str, value: Column) -> Column:
    return (col(f"least_{column}") != value) | (col(f"greatest_{column}") != value)


def _status_rule(policy: IssuePolicy) -> Column:
    if not policy.invert_status:
        return _is_paired() & _any_differs("status", col("status"))
    all_differ = (
        _is_paired()
        & (col("mapped_rows") == col("billing_rows"))
        & ~array_contains("billing_statuses", col("status"))
    )
    return ~is_true(all_differ)


def _timing_rule(policy: IssuePolicy, timing: TimingRule) -> Column:
    activation = col("activation")
    tolerance = seconds(timing.tolerance_seconds)
    first_payment = col("least_payment")
    last_payment = col("greatest_payment")
    if policy.tolerance_only:
        return _is_paired() & (
            (activation - first_payment > tolerance)
            | (last_payment - activation > tolerance)
        )
    offset_hours = timing.day_offset_hours
    all_on_time = (
        _is_paired()
        & (col("timed_rows") == col("billing_rows"))
        & (last_payment <= activation)
        & (activation - first_payment <= tolerance)
        & (
            local_date(first_payment, offset_hours)
            == local_date(activation, offset_hours)
        )
    )
    return ~is_true(all_on_time)
