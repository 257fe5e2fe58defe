"""Reports on users' data quality issues. They read the raw tables directly and write no tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from twinledger.model import (
    INVERTED_STATUS_POLICY,
    STANDARD_POLICY,
    STANDARD_TIMING,
    IssuePolicy,
    TimingRule,
)
from twinledger.operators import changes, issue_reports, issues
from twinledger.plans.inputs import Inputs
from twinledger.plans.layers import ISSUE_COLUMNS
from twinledger.sources.schemas import ISSUE_CATEGORIES


def dq_issue_summary(
    spark: SparkSession,
    data_dir: str,
    policy: IssuePolicy = STANDARD_POLICY,
    timing: TimingRule = STANDARD_TIMING,
) -> DataFrame:
    """Build the main summary report: user counts by issue, severity and risk level."""
    inputs = Inputs(spark, data_dir)
    counts_df = issue_reports.count_issues(
        inputs.findings(policy, timing), inputs.severities
    )
    return issue_reports.with_report_order(counts_df)


def dq_issue_summary_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the issue counts under the standard, inverted-status and tolerance-only rules."""
    inputs = Inputs(spark, data_dir)
    return issue_reports.count_issues_by_policy(
        inputs.evidence(), inputs.table(ISSUE_CATEGORIES)
    )


def legacy_user_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's issues under the inverted status rule, to reconcile with legacy reports."""
    inputs = Inputs(spark, data_dir)
    issues_df = issues.unpivot_issues(inputs.findings(INVERTED_STATUS_POLICY))
    return issues.categorize(issues_df, inputs.severities).select(*ISSUE_COLUMNS)


def raw_value_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues masked by staging: missing end dates and inconsistent spellings."""
    inputs = Inputs(spark, data_dir)
    issues_df = issues.unpivot_issues(inputs.raw_findings())
    return issues.categorize(issues_df, inputs.severities).select(*ISSUE_COLUMNS)


def issues_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issues into one row per user and flag users with multiple critical issues."""
    inputs = Inputs(spark, data_dir)
    return issue_reports.summarize_user_issues(inputs.findings(), inputs.severities)


def issue_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issue occurrences and affected users per severity category."""
    inputs = Inputs(spark, data_dir)
    return issue_reports.compute_category_totals(inputs.findings(), inputs.severities)


def issue_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often issues co-occur for the same user."""
    inputs = Inputs(spark, data_dir)
    return issue_reports.compute_cooccurrence(inputs.findings(), inputs.severities)


def top_risk_users(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the highest-risk users on each plan for support staff to review."""
    inputs = Inputs(spark, data_dir)
    users_df = inputs.vocabulary.group_plan(inputs.evidence())
    findings_df = users_df.select(
        "user_id", "plan_group", *issues.build_flag_columns(issues.all_rules())
    )
    return issue_reports.rank_users_by_risk(findings_df, inputs.severities, limit)


def issue_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify issues as new, resolved or still open after applying the feeds to the exports."""
    inputs = Inputs(spark, data_dir)
    has_rows = col("internal_rows") + col("billing_rows") > 0
    issue_flags = when(has_rows, struct(*issues.build_flag_columns(issues.all_rules())))
    baseline_df = (
        inputs.evidence()
        .filter(col("user_id").isNotNull())
        .withColumn("earlier", issue_flags)
    )
    latest_changes = {
        system: changes.get_latest_changes(df, system)
        for system, df in inputs.feeds.items()
    }
    runs_df = issues.replace_evidence(
        baseline_df, latest_changes, inputs.vocabulary
    ).withColumn("later", issue_flags)
    categorized_df = issues.categorize(
        issue_reports.classify_issue_changes(runs_df), inputs.severities
    )
    return categorized_df.select("user_id", "dq_issue", "category", "change")
