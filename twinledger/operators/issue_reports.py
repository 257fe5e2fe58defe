"""Reports on the data quality findings from :mod:`.issues`.

The ten issue types allow 1,024 combinations. Totals first count users per combination, so
downstream steps run on a table of bounded size regardless of the number of users.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    asc,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from twinledger.functions.columns import (
    collection_literal,
    first_matching_label,
    is_true,
    percent,
    matching_labels,
)
from twinledger.model import POLICIES, IssuePolicy
from twinledger.operators.frames import aggregate_rows
from twinledger.operators.issues import (
    ISSUES,
    Severities,
    all_rules,
    categorize,
    unpivot_issues,
)
from twinledger.operators.skew import top_n_per_group

# Severity categories, most severe first.
CATEGORIES = ("p1", "p2", "p3")
_CATEGORY_COUNTS = tuple(f"{category}_count" for category in CATEGORIES)


def count_issues(findings: DataFrame, severities: Severities) -> DataFrame:
    """Return ``user_count`` and severity for each issue in ``severities`` that affects any user."""
    counts = aggregate_rows(
        findings,
        ({"dq_issue": issue, "user_count": count_if(issue)} for issue in ISSUES),
    )
    return categorize(counts.filter(col("user_count") > 0), severities)


def with_report_order(counts: DataFrame) -> DataFrame:
    """Number the rows from :func:`count_issues` by category, then by descending user count."""
    position = row_number().over(
        Window.orderBy("category", desc("user_count"), "dq_issue")
    )
    return counts.select(
        "category", "dq_issue", "dq_issue_risk_level", "user_count"
    ).withColumn("report_position", position)


def summarize(issues: DataFrame) -> DataFrame:
    """Build the :func:`with_report_order` report from a stored table of categorized issues."""
    grouped = issues.groupBy("category", "dq_issue", "dq_issue_risk_level")
    return with_report_order(grouped.agg(count("*").alias("user_count")))


def summarize_user_issues(findings: DataFrame, severities: Severities) -> DataFrame:
    """List each user's issues and count them by category, passing other columns through.

    Only includes issues in ``severities`` and users with a non-null id.
    """
    counts = {
        f"{category}_count": _count(
            issue
            for issue, severity in severities.items()
            if severity.category == category
        )
        for category in CATEGORIES
    }
    issue_categories = [
        when(col(issue), severity.category) for issue, severity in severities.items()
    ]
    summary_columns = {
        "issue_count": _count(severities),
        **counts,
        "worst_category": array_min(array(*issue_categories)).cast("string"),
        "several_p1": counts["p1_count"] >= 2,
    }
    return (
        findings.filter(col("user_id").isNotNull())
        # The explode blocks filter pushdown, which would evaluate every rule a second time.
        .withColumn("issues", explode(array(_listed(severities))))
        .filter(array_size("issues") > 0)
        .withColumns(summary_columns)
        .drop(*ISSUES)
    )


def compute_category_totals(findings: DataFrame, severities: Severities) -> DataFrame:
    """Count occurrences and affected users per category, with their share of all users with an id."""
    base_users = F.sum("identified").over(Window.partitionBy())
    combinations = _count_issue_combinations(findings).withColumns(
        {"base_users": base_users, "combination": struct(*ISSUES)}
    )
    return (
        categorize(unpivot_issues(combinations), severities)
        .groupBy("category", "combination", "users", "identified", "base_users")
        .agg(count("*").alias("issues"))
        .groupBy("category")
        .agg(
            F.sum(col("users") * col("issues")).alias("occurrences"),
            F.sum("identified").alias("user_count"),
            F.sum(when(col("issues") >= 2, col("identified")).otherwise(0)).alias(
                "multi_issue_users"
            ),
            percent(F.sum("identified"), F.max("base_users")).alias("share_pct"),
        )
    )


def count_issues_by_policy(
    evidence: DataFrame,
    categories: DataFrame,
    policies: Sequence[IssuePolicy] = POLICIES,
) -> DataFrame:
    """Count users per policy and issue in a single pass over ``evidence``.

    Reports every issue in the ``categories`` lookup table, including those with a zero count.
    """
    row_specs = [
        {"policy": policy.name, "dq_issue": issue, "user_count": count_if(rule)}
        for policy in policies
        for issue, rule in all_rules(policy).items()
    ]
    counts = aggregate_rows(evidence, row_specs)
    policy_names = lit([policy.name for policy in policies])
    return (
        categories.withColumn("policy", explode(policy_names))
        .join(counts, ["policy", "dq_issue"], "left")
        .fillna({"user_count": 0})
        .select("policy", "category", "dq_issue", "user_count")
    )


def compute_cooccurrence(findings: DataFrame, severities: Severities) -> DataFrame:
    """Compute the shared user count and Jaccard similarity per issue pair, ignoring null ids."""
    pairs = (
        _count_issue_combinations(findings.filter(col("user_id").isNotNull()))
        .withColumn("issue_a", explode(_listed(severities)))
        .withColumn("issue_b", explode(_listed(severities)))
        .groupBy("issue_a", "issue_b")
        .agg(F.sum("users").alias("both_users"))
    )
    # An issue's self-pair always has the highest count, so the max is that issue's user total.
    totals = {
        "a_users": F.max("both_users").over(Window.partitionBy("issue_a")),
        "b_users": F.max("both_users").over(Window.partitionBy("issue_b")),
    }
    union_size = col("a_users") + col("b_users") - col("both_users")
    return (
        pairs.withColumns(totals)
        .filter(col("issue_a") < col("issue_b"))
        .withColumn("jaccard", col("both_users") / union_size)
    )


def rank_users_by_risk(
    findings: DataFrame, severities: Severities, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` users with a P1 issue per ``plan_group``, ranked by severity."""
    severity_order = [*map(desc, _CATEGORY_COUNTS), asc("user_id")]
    users = summarize_user_issues(findings, severities).select(
        "plan_group", "user_id", *_CATEGORY_COUNTS
    )
    ranked = top_n_per_group(users, "plan_group", severity_order, limit, "risk_rank")
    critical = ranked.filter(col("p1_count") >= 1)
    return critical.select("plan_group", "risk_rank", "user_id", *_CATEGORY_COUNTS)


def classify_issue_changes(runs: DataFrame) -> DataFrame:
    """Classify issues as new, resolved or open by comparing the ``earlier`` and ``later`` runs."""
    issue_names = collection_literal(ISSUES, "array<string>")
    changes = []
    for issue in ISSUES:
        had_issue = is_true(col("earlier")[issue])
        has_issue = is_true(col("later")[issue])
        changes.append(
            first_matching_label(
                {"open": had_issue & has_issue, "resolved": had_issue, "new": has_issue}
            )
        )
    return (
        runs.select("user_id", posexplode(array(*changes)).alias("index", "change"))
        .filter(col("change").isNotNull())
        .select("user_id", get(issue_names, "index").alias("dq_issue"), "change")
    )


def _count_issue_combinations(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*ISSUES).agg(
        count("*").alias("users"), count("user_id").alias("identified")
    )


def _listed(severities: Severities) -> Column:
    return matching_labels({issue: col(issue) for issue in severities})


def _count(issues: Iterable[str]) -> Column:
    return sum((col(issue).cast("bigint") for issue in issues), lit(0).cast("bigint"))
