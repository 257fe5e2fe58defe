"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from twinledger.model import BILLING, INTERNAL

EXPORT_FILES = "export_files"
EXPORT_LINES = "export_lines"
MATCH_REVIEWS = "match_reviews"
PLAN_MAPPING = "plan_mapping"
STATUS_MAPPING = "status_mapping"
ISSUE_CATEGORIES = "user_dq_issue_category"

# The first column of each lookup is its key.
LOOKUP_COLUMNS = {
    PLAN_MAPPING: ("billing_plan", "internal_plan"),
    STATUS_MAPPING: ("original_status", "mapped_status"),
    ISSUE_CATEGORIES: (
        "dq_issue",
        "category",
        "dq_issue_risk_level",
        "associated_columns",
    ),
}


def build_string_schema(*columns: str) -> str:
    return ", ".join(f"{column} string" for column in columns)


def _build_feed_schema(*columns: str) -> str:
    return (
        f"change_id bigint, {build_string_schema(*columns)}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz, is_deleted boolean"
    )


SCHEMAS = {
    INTERNAL.export: build_string_schema(*INTERNAL.columns),
    BILLING.export: build_string_schema(*BILLING.columns),
    INTERNAL.feed: _build_feed_schema(*INTERNAL.columns, "channel", "note"),
    BILLING.feed: _build_feed_schema(*BILLING.columns),
    EXPORT_FILES: (
        "file_id bigint, sheet_name string, exported_at timestamp_ntz, header_text string"
    ),
    EXPORT_LINES: "line_id bigint, file_id bigint, line_text string",
    MATCH_REVIEWS: "review_id bigint, user_id string, customer_id string, same_subscriber boolean",
    **{name: build_string_schema(*columns) for name, columns in LOOKUP_COLUMNS.items()},
}
