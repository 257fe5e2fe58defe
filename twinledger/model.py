"""Definitions of the two source systems and the rules used to reconcile their records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Both systems record timestamps in UTC+8 local time.
LOCAL_OFFSET_HOURS = 8
# Batch syncs and provider retries normally finish within two hours.
TOLERANCE_SECONDS = 7200
# A record rewritten within this window counts as a double write, not a new change.
DOUBLE_WRITE_SECONDS = 10

# Default export snapshot date and first date covered by the exports.
EXPORT_DATE = date(2025, 7, 1)
HISTORY_START = date(2024, 1, 1)

# Sentinels for open-ended subscriptions. The timestamp is local midnight on that date, in UTC.
OPEN_END_DATE = "9999-12-31"
OPEN_END_UTC = "9999-12-30 16:00:00"
# Placeholders in the reconciled table for values missing from a system.
NO_VALUE = "-"
NO_DATE = "0001-01-01"

# Standardized statuses referenced by the rules, and the unpaid plan.
ACTIVE = "ACTIVE"
TRIAL = "TRIAL"
CANCELED = "CANCELED"
TRIAL_PLAN = "TRIAL"


@dataclass(frozen=True)
class System:
    """Table names, column names and accepted values for a source system."""

    name: str
    export: str
    feed: str
    id: str
    plan: str
    start: str
    end: str
    event: str
    plans: tuple[str, ...]
    statuses: tuple[str, ...]

    @property
    def time_columns(self) -> tuple[str, ...]:
        return (self.start, self.end, self.event)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, self.plan, "status", *self.time_columns)


INTERNAL = System(
    name="internal",
    export="internal_subscriptions",
    feed="internal_changes",
    id="user_id",
    plan="plan",
    start="start_date",
    end="end_date",
    event="last_updated",
    plans=("PRO_ANNUAL", "PRO_MONTHLY", "TRIAL", "BASIC_MONTHLY"),
    statuses=("active", "trial", "canceled"),
)
BILLING = System(
    name="billing",
    export="billing_subscriptions",
    feed="billing_changes",
    id="customer_id",
    plan="plan_name",
    start="current_period_start",
    end="current_period_end",
    event="canceled_at",
    plans=("Pro Annual", "Pro Monthly", "Trial", "Basic Monthly"),
    statuses=("active", "past_due", "canceled"),
)
SYSTEMS = (INTERNAL, BILLING)

# Internal columns that hold subscription state, excluding the update timestamp.
STATE_COLUMNS = ("plan", "status", "start_date", "end_date")
# Sort key that determines the order in which change feed events are applied.
CHANGE_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class TimingRule:
    """Settings that determine whether an activation is timely relative to its payment.

    ``day_offset_hours`` is the time zone used for same-day comparisons, in hours east of UTC.
    """

    tolerance_seconds: int = TOLERANCE_SECONDS
    day_offset_hours: int = 0


@dataclass(frozen=True)
class IssuePolicy:
    """Rules for flagging reconciled rows with ``status_mismatch`` and ``timestamp_difference``.

    ``invert_status`` flags ``status_mismatch`` on rows whose statuses do *not* differ, to reproduce
    legacy reports that were counted that way. ``tolerance_only`` flags ``timestamp_difference``
    only outside the tolerance, instead of on every row that is not a timely same-day activation.
    """

    name: str
    invert_status: bool = False
    tolerance_only: bool = False


STANDARD_TIMING = TimingRule()
STANDARD_POLICY = IssuePolicy("standard")
INVERTED_STATUS_POLICY = IssuePolicy("inverted_status", invert_status=True)
OUTSIDE_TOLERANCE_POLICY = IssuePolicy("outside_tolerance", tolerance_only=True)
POLICIES = (STANDARD_POLICY, INVERTED_STATUS_POLICY, OUTSIDE_TOLERANCE_POLICY)
