"""Input DataFrames shared across jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from twinledger.model import STANDARD_POLICY, STANDARD_TIMING, IssuePolicy, TimingRule
from twinledger.operators import crosschecks, issues, reconcile, staging
from twinledger.sources.dataset import Dataset
from twinledger.sources.schemas import ISSUE_CATEGORIES


class Inputs(Dataset):
    """A data directory's tables, plus unmaterialized staged and compared views of its exports."""

    def staged_internal(self) -> DataFrame:
        return staging.stage_internal(self.internal, self.vocabulary)

    def compared_rows(self, timing: TimingRule = STANDARD_TIMING) -> DataFrame:
        """Return one row per billing row or unmatched internal user, with no billing duplicate flag."""
        billing_df = staging.standardize_billing(self.billing, self.vocabulary)
        return reconcile.compare_rows(self.staged_internal(), billing_df, timing)

    def compared_users(self, timing: TimingRule = STANDARD_TIMING) -> DataFrame:
        """Return one comparison row per non-null ID, shuffling each export only once."""
        return reconcile.compare_export_users(
            self.internal, self.billing, self.vocabulary, timing
        )

    def unmatched_ids(self) -> DataFrame:
        ids = (df.select(system.id) for system, df in self.exports.items())
        return crosschecks.unmatched_ids(*ids)

    def evidence(self) -> DataFrame:
        return issues.aggregate_evidence(self.exports, self.vocabulary)

    def findings(
        self,
        policy: IssuePolicy = STANDARD_POLICY,
        timing: TimingRule = STANDARD_TIMING,
    ) -> DataFrame:
        """Return one row per user, with a boolean flag column for each issue."""
        return self.evidence().select(
            "user_id", *issues.build_flag_columns(issues.all_rules(policy, timing))
        )

    def raw_findings(self) -> DataFrame:
        """Return :meth:`findings` for only the issues not detectable from the reconciled table."""
        return self.evidence().select(
            "user_id", *issues.build_flag_columns(issues.raw_rules())
        )

    @cached_property
    def severities(self) -> issues.Severities:
        return issues.read_severities(self.table(ISSUE_CATEGORIES))
