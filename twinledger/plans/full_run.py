"""Resumable end-to-end pipeline from CSV exports to the issue summary."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from hashlib import sha256
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from twinledger.model import (
    STANDARD_POLICY,
    STANDARD_TIMING,
    SYSTEMS,
    IssuePolicy,
    TimingRule,
)
from twinledger.operators.checks import run_checks
from twinledger.operators.crosschecks import run_cross_checks
from twinledger.operators.frames import union_by_name
from twinledger.operators.issue_reports import summarize
from twinledger.plans import ingestion, layers
from twinledger.plans.inputs import Inputs
from twinledger.sources.database import Transaction, Warehouse
from twinledger.sources.exports import PLAIN_CSV, ExportFormat
from twinledger.sources.folder import Folder
from twinledger.sources.loader import Loader
from twinledger.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

RAW_CHECKS = "raw_checks"
CROSS_CHECKS = "cross_checks"
ISSUE_SUMMARY = "issue_summary"

# Pipeline steps in execution order, mapped to their target databases.
STEPS = {
    "ingest": "raw",
    "lookups": "lookups",
    "raw_checks": "audit",
    "staging": "staging",
    "cross_checks": "audit",
    "reconcile": "core",
    "issues": "core",
    "summary": "core",
}


@dataclass(frozen=True)
class FullRun:
    """A pipeline run over a directory of exports. Failed checks are recorded but do not stop it.

    Without ``lookup_dir``, existing lookups are kept, or the defaults are loaded if none exist. A
    missing sheet is treated as empty. With ``strict``, unparseable timestamps fail the staging step.
    """

    warehouse: Warehouse
    export_dir: str
    lookup_dir: str | None = None
    export_format: ExportFormat = PLAIN_CSV
    policy: IssuePolicy = STANDARD_POLICY
    timing: TimingRule = STANDARD_TIMING
    strict: bool = False

    def run(self, restart: bool = False) -> DataFrame:
        """Run all steps and return :meth:`report`.

        Each step commits its tables together with a run marker. Unless ``restart`` is set, an
        interrupted run resumes after its last completed step, provided the settings and the input
        files' names, sizes and modification times are unchanged.
        """
        markers = [
            self.warehouse.database(layer).progress(step)
            for step, layer in STEPS.items()
        ]
        marker = markers[0]
        num_completed = len(
            list(takewhile(lambda step_marker: step_marker == marker, markers))
        )
        if (
            restart
            or num_completed == len(STEPS)
            or not marker
            or marker["settings"] != self._settings()
        ):
            marker, num_completed = self._new_mark(), 0
        else:
            log.info(
                "resuming run %s after %d finished steps", marker["run"], num_completed
            )
        for step in list(STEPS)[num_completed:]:
            self._publish(step, marker)
        return self.report()

    def run_step(self, step: str) -> None:
        """Run one of :data:`STEPS` against the stored output of the upstream steps."""
        self._publish(step, self._new_mark())

    def report(self) -> DataFrame:
        """Return row counts per layer, check failure counts and user counts per issue."""
        raw, staging, audit, core = (
            self.warehouse.database(layer).snapshot()
            for layer in ("raw", "staging", "audit", "core")
        )

        def select_metrics(
            layer: str, df: DataFrame, *name_and_value: str | Column
        ) -> DataFrame:
            return df.select(lit(layer), *name_and_value).toDF("layer", "name", "value")

        def count_rows(layer: str, name: str, df: DataFrame) -> DataFrame:
            return select_metrics(layer, df, lit(name), count("*"))

        exports = [system.export for system in SYSTEMS]
        return union_by_name(
            [
                *(count_rows("raw", table, raw.read(table)) for table in exports),
                count_rows(
                    RAW_CHECKS,
                    "failed_checks",
                    audit.read(RAW_CHECKS).filter(~col("passed")),
                ),
                *(
                    count_rows("staging", f"stage_{table}", staging.read(table))
                    for table in exports
                ),
                select_metrics(
                    CROSS_CHECKS, audit.read(CROSS_CHECKS), "check_name", "failures"
                ),
                count_rows(
                    "core", "reconcile_subscriptions", core.read(layers.RECONCILED)
                ),
                count_rows(
                    "core", "categorize_user_issues", core.read(layers.USER_ISSUES)
                ),
                select_metrics(
                    "summary", core.read(ISSUE_SUMMARY), "dq_issue", "user_count"
                ),
            ]
        )

    def _publish(self, step: str, marker: dict[str, str]) -> None:
        log.info("run %s: %s", marker["run"], step)
        with scratch_scope(), self.warehouse.database(
            STEPS[step]
        ).transaction() as transaction:
            getattr(self, f"_{step}")(transaction)
            transaction.record(step, marker)

    def _new_mark(self) -> dict[str, str]:
        return {"run": uuid4().hex, "settings": self._settings()}

    def _settings(self) -> str:
        folders = [folder for folder in (self.export_dir, self.lookup_dir) if folder]
        files = [Folder(self.warehouse.spark, folder).files() for folder in folders]
        serialized = repr(
            (folders, files, self.export_format, self.policy, self.timing)
        )
        return sha256(serialized.encode()).hexdigest()

    def _inputs(self) -> Inputs:
        return Inputs(self.warehouse.spark, self.warehouse.path)

    def _ingest(self, transaction: Transaction) -> None:
        loader = Loader(self.export_dir, self.export_format)
        tables = ingestion.subscription_tables()
        loader.load(transaction, tables, replacing=True, absent_as_empty=True)

    def _lookups(self, transaction: Transaction) -> None:
        if self.lookup_dir or not transaction.tables:
            ingestion.write_lookups(self.warehouse.spark, self.lookup_dir, transaction)

    def _raw_checks(self, transaction: Transaction) -> None:
        tables = {system.export: df for system, df in self._inputs().exports.items()}
        transaction.replace(RAW_CHECKS, run_checks(tables))

    def _staging(self, transaction: Transaction) -> None:
        layers.write_staging_tables(transaction, self._inputs(), self.strict)

    def _cross_checks(self, transaction: Transaction) -> None:
        comparison_df = layers.compare_staged(self.warehouse.staging, self.timing)
        transaction.replace(CROSS_CHECKS, run_cross_checks(comparison_df))

    def _reconcile(self, transaction: Transaction) -> None:
        layers.write_reconciled(transaction, self.warehouse.staging, self.timing)

    def _issues(self, transaction: Transaction) -> None:
        layers.write_issues(transaction, self._inputs(), self.policy)

    def _summary(self, transaction: Transaction) -> None:
        transaction.replace(
            ISSUE_SUMMARY, summarize(transaction.read(layers.USER_ISSUES))
        )
