"""Check that every job with a SQL definition returns the same rows as that query."""

import pytest

from tests.support import assert_matches_sql
from twinledger.definitions import Definitions
from twinledger.jobs import discover_jobs
from twinledger.operators import vocabulary

JOBS = discover_jobs()
DEFINITIONS = Definitions()


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("name", [name for name in JOBS if name in DEFINITIONS])
def test_job_matches_sql_definition(spark, on_all_tables, name):
    def assert_job_matches(data_dir):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, DEFINITIONS.sql(name))

    on_all_tables(assert_job_matches)


@pytest.mark.parametrize(
    "name",
    ["top_risk_users", "suggest_vocabulary_mappings", "stream_stage_billing_changes"],
)
def test_job_matches_sql_when_lookups_exceed_inline_limit(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_ENTRIES", 2)
    assert_matches_sql(
        JOBS[name](spark, hostile_dir), hostile_dir, DEFINITIONS.sql(name)
    )
