"""Tests for skew handling: partition balance, parity with native operators, and plan efficiency."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.support import assert_same_rows, get_physical_plan, session_settings
from twinledger.functions.times import timestamp_literal
from twinledger.operators import ordered, skew
from twinledger.plans import issues, layers, reconciliation, validation
from twinledger.sources.database import Transaction

NUM_ROWS = 30_000
# Disable auto-broadcast and partition coalescing, which would hide skew in small test tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key and the null key each have a third of the rows."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 2000).cast("string")
    )
    value = when(row_id % 7 == 0, F.hash(row_id) % 1000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {"key": key, "value": value}
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_split_join_matches_native_join(spark, skewed, how):
    keys = [None, "hot", "absent", *map(str, range(1000))]
    lookup_df = spark.createDataFrame(
        [(key, f"of {key}") for key in keys], "key string, mark string"
    )
    joined_df = skew.split_join(skewed, lookup_df, "key", how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_join_matches_native_join_and_balances_partitions(spark, skewed, how):
    keys = [None, "hot", "absent", *map(str, range(1000))]
    lookup_df = spark.createDataFrame(
        [(key, f"of {key}") for key in keys], "key string, mark string"
    )
    joined_df = skew.salted_join(skewed.select("key"), lookup_df, "key", how)
    assert_same_rows(
        joined_df.collect(), skewed.select("key").join(lookup_df, "key", how).collect()
    )
    assert max_partition_fraction(joined_df) < 0.2


def test_split_join_distributes_identical_rows_across_partitions(skewed):
    keys_df = skewed.select("key")
    counts_df = keys_df.groupBy("key").agg(count("*").alias("size"))
    assert set(skew.hot_keys(keys_df, "key")) == {"hot", None}
    assert max_partition_fraction(keys_df.join(counts_df, "key", "full")) > 0.33
    assert (
        max_partition_fraction(skew.split_join(keys_df, counts_df, "key", "full")) < 0.1
    )


def test_split_window_matches_native_window_and_balances_partitions(skewed):
    result_df = ordered.SplitWindow(skewed, ["key"], ["id"]).scan(
        skewed,
        prior=ordered.previous_non_null("value"),
        coming=ordered.next_non_null("value"),
        best=ordered.max_before("value"),
        total=ordered.sum_before("value"),
    )
    preceding_window, following_window = (
        Window.partitionBy("key")
        .orderBy(order("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc, desc)
    )
    expected_df = skewed.select(
        "*",
        last("value", ignorenulls=True).over(preceding_window),
        last("value", ignorenulls=True).over(following_window),
        F.max("value").over(preceding_window),
        coalesce(F.sum("value").over(preceding_window), lit(0)),
    )
    assert_same_rows(result_df.drop(ordered.SLICE).collect(), expected_df.collect())
    assert max_partition_fraction(result_df.filter(F.abs("total") >= 0)) < 0.2


def test_split_window_distributes_rows_with_same_key_and_timestamp(skewed):
    same_timestamp_df = skewed.withColumn(
        "at", timestamp_literal("2025-07-10 12:00:00.000123")
    )
    window = ordered.SplitWindow(same_timestamp_df, ["key"], ["at", "id"])
    result_df = window.scan(same_timestamp_df, total=ordered.sum_before("id"))
    assert max_partition_fraction(result_df.filter("total >= 0")) < 0.2


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_applies_partial_limit_before_final_shuffle(
    skewed, limit, monkeypatch
):
    monkeypatch.setattr(skew, "_SHARDS_PER_TASK", 3)
    top_df = skew.top_n_per_group(skewed, "key", [desc("id")], limit, "rank")
    hot_key_rows = top_df.filter("key = 'hot'").select("rank", "id").collect()
    assert_same_rows(
        hot_key_rows, [(rank, NUM_ROWS - 3 * rank) for rank in range(1, limit + 1)]
    )
    assert re.search(
        r"WindowGroupLimit.*Partial|pmod\(xxhash64", get_physical_plan(top_df)
    )


def test_fits_broadcast_checks_byte_size_not_row_count(spark):
    small_df = spark.range(10)
    assert skew.fits_broadcast(small_df)
    assert not skew.fits_broadcast(small_df.withColumn("text", repeat(lit("x"), 10**6)))


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reconciliation.reconcile_one_row_per_user, 2),
        (validation.check_subscriber_existence, 1),
        (issues.dq_issue_summary, 1),
        (issues.issues_per_user, 1),
        (issues.issue_category_totals, 1),
        (issues.top_risk_users, 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_reports_scan_each_export_once_and_shuffle_only_aggregates(
    spark, samples, job, shuffles
):
    plan = get_physical_plan(job(spark, str(samples / "sf0.001")))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(user_id.*\n(.*)", plan)
    assert plan.count("FileScan") == 2 and "Python" not in plan
    assert len(shuffle_inputs) == shuffles and all(
        "partial_" in node for node in shuffle_inputs
    )


@pytest.mark.usefixtures("small_hot_keys")
def test_status_check_scans_each_export_once_and_prunes_columns(spark, samples):
    plan = get_physical_plan(
        validation.check_status_agreement(spark, str(samples / "sf0.001"))
    )
    assert "_salt" in plan and plan.count("FileScan") == 2
    assert "current_period" not in plan and "plan_name" not in plan


@pytest.mark.usefixtures("small_hot_keys")
def test_each_layer_scans_inputs_once_without_sampling(spark, samples, monkeypatch):
    plans, original_replace = {}, Transaction.replace

    def capture_plan_and_replace(self, name, df, **write_options):
        plans[name] = get_physical_plan(df)
        return original_replace(self, name, df, **write_options)

    monkeypatch.setattr(Transaction, "replace", capture_plan_and_replace)
    monkeypatch.delattr(skew, "hot_keys")
    layers.categorize_user_issues(spark, str(samples / "sf0.001"))
    node_counts = {
        name: tuple(map(plans[name].count, ("FileScan", "Exchange"))) for name in plans
    }
    assert node_counts == {
        "internal_subscriptions": (1, 1),
        "billing_subscriptions": (2, 2),
        layers.RECONCILED: (2, 2),
        layers.USER_ISSUES: (3, 1),
        layers.USER_ISSUES_CSV: (1, 0),
    }
