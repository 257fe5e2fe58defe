"""Check sketch and sample estimates against exact results, within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.hostile import generate_adversarial_tables
from tests.support import assert_same_rows, run_sql, write_tables
from twinledger.definitions import Definitions
from twinledger.model import BILLING, SYSTEMS
from twinledger.operators import sketches
from twinledger.plans import estimates

DEFINITIONS = Definitions()


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request, samples, hostile_dir, empty_dir):
    data_dirs = {
        "sample": str(samples / "sf0.1"),
        "hostile": hostile_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def query_exact_values(data_dir, definition, columns="*"):
    return run_sql(data_dir, f"SELECT {columns} FROM ({DEFINITIONS.sql(definition)})")[
        1
    ]


def count_ids(data_dir):
    counts = {}
    for system in SYSTEMS:
        for table in (system.export, system.feed):
            _, rows = run_sql(data_dir, f"SELECT {system.id} FROM {table}")
            counts[table] = Counter(user for (user,) in rows if user is not None)
    return counts


def test_subscriber_overlap_within_error_bounds(spark, data_dir):
    ids = {table: set(counts) for table, counts in count_ids(data_dir).items()}
    rows = estimates.approx_subscriber_overlap(spark, data_dir).collect()
    assert (
        len({(row.table_a, row.table_b) for row in rows if row.table_a < row.table_b})
        == 6
    )
    for row in rows:
        a, b = ids[row.table_a], ids[row.table_b]
        cardinalities = (row.a_users, row.b_users, row.union_users)
        assert cardinalities == pytest.approx(
            (len(a), len(b), len(a | b)), rel=0.03, abs=5
        )
        assert abs(row.shared_users - len(a & b)) <= max(0.06 * len(a | b), 10)


def test_lag_quantiles_within_rank_error(spark, data_dir):
    lags = defaultdict(list)
    columns = "source, changed_at::DATE, epoch_us(received_at) - epoch_us(changed_at)"
    for source, day, lag in sorted(query_exact_values(data_dir, "changes", columns)):
        lags[source, day].append(lag)
    rows = estimates.approx_sync_lag_quantiles(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in rows), ((*key, len(lags[key])) for key in lags)
    )
    for row in rows:
        group_lags = lags[row[:2]]
        tolerance = 0.005 * row.changes + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            first = bisect_left(group_lags, estimate) + 1
            last = bisect_right(group_lags, estimate)
            assert (
                first <= last
                and first - tolerance <= quantile * row.changes <= last + tolerance
            )


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    expected = []
    for table, counts in count_ids(data_dir).items():
        total = counts.total()
        expected += [
            (table, *entry, total)
            for entry in counts.items()
            if entry[1] * 200 >= total
        ]
    assert_same_rows(estimates.approx_heavy_ids(spark, data_dir).collect(), expected)


def test_bloom_screen_reports_only_missing_ids_with_high_recall(spark, data_dir):
    missing = {
        row
        for row in query_exact_values(data_dir, "check_subscriber_existence")
        if row[1] is not None
    }
    detected = Counter(
        map(tuple, estimates.approx_missing_screen(spark, data_dir).collect())
    )
    assert detected <= Counter(missing)
    undetected_counts = Counter(status for status, _ in missing - set(detected))
    for status, count in Counter(status for status, _ in missing).items():
        assert undetected_counts[status] <= max(0.02 * count, 5)


def test_stored_bloom_filters_find_new_ids_with_or_without_broadcast(
    spark, hostile_dir, warehouse
):
    estimates.approx_missing_screen(spark, hostile_dir, warehouse.path)
    filters = warehouse.database(estimates.ID_FILTERS)
    df = spark.createDataFrame(
        [("GUEST",), ("newcomer",), ("newcomer",), (None,)], ["user_id"]
    )
    bloom_df = filters.read(BILLING.export)
    num_words = filters.progress(BILLING.export)["words"]
    assert estimates.find_ids_absent_from_export(df, filters, BILLING).collect() == [
        ("newcomer",)
    ]
    assert sketches.find_absent_ids(
        df, bloom_df, num_words, max_broadcast=0
    ).collect() == [("newcomer",)]


def test_audit_sample_is_uniform_and_weighted_per_class(spark, data_dir):
    users_by_class = defaultdict(list)
    for user, classification, _ in sorted(
        query_exact_values(data_dir, "classify_users")
    ):
        users_by_class[classification].append(user)
    rows = estimates.audit_sample_by_class(spark, data_dir).collect()
    assert len(rows) == sum(min(len(users), 200) for users in users_by_class.values())
    for classification, users in users_by_class.items():
        sample_size = min(len(users), 200)
        expected_stratum = (classification, len(users), len(users) / sample_size)
        sampled_ids = {row.user_id for row in rows if row[1:] == expected_stratum}
        assert len(sampled_ids) == sample_size and sampled_ids <= set(users)
        if len(users) >= 400:
            assert (
                0.3
                <= len(sampled_ids & set(users[: len(users) // 2])) / sample_size
                <= 0.7
            )


def test_sampled_class_shares_within_error_bounds(spark, data_dir):
    counts = Counter(
        classification
        for _, classification, _ in query_exact_values(data_dir, "classify_users")
    )
    rows = estimates.sampled_class_shares(spark, data_dir).collect()
    sample_size = sum(row.sampled_users for row in rows)
    assert (
        len(rows) == 5
        and abs(sample_size - counts.total() / 10)
        <= 1.5 * math.sqrt(counts.total()) + 1
    )
    for row in rows:
        assert row.sample_size == sample_size and (row.estimated_share is None) == (
            sample_size == 0
        )
        if sample_size:
            share = counts[row.classification] / counts.total()
            tolerance = (
                5 * math.sqrt(share * (1 - share) / sample_size) + 3 / sample_size
            )
            assert abs(row.estimated_share - share) <= tolerance


def test_samples_do_not_depend_on_row_order(spark, tmp_path, hostile_dir):
    reversed_tables = {
        name: rows[::-1] for name, rows in generate_adversarial_tables().items()
    }
    data_dirs = (hostile_dir, write_tables(tmp_path, **reversed_tables))
    for job, size in (
        (estimates.audit_sample_by_class, 5),
        (estimates.sampled_class_shares, 0.5),
    ):
        assert_same_rows(
            *(job(spark, input_dir, size).collect() for input_dir in data_dirs)
        )
