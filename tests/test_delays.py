"""Compare sigma clipping and delay clustering with brute-force reference implementations."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.support import app_row, assert_same_rows, billing_row, run_sql, write_tables
from twinledger.definitions import Definitions
from twinledger.plans import timing

PAID_AT = datetime(2024, 3, 10, 9)
SECOND = 1_000_000


def write_delay_tables(data_dir, **delays_by_plan):
    """Write tables with one user per delay (in microseconds) and return the data directory."""
    app_rows = [
        app_row(
            f"{plan}{i}", plan=plan, last_updated=str(PAID_AT + timedelta(0, 0, delay))
        )
        for plan, delays in delays_by_plan.items()
        for i, delay in enumerate(delays)
    ]
    billing_rows = [billing_row(row["user_id"]) for row in app_rows]
    return write_tables(
        data_dir, internal_subscriptions=app_rows, billing_subscriptions=billing_rows
    )


def get_delays_by_group(data_dir):
    users_with_delay_sql = (
        f"({Definitions().sql('compared_users')}) WHERE delay_us IS NOT NULL"
    )
    _, rows = run_sql(
        data_dir, f"SELECT plan_group, delay_us FROM {users_with_delay_sql}"
    )
    groups = defaultdict(list)
    for group, delay in rows:
        groups[group].append(delay)
    return groups


def sigma_clip(delays):
    values, passes = [Fraction(delay, SECOND) for delay in delays], 0
    while True:
        mean = sum(values) / len(values)
        variance = sum((delay - mean) ** 2 for delay in values) / len(values)
        inliers = [delay for delay in values if (delay - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values) or passes == 25:
            return (
                passes,
                len(values),
                len(delays) - len(values),
                float(mean),
                math.sqrt(variance),
            )
        values, passes = inliers, passes + 1


def assert_clipped_baseline_matches(spark, data_dir):
    expected = [
        (group, *sigma_clip(delays))
        for group, delays in get_delays_by_group(data_dir).items()
    ]
    assert_same_rows(
        timing.compute_clipped_delay_baseline(spark, data_dir).collect(), expected
    )


def spread(values):
    return float(((values - values.mean()) ** 2).sum())


def min_within_band_sse(values, num_bands):
    """Return the minimum within-band sum of squared errors over all splits of sorted values."""
    sse = {
        (a, b): spread(values[a:b]) for b in range(len(values) + 1) for a in range(b)
    }
    min_sse = {0: 0.0}
    for _ in range(num_bands):
        min_sse = {
            end: min(
                total + sse[start, end]
                for start, total in min_sse.items()
                if start < end
            )
            for end in range(min(min_sse) + 1, len(values) + 1)
        }
    return min_sse[len(values)]


def assert_bands_near_optimal(spark, data_dir):
    delays = np.sort(
        [delay for group in get_delays_by_group(data_dir).values() for delay in group]
    )
    log_delays = np.sort(np.log1p(np.abs(delays) / SECOND))
    bands = sorted(timing.cluster_activation_delays(spark, data_dir).collect())
    assert [band.regime for band in bands] == [1, 2, 3, 4][: len(set(np.abs(delays)))]
    assert sum(band.user_count for band in bands) == len(delays)
    total_sse = 0.0
    for band in bands:
        members = np.abs(delays)[
            (band.min_us <= np.abs(delays)) & (np.abs(delays) <= band.max_us)
        ]
        assert (members.min(), members.max(), len(members)) == band[1:4]
        assert band.mean_log == pytest.approx(np.log1p(members / SECOND).mean())
        total_sse += spread(np.log1p(members / SECOND))
    assert total_sse <= 1.1 * min_within_band_sse(log_delays, len(bands)) + 1e-24


def test_clipping_at_sigma_boundary_and_iteration_limit(spark, tmp_path):
    data_dir = write_delay_tables(
        tmp_path,
        # The last value is exactly three standard deviations from the mean, so it is not clipped.
        TRIAL=[0] * 9 + [10 * SECOND],
        PRO_ANNUAL=[0, 1] * 20 + [3**power for power in range(3, 36)],
        PRO_MONTHLY=[-7] * 3,
        BASIC_MONTHLY=[SECOND // 3],
        unlisted=[-(10**15), *range(50), 2 * 10**17],
    )
    assert_clipped_baseline_matches(spark, data_dir)


def test_clipping_on_sample_adversarial_and_empty_tables(spark, on_all_tables):
    on_all_tables(lambda data_dir: assert_clipped_baseline_matches(spark, data_dir))


def test_bands_on_sample_adversarial_and_empty_tables(spark, on_all_tables):
    on_all_tables(
        lambda data_dir: assert_bands_near_optimal(spark, data_dir), sample="sf0.001"
    )


@pytest.mark.parametrize(
    "delays",
    [
        [5, -5, 5, 6],
        [3600 * SECOND + Random(seed).randrange(1000) for seed in range(60)],
        [0, 1, 2, 3, 50, 51, 10**17],
        [10**17 + offset for offset in range(5)],
    ],
    ids=["two values", "within a millisecond", "one far out", "equal logarithms"],
)
def test_bands_with_nearly_identical_delays(spark, tmp_path, delays):
    assert_bands_near_optimal(spark, write_delay_tables(tmp_path, TRIAL=delays))
