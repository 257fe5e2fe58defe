"""The distribution of the delay from payment to activation, as evidence for the tolerance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from twinledger.functions.columns import collection_literal
from twinledger.functions.times import MICROS_PER_SECOND
from twinledger.operators.frames import create_literal_df
from twinledger.operators.ordered import SplitWindow, sum_before
from twinledger.operators.reconcile import is_timed
from twinledger.operators.skew import broadcast_if_small
from twinledger.operators.vocabulary import Vocabulary
from twinledger.sources.scratch import materialize

# Delays are split at this base before squaring, so that sums of squares fit a decimal exactly.
_BASE = 10**9


def build_delay_histogram(users: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The timed ``users`` per ``plan_group`` and signed ``delay_us``, stored for reuse."""
    return materialize(
        vocabulary.group_plan(users.filter(is_timed()))
        .groupBy("plan_group", col("start_date_diff_us").alias("delay_us"))
        .agg(F.count("*").alias("users"))
    )


def compute_exact_percentiles(
    histogram: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Nearest-rank percentiles per plan group, without sorting any group in one task."""
    window = SplitWindow(histogram, ["plan_group"], ["delay_us"])
    sizes = histogram.groupBy("plan_group").agg(F.sum("users").alias("user_count"))
    counted = window.scan(histogram, quicker=sum_before("users"))
    ranked = counted.join(broadcast_if_small(sizes), "plan_group")
    reached = (col("quicker") + col("users")) * 100
    return ranked.groupBy("plan_group", "user_count").agg(
        F.min("delay_us").alias("min_us"),
        *(
            F.min(when(reached >= col("user_count") * percent, col("delay_us"))).alias(
                f"p{percent}_us"
            )
            for percent in percents
        ),
        F.max("delay_us").alias("max_us"),
    )


@dataclass(frozen=True)
class _Moments:
    """Exact sums over the delays from ``least`` to ``greatest``."""

    users: int
    total: int
    squares: int
    least: int
    greatest: int

    @property
    def spread(self) -> int:
        """The variance times the squared number of users, which is a whole number."""
        return self.users * self.squares - self.total**2

    def clipped_range(self, deviations: int) -> tuple[int, int] | None:
        """The delays within ``deviations`` of the mean, or None if that is all of them."""
        reach = isqrt(deviations**2 * self.spread)
        low = max(self.least, -((reach - self.total) // self.users))
        high = min(self.greatest, (self.total + reach) // self.users)
        return None if (low, high) == (self.least, self.greatest) else (low, high)


def clip_outliers(
    histogram: DataFrame, deviations: int = 3, max_passes: int = 25
) -> DataFrame:
    """Each plan group's mean and deviation after repeatedly dropping the delays far from the mean.

    What is kept is always a range of delays, so a pass is one aggregate that returns a row per
    group. Whole-number arithmetic decides delays that lie exactly on a border.
    """
    initial = _compute_moments(histogram)
    kept, passes = dict(initial), dict.fromkeys(initial, 0)
    for number in range(1, max_passes + 1):
        ranges = {
            group: moments.clipped_range(deviations) for group, moments in kept.items()
        }
        ranges = {group: bounds for group, bounds in ranges.items() if bounds}
        if not ranges:
            break
        kept |= _compute_moments(histogram.filter(_is_within_range(ranges)))
        passes |= dict.fromkeys(ranges, number)
    return create_literal_df(
        histogram.sparkSession,
        [
            (
                group,
                passes[group],
                moments.users,
                initial[group].users - moments.users,
                moments.total / (moments.users * MICROS_PER_SECOND),
                sqrt(moments.spread) / (moments.users * MICROS_PER_SECOND),
            )
            for group, moments in kept.items()
        ],
        "plan_group string, rounds int, kept_users bigint, dropped_users bigint, "
        "mean_seconds double, stddev_seconds double",
    )


def _is_within_range(ranges: dict[str, tuple[int, int]]) -> Column:
    # As one literal map, new ranges leave the generated code of the previous pass reusable.
    bounds = collection_literal(ranges, "map<string, array<bigint>>")[col("plan_group")]
    return col("delay_us").between(bounds[0], bounds[1])


def _compute_moments(histogram: DataFrame) -> dict[str, _Moments]:
    delay = col("delay_us")
    users = col("users").cast("decimal(18,0)")
    high = expr(f"delay_us div {_BASE}")
    low = delay % _BASE
    sums = histogram.groupBy("plan_group").agg(
        F.sum("users"),
        *(F.sum(users * term) for term in (delay, high * high, high * low, low * low)),
        F.min(delay),
        F.max(delay),
    )
    moments = {}
    for group, *values in sums.collect():
        count, total, highs, mixed, lows, least, greatest = map(int, values)
        squares = highs * _BASE**2 + 2 * mixed * _BASE + lows
        moments[group] = _Moments(count, total, squares, least, greatest)
    return moments
