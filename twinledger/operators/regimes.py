"""Cluster activation delays into regimes, such as instant, batch and stalled.

This is k-means on ``ln(1 + seconds)``, which has an exact solution in one dimension. Spark builds
a histogram with a few thousand narrow bins, and the optimal breaks between bins are found by
dynamic programming, so there is no random initialization and no local optimum.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p

from twinledger.functions.columns import collection_literal
from twinledger.functions.times import MICROS_PER_SECOND
from twinledger.operators.frames import create_literal_df, with_bucket
from twinledger.operators.reconcile import is_timed
from twinledger.sources.scratch import materialize

# The log of the longest representable delay is below 27, so there are fewer than 3,500 bins.
_BINS_PER_UNIT = 128
# Stop refining once the error from rounding delays to bin centres is at most this fraction of the
# clustering cost. By the triangle inequality, the cost is then under 1.1 times the true optimum.
_MAX_ROUNDING_SHARE = 5e-4
_BINS_TO_REFINE = 16
_SPLITS_PER_BIN = 32
_BOUND_COLUMNS = ("min_us", "max_us")


def cluster_delays(users: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster users with a measured delay by its absolute value, numbered shortest first."""
    timed_users = users.where(is_timed())
    delays = materialize(
        timed_users.select(F.abs("start_date_diff_us").alias("delay_us"))
    )
    bins = _collect_bin_counts(
        delays.withColumn("cell", floor(_log_delay() * _BINS_PER_UNIT))
    )
    while True:
        low, high = (
            np.log1p(bins[bound].to_numpy(float) / MICROS_PER_SECOND)
            for bound in _BOUND_COLUMNS
        )
        weights = bins["users"].to_numpy(float)
        breaks, cost = _find_optimal_breaks(
            (low + high) / 2, weights, min(num_clusters, len(bins))
        )
        rounding_errors = weights * ((high - low) / 2) ** 2
        has_enough_bins = (
            len(bins) >= num_clusters or (bins["min_us"] == bins["max_us"]).all()
        )
        if has_enough_bins and rounding_errors.sum() <= _MAX_ROUNDING_SHARE * cost:
            break
        edges = _refine_bin_edges(bins, rounding_errors)
        edges_array = collection_literal(edges, "array<bigint>")
        bins = _collect_bin_counts(
            with_bucket(delays, "cell", col("delay_us"), edges_array, len(edges))
        )

    clusters = [bins.iloc[start:end] for start, end in pairwise(breaks)]
    return create_literal_df(
        users.sparkSession,
        [
            (
                regime,
                int(cluster["min_us"].min()),
                int(cluster["max_us"].max()),
                int(cluster["users"].sum()),
                float(cluster["log_sum"].sum() / cluster["users"].sum()),
            )
            for regime, cluster in enumerate(clusters, start=1)
        ],
        "regime int, min_us bigint, max_us bigint, user_count bigint, mean_log double",
    )


def _log_delay() -> Column:
    return log1p(col("delay_us") / MICROS_PER_SECOND)


def _collect_bin_counts(delays: DataFrame) -> pd.DataFrame:
    bins = delays.groupBy("cell").agg(
        F.min("delay_us").alias("min_us"),
        F.max("delay_us").alias("max_us"),
        count("*").alias("users"),
        F.sum(_log_delay()).alias("log_sum"),
    )
    return pd.DataFrame(sorted(bins.collect()), columns=bins.columns)


def _refine_bin_edges(bins: pd.DataFrame, rounding_errors: np.ndarray) -> list[int]:
    """Return the current bin edges plus new ones that split the bins with the largest error."""
    edges = set(bins["min_us"].tolist())
    coarsest_bins = bins.iloc[
        np.argsort(-rounding_errors, kind="stable")[:_BINS_TO_REFINE]
    ]
    for low, high in coarsest_bins[list(_BOUND_COLUMNS)].to_numpy().tolist():
        splits = range(_SPLITS_PER_BIN)
        edges.update(high - (high - low) * split // len(splits) for split in splits)
    return sorted(edges)


def _find_optimal_breaks(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> tuple[list[int], float]:
    """Return the optimal k-means break indexes and cost for weighted points in ascending order."""
    min_cost = np.full((num_clusters + 1, len(points) + 1), np.inf)
    min_cost[0, 0] = 0.0
    cluster_start = np.zeros_like(min_cost, dtype=int)
    for end in range(1, len(points) + 1):
        # Sum backwards from the cluster's last point to avoid precision loss in tight clusters.
        offsets = points[:end] - points[end - 1]
        total_weight, first_moment, second_moment = (
            np.cumsum((weights[:end] * offsets**power)[::-1])[::-1]
            for power in range(3)
        )
        costs = min_cost[:-1, :end] + np.maximum(
            second_moment - first_moment**2 / total_weight, 0
        )
        cluster_start[1:, end] = costs.argmin(axis=1)
        min_cost[1:, end] = costs.min(axis=1)
    breaks = [len(points)]
    for cluster in range(num_clusters, 0, -1):
        breaks.append(int(cluster_start[cluster, breaks[-1]]))
    return breaks[::-1], float(min_cost[num_clusters, -1])
