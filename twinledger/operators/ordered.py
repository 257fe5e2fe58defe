"""Ordered window functions for skewed keys with too many rows for one task.

``Window.partitionBy(id)`` sorts all rows with the same id in a single task. :class:`SplitWindow`
range-partitions each hot key into slices at sampled boundaries, evaluates the window per slice,
and combines the results using one summary row per slice. The result is exact for any choice of
boundaries. All other keys use a single slice and cost the same as a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from twinledger.operators.frames import with_bucket
from twinledger.operators.skew import get_shuffle_partitions

SLICE = "_slice"
# Rows are sampled so that a slice is about a quarter of the average shuffle partition size.
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 8
_MAX_SLICES = 50_000
# JSON defaults to millisecond precision, which would prevent splitting rows within a millisecond.
_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function over ``column`` that can be evaluated slice by slice.

    ``over`` applies it to a window of either rows or slice summaries. ``summarize`` aggregates a
    slice to one value, given its values and their sort keys. ``combine`` merges the result within
    a row's slice with the result over the other slices.
    """

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_non_null(column: str) -> SlicedWindowFunction:
    """Build a window function for the last non-null value before the current row."""
    return SlicedWindowFunction(
        column,
        lambda name, window: last(name, ignorenulls=True).over(_preceding_rows(window)),
        lambda value, sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def next_non_null(column: str) -> SlicedWindowFunction:
    """Build a window function for the first non-null value after the current row."""
    return SlicedWindowFunction(
        column,
        # An unbounded following frame would be re-evaluated for every row; lead runs in linear time.
        lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda value, sort_key: min_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def max_before(column: str) -> SlicedWindowFunction:
    """Build a window function for the maximum over the preceding rows."""
    return SlicedWindowFunction(
        column,
        lambda name, window: F.max(name).over(_preceding_rows(window)),
        lambda value, sort_key: F.max(value),
        greatest,
    )


def sum_before(column: str) -> SlicedWindowFunction:
    """Build a window function for the sum over the preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        column,
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_rows(window)), lit(0)
        ),
        lambda value, sort_key: F.sum(value),
        lambda slice_sum, prefix_sum: slice_sum + coalesce(prefix_sum, lit(0)),
    )


class SplitWindow:
    """A window partitioned by ``keys`` and ordered by ``order_by``, with nulls sorting lowest.

    ``reference_df`` is any cheap-to-read DataFrame whose partition and sort keys are distributed
    like those of the input; it is counted and sampled once. The sort key must be unique within a
    partition key, so deduplicate the input first. ``descending`` supports only :func:`max_before`
    and :func:`sum_before`; for :func:`previous_non_null` and :func:`next_non_null`, sort ascending
    and swap the two.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        descending: bool = False,
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self._direction = desc if descending else asc
        key_hash = xxhash64(*keys)
        self._place = struct(key_hash.alias("_key"), *order_by)
        sort_keys_df = reference_df.select(self._place.alias("place"))
        boundaries = _sample_slice_boundaries(sort_keys_df)
        self._is_hot = key_hash.isin(list({boundary.key for boundary in boundaries}))
        # Embed all boundaries in the query plan as a single JSON literal, which is parsed once.
        boundaries_json = lit(
            f"[{','.join(boundary.place for boundary in boundaries)}]"
        )
        schema = ArrayType(sort_keys_df.schema["place"].dataType)
        self._cuts = sort_array(from_json(boundaries_json, schema, _JSON_TIMES))
        self._cut_count = len(boundaries)

    def scan(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function, plus the :data:`SLICE` column.

        Scanning the result again, even after filtering, requires no additional shuffle.
        """
        if SLICE not in df.columns:
            hot_sort_key = when(self._is_hot, self._place)
            df = with_bucket(df, SLICE, hot_sort_key, self._cuts, self._cut_count)
        window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(self._direction, self.order)
        )
        windowed_df = df.withColumns(
            {
                name: func.over(func.column, window)
                for name, func in window_funcs.items()
            }
        )
        if not self._cut_count:
            return windowed_df
        # Safe to broadcast: there is one summary per slice of a hot key, so at most two per boundary.
        carryover_df = broadcast(self._carried(df.filter(self._is_hot), window_funcs))
        return (
            windowed_df.join(
                carryover_df, struct(*self.keys, SLICE) == col("_owner"), "left"
            )
            .withColumns(
                {
                    name: func.combine(col(name), col("_carried")[name])
                    for name, func in window_funcs.items()
                }
            )
            .drop("_owner", "_carried")
        )

    def _carried(
        self, hot_df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order)
        summaries_df = hot_df.groupBy(*self.keys, SLICE).agg(
            *(
                func.summarize(col(func.column), sort_key).alias(name)
                for name, func in window_funcs.items()
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(self._direction(SLICE))
        values = [
            func.over(name, summary_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries_df.select(
            struct(*self.keys, SLICE).alias("_owner"), struct(*values).alias("_carried")
        )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample_slice_boundaries(sort_keys_df: DataFrame) -> list:
    """Return every nth sampled row of each key as a boundary. Rarely sampled keys get none."""
    num_slices = min(
        get_shuffle_partitions(sort_keys_df) * _SLICES_PER_PARTITION, _MAX_SLICES
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(sort_keys_df.count(), 1))
    row_number = F.row_number().over(Window.partitionBy("place._key").orderBy("place"))
    return (
        sort_keys_df.sample(fraction, seed=0)
        .withColumn("number", row_number)
        .filter(col("number") % _SAMPLES_PER_SLICE == 0)
        .select(
            col("place._key").alias("key"), to_json("place", _JSON_TIMES).alias("place")
        )
        .take(2 * num_slices)
    )
