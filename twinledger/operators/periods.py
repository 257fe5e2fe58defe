"""Subscription coverage: billing period gaps and overlaps, and daily access versus billing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from twinledger.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    parse_date,
    parse_timestamp,
)
from twinledger.model import TOLERANCE_SECONDS
from twinledger.operators.frames import union_by_name
from twinledger.operators.ordered import SplitWindow, max_before

# Each day is one bit of a 64-bit word; two bits are left unused to prevent overflow.
_DAYS_PER_WORD = 62


def find_gaps_and_overlaps(
    billing_df: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS
) -> DataFrame:
    """Find raw billing periods that do not start within tolerance of the latest preceding end."""
    parsed_df = billing_df.select(
        "customer_id",
        parse_timestamp("current_period_start").alias("period_start"),
        parse_timestamp("current_period_end").alias("period_end"),
    )
    periods_df = parsed_df.filter(
        col("customer_id").isNotNull() & (col("period_end") > col("period_start"))
    ).distinct()
    window = SplitWindow(parsed_df, ["customer_id"], ["period_start", "period_end"])
    return (
        window.scan(periods_df, covered_until=max_before("period_end"))
        .select(*periods_df.columns, "covered_until")
        .withColumn(
            "break_us", micros_between(col("covered_until"), col("period_start"))
        )
        .filter(F.abs("break_us") > tolerance_seconds * MICROS_PER_SECOND)
        .withColumn("kind", when(col("break_us") > 0, "gap").otherwise("overlap"))
    )


def compute_daily_coverage(
    staged_internal_df: DataFrame,
    billing_df: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Count users per day who have access, are in a billing period, or have only one of the two.

    Each period is encoded as a few bitmasks instead of one row per day. Overlapping and duplicate
    periods are merged with bitwise OR, and users are counted per mask before exploding to days.
    """
    day_count = (last_day - first_day).days + 1
    period_end = parse_date("current_period_end")
    billed_until = when(
        period_end.isNotNull(), least(period_end, parse_date("canceled_at"))
    )
    ranges_df = union_by_name(
        [
            _extract_date_ranges(
                staged_internal_df,
                "user_id",
                "start_date",
                parse_date("end_date"),
                "access",
            ),
            _extract_date_ranges(
                billing_df,
                "customer_id",
                "current_period_start",
                billed_until,
                "billed",
            ),
        ]
    )
    user_masks_df = (
        _build_day_bitmasks(ranges_df, first_day, day_count)
        .groupBy("user_id", "word")
        .agg(
            *(
                bit_or(when(col("kind") == kind, col("mask")).otherwise(0)).alias(kind)
                for kind in ("access", "billed")
            )
        )
    )
    access_mask = col("access")
    billed_mask = col("billed")
    measures = {
        "access_users": access_mask,
        "billed_users": billed_mask,
        "unbilled_users": access_mask.bitwiseAND(bitwise_not(billed_mask)),
        "locked_out_users": billed_mask.bitwiseAND(bitwise_not(access_mask)),
    }
    counts_df = (
        user_masks_df.withColumns(measures)
        .unpivot("word", list(measures), "measure", "mask")
        .groupBy("word", "measure", "mask")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(_DAYS_PER_WORD - 1))))
        .filter(bit_get("mask", "bit") == 1)
        .withColumn("offset", col("word") * _DAYS_PER_WORD + col("bit"))
    )
    date_spine_df = billing_df.sparkSession.range(day_count, numPartitions=1).toDF(
        "offset"
    )
    return (
        union_by_name([counts_df, date_spine_df])
        .groupBy(date_add(lit(first_day), col("offset").cast("int")).alias("day"))
        .agg(
            *(
                F.sum(when(col("measure") == name, col("count")).otherwise(0)).alias(
                    name
                )
                for name in measures
            )
        )
    )


def _extract_date_ranges(
    df: DataFrame, id_column: str, start_column: str, end_date: Column, kind: str
) -> DataFrame:
    return df.filter(col(id_column).isNotNull()).select(
        col(id_column).alias("user_id"),
        lit(kind).alias("kind"),
        parse_date(start_column).alias("since"),
        end_date.alias("until"),
    )


def _build_day_bitmasks(
    ranges_df: DataFrame, first_day: date, day_count: int
) -> DataFrame:
    """Explode each date range to one row per word it spans, with its days set as bits in ``mask``."""
    offsets_df = ranges_df.withColumns(
        {bound: datediff(bound, lit(first_day)) for bound in ("since", "until")}
    )
    first_offset = greatest("since", lit(0))
    last_offset = least("until", lit(day_count)) - 1
    word_indices = when(
        (col("since") < col("until")) & (first_offset <= last_offset),
        sequence(
            floor(first_offset / _DAYS_PER_WORD), floor(last_offset / _DAYS_PER_WORD)
        ),
    )

    def build_mask_below(offset: Column) -> Column:
        bit_index = offset - col("word") * _DAYS_PER_WORD
        bit_count = least(greatest(bit_index, lit(0)), lit(_DAYS_PER_WORD)).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_count) - 1

    return offsets_df.withColumn("word", explode(word_indices)).withColumn(
        "mask", build_mask_below(last_offset + 1) - build_mask_below(first_offset)
    )
