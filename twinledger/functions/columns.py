"""Small general-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    from_json,
    lit,
    try_divide,
    when,
)


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal of ``data_type``, passed to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array with one element per condition: its label if true, otherwise null."""
    return array(*(when(condition, label) for label, condition in conditions.items()))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the labels whose conditions are true."""
    sorted_labels = labels_where(
        {label: conditions[label] for label in sorted(conditions)}
    )
    # Unlike array_compact, array_except supports codegen.
    return array_except(
        sorted_labels.cast("array<string>"), array(lit(None).cast("string"))
    )


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to ``otherwise``."""
    branches = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*branches, lit(otherwise))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)
