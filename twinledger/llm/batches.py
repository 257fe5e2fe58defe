"""Vectorized text processing in Arrow batches of roughly equal byte size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from twinledger.llm.arrays import lengths_to_offsets
from twinledger.sources.workers import ship_library

BATCH_BYTES = 8 * 1024 * 1024
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Sanitize operator input: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that each total roughly ``target_size``."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, round(offsets[-1] / target_size))
    starts = np.searchsorted(offsets, np.arange(num_slices) * offsets[-1] // num_slices)
    return (
        slice(*bounds) for bounds in pairwise(sorted({*starts.tolist(), len(sizes)}))
    )


def slice_by_bytes(
    values: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Slice an array of strings or numeric lists by byte size, using :func:`slice_by_size`."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(values.value_lengths(), values.type.value_type.byte_width)
    else:
        sizes = pc.binary_length(values)
    return slice_by_size(sizes.fill_null(0).to_numpy(), target_bytes)


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, with one result per row and no shuffle."""
    broadcast_func = share(SparkSession.active(), func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, batch_bytes):
                yield broadcast_func.value(batch[row_slice])
            # Arrow's pool would otherwise retain freed memory while NumPy allocates the next batch.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Python workers cache it across tasks."""
    configure_executors(spark)
    return spark.sparkContext.broadcast(model)


def configure_executors(spark: SparkSession) -> None:
    """Ship this library to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    ship_library(spark)
