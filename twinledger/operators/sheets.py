"""Parse the lines of exported sheets into rows, using each file's own header."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    broadcast,
    col,
    expr,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from twinledger.functions.columns import (
    collection_literal,
    first_matching_label,
    is_true,
)
from twinledger.functions.records import (
    NULL_MARKERS,
    count_fields,
    parse_field,
    split_record,
    unquote,
)
from twinledger.functions.text import safe_name
from twinledger.operators.skew import fits_broadcast, split_join

# Possible load outcomes for a line.
LOADED = "loaded"
BAD_LINE = "bad_line"
BAD_HEADER = "bad_header"
UNKNOWN_FILE = "unknown_file"

# Broadcast limit, enough for about 200,000 files. It is set high to avoid shuffling every line.
MAX_HEADER_BYTES = 128 * 1024 * 1024


class Sheets:
    """The ``files`` of an export and their ``lines``, with the schemas of those two tables.

    A file is *loadable* if its header is a valid CSV record whose sanitized names are unique. A
    line of such a file is loaded if it is a valid record with as many fields as the header.
    """

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame,
        null_markers: Sequence[str] = NULL_MARKERS,
    ):
        self.files = files
        self.lines = lines
        self.null_markers = null_markers

    @cached_property
    def headers(self) -> DataFrame:
        """The files with ``table_name``, ``raw_names``, ``columns`` and ``loadable``."""
        return parse_headers(self.files)

    def outcomes(self) -> DataFrame:
        """Return every line joined to its file's row in :attr:`headers`, with its ``outcome``."""
        return self._judged(self.headers, {})

    def cells(self) -> Column:
        """Return the values of an :meth:`outcomes` row in header order, or null if not loaded."""
        return when(col("outcome") == LOADED, self._values)

    def named_cells(
        self, columns: Sequence[str], exclusions: Mapping[str, Column]
    ) -> DataFrame:
        """Return :meth:`outcomes` with a ``record`` struct of the loaded values of ``columns``.

        Values are resolved by header name; a column missing from the file is null. A line that
        matches a condition in ``exclusions`` is not loaded, and its outcome is the condition name.
        """
        column_indexes = transform(
            collection_literal(columns, "array<string>"),
            lambda column: array_position("columns", column).cast("int") - 1,
        )
        outcomes_df = self._judged(
            self.headers.withColumn("places", column_indexes), exclusions
        )
        # Cleaning each column with a separate expression would generate a method that is too
        # long for the JVM to compile, and five times slower.
        values = (
            f"get(cells, places[{index}]) AS `{name}`"
            for index, name in enumerate(columns)
        )
        record = expr(f"struct({', '.join(values)})")
        return outcomes_df.withColumn("cells", self.cells()).withColumn(
            "record", record
        )

    def _judged(
        self, headers: DataFrame, exclusions: Mapping[str, Column]
    ) -> DataFrame:
        # One file may contain most of the lines, so a plain shuffle join by file would be skewed.
        if fits_broadcast(
            headers.select(to_json(struct("*")).alias("all")), MAX_HEADER_BYTES
        ):
            joined_df = self.lines.join(broadcast(headers), "file_id", "left")
        else:
            joined_df = split_join(self.lines, headers, "file_id", "left")
        outcome_rules = {
            UNKNOWN_FILE: col("table_name").isNull(),
            **exclusions,
            BAD_HEADER: ~col("loadable"),
            LOADED: count_fields(col("line_text")) == array_size("columns"),
        }
        return joined_df.withColumn(
            "outcome", first_matching_label(outcome_rules, BAD_LINE)
        )

    @cached_property
    def _values(self) -> Column:
        fields = split_record(col("line_text"))
        return transform(fields, lambda field: parse_field(field, self.null_markers))


def rejection_reason() -> Column:
    """Return the reason a line of :meth:`Sheets.outcomes` was not loaded."""
    field_count = count_fields(col("line_text"))
    error_checks = {
        "blank_line": col("line_text") == "",
        "bad_quoting": field_count.isNull(),
        "too_few_fields": field_count < size("columns"),
    }
    parse_error = first_matching_label(error_checks, "too_many_fields")
    return when(col("outcome") == BAD_LINE, parse_error).otherwise(col("outcome"))


def parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's sanitized ``table_name``, its header's ``raw_names`` and sanitized
    ``columns`` (both null if the header is not valid CSV), and whether it is ``loadable``.
    """
    has_unique_names = array_size(array_distinct("columns")) == array_size("columns")
    return (
        files.withColumn("table_name", safe_name(col("sheet_name")))
        .withColumn("raw_names", transform(split_record(col("header_text")), unquote))
        .withColumn("columns", transform("raw_names", safe_name))
        .withColumn("loadable", is_true(has_unique_names))
    )


def as_text_table(
    rows: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Convert a typed extract to loaded sheet format: sanitized names, string or null values."""
    sanitized_names = transform(lit(rows.columns), safe_name)
    names = (
        rows.sparkSession.range(1, numPartitions=1).select(sanitized_names).first()[0]
    )
    if len(set(names)) < len(names):
        raise ValueError(f"the column names {rows.columns} collide as {names}")
    string_columns = [col(name).cast("string") for name in names]
    values = [when(~value.isin(*null_markers), value) for value in string_columns]
    return rows.toDF(*names).select(*values).toDF(*names)
