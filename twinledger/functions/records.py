"""Strict CSV line parsing.

Spark's CSV reader silently repairs malformed quoting and skips blank lines. Ingestion has to
account for such lines, so it reads them as text and splits them with these expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Strings that spreadsheets and export tools use for missing values.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def count_fields(line: Column) -> Column:
    """Count the fields in a CSV line without splitting it; null if the line is malformed."""
    outside_quotes = regexp_replace(line, '"[^"]*+"', "")
    return when(~line.contains('"'), _count_commas(line) + 1).when(
        line.rlike(_RECORD), _count_commas(outside_quotes) + 1
    )


def split_record(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the line is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a :func:`split_record` field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_field(field: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Unquote a field without trimming it. Null markers, quoted or not, become null."""
    quoted_markers = ['"' + marker.replace('"', '""') + '"' for marker in null_markers]
    return when(~field.isin(*null_markers, *quoted_markers), unquote(field))


def _count_commas(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(",")))
