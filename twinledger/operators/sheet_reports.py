"""Profiling, load and schema drift reports for a set of export files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    every,
    explode,
    get,
    lit,
    posexplode,
    when,
)

from twinledger.functions.columns import first_matching_label, labels_where
from twinledger.model import SYSTEMS
from twinledger.operators.sheets import LOADED, Sheets

# Candidate column types, narrowest first, with the regex that their values must match.
TYPE_PATTERNS = {
    "boolean": r"\A(?i:true|false)\z",
    "bigint": r"\A[+-]?[0-9]{1,18}\z",
    "double": r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z",
}


def describe_header_columns(headers: DataFrame) -> DataFrame:
    """Return one row per header field, with its sanitized name and a name collision flag."""
    fields = headers.select("*", posexplode("columns").alias("index", "column_name"))
    return fields.select(
        "file_id",
        (col("index") + 1).alias("position"),
        "table_name",
        get("raw_names", "index").alias("raw_name"),
        "column_name",
        (_count_header_occurrences("column_name") > 1).alias("collides"),
    )


def build_load_report(sheets: Sheets) -> DataFrame:
    """Count the lines, loaded rows, rejected rows and null cells in each file."""
    null_count = array_size(F.filter(sheets.cells(), lambda cell: cell.isNull()))
    counts = (
        sheets.outcomes()
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(col("outcome") == LOADED).alias("loaded_rows"),
            F.sum(null_count).alias("null_cells"),
        )
    )
    files = sheets.headers.join(counts, "file_id", "left").fillna(0, counts.columns)
    return files.select(
        "file_id",
        "table_name",
        "loadable",
        "line_count",
        "loaded_rows",
        (col("line_count") - col("loaded_rows")).alias("rejected_rows"),
        "null_cells",
    )


def infer_column_types(sheets: Sheets) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each loadable file."""
    value = col("value")
    column_stats = (
        sheets.outcomes()
        .select("file_id", posexplode(sheets.cells()).alias("index", "value"))
        .groupBy("file_id", "index")
        .agg(
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            *(
                every(value.rlike(pattern)).alias(name)
                for name, pattern in TYPE_PATTERNS.items()
            ),
        )
    )
    columns = sheets.headers.filter("loadable").select(
        "file_id", posexplode("columns").alias("index", "column_name")
    )
    type_checks = {
        "empty": col("value_count") == 0,
        **{name: col(name) for name in TYPE_PATTERNS},
    }
    return (
        columns.join(column_stats, ["file_id", "index"], "left")
        .fillna(0, ["value_count", "null_count"])
        .withColumn("inferred_type", first_matching_label(type_checks, "string"))
        .select("file_id", "column_name", "inferred_type", "value_count", "null_count")
    )


def detect_schema_drift(sheets: Sheets) -> DataFrame:
    """Report each subscription export's missing, unexpected or repeated columns and line count."""
    expected_columns = coalesce(
        *(
            when(col("table_name") == system.export, lit(list(system.columns)))
            for system in SYSTEMS
        )
    )
    occurrences = _count_header_occurrences("column_name")
    findings = labels_where(
        {
            "missing": occurrences == 0,
            "unexpected": ~array_contains("agreed", col("column_name")),
            "repeated": occurrences > 1,
        }
    )
    violations = (
        sheets.headers.withColumns(
            {"agreed": expected_columns, "columns": coalesce("columns", array())}
        )
        .withColumn("column_name", explode(array_union("agreed", "columns")))
        .select(
            "file_id", "table_name", "column_name", explode(findings).alias("finding")
        )
        .filter(col("finding").isNotNull())
    )
    line_counts = sheets.lines.groupBy("file_id").agg(count("*").alias("line_count"))
    return violations.join(line_counts, "file_id", "left").fillna({"line_count": 0})


def _count_header_occurrences(name: str) -> Column:
    return array_size(F.filter("columns", lambda column: column == col(name)))
