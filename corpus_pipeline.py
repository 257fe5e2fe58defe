"""From raw documents to token ids: language, near duplicates, test sets, personal data, BPE.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the input schema. Null ids, duplicate ids and extra columns pass
through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from twinledger.llm import bpe, pii
from twinledger.llm.batches import sanitize_text
from twinledger.llm.columns import unique_column_name
from twinledger.llm.decontamination import build_completion_items, drop_contaminated
from twinledger.llm.jaccard import drop_near_duplicates
from twinledger.llm.language import fit_language_model, filter_by_language
from twinledger.llm.tables import BYTE_TOKENIZER, read_table, tokenizer_path
from twinledger.session import build_session
from twinledger.sources.scratch import materialize_and_clean_up


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language in the ``lang`` column.

    If ``lang`` is entirely null, there are no training labels, so all texts with letters are kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs, build_completion_items(read_table(spark, data_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted texts."""
    spans_col = unique_column_name(docs, "spans")
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        docs.withColumn(
            spans_col, pii.detect_pii_spans("text", pii.fit_default_model(spark))
        )
        .withColumn("text", pii.redact_spans("text", spans_col))
        .withColumn("n_chars", n_chars)
        .drop(spans_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null texts have no token ids."""
    round_trip = bpe.encode_and_decode("text", tokenizer_path(BYTE_TOKENIZER))
    return docs.select(
        "doc_id", "lang", "source", "text", round_trip.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == sanitize_text("text")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
