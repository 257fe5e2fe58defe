"""Queries that run each operator over its full input table and return a compact report.

Every query takes a SparkSession and a data directory with tables stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    octet_length,
    sha2,
    size,
    transform,
)

from twinledger.llm import bpe, pii
from twinledger.llm.batches import sanitize_text
from twinledger.llm.decontamination import build_completion_items, with_leaks
from twinledger.llm.jaccard import find_near_duplicate_groups
from twinledger.llm.language import fit_language_model, detect_language
from twinledger.llm.neighbours import find_nearest_neighbours
from twinledger.llm.tables import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    read_table,
    tokenizer_path,
)
from twinledger.llm.token_counts import count_tokens
from twinledger.llm.token_shards import read_token_shards, write_token_shards
from twinledger.llm.toxicity import fit_toxicity_model, score_toxicity
from twinledger.llm.warc_reader import read_warc
from twinledger.llm.warc_writer import write_warc
from twinledger.sources.scratch import new_scratch_path


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        count_tokens("text", tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)).alias(
            "n_tokens"
        ),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    path = output_dir or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(
        docs, path, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return read_token_shards(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with evidence for the strongest match."""
    items = build_completion_items(read_table(spark, data_dir, "benchmark"))
    docs_with_leaks = with_leaks(read_table(spark, data_dir, "documents"), items)
    return docs_with_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        get("leaks", 0).alias("clearest"),
    ).select("doc_id", "contaminated", "n_items", "clearest.*")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity probability and nearest examples, with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    scored = docs.select("doc_id", score_toxicity("text", model).alias("found"))
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "found.score",
        (col("found.score") >= threshold).cast("int").alias("predicted"),
        col("found.evidence.doc_id").alias("nearest_examples"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0)
    )
    return neighbours.withColumnRenamed("distance", "score")


def bpe_codec(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE; return its token count and id and text digests."""
    round_trip = bpe.encode_and_decode(
        "text", tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    ids_csv = concat_ws(",", col("coded.ids").cast("array<string>"))
    return docs.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def warc_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC, then read back the metadata of each record."""
    path = output_dir or new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), path)
    fields = col("fields")
    return read_warc(spark, path).select(
        fields["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and language span count, with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_holdout()))
    return docs.select("doc_id", detect_language("text", model).alias("found")).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        size("found.spans").cast("long").alias("n_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those marked ``certain``."""
    pii_spans = pii.detect_pii_spans("text", pii.fit_default_model(spark))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", pii_spans.alias("found")
    )
    certain_spans = F.filter("found", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return docs.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def _is_holdout() -> Column:
    """Return a predicate for the 25% of documents whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
