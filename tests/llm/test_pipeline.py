"""Tests for the corpus pipeline and jobs: end to end, edge cases, empty input and SQL parity."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_tables,
)
from tests.support import assert_same_rows
from twinledger.definitions import Definitions
from twinledger.llm import queries
from twinledger.llm.tables import BYTE_TOKENIZER, read_table, tokenizer_path

JOBS = [
    queries.token_counts,
    queries.jaccard_groups,
    queries.token_shards,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.embedding_neighbours,
    queries.bpe_codec,
    queries.warc_archive,
    queries.language_id,
    queries.personal_data,
    corpus_pipeline.run,
]


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 200) for _ in range(5)]
    benchmark_item = generate_text(rng, 30)
    prefix = generate_text(rng, 50)
    # The email address is synthetic.
    retained_texts = [*clean_texts, f"{prefix} jo@example.org"]
    dropped_texts = [
        None,
        "12 34 !",
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{generate_text(rng, 90)} {benchmark_item}",
    ]
    documents = [
        (i, text, "aa") for i, text in enumerate(retained_texts + dropped_texts)
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(0, benchmark_item)]
    )
    actual = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    assert [reference_tokenizer.decode(row.ids) for row in actual] == [
        *clean_texts,
        f"{prefix} [EMAIL]",
    ]
    assert all(row.decodes_to_text for row in actual)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rng = random.Random(1)
    long_text = generate_text(rng, 30_000)
    short_text = generate_text(rng, 20)
    rows = [(i, text, "aa") for i, text in enumerate([*EDGE_CASE_TEXTS[:4], long_text])]
    rows += [
        (None, generate_text(rng, 20), None),
        (4, generate_text(rng, 20), None),
        *[(9, short_text, "aa")] * 2,
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(None, None)])
    docs = read_table(spark, data_dir, "documents")
    result_df = stage(spark, docs, data_dir)
    if name == "bpe":
        assert [row.n_tokens > 0 for row in result_df.collect()] == [
            bool(row[1]) for row in rows
        ]
    else:
        expected = {"language_id": rows[4:], "near_duplicates": rows[:-1]}.get(
            name, rows
        )
        assert result_df.dtypes == docs.dtypes
        assert Counter(row[:3] for row in result_df.collect()) == Counter(expected)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [queries.jaccard_groups, queries.warc_archive])
def test_job_matches_reference_sql(spark, samples, job):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'"
            )
        expected = connection.execute(Definitions().sql(job.__name__)).fetchall()
    assert_same_rows(job(spark, str(data_dir)).collect(), expected)
