"""Tests that injected benchmark items are detected at any offset and clean documents are kept."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    load_sample_texts,
    write_tables,
)
from twinledger.llm import queries
from twinledger.llm.decontamination import drop_contaminated, with_leaks
from twinledger.llm.tables import read_table

ITEM_COLUMNS = "item_id long, question string, answer string"


def test_leak_counts_match_brute_force_search(spark, samples):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = str(samples / "sf0.01")
    items = [
        normalize(row.text)
        for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = map(normalize, load_sample_texts(samples, "sf0.01"))
    expected = [sum(item in text for item in items) for text in texts]
    actual = queries.benchmark_leaks(spark, data_dir).orderBy("doc_id").collect()
    assert any(expected) and [row.n_items for row in actual] == expected


def test_detects_items_of_any_length_at_any_offset(spark):
    rng = random.Random(0)
    items = [
        (i, generate_text(rng, num_words), generate_text(rng, 3))
        for i, num_words in enumerate((6, 29, 31, 300))
    ]
    cases = [(item, offset) for item in items for offset in [*range(70), 30_000]]
    texts = [
        f"{generate_text(rng, offset)} {item[1]}?\n{item[2]}".upper()
        for item, offset in cases
    ]
    items_df = spark.createDataFrame(items, ITEM_COLUMNS)
    actual = (
        with_leaks(create_documents_df(spark, texts), items_df, index_bytes=1000)
        .orderBy("doc_id")
        .collect()
    )
    leaks = [[(leak[0], *leak[2:4]) for leak in row.leaks] for row in actual]
    assert leaks == [[(item[0], 1.0, 1.0)] for item, _ in cases]


def test_verifies_question_and_answer_separately(spark):
    rng = random.Random(1)
    question = generate_text(rng, 40)
    answer = generate_text(rng, 20)
    words = question.split()
    reordered = " ".join(
        " ".join(words[start : start + 3]) for start in reversed(range(0, 40, 3))
    )
    texts = [
        question,
        answer,
        apply_random_edits(rng, f"{question} {answer}", 4),
        reordered,
        generate_text(rng, 500),
    ]
    items_df = spark.createDataFrame([(7, question, answer)], ITEM_COLUMNS)
    leaks = [
        row.leaks
        for row in with_leaks(create_documents_df(spark, texts), items_df).collect()
    ]
    assert [doc_leaks[0][2:4] for doc_leaks in leaks[:2]] == [(1.0, 0.0), (0.0, 1.0)]
    assert 40 < leaks[2][0].matched_words < 60 and leaks[3:] == [[], []]


def test_detects_short_question_or_answer_without_long_counterpart(spark):
    rng = random.Random(3)
    question = generate_text(rng, 7)
    answer = generate_text(rng, 10)
    items = [
        (0, question, generate_text(rng, 250)),
        (1, generate_text(rng, 247), answer),
    ]
    texts = [
        f"{generate_text(rng, 50)} {part} {generate_text(rng, 50)}"
        for part in (question, answer)
    ]
    actual = with_leaks(
        create_documents_df(spark, texts), spark.createDataFrame(items, ITEM_COLUMNS)
    ).collect()
    assert [[leak[:4] for leak in row.leaks] for row in actual] == [
        [(0, 7, 1, 0)],
        [(1, 10, 0, 1)],
    ]


def test_edge_case_rows_and_items_cause_no_false_positives(spark, tmp_path):
    leaked_text = generate_text(random.Random(2), 20)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (0, None)]
    data_dir = write_tables(
        tmp_path, documents=[*clean_rows, (None, leaked_text), (0, leaked_text)]
    )
    docs = read_table(spark, data_dir, "documents").withColumn("leaks", lit(1))
    edge_case_items = [
        *[(None, leaked_text, None)] * 2,
        (1, None, None),
        (1, "a", ""),
        (2, "!", ""),
    ]
    clean_df = drop_contaminated(
        docs, spark.createDataFrame(edge_case_items, ITEM_COLUMNS)
    )
    assert (
        clean_df.dtypes == docs.dtypes
        and [row[:2] for row in clean_df.collect()] == clean_rows
    )
