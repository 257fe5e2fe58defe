"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_texts,
    write_tables,
)
from twinledger.llm import pii, queries
from twinledger.llm.boosting import BoostedTrees
from twinledger.llm.pii_examples import generate_synthetic_examples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ _()é😀\n019",
    *["a@b.c", "x.y", "255.", "256.", "0001.", "1.2.3.4"],
    *["4111111111111111", "4111 1111 1111 1111"],
    *["+1 (415) 555-0100", "+4930123", "0000000"],
]


@pytest.fixture(scope="module")
def model(spark) -> pii.SpanModel:
    return pii.fit_default_model(spark)


def is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if pii_type == "ip":
        return max(map(int, value.split("."))) <= 255
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{pii_type}:{match.start()}:{match.end()}")
        for pattern_index, (pii_type, pattern) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text)
        if is_valid(pii_type, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def redact(spark, model, texts: list) -> list:
    docs = create_documents_df(spark, texts).withColumn(
        "spans", pii.detect_pii_spans("text", model)
    )
    return [
        text for (text,) in docs.select(pii.redact_spans("text", "spans")).collect()
    ]


def test_rule_based_spans_match_reference_patterns(spark, samples, tmp_path):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1000)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, *load_sample_texts(samples)]),
        *[(None, "a@b.c_d@e.f")] * 2,
    ]
    result_df = queries.personal_data(spark, write_tables(tmp_path, documents=rows))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)
    for (doc_id, text), actual in zip(rows, result_df.collect(), strict=True):
        expected_spans = find_reference_spans(text or "")
        counts = [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert actual[:6] == (
            doc_id,
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in actual.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_classifies_ambiguous_candidates_by_format_and_context(spark, model):
    redactions = {
        "Please call 0891234567 after six": "Please call [PHONE] after six",
        "reach jo.doe [at] example [dot] com": "reach [EMAIL]",
        "😀 renée.b@example.org, (415) 555-0100": "😀 [EMAIL], [PHONE]",
        "My SSN is 078051120.": "My SSN is [NATIONAL_ID].",
        "from 2001:db8::7 and 10.0.0.1": "from [IP] and [IP]",
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "\ufeffcard 4111 1111 1111 1112": "\ufeffcard [CARD]",
        "+1 (415) 555-0100": "[PHONE]",
    }
    clean_texts = [
        "Your order 0891234567 has shipped",
        "On 2024-03-10 at 10:30:00 we met 1 250 000 people.",
        "version 10.0.19041.388 of 1998-2004, ISBN 978-3-16-148410-0",
        "Licensed under the Apache License, Version 2.0. It costs 1234567.89 EUR",
        *EDGE_CASE_TEXTS,
    ]
    assert redact(spark, model, [*redactions, *clean_texts]) == [
        *redactions.values(),
        *clean_texts,
    ]


def test_redacts_pii_adjacent_to_other_numbers(spark, model):
    redactions = {
        "paid with 4111 1111 1111 1111 12/29": "paid with [CARD] 12/29",
        "4111111111111111 5500005555555559": "[CARD] [CARD]",
        "room 12 4111-1111-1111-1111": "room 12 [CARD]",
        "3782 822463 10005 2029": "[CARD] 2029",
        "10.0.0.1 4111111111111111 10.0.0.1": "[IP] [CARD] [IP]",
        "+1 (415) 555-4208 4111 1111 1111 1111": "[PHONE] [CARD]",
        "+1 (415) 555-0100 10.20.30.40": "[PHONE] [IP]",
        "in 2024 415-555-0100 415-555-0101": "in 2024 [PHONE] [PHONE]",
    }
    clean_texts = [
        "in 1996 1997 1998 1999 2000 2001 2002 2003",
        "room 12 4111-1111-1111-1112",
        "88-415-555-0100-23-7781-20",
    ]
    assert redact(spark, model, [*redactions, *clean_texts]) == [
        *redactions.values(),
        *clean_texts,
    ]


def test_held_out_accuracy(spark, model):
    held_out_df = generate_synthetic_examples(spark, 80).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = held_out_df.select(
        "spans", pii.detect_pii_spans("text", model).alias("found")
    ).collect()
    true_positives = [
        row.spans[0] in [span[:3] for span in row.found] for row in rows if row.spans
    ]
    false_positives = [
        any(not span.certain for span in row.found) for row in rows if not row.spans
    ]
    assert np.mean(true_positives) > 0.97 and np.mean(false_positives) < 0.03


def test_handles_long_character_runs_and_many_spans(spark, model):
    long_runs = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1-" * 100_000,
        "1." * 50 + "(" * 100_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000]
    redacted = redact(spark, model, texts)
    assert redacted[:3] == long_runs[:3] and redacted[4:] == [
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_detects_only_rule_based_spans_without_training_data(spark):
    model = pii.fit_span_model(generate_synthetic_examples(spark).limit(0))
    assert redact(spark, model, ["call 0891234567, a@b.c"]) == [
        "call 0891234567, [EMAIL]"
    ]


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    feature_bits = np.arange(64)
    labels = (feature_bits >> 1 & 1) & ((feature_bits >> 3 ^ feature_bits >> 5) & 1)
    trees = BoostedTrees.fit(
        feature_bits, labels * (feature_bits + 20), feature_bits + 20
    )
    sql_margins = spark.range(64).select(expr(trees.margin_sql("id"))).collect()
    assert [margin for (margin,) in sql_margins] == pytest.approx(
        trees.margins(feature_bits).tolist()
    )
    assert ((trees.margins(feature_bits) > 0) == labels).all()
