"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df,
    generate_text,
    load_sample_texts,
    write_tables,
)
from twinledger.llm import jaccard, parity, queries
from twinledger.llm.parity import SimilarityRule
from twinledger.llm.tables import read_table


def shingle_set(text: str | None, shingle_size: int = 5) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_similar_pairs(
    texts: list, rule: SimilarityRule = jaccard.DEFAULT_RULE
) -> list[tuple]:
    shingle_sets = [shingle_set(text, rule.words) for text in texts]
    pairs = []
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(shingle_sets), 2
    ):
        intersection_size = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - intersection_size
        if intersection_size and 100 * intersection_size >= rule.percent * union_size:
            pairs.append((left_id, right_id, intersection_size, union_size))
    return pairs


def expected_groups(texts: list) -> list[tuple]:
    group_ids = list(range(len(texts)))
    for left_id, right_id, *_ in brute_force_similar_pairs(texts):
        min_id, max_id = sorted((group_ids[left_id], group_ids[right_id]))
        group_ids = [
            min_id if group_id == max_id else group_id for group_id in group_ids
        ]
    return [(i, len(shingle_set(text)), group_ids[i]) for i, text in enumerate(texts)]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate star, chain and boilerplate variants near the threshold and size band boundaries."""
    texts = []
    for num_words in (8, 20, 36, 68, 130, 260):
        original = mutated = generate_text(rng, num_words)
        for _ in range(12):
            mutated = apply_random_edits(rng, mutated, 1 + num_words // 100)
            texts += [
                mutated,
                apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 40)),
            ]
            texts.append(
                f"{original} {generate_text(rng, rng.randint(1, 1 + num_words // 3))}"
            )
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("small_hot_keys")
def test_groups_match_brute_force(spark, samples, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 3000)
    rng = random.Random(0)
    long_text = generate_text(rng, 30_000)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS * 2,
        *load_sample_texts(samples),
        "A\vb",
        "a B",
        "É",
        "é",
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        apply_random_edits(rng, long_text, 2000),
    ]
    groups_df = queries.jaccard_groups(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert sorted(tuple(row[:3]) for row in groups_df.collect()) == expected_groups(
        texts
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(dict.fromkeys(generate_near_duplicates(random.Random(1))))
    rule = SimilarityRule(words=3, percent=45)
    pairs_df = jaccard.find_similar_pairs(
        create_documents_df(spark, texts + texts[:5]), rule
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_similar_pairs(
        texts, rule
    )


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 300), st.integers(30, 100), st.data())
def test_shared_signatures_exceed_pruning_budget_at_threshold(
    intersection_size, percent, data
):
    difference_size = intersection_size * 100 // percent - intersection_size
    left_only_size = data.draw(st.integers(0, difference_size))
    words = [str(i) for i in range(intersection_size + difference_size)]
    texts = [
        " ".join(words[: left_only_size + intersection_size]),
        " ".join(words[left_only_size:]),
    ]
    batch = pa.record_batch({"text_id": [0, 1], "text": texts})
    (signature_batch,) = parity.signatures(SimilarityRule(1, percent), iter([batch]))
    signatures_pdf = signature_batch.to_pandas()
    shared_by_band = signatures_pdf[
        signatures_pdf.duplicated("signature", keep=False)
    ].groupby("band")
    assert (shared_by_band.signature.nunique() > shared_by_band.spare.max()).any()


def test_deduplication_keeps_one_complete_row_per_group(spark, tmp_path):
    rng = random.Random(2)
    text_a, text_b, text_c, text_d = (generate_text(rng, 100) for _ in range(4))
    expected = [
        (1, text_a, "x"),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    duplicates = [
        (1, text_a, "x"),
        (2, text_a.upper()),
        (None, text_a + " more"),
        (6, text_b),
    ]
    data_dir = write_tables(tmp_path, documents=duplicates + expected)
    docs = read_table(spark, data_dir, "documents").withColumnRenamed(
        "source", "odd.`name"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        (*row, None)[:3] for row in expected
    )
