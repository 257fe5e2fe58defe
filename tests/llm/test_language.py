"""Tests for language identification: held-out accuracy, spans and Viterbi decoding."""

from __future__ import annotations

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_tables,
)
from twinledger.llm import decoding, language, queries
from twinledger.llm.arrays import lengths_to_offsets
from twinledger.llm.tables import read_table

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch tür pf ung ei", "cc": "да не по ст ра"}


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    rows += [(None, "aa"), ("no language", None)]
    return language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_held_out_accuracy(spark, samples):
    data_dir = str(samples / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    rows = (
        queries.language_id(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.95


def test_spans_split_on_language_switches_but_not_loanwords(spark, model):
    rng = random.Random(1)
    segments = [
        (lang, generate_text(rng, 12, SYLLABLES[lang])) for lang in ("aa", "cc", "bb")
    ]
    segments.append(
        (
            "aa",
            f"{generate_text(rng, 20, SYLLABLES['aa'])} Türpfung kalo mine suka".upper(),
        )
    )
    text = "😀 " + ". ".join(segment for _, segment in segments)
    ((prediction,),) = (
        create_documents_df(spark, [text])
        .select(language.detect_language("text", model))
        .collect()
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "aa" and 0.4 < prediction.score < 0.7


def test_drops_texts_without_known_language(spark, model):
    docs = create_documents_df(
        spark, ["kalo mine", "kalo mine suka даст непо", "ελληνικά", "12 %", "", None]
    )
    assert [
        row.doc_id for row in language.filter_by_language(docs, model).collect()
    ] == [0, 1]
    assert language.filter_by_language(docs, model, ["bb"]).isEmpty()


def test_keeps_texts_with_letters_in_unlabeled_corpus(spark, tmp_path):
    texts = ["kalo mine", "ελληνικά", "12 %", "", None]
    docs = read_table(
        spark, write_tables(tmp_path, documents=enumerate(texts)), "documents"
    )
    untrained_model = language.fit_language_model(docs)
    assert [
        row.doc_id
        for row in language.filter_by_language(docs, untrained_model).collect()
    ] == [0, 1]
    assert language.filter_by_language(docs, untrained_model, ["aa"]).isEmpty()


def test_handles_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "\u0301", generate_text(random.Random(2), 30_000)]
    held_out = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(texts))]
    rows = [
        (i, text, "unseen" if held_out[i] else "aa") for i, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, documents=[*rows, *rows, (None, "kalo", None)])
    actual = queries.language_id(spark, data_dir).collect()
    langs = ["aa" if any(map(str.isalpha, text or "")) else "und" for text in texts]
    expected = [*zip(held_out, langs), *zip(held_out, langs), (False, "aa")]
    assert [(row.held_out, row.lang_pred) for row in actual] == expected
    assert all(0 <= row.score <= 1 for row in actual)


def test_viterbi_matches_exhaustive_search():
    offsets = lengths_to_offsets(np.array([3, 0, 6, 1, 6, 5, 0]))
    penalty = 1.5
    scores = np.random.default_rng(0).normal(0, 2, (3, offsets[-1]))
    path = decoding.viterbi(scores, offsets, penalty)
    for start, stop in pairwise(offsets):
        path_scores = {
            states: sum(scores[state, start + i] for i, state in enumerate(states))
            - penalty * np.count_nonzero(np.diff(states))
            for states in product(range(3), repeat=stop - start)
        }
        assert tuple(path[start:stop]) == max(path_scores, key=path_scores.get)


@pytest.mark.parametrize("piece_words", [1, 7, 100])
@pytest.mark.parametrize("penalty", [0.0, 3.0, 1e6])
def test_chunked_decoding_matches_unchunked(monkeypatch, piece_words, penalty):
    """Integer scores cause many ties, and the largest penalty makes initial guesses persist."""
    rng = np.random.default_rng(1)
    offsets = lengths_to_offsets(np.array([0, 1500, 1, 0, 8, 301]))
    scores = rng.integers(-2, 1, (4, offsets[-1])).astype(np.float32)
    scores[1:][rng.random(scores[1:].shape) < 0.01] = -np.inf
    monkeypatch.setattr(decoding, "PIECE_WORDS", offsets[-1])
    unchunked_path = decoding.viterbi(scores, offsets, penalty)
    monkeypatch.setattr(decoding, "PIECE_WORDS", piece_words)
    assert (decoding.viterbi(scores, offsets, penalty) == unchunked_path).all()
