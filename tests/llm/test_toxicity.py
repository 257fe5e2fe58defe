"""Test held-out toxicity accuracy and calibration, and k-NN against dense cosine similarity."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_tables,
)
from twinledger.llm import queries
from twinledger.llm.tables import read_table
from twinledger.llm.toxicity import fit_toxicity_model, score_toxicity

# Made-up words used as placeholders for insults.
INSULTS = ["grubnik", "snorvel", "blatch", "wumpf"]


def generate_labelled_texts(rng: random.Random, count: int) -> list[tuple[str, int]]:
    rows = []
    for i in range(count):
        insults = rng.choices(INSULTS, k=rng.randint(1, 6)) if i % 4 == 0 else []
        rows.append((" ".join([generate_text(rng, 40), *insults]), int(bool(insults))))
    return rows


def test_held_out_accuracy_and_calibration(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_pdf = scores_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert labelled_pdf.predicted[labelled_pdf.toxic == 1].mean() > 0.9
    assert labelled_pdf.predicted[labelled_pdf.toxic == 0].mean() < 0.02
    assert labelled_pdf.score.mean() == pytest.approx(
        labelled_pdf.toxic.mean(), abs=0.02
    )


def test_evidence_matches_exact_nearest_neighbours(spark):
    texts, labels = zip(*generate_labelled_texts(random.Random(0), 300))
    docs_df = create_documents_df(spark, texts)
    labels_df = spark.createDataFrame(
        list(enumerate(labels[:200])), "doc_id long, toxic int"
    )
    model = fit_toxicity_model(docs_df, labels_df, neighbours=5)
    counts = np.array(
        [[text.split().count(word) for word in INSULTS] for text in texts]
    )
    idf = 1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=0)))
    vectors = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    actual = docs_df.select(score_toxicity("text", model)).collect()
    for (prediction,), similarities in zip(
        actual, (vectors @ vectors[:200].T).round(9)
    ):
        nearest = [
            n for n in np.argsort(-similarities, kind="stable")[:5] if similarities[n]
        ]
        assert prediction.evidence == [
            (n, pytest.approx(similarities[n]), True) for n in nearest
        ]


def test_handles_edge_case_rows_without_leaking_held_out_labels(spark, tmp_path):
    rng = random.Random(1)
    texts, labels = zip(*generate_labelled_texts(rng, 200))
    # Flip every held-out label so that leakage into training would affect the predictions.
    label_rows = [
        (n, label ^ (zlib.crc32(b"%d" % n) % 4 == 2)) for n, label in enumerate(labels)
    ]
    edge_case_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, f"{generate_text(rng, 30_000)} GRUBNIK!"]
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*enumerate(texts), *enumerate(texts), *edge_case_rows],
        labels=[*label_rows, *label_rows, (None, 1), (1, None), (999, 1)],
    )
    actual = queries.toxicity_scores(spark, data_dir).collect()
    assert [row.predicted for row in actual] == [
        *labels,
        *labels,
        *[0] * len(EDGE_CASE_TEXTS),
        1,
    ]
    assert all(0 <= row.score <= 1 for row in actual)
