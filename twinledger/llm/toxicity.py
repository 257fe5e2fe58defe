"""Toxicity scoring by k-nearest-neighbour voting, with the labelled neighbours as evidence.

Texts are TF-IDF vectors over the words that are significantly more frequent in toxic examples.
With the full vocabulary, neighbours would match on topic regardless of any abusive sentences.
Exact cosine similarity search uses a block-max index (:mod:`twinledger.llm.wand`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count_if, explode, when, xxhash64

from twinledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    struct_array,
    count_values_per_row,
)
from twinledger.llm.batches import (
    BATCH_BYTES,
    apply_in_batches,
    slice_by_bytes,
    sanitize_text,
)
from twinledger.llm.calibration import fit_platt_scaling, sigmoid
from twinledger.llm.wand import BlockMaxIndex, SparseEntries
from twinledger.llm.words import tokenize_normalized
from twinledger.sources.scratch import materialize, scratch_scope

_BATCH_BYTES = BATCH_BYTES // 2
# Limit expected false positives in the vocabulary to 1 per 1,000 candidate words and 10 in total.
_MIN_ODDS_AGAINST_CHANCE = 1000
_MIN_ODDS_WORDS = 10
# A non-toxic pseudo-example at cosine 1, so a few distant toxic neighbours cannot dominate the vote.
_VOTE_SMOOTHING = 1.0
_RESULT_SCHEMA = "score double, vote double, evidence array<struct<doc_id long, cosine double, toxic boolean>>"


@dataclass(frozen=True)
class TfidfVectorizer:
    """A vocabulary of word hashes and their inverse document frequencies."""

    vocabulary: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseEntries:
        """Return L2-normalized vectors with each term weighted by ``(1 + ln count) * idf``."""
        rows, terms, counts = _count_terms(self.vocabulary, texts)
        weights = (1 + np.log(counts)) * self.idf[terms]
        return SparseEntries(
            rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )

    def lists(self, texts: pa.Array) -> pa.Array:
        rows, terms, weights = self.vectors(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return list_array(struct_array(term=terms, weight=weights), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    vectorizer: TfidfVectorizer
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    slope: float
    intercept: float

    def judge(self, texts: pa.Array) -> pa.Array:
        queries = self.vectorizer.vectors(texts)
        nearest, cosines = self.index.nearest(queries, len(texts), self.neighbours)
        vote = _compute_weighted_votes(self.is_toxic, nearest, cosines)
        is_match = nearest >= 0
        evidence = struct_array(
            doc_id=self.example_ids[nearest[is_match]],
            cosine=cosines[is_match],
            toxic=self.is_toxic[nearest[is_match]],
        )
        return struct_array(
            score=sigmoid(self.slope * vote + self.intercept),
            vote=vote,
            evidence=list_array(evidence, lengths_to_offsets(is_match.sum(axis=1))),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled documents, sampled by integer id hash.

    The vocabulary has at most ``max_terms`` words, with document frequencies computed over all of
    ``docs``. Votes are calibrated on leave-one-out predictions for the examples. Rows with a null
    id or label are dropped. Examples are deduplicated by id and by text, and count as toxic if any
    duplicate is labelled toxic.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled_labels), "id")
    for dedup_key, other_col in (("id", "text"), ("text", "id")):
        examples = examples.groupBy(dedup_key).agg(
            F.min(other_col).alias(other_col), F.max("toxic").alias("toxic")
        )
    with scratch_scope():
        examples = materialize(examples)
        vocabulary = _select_discriminative_words(examples, max_terms)
        vectorizer = TfidfVectorizer(vocabulary, _compute_idf(texts, vocabulary))
        return_type = "array<struct<term: long, weight: double>>"
        vector = apply_in_batches(
            vectorizer.lists, col("text"), return_type, _BATCH_BYTES
        )
        table = (
            examples.select("id", "toxic", vector.alias("vector"))
            .toArrow()
            .sort_by("id")
        )
    return _build_model(table, vectorizer, neighbours)


def score_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score each full text, returning a struct of ``score`` (0 to 1), ``vote`` and ``evidence``.

    ``evidence`` lists the nearest examples, with ties broken by smallest id. ``vote`` weights them
    by squared cosine similarity, and ``score`` is the calibrated vote. A text with no vocabulary
    words, such as a null or empty one, has no evidence and gets the score for a zero vote. If the
    model has no examples, all scores are 0. Rows are scored independently: duplicates get equal
    scores, other columns are ignored, and empty input produces empty output.
    """
    return apply_in_batches(model.judge, sanitize_text(text), _RESULT_SCHEMA)


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = tokenize_normalized(texts)
    hashes, _, offsets = count_values_per_row(
        words.hashes.view(np.int64), words.offsets
    )
    return list_array(hashes, offsets)


def _select_discriminative_words(examples: DataFrame, max_terms: int) -> pd.Index:
    """Select the words most associated with toxic examples using a likelihood-ratio test.

    Under the null hypothesis, at most one in ``n`` log-likelihood ratios exceeds ``ln n``.
    """
    n_examples, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_examples + 2)
    words = apply_in_batches(_distinct_words, col("text"), "array<long>", _BATCH_BYTES)
    occurrences = examples.select("toxic", words.alias("words")).select(
        "toxic", explode("words")
    )
    word_stats = materialize(
        occurrences.groupBy(col("col").alias("word"))
        .agg(F.count("*").alias("holders"), avg(col("toxic").cast("int")).alias("rate"))
        .where("holders > 1")
    )
    rate = col("rate")
    log_likelihood_ratio = col("holders") * sum(
        when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in ((rate, base_rate), (1 - rate, 1 - base_rate))
    )
    min_odds = max(_MIN_ODDS_AGAINST_CHANCE, word_stats.count() / _MIN_ODDS_WORDS)
    significant = word_stats.where(
        (rate > base_rate) & (log_likelihood_ratio > log(min_odds))
    )
    top_words = significant.orderBy(log_likelihood_ratio.desc(), "word").limit(
        max_terms
    )
    return pd.Index(top_words.select("word").toArrow()["word"].to_numpy())


def _count_terms(vocabulary: pd.Index, texts: pa.Array) -> SparseEntries:
    keys = [np.zeros(0, np.int64)]
    for batch_slice in slice_by_bytes(texts, _BATCH_BYTES):
        words = tokenize_normalized(texts[batch_slice])
        terms = vocabulary.get_indexer(words.hashes.view(np.int64))
        positions = np.flatnonzero(terms >= 0)
        rows = batch_slice.start + offsets_to_row_indices(
            np.searchsorted(positions, words.offsets)
        )
        keys.append(rows << 32 | terms[positions])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseEntries(unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts)


def _compute_idf(texts: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    n_terms = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count document frequencies in a partition. The last entry is its total document count."""
        doc_freqs = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            terms = _count_terms(vocabulary, batch["text"]).terms
            doc_freqs += np.append(np.bincount(terms, minlength=n_terms), len(batch))
        yield pa.record_batch({"term": np.arange(n_terms + 1), "holders": doc_freqs})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "term long, holders long"
    )
    doc_freqs = np.zeros(n_terms + 1)
    for term, count in partial_counts.groupBy("term").sum("holders").collect():
        doc_freqs[term] = count
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _build_model(
    examples: pa.Table, vectorizer: TfidfVectorizer, neighbours: int
) -> ToxicityModel:
    n_examples = len(examples)
    vector_lists = examples["vector"].combine_chunks()
    rows = offsets_to_row_indices(
        lengths_to_offsets(vector_lists.value_lengths().to_numpy())
    )
    vectors = SparseEntries(
        rows, *(field.to_numpy() for field in vector_lists.flatten().flatten())
    )
    index = BlockMaxIndex(vectors, n_examples, len(vectorizer.vocabulary))
    is_toxic = examples["toxic"].to_numpy().astype(bool)
    nearest, cosines = index.nearest(vectors, n_examples, neighbours + 1)
    self_indices = np.arange(n_examples)[:, None]
    leave_one_out = (
        self_indices,
        np.argsort(nearest == self_indices, axis=1, kind="stable")[:, :-1],
    )
    votes = _compute_weighted_votes(
        is_toxic, nearest[leave_one_out], cosines[leave_one_out]
    )
    platt_params = (
        fit_platt_scaling(votes, is_toxic, np.ones(n_examples))
        if n_examples
        else (0.0, -np.inf)
    )
    return ToxicityModel(
        vectorizer,
        index,
        examples["id"].to_numpy(),
        is_toxic,
        neighbours,
        *platt_params,
    )


def _compute_weighted_votes(
    is_toxic: np.ndarray, nearest: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    weights = cosines**2
    toxic_weights = weights * np.append(is_toxic, False)[nearest]
    return toxic_weights.sum(axis=1) / (weights.sum(axis=1) + _VOTE_SMOOTHING)
