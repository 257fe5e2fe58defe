"""Detect test set contamination in training text.

Questions and answers are split into segments and indexed by the BM25 weights of their word bigrams.
Each text is split into passages twice the segment length with 50% overlap, so every leaked segment
is fully contained in a passage. Each passage queries the index for all segments scoring above a
threshold (:mod:`twinledger.llm.wand`), and its surrounding text is then verified against the item's
question and answer. The corpus is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    octet_length,
    pmod,
    size,
    sort_array,
    split,
    trim,
    xxhash64,
)

from twinledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from twinledger.llm.batches import BATCH_BYTES, apply_in_batches, sanitize_text
from twinledger.llm.columns import unique_column_name
from twinledger.llm.wand import BlockMaxIndex, SparseEntries
from twinledger.llm.words import hash_ngrams, tokenize_normalized
from twinledger.sources.scratch import materialize

# Maximum bytes of item text per broadcast index; the index uses about 20x this much memory.
# Larger item sets require additional passes over the corpus.
INDEX_BYTES = 8 * 1024 * 1024
_K1, _B = 1.2, 0.75
_LEAK_FIELDS = {
    "item_id": "long",
    "matched_words": "long",
    "question_overlap": "double",
    "answer_overlap": "double",
    "score": "double",
}
_ARROW_TYPES = {"long": pa.int64(), "double": pa.float64()}


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for detecting a test item in a text, ignoring case, punctuation and whitespace.

    A passage retrieves a segment if it scores at least ``min_score`` times the segment's BM25 score
    against itself. An item word is matched if it is part of an n-gram of ``match_words`` words that
    also occurs near the passage. The item has leaked if at least ``min_overlap`` of its question or
    answer is matched and the matched words total at least ``evidence_words`` (or the question
    length, if shorter).
    """

    min_score: float = 0.3
    min_overlap: float = 0.5
    match_words: int = 5
    evidence_words: int = 10
    term_words: int = 2
    segment_terms: int = 32


DEFAULT_RULE = ContaminationRule()


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    text_col: str = "text",
    output_col: str = "leaks",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add an array column of the test items found in each full text, sorted in descending order.

    ``items`` must have an integer ``item_id``, a ``question`` and an ``answer``. Each leak contains
    the ``item_id``, ``matched_words``, the matched fractions ``question_overlap`` and
    ``answer_overlap`` (null if that part has no words), and the normalized BM25 ``score``.

    Null texts, questions and answers are treated as empty. Items shorter than ``rule.match_words``
    provide too little evidence and are never reported. Items are deduplicated, and each row of
    ``docs`` is evaluated independently. If ``items`` is empty, every array is empty. Other columns
    are preserved, but an existing ``output_col`` is overwritten.
    """
    part_cols = [sanitize_text(part).alias(part) for part in ("question", "answer")]
    distinct_items = materialize(
        items.select(col("item_id").cast("long"), *part_cols).distinct()
    )
    total_bytes = distinct_items.agg(
        F.sum(octet_length(concat("question", "answer")) + 8)
    ).first()[0]
    n_passes = ceil((total_bytes or 1) / index_bytes)
    return_type = f"array<struct<{', '.join(map(' '.join, _LEAK_FIELDS.items()))}>>"
    temp_col = unique_column_name(docs, "found")
    result = docs.withColumn(temp_col, array().cast(return_type))
    for pass_idx in range(n_passes):
        pass_items = distinct_items.where(
            pmod(xxhash64(*distinct_items.columns), n_passes) == pass_idx
        )
        index = _ItemIndex(pass_items.toArrow(), rule)
        leaks = apply_in_batches(
            index.leaks, sanitize_text(text_col), return_type, BATCH_BYTES // 2
        )
        result = materialize(result) if pass_idx else result
        result = result.withColumn(temp_col, concat(temp_col, leaks))
    return result.withColumn(output_col, sort_array(temp_col, asc=False)).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = DEFAULT_RULE,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a test item, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        with_leaks(docs, items, rule, text_col, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def build_completion_items(passages: DataFrame) -> DataFrame:
    """Build items from ``item_id`` and ``text``: the last third is the answer, the rest the question."""
    words = split(trim(sanitize_text("text")), r"\s+")
    question_len = F.ceil(size(words) * 2 / 3).cast("int")
    return passages.select(
        "item_id",
        array_join(F.slice(words, 1, question_len), " ").alias("question"),
        array_join(F.slice(words, question_len + 1, size(words)), " ").alias("answer"),
    )


class _ItemIndex:
    def __init__(self, items: pa.Table, rule: ContaminationRule):
        question, answer = (
            items[part].combine_chunks().cast(pa.string())
            for part in ("question", "answer")
        )
        words = tokenize_normalized(pc.binary_join_element_wise(question, answer, " "))
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes
        self._offsets = words.offsets
        self._question_words = np.diff(tokenize_normalized(question).offsets)

        ngrams, offsets = hash_ngrams(
            replace(words, offsets=self._part_offsets()), rule.term_words
        )
        lengths = np.diff(offsets)
        part = offsets_to_row_indices(offsets)
        n_segments = -(-lengths // rule.segment_terms)
        segment_ids = (
            lengths_to_offsets(n_segments)[part]
            + concat_ranges(0, lengths) * n_segments[part] // lengths[part]
        )
        term_ids, vocabulary = pd.factorize(ngrams)
        self._vocabulary = pd.Index(vocabulary)
        self._item_of_segment = (
            offsets_to_row_indices(lengths_to_offsets(n_segments)) // 2
        )
        self._index = BlockMaxIndex(
            _compute_bm25_weights(segment_ids, term_ids),
            n_segments.sum(),
            len(vocabulary),
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        stride = self._rule.segment_terms
        ngrams, offsets = hash_ngrams(words, self._rule.term_words)
        passage_offsets = lengths_to_offsets(-(-np.diff(offsets) // stride))
        queries = self._queries(ngrams, offsets, passage_offsets)
        passage_to_text = offsets_to_row_indices(passage_offsets)
        leaks_by_text = [{} for _ in range(len(texts))]
        for passage, segment, score in self._index.above(queries, self._rule.min_score):
            text_idx = passage_to_text[passage]
            item_idx = self._item_of_segment[segment]
            text_words = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            leak = self._verify(
                item_idx,
                text_words,
                (passage - passage_offsets[text_idx]) * stride,
                score,
            )
            if leak:
                leaks_by_text[text_idx][item_idx] = max(
                    leak,
                    leaks_by_text[text_idx].get(item_idx, leak),
                    key=_leak_sort_key,
                )
        leak_type = pa.struct(
            {name: _ARROW_TYPES[sql_type] for name, sql_type in _LEAK_FIELDS.items()}
        )
        return pa.array(
            [list(leaks.values()) for leaks in leaks_by_text], pa.list_(leak_type)
        )

    def _part_offsets(self) -> np.ndarray:
        """Return the offsets of each question and answer, so they can be retrieved independently.

        If either is too short to match on its own, the first part is empty and the second holds both.
        """
        starts = self._offsets[:-1]
        question_lens = self._question_words
        can_split = (
            np.minimum(question_lens, np.diff(self._offsets) - question_lens)
            >= self._rule.match_words
        )
        return np.append(
            np.column_stack([starts, starts + question_lens * can_split]),
            self._offsets[-1],
        )

    def _queries(
        self, ngrams: np.ndarray, offsets: np.ndarray, passage_offsets: np.ndarray
    ) -> SparseEntries:
        """Return the indexed terms per passage. Each term also belongs to the preceding passage."""
        term_ids = self._vocabulary.get_indexer(ngrams)
        positions = np.flatnonzero(term_ids >= 0)
        text_idx = offsets_to_row_indices(np.searchsorted(positions, offsets))
        local_passage_idx = (positions - offsets[text_idx]) // self._rule.segment_terms
        keys = (passage_offsets[text_idx] + local_passage_idx) << 32 | term_ids[
            positions
        ]
        keys = np.sort(np.concatenate([keys, keys[local_passage_idx > 0] - (1 << 32)]))
        keys = keys[run_offsets(keys)[:-1]]
        return SparseEntries(keys >> 32, keys & 0xFFFFFFFF, np.ones(len(keys)))

    def _verify(
        self, item_idx: int, text_words: np.ndarray, start: int, score: float
    ) -> dict | None:
        rule = self._rule
        question_len = self._question_words[item_idx]
        item_words = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        margin = len(item_words) + rule.segment_terms
        context = text_words[
            max(0, start - margin) : start + 2 * rule.segment_terms + margin
        ].tolist()
        matched = _ngram_match_mask(item_words, context, rule.match_words)
        if sum(matched) < min(rule.evidence_words, question_len or len(item_words)):
            return None
        overlaps = []
        for part in (slice(question_len), slice(question_len, None)):
            part_len = len(item_words[part])
            if 0 < part_len < rule.match_words and any(
                _ngram_match_mask(item_words[part], context, part_len)
            ):
                matched[part] = [True] * part_len
            overlaps.append(sum(matched[part]) / part_len if part_len else None)
        if max(overlap or 0 for overlap in overlaps) < rule.min_overlap:
            return None
        return dict(
            zip(
                _LEAK_FIELDS, (self._item_ids[item_idx], sum(matched), *overlaps, score)
            )
        )


def _leak_sort_key(leak: dict) -> tuple[int, float]:
    return leak["matched_words"], leak["score"]


def _compute_bm25_weights(
    segment_ids: np.ndarray, term_ids: np.ndarray
) -> SparseEntries:
    """Compute BM25 term weights, normalized to sum to 1 within each segment."""
    lengths = np.bincount(segment_ids, minlength=1)
    keys, term_freq = np.unique(segment_ids << 32 | term_ids, return_counts=True)
    segment, term = keys >> 32, keys & 0xFFFFFFFF
    doc_freq = np.bincount(term)[term]
    idf = np.log1p((len(lengths) - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _K1 * (1 - _B + _B * lengths[segment] / lengths.mean())
    weights = idf * term_freq * (_K1 + 1) / (term_freq + length_norm)
    return SparseEntries(
        segment, term, weights / np.bincount(segment, weights)[segment]
    )


def _ngram_match_mask(words: list[int], context: list[int], n: int) -> list[bool]:
    """Return a mask of the words covered by an n-gram that also occurs in ``context``."""
    context_ngrams = set(zip(*(context[shift:] for shift in range(n))))
    matched = [False] * len(words)
    for start in range(len(words) - n + 1):
        if tuple(words[start : start + n]) in context_ngrams:
            matched[start : start + n] = [True] * n
    return matched
