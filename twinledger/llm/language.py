"""Language identification that labels the spans of mixed-language text.

A word's script determines its candidate languages, which are scored by Naive Bayes over byte
n-grams. Viterbi decoding then assigns a language to every word, with a penalty for each language
switch so that a loanword or a name does not start a span of its own.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, pmod, size, xxhash64

from twinledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    struct_array,
)
from twinledger.llm.batches import (
    BATCH_BYTES,
    apply_in_batches,
    slice_by_bytes,
    configure_executors,
    sanitize_text,
)
from twinledger.llm.columns import unique_column_name
from twinledger.llm.decoding import viterbi
from twinledger.llm.words import Words, build_codepoint_mask, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 250
# Unicode blocks of the major scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if more than this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
_NGRAM_BYTES = (1, 2, 3, 4)
_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
# Cap on the negative log probability that a single word contributes to a candidate language.
_MAX_WORD_COST = 5.0
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log probabilities and script masks, most frequent language first."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_size: int = 5000,
) -> LanguageModel:
    """Fit on the distinct texts in a hash-based sample of about ``sample_size`` rows per language.

    Rows with a null language are dropped. The model uses 256 kB per language. Raises
    ``ValueError`` if there are more than :data:`MAX_LANGUAGES` languages.
    """
    configure_executors(docs.sparkSession)
    labelled_df = docs.select(
        col(lang_col).alias("lang"), sanitize_text(text_col).alias("text")
    ).dropna()
    lang_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    counts = np.zeros((len(lang_counts), _FEATURES + _SCRIPTS))
    if lang_counts:
        lang_id = (
            array_position(lit([lang for lang, _ in lang_counts]), col("lang")) - 1
        )
        hash_bucket = pmod(
            xxhash64("text"), lit([count for _, count in lang_counts])[lang_id]
        )
        sample_df = (
            labelled_df.where(hash_bucket < sample_size)
            .select(lang_id.alias("language"), "text")
            .distinct()
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams_and_scripts, "language long, cell long, n double"
        )
        totals = (
            partial_counts_df.groupBy("language", "cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["cell"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    ngram_counts = counts[:, :_FEATURES]
    script_counts = counts[:, _FEATURES:]
    ngram_probs = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(
        tuple(lang for lang, _ in lang_counts),
        np.log(0.99 * ngram_probs + 0.01 / _FEATURES).astype(np.float32),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
    )


def detect_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = 8.0
) -> Column:
    """Return a struct of the full text's primary ``lang``, a ``score`` from 0 to 1, and ``spans``.

    Each span covers the first to the last letter of a single-language segment, as code point
    offsets with an exclusive end. The primary language has the greatest total span length; ties go
    to the language that was more frequent in training. The score is its fraction of the total span
    length times the mean probability of its words.

    Null texts and texts without letters are ``und`` with score 0, as is every text if the model has
    no languages. Spans in a script that no language uses are ``und``; a text with only such spans
    gets the most frequent language and score 0. Rows are labelled independently, so duplicate rows
    get identical results, other columns are ignored, and empty input gives empty output.
    """
    batch_bytes = BATCH_BYTES * 4 // max(8, len(model.languages))
    detect_batch = partial(_detect_language_batch, model, switch_penalty)
    return apply_in_batches(
        detect_batch, sanitize_text(text), _RESULT_SCHEMA, batch_bytes
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows detected as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. The default threshold keeps text that quotes other languages. It
    drops text that is null, has no letters, is mostly in an unknown script, or is too mixed to have
    a primary language. A model with no languages cannot score text, so by default it drops only
    texts without letters.
    """
    temp_col = unique_column_name(docs, "language")
    detected = col(temp_col)
    if languages is None and not model.languages:
        condition = size(detected["spans"]) > 0
    else:
        allowed_languages = model.languages if languages is None else languages
        condition = detected["lang"].isin([*allowed_languages]) & (
            detected["score"] >= min_score
        )
    return (
        docs.withColumn(temp_col, detect_language(text_col, model))
        .where(condition)
        .drop(temp_col)
    )


@cache
def _build_script_lookup() -> np.ndarray:
    is_letter = build_codepoint_mask(np.strings.isalpha)
    script_ids = np.ones(len(is_letter), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    return script_ids * is_letter


def _distinct_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return all words, their vocabulary ids, and the index of one occurrence per distinct word."""
    words = split_words(pc.utf8_lower(texts), _build_script_lookup())
    word_ids, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    return words, word_ids, unique_indices


def _hash_ngrams(
    words: Words, word_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hashes and offsets of the selected words, padded with spaces."""
    lengths = words.ends[word_indices] - words.starts[word_indices]
    padded_offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(padded_offsets[-1] + 3, ord(" "), np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(words.starts[word_indices], lengths)
    ]
    byte_windows = np.ndarray(padded_offsets[-1], "<u4", padded, strides=(1,)).copy()
    for n in _NGRAM_BYTES:
        counts = np.maximum(lengths + 3 - n, 1)
        ngrams = byte_windows.take(concat_ranges(padded_offsets[:-1], counts)) & (
            (1 << 8 * n) - 1
        )
        yield (ngrams * 0x9E3779B1 >> (32 - _FEATURE_BITS)).astype(
            np.intp
        ), lengths_to_offsets(counts)


def _count_ngrams_and_scripts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count n-gram and script occurrences per language within a partition."""
    counts_by_lang = {}
    for batch in batches:
        for lang_id in pc.unique(batch["language"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], lang_id))
            counts = counts_by_lang.setdefault(lang_id, np.zeros(_FEATURES + _SCRIPTS))
            for batch_slice in slice_by_bytes(texts, BATCH_BYTES // 2):
                words, word_ids, unique_indices = _distinct_words(texts[batch_slice])
                counts[_FEATURES:] += np.bincount(words.classes, minlength=_SCRIPTS)
                for ngrams, offsets in _hash_ngrams(words, unique_indices):
                    frequencies = np.repeat(np.bincount(word_ids), np.diff(offsets))
                    counts[:_FEATURES] += np.bincount(ngrams, frequencies, _FEATURES)
    for lang_id, counts in counts_by_lang.items():
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "language": np.full_like(cells, lang_id),
                "cell": cells,
                "n": counts[cells],
            }
        )


def _score_words(
    model: LanguageModel, words: Words, word_indices: np.ndarray
) -> np.ndarray:
    """Return per-language log probabilities for the selected words; the last row is ``und``."""
    scores = np.zeros((len(model.languages) + 1, len(word_indices)), np.float32)
    for ngrams, offsets in _hash_ngrams(words, word_indices):
        for lang_scores, weights in zip(scores, model.weights):
            lang_scores += np.add.reduceat(weights.take(ngrams), offsets[:-1])
    is_candidate = model.scripts[:, words.classes[word_indices]]
    is_candidate = np.vstack([is_candidate, ~is_candidate.any(axis=0)])
    # Average over n-gram sizes, since each byte would otherwise be counted once per size.
    scores = np.where(is_candidate, scores / len(_NGRAM_BYTES), -np.inf)
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    return np.where(is_candidate, np.maximum(scores, -_MAX_WORD_COST), -np.inf)


def _detect_language_batch(
    model: LanguageModel, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    words, word_ids, unique_indices = _distinct_words(texts)
    scores = _score_words(model, words, unique_indices).take(word_ids, axis=1)
    path = viterbi(scores, words.offsets, switch_penalty)
    labels = pa.array([*model.languages, UNDETERMINED])

    text_lang_keys = offsets_to_row_indices(words.offsets) * len(labels) + path
    span_offsets = run_offsets(text_lang_keys)
    text_indices, lang_ids = np.divmod(text_lang_keys[span_offsets[:-1]], len(labels))
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_start, start, end = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.bounds[text_indices],
            words.starts[span_offsets[:-1]],
            words.ends[span_offsets[1:] - 1],
        )
    )
    spans = struct_array(
        start=start - text_start, end=end - text_start, lang=labels.take(lang_ids)
    )

    word_probs = np.exp(scores[path, np.arange(len(path))], dtype=np.float64)
    confidence = np.add.reduceat(word_probs, span_offsets[:-1]) / np.diff(span_offsets)
    coverage, weighted_coverage = np.zeros((2, len(texts), len(labels)))
    np.add.at(coverage, (text_indices, lang_ids), end - start)
    np.add.at(weighted_coverage, (text_indices, lang_ids), (end - start) * confidence)
    total_coverage = coverage.sum(axis=1)
    coverage[:, -1] = weighted_coverage[:, -1] = 0
    primary_lang_ids = np.where(
        total_coverage > 0, coverage.argmax(axis=1), len(model.languages)
    )
    return struct_array(
        lang=labels.take(primary_lang_ids),
        score=weighted_coverage[np.arange(len(texts)), primary_lang_ids]
        / np.maximum(total_coverage, 1),
        spans=list_array(spans, np.searchsorted(span_offsets, words.offsets)),
    )
