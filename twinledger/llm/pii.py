"""PII detection and redaction using only Spark built-in functions, with no shuffle.

Generators produce candidate spans that may overlap (:mod:`twinledger.llm.pii_candidates`). Those
that match a standard format and pass its validation are marked ``certain``. Boosted trees score the
rest by format and context, and a per-kind threshold on the calibrated probability selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from twinledger.llm.boosting import BoostedTrees
from twinledger.llm.calibration import fit_platt_scaling, sigmoid
from twinledger.llm.columns import quoted
from twinledger.llm.pii_candidates import (
    KINDS,
    candidates_sql,
    features_sql,
    let_sql,
    prefix_scan_sql,
)
from twinledger.llm.pii_examples import generate_synthetic_examples

_THRESHOLDS = np.arange(5, 100, 5) / 100


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]


def fit_span_model(
    annotated_df: DataFrame, max_groups: int = 100_000, beta: float = 2.0
) -> SpanModel:
    """Fit on ``text`` and its ground-truth ``spans``, an array of (kind, start, end) structs.

    Candidates are grouped by features and label, and the ``max_groups`` most frequent groups are
    used. A quarter of the texts is held out from tree training to calibrate probabilities and tune
    each kind's threshold for the best F-score, with recall weighted by ``beta``.
    """
    kind_sql = f"array{KINDS}[candidate.kind]"
    label_sql = f"""exists(spans, span ->
        span.kind = {kind_sql} AND span.start = candidate.start AND span.end = candidate.end)"""
    features_df = (
        annotated_df.selectExpr(
            "text", "spans", f"explode_outer({candidates_sql()}) AS candidate"
        )
        .filter("NOT candidate.certain")
        .selectExpr(
            f"{features_sql()} AS bits",
            "candidate.kind",
            f"int({label_sql} <=> true) AS label",
            "int(pmod(xxhash64(text), 4) = 0) AS kept_back",
        )
    )
    counts_df = (
        features_df.groupBy(*features_df.columns)
        .count()
        .orderBy(desc("count"), *features_df.columns)
    )
    groups = np.array(counts_df.take(max_groups), np.int64).reshape(-1, 5)
    feature_bits, _, labels, _, counts = groups[groups[:, 3] == 0].T
    trees = BoostedTrees.fit(feature_bits, labels * counts, counts)
    feature_bits, kinds, labels, _, counts = groups[groups[:, 3] == 1].T
    slope, intercept = fit_platt_scaling(trees.margins(feature_bits), labels, counts)
    probabilities = sigmoid(slope * trees.margins(feature_bits) + intercept)
    thresholds = (
        _find_best_threshold(probabilities, labels, counts * (kinds == kind_id), beta)
        for kind_id in range(len(KINDS))
    )
    return SpanModel(trees, slope, intercept, tuple(thresholds))


def fit_default_model(spark: SparkSession) -> SpanModel:
    """Fit a model on synthetic sentences, for use when no annotated text is available."""
    return fit_span_model(generate_synthetic_examples(spark))


def detect_pii_spans(text_col: str, model: SpanModel) -> Column:
    """Return the PII spans in the full text, sorted by start and then in ``KINDS`` order.

    Each span has a ``kind``, ``start`` and ``end`` (code points, end exclusive), a ``probability``,
    and a ``certain`` flag. Spans are deduplicated but may overlap. Null and empty texts have no
    spans. Rows are processed independently, in time roughly linear in text length, so duplicate
    rows get identical spans, other columns are ignored, and empty input gives empty output.
    """
    margin_sql = model.trees.margin_sql("bits")
    probability_sql = (
        f"1 / (1 + exp(-({model.slope!r}D * {margin_sql} + {model.intercept!r}D)))"
    )
    scored_sql = f"""transform({candidates_sql()}, candidate -> named_struct(
        'place', struct(candidate.start AS start, candidate.kind AS kind, candidate.end AS `end`),
        'doubtful', NOT candidate.certain,
        'probability', if(candidate.certain, 1D, {let_sql("bits", features_sql(), probability_sql)})))"""
    thresholds_sql = f"array({', '.join(f'{value!r}D' for value in model.thresholds)})"
    filtered_sql = f"filter({scored_sql}, span -> span.probability >= {thresholds_sql}[span.place.kind])"
    deduplicated_sql = (
        "filter(chosen, (span, n) -> NOT span.place <=> get(chosen, n - 1).place)"
    )
    spans_sql = f"""transform({let_sql("chosen", f"sort_array({filtered_sql})", deduplicated_sql)}, span -> named_struct(
        'kind', array{KINDS}[span.place.kind],
        'start', span.place.start,
        'end', span.place.end,
        'probability', span.probability,
        'certain', NOT span.doubtful))"""
    return expr(let_sql("text", _sanitize_text_sql(text_col), spans_sql))


def redact_spans(text_col: str, spans_col: str) -> Column:
    """Replace each span from :func:`detect_pii_spans` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without
    spans are returned unchanged.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so indexing needs no scan. Decoding strips the prepended BOM.
        bytes_sql = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {bytes_sql}), 'UTF-32')"

    prev_end_sql = "coalesce(get(reach, n - 1), 0)"
    segments_sql = f"""transform(spans, (span, n) -> if(span.start < {prev_end_sql}, '',
        {substring_sql(prev_end_sql, "span.start")} || '[' || upper(span.kind) || ']'))"""
    concat_sql = f"array_join({segments_sql}, '') || {substring_sql('array_max(reach)', 'length(given.text)')}"
    concat_sql = let_sql(
        "reach", prefix_scan_sql("spans.end", "greatest({}, {})"), concat_sql
    )
    concat_sql = let_sql(
        "wide",
        "encode(given.text, 'UTF-32')",
        let_sql("spans", "given.spans", concat_sql),
    )
    input_sql = f"named_struct('text', {_sanitize_text_sql(text_col)}, 'spans', {quoted(spans_col)})"
    redacted_sql = let_sql("given", input_sql, concat_sql)
    return expr(
        f"if(size({quoted(spans_col)}) > 0, {redacted_sql}, {quoted(text_col)})"
    )


def _sanitize_text_sql(text_col: str) -> str:
    return f"make_valid_utf8(coalesce({quoted(text_col)}, ''))"


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, counts: np.ndarray, beta: float
) -> float:
    """Return the threshold with the best F-score (the middle one if tied), or 1 if no positives."""
    if not (n_positives := labels @ counts):
        return 1.0
    predictions = probabilities >= _THRESHOLDS[:, None]
    scores = (
        predictions @ (labels * counts) / (beta**2 * n_positives + predictions @ counts)
    )
    best_thresholds = _THRESHOLDS[scores == scores.max()]
    return float(best_thresholds[len(best_thresholds) // 2])
