"""Exact Viterbi decoding with a state-switch penalty, for a batch of variable-length texts.

Texts are split into chunks that are decoded in parallel, one cursor per chunk, each initialized
with a guess for the preceding word. A cursor that enters the next chunk overwrites its values until
they match the stored ones, after which the guess had no effect (Maleki, Musuvathi and Mytkowicz,
"Parallelizing dynamic programming through rank convergence", 2014). On prose, this converges within
a few words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from twinledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

PIECE_WORDS = 500
# Each word is visited at most once per chunk of its text, so this cap keeps the worst case linear.
_MAX_CHUNKS = 128


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the optimal state for each word, given ``scores[state, word]`` and the text offsets.

    Ties are broken in favor of the next word's state, then the lowest state index.
    """
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[offsets] = True
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    chunk_offsets = _chunk_offsets(offsets)
    # Score of the best path ending in each state, relative to the best across all states.
    relative_scores = np.full_like(scores, np.nan)
    path = np.full(offsets[-1], -1)

    def forward_step(positions: np.ndarray) -> np.ndarray:
        previous = (
            np.fmax(relative_scores.take(positions - 1, axis=1), -penalty)
            * ~is_first[positions]
        )
        current = scores.take(positions, axis=1) + previous
        return current - current.max(axis=0)

    def backtrack_step(positions: np.ndarray) -> np.ndarray:
        next_state = path.take(positions + 1, mode="clip")
        same_state = (
            ~is_last[positions]
            & (next_state >= 0)
            & (relative_scores[next_state, positions] >= -penalty)
        )
        return np.where(same_state, next_state, best_states[positions])[None]

    _propagate_until_stable(
        relative_scores, forward_step, chunk_offsets[:-1], 1, is_last
    )
    best_states = relative_scores.argmax(axis=0)
    _propagate_until_stable(
        path[None], backtrack_step, chunk_offsets[1:] - 1, -1, is_first
    )
    return path


def _chunk_offsets(offsets: np.ndarray) -> np.ndarray:
    lengths = np.diff(offsets)
    n_chunks = np.minimum(-(-lengths // PIECE_WORDS), _MAX_CHUNKS)
    text_idx = offsets_to_row_indices(lengths_to_offsets(n_chunks))
    return np.append(
        offsets[text_idx]
        + concat_ranges(0, n_chunks) * lengths[text_idx] // n_chunks[text_idx],
        offsets[-1],
    )


def _propagate_until_stable(
    table: np.ndarray,
    compute: Callable[[np.ndarray], np.ndarray],
    cursors: np.ndarray,
    step: int,
    is_end: np.ndarray,
) -> None:
    """Update ``table`` in place, advancing each cursor until a column is unchanged or its text ends."""
    while len(cursors):
        values = compute(cursors)
        changed = (values != table.take(cursors, axis=1)).any(axis=0)
        for row, row_values in zip(table, values):
            row[cursors] = row_values
        cursors = cursors[changed & ~is_end[cursors]] + step
