"""Parity sketches of shingle sets: the executor-side logic of the Jaccard similarity join.

Each shingle is hashed to one cell of a sketch and XORed into it. Shingles that two sets share
cancel out, so the number of differing cells is a lower bound on the size of their symmetric
difference. Wide cells (*blocks*) serve as join keys; one-bit cells are used to filter candidates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinledger.llm.arrays import (
    list_array,
    list_values,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    count_values_per_row,
)
from twinledger.llm.batches import BATCH_BYTES, slice_by_bytes
from twinledger.llm.words import hash_ngrams, split_words

SIGNATURE_SCHEMA = "signature long, text_id long, band long, spare long, salt long"
LINK_SCHEMA = "left long, right long, n_shared long, n_union long"
# Without extra blocks, the few shingles of a short text would often all hash to one block.
_EXTRA_BLOCKS = 16
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Match texts with at least ``percent`` Jaccard similarity over shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def holds(self, n_shared, n_union):
        return 100 * n_shared >= self.percent * n_union

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct 64-bit shingle hashes in ascending unsigned order."""
        words = split_words(pc.ascii_lower(texts), _build_non_whitespace_lookup())
        hashes, _, offsets = count_values_per_row(*hash_ngrams(words, self.words))
        return list_array(hashes.view(np.int64), offsets)

    def sizes(self, texts: pa.Array) -> pa.Array:
        return self.shingles(texts).value_lengths().cast(pa.int64())


def signatures(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's block signatures for its size band and those of possible larger matches.

    Sets that differ in at most ``k`` shingles share at least one of any ``k + 1`` blocks; ``spare``
    is the number of blocks beyond that minimum. From its third occurrence in a batch, a signature
    gets a ``salt``: it is known to be shared, so it need not be grouped with its duplicates.
    """
    for batch in batches:
        for batch_slice in slice_by_bytes(batch["text"], BATCH_BYTES // 2):
            hashes, offsets = list_values(rule.shingles(batch["text"][batch_slice]))
            signature, row_indices, band, spare = _compute_block_signatures(
                rule, hashes.view(np.uint64), offsets
            )
            text_id = batch["text_id"][batch_slice].to_numpy()[row_indices]
            order = np.argsort(signature)
            sorted_signatures = signature[order]
            salt = np.zeros(len(signature), np.int64)
            salted_indices = order[2:][sorted_signatures[2:] == sorted_signatures[:-2]]
            salt[salted_indices] = text_id[salted_indices] + 1
            yield pa.record_batch(
                [signature.view(np.int64), text_id, band, spare, salt],
                ["signature", "text_id", "band", "spare", "salt"],
            )


def find_tile_links(
    rule: SimilarityRule, emit_all_links: bool, tile: pa.Table
) -> pa.Table:
    """Return verified links between matching sets, within one chunk or across two chunks.

    Each link connects the ``anchor`` values of two sets. Unless ``emit_all_links`` is true, sets
    already in the same connected component are not compared, so there are fewer links than sets.
    """
    tile = tile.sort_by("chunk")
    hashes, offsets = list_values(tile["shingles"].combine_chunks())
    chunks = tile["chunk"].to_numpy()
    anchors = tile["anchor"].to_numpy()
    sizes = np.diff(offsets)
    sketches = _build_bit_sketches(hashes.view(np.uint64), offsets)
    high_chunk_start = np.searchsorted(chunks, tile["high"][0].as_py())
    components, links = anchors.copy(), []
    for left in np.flatnonzero(chunks == tile["low"][0].as_py()):
        start = max(left + 1, high_chunk_start)
        distances = np.bitwise_count(sketches[start:] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.flatnonzero(
            distances <= rule.max_difference(sizes[left], sizes[start:])
        )
        candidates = start + candidates[np.argsort(distances[candidates])]
        while len(candidates := candidates[components[candidates] != components[left]]):
            right, candidates = candidates[0], candidates[1:]
            shingle_sets = (
                hashes[offsets[row] : offsets[row + 1]] for row in (left, right)
            )
            n_shared = len(np.intersect1d(*shingle_sets, assume_unique=True))
            n_union = sizes[left] + sizes[right] - n_shared
            if rule.holds(n_shared, n_union):
                links.append((anchors[left], anchors[right], n_shared, n_union))
                if not emit_all_links:
                    components[components == components[right]] = components[left]
    columns = np.array(links, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["left", "right", "n_shared", "n_union"])


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band ``b`` with ``2**(b - 1) < size <= 2**b``. A pair uses its larger size."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def _compute_block_signatures(
    rule: SimilarityRule, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    sizes = np.diff(offsets)
    max_match_sizes = sizes * 100 // rule.percent
    band_counts = (_size_band(max_match_sizes) - _size_band(sizes) + 1) * (sizes > 0)
    row_indices = offsets_to_row_indices(lengths_to_offsets(band_counts))
    band = concat_ranges(_size_band(sizes), band_counts)
    set_size = sizes[row_indices]
    band_max_size = 1 << band
    n_required = (
        rule.max_difference(
            set_size, np.minimum(band_max_size, max_match_sizes[row_indices])
        )
        + 1
    )
    n_blocks = (
        rule.max_difference(band_max_size, band_max_size) * 3 // 2 + _EXTRA_BLOCKS
    )
    sketch_offsets = lengths_to_offsets(n_blocks)

    shingle_hashes = hashes.take(concat_ranges(offsets[row_indices], set_size))
    block_indices = (shingle_hashes >> 32).view(np.int64) * np.repeat(
        n_blocks, set_size
    ) >> 32
    block_indices += np.repeat(sketch_offsets[:-1], set_size)
    run_starts = run_offsets(block_indices)[:-1]
    parity = np.zeros(sketch_offsets[-1], np.uint64)
    parity[block_indices.take(run_starts)] = np.bitwise_xor.reduceat(
        shingle_hashes, run_starts
    )

    # Empty blocks match much of the corpus, so use them only to reach the required block count.
    cumulative_empty = lengths_to_offsets(parity == 0)
    spare = n_blocks - np.diff(cumulative_empty[sketch_offsets]) - n_required
    empty_cutoff = np.repeat(cumulative_empty[sketch_offsets[:-1]] - spare, n_blocks)
    selected_blocks = np.flatnonzero(
        (parity != 0) | (cumulative_empty[1:] <= empty_cutoff)
    )
    sketch_ids = offsets_to_row_indices(sketch_offsets).take(selected_blocks)
    signature = parity.take(selected_blocks) ^ mix64(
        band[sketch_ids] << 40 | selected_blocks - sketch_offsets[sketch_ids]
    )
    return (
        signature,
        row_indices[sketch_ids],
        band[sketch_ids],
        np.maximum(spare, 0)[sketch_ids],
    )


def _build_bit_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n_sets = len(offsets) - 1
    width = len(hashes) * _BITS_PER_SHINGLE // (64 * n_sets) + 1
    sketches = np.zeros(n_sets * width, np.uint64)
    indices = offsets_to_row_indices(offsets) * width + ((hashes >> 6) % width).view(
        np.int64
    )
    np.bitwise_xor.at(sketches, indices, 1 << (hashes & 63))
    return sketches.reshape(n_sets, width)


@cache
def _build_non_whitespace_lookup() -> np.ndarray:
    classes = np.ones(sys.maxunicode + 1, np.uint8)
    classes[list(b" \t\n\v\f\r")] = 0
    return classes
