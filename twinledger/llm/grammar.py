"""Re-Pair grammar compression for a shard of token ids (Larsson and Moffat, 2000).

A shard is serialized as the following consecutive little-endian sections:

    header    "TOKGRAM1", then the document, terminal, rule and symbol counts as uint64
    doc_ids   int64 per document
    no_id     one byte per document: 1 if its id is null
    offsets   uint32: the index of each document's first symbol, then the total symbol count
    lengths   uint32: the number of token ids each rule expands to
    rules     the left and right symbol of each rule
    symbols   the compressed documents

Symbols below ``terminals`` are token ids; symbol ``terminals + n`` refers to rule ``n``. Symbols are
16-bit if the vocabulary leaves enough of that range for rules, and 32-bit otherwise.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from twinledger.llm.arrays import list_values, lengths_to_offsets, run_offsets

_MAGIC = b"TOKGRAM1"
_HEADER = struct.Struct("<8s4Q")
# A rule takes as much space as four 16-bit symbols, so replacing a rarer pair would save nothing.
_MIN_PAIR_COUNT = 5
_RULES_PER_PASS = 4096
_MIN_RULES_PER_PASS = 256
_MAX_RULES = 32768
_SLOT_BITS = 17


@dataclass(frozen=True)
class Shard:
    doc_ids: pa.Array
    terminals: int
    offsets: np.ndarray
    lengths: np.ndarray
    rules: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(
        cls, doc_ids: pa.Array, token_ids: pa.Array, n_terminals: int
    ) -> Shard:
        """Replace the most frequent pairs with new symbols until none saves space or symbols run out.

        Each pass replaces many pairs at once. Rules never cross document boundaries.
        """
        dtype = _symbol_dtype(n_terminals)
        symbols, offsets = list_values(token_ids)
        symbols = symbols.astype(dtype)
        rules = np.zeros((0, 2), dtype)
        lengths = np.ones(n_terminals, np.uint32)
        max_symbols = min(n_terminals + _MAX_RULES, np.iinfo(dtype).max)
        while (
            max_new_rules := min(_RULES_PER_PASS, max_symbols - len(lengths))
        ) >= _MIN_RULES_PER_PASS:
            frequent_pairs, positions, pair_idx = _select_replacements(
                _pack_adjacent_pairs(symbols, offsets), max_new_rules
            )
            if not len(frequent_pairs):
                break
            symbols[positions] = len(lengths) + pair_idx
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[1:][positions] = False
            symbols = symbols.compress(keep_mask)
            offsets = offsets - np.searchsorted(positions, offsets)
            new_rules = frequent_pairs.view(dtype).reshape(-1, 2)
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
            )
        return cls(doc_ids, n_terminals, offsets, lengths[n_terminals:], rules, symbols)

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        magic, n_docs, n_terminals, n_rules, n_symbols = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        dtype = _symbol_dtype(n_terminals)
        position = _HEADER.size
        sections = []
        counts = (n_docs, n_docs, n_docs + 1, n_rules, 2 * n_rules, n_symbols)
        for section_dtype, count in zip(
            ("<i8", "?", "<u4", "<u4", dtype, dtype), counts
        ):
            sections.append(np.frombuffer(data, section_dtype, count, position).copy())
            position += sections[-1].nbytes
        raw_ids, null_mask, offsets, lengths, rules, symbols = sections
        doc_ids = pa.array(raw_ids, mask=null_mask)
        return cls(
            doc_ids, n_terminals, offsets, lengths, rules.reshape(-1, 2), symbols
        )

    def to_bytes(self) -> bytes:
        counts = (len(self.doc_ids), self.terminals, len(self.rules), len(self.symbols))
        sections = (
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.offsets.astype("<u4"),
            self.lengths.astype("<u4"),
            self.rules,
            self.symbols,
        )
        return b"".join(
            [
                _HEADER.pack(_MAGIC, *counts),
                *(section.tobytes() for section in sections),
            ]
        )

    def document_offsets(self) -> np.ndarray:
        """Return each document's starting token offset, followed by the total token count."""
        return self._positions[self.offsets]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover the range."""
        first = np.searchsorted(self._positions, start, "right") - 1
        last = min(np.searchsorted(self._positions, stop), len(self.symbols))
        base_offset = self._positions[first]
        token_ids = np.zeros(self._positions[last] - base_offset, np.int32)
        symbols = self.symbols[first:last]
        positions = self._positions[first:last] - base_offset
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_idx) - self.terminals, axis=0
            ).T
            positions = positions.take(nonterminal_idx)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left)]
            )
        return token_ids[start - base_offset : stop - base_offset]

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.uint32), self.lengths])

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.symbols))


def _symbol_dtype(n_terminals: int) -> np.dtype:
    return np.dtype("<u2" if n_terminals + _RULES_PER_PASS < 1 << 16 else "<u4")


def _pack_adjacent_pairs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each adjacent symbol pair into one integer, with an all-ones sentinel at document ends."""
    pairs = symbols.astype(f"<u{2 * symbols.itemsize}")
    pairs[:-1] |= pairs[1:] << (8 * symbols.itemsize)
    pairs[offsets[offsets > 0] - 1] = np.iinfo(pairs.dtype).max
    return pairs


def _select_replacements(
    pairs: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the pairs that still save space after overlaps are resolved.

    Return the pairs, the positions to replace, and the index of the pair at each position.
    """
    ranked_pairs = _find_frequent_pairs(pairs, limit)
    if not len(ranked_pairs):
        return ranked_pairs, ranked_pairs, ranked_pairs
    positions, ranks = _find_disjoint_occurrences(pairs, ranked_pairs)
    is_frequent = np.bincount(ranks, minlength=len(ranked_pairs)) >= _MIN_PAIR_COUNT
    selected_idx = np.flatnonzero(is_frequent.take(ranks))
    return (
        ranked_pairs[is_frequent],
        positions.take(selected_idx),
        (np.cumsum(is_frequent) - 1).take(ranks.take(selected_idx)),
    )


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    """Map pairs to slots by Fibonacci hashing. The table is sized to fit in the CPU cache."""
    bits = 8 * pairs.itemsize
    slots = pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))
    slots >>= bits - _SLOT_BITS
    return slots


def _find_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the most frequent pairs. On a hash collision, defer the rarer pair to the next pass."""
    sorted_pairs = np.sort(pairs)
    runs = run_offsets(
        sorted_pairs[: np.searchsorted(sorted_pairs, ~pairs.dtype.type(0))]
    )
    counts = np.diff(runs)
    frequent_idx = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    ranked_pairs = sorted_pairs[
        runs[
            frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")[: 2 * limit]]
        ]
    ]
    _, first_in_slot = np.unique(_hash_to_slots(ranked_pairs), return_index=True)
    return ranked_pairs[np.sort(first_in_slot)[:limit]]


def _find_disjoint_occurrences(
    pairs: np.ndarray, ranked_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of non-overlapping occurrences of ``ranked_pairs``.

    On overlap, the more frequent pair is kept. Runs of a repeated symbol are paired left to right.
    """
    rank_in_slot = np.zeros(1 << _SLOT_BITS, np.int32)
    rank_in_slot[_hash_to_slots(ranked_pairs)] = np.arange(len(ranked_pairs))
    slots = _hash_to_slots(pairs)
    positions = np.flatnonzero(ranked_pairs[rank_in_slot].take(slots) == pairs)
    ranks = rank_in_slot.take(slots.take(positions))
    overlaps = np.diff(positions) == 1
    rank_diff = np.diff(ranks)
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[:-1] = overlaps & (rank_diff < 0)
    drop_mask[1:] |= overlaps & (rank_diff > 0)
    repeats = np.flatnonzero(overlaps & (rank_diff == 0))
    run_start = np.maximum.accumulate(repeats * (np.diff(repeats, prepend=-2) > 1))
    drop_mask[repeats[(repeats - run_start) % 2 == 0] + 1] = True
    selected_idx = np.flatnonzero(~drop_mask)
    return positions.take(selected_idx), ranks.take(selected_idx)
