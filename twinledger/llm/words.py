"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from twinledger.llm.arrays import mix64, lengths_to_offsets, concat_ranges, text_bytes

# Characters in this class are tokenized individually because their scripts do not use spaces.
_SINGLE_CHAR_CLASS = 255
_KANA_AND_HAN = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with each word stored as a byte range of ``data``.

    Text ``n`` starts at byte ``bounds[n]`` and word index ``offsets[n]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    classes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_chunk(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return chunks[starts] & _LEADING_BYTE_MASKS.take(sizes, mode="clip")

        sizes = self.ends - self.starts
        hashes = mix64(
            read_chunk(self.starts, sizes) + sizes.view(np.uint64) * 0x9E3779B97F4A7C15
        )
        pending = np.flatnonzero(sizes > 8)
        for pos in (8, 16, 24):
            unread = sizes[pending] - pos
            hashes[pending] = mix64(
                hashes[pending] ^ read_chunk(self.starts[pending] + pos, unread)
            )
            pending = pending[unread > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def split_words(texts: pa.Array, class_table: np.ndarray) -> Words:
    """Split texts into runs of characters of the same class.

    ``class_table`` maps each code point to its class. Class 0 marks separators.
    """
    data, bounds = text_bytes(texts)
    classes = np.frombuffer(
        bytearray(data).translate(class_table[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    classes[non_ascii] = np.repeat(
        class_table[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = classes[1:] != classes[:-1]
    is_split[
        non_ascii[
            (classes[non_ascii] == _SINGLE_CHAR_CLASS) & (data[non_ascii] >= 0xC0)
        ]
    ] = is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    word_runs = np.flatnonzero(classes.take(splits[:-1]) > 0)
    starts = splits.take(word_runs)
    ends = splits[1:].take(word_runs)
    return Words(
        data,
        bounds,
        starts,
        ends,
        classes.take(starts),
        np.searchsorted(starts, bounds),
    )


def build_codepoint_mask(predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Evaluate a NumPy string predicate on every Unicode code point."""
    return predicate(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens, with one token per Han or kana character."""
    return split_words(pc.utf8_lower(texts), _build_char_classes())


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and their per-text offsets.

    A text with at least one but fewer than ``n`` words produces a single n-gram.
    """
    word_counts = np.diff(words.offsets)
    pad_positions = np.repeat(words.offsets[1:], n - 1)
    padded = np.insert(words.hashes, pad_positions, 0)
    hashes = padded.copy()
    for shift in range(1, n):
        hashes *= 0x9E3779B97F4A7C15
        hashes[:-shift] += padded[shift:]
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * (n - 1)
    return mix64(hashes.take(concat_ranges(starts, ngram_counts))), lengths_to_offsets(
        ngram_counts
    )


@cache
def _build_char_classes() -> np.ndarray:
    classes = build_codepoint_mask(np.strings.isalnum).astype(np.uint8)
    for first, last in _KANA_AND_HAN:
        classes[first : last + 1] *= _SINGLE_CHAR_CLASS
    return classes
