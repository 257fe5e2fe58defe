"""Exact byte-level BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoding the pair's bytes alone yields the same two tokens (Berglund and van der Merwe, "Formalizing
BPE tokenization", 2023). The encoder therefore applies no merges. It picks the longest token
compatible with the previous one and backtracks at dead ends, which it records and never revisits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce
from tokenizers.pre_tokenizers import ByteLevel

from twinledger.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    struct_array,
    text_bytes,
)
from twinledger.llm.batches import apply_in_batches, sanitize_text
from twinledger.llm.byte_level import Vocabulary, WordCache, decode_token_bytes

# Byte-level pre-tokenization pattern. Merges never cross match boundaries.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_MAX_CACHED_PAIRS = 500_000
_NO_TOKEN = -1


def encode(text: Column | str, tokenizer_path: str) -> Column:
    """Encode a full text to token ids, matching ``tokenizers`` without adding special tokens.

    Special tokens already in the text map to their ids. Null and empty texts yield no ids. Runtime
    is linear in text length, even for one very long word. Rows are encoded independently, so
    duplicates get identical ids, other columns have no effect, and an empty table stays empty.
    """
    return apply_in_batches(
        Codec(tokenizer_path).encode, sanitize_text(text), "array<int>"
    )


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token ids to text, including special tokens.

    Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8 becomes U+FFFD.
    """
    return apply_in_batches(
        Codec(tokenizer_path).decode, coalesce(ids, array()), "string"
    )


def encode_and_decode(text: Column | str, tokenizer_path: str) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` text in one pass."""
    round_trip = Codec(tokenizer_path).encode_and_decode
    return apply_in_batches(
        round_trip, sanitize_text(text), "ids array<int>, decoded string"
    )


class Codec:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily on first use."""

    def __init__(self, tokenizer_path: str):
        self._vocabulary = Vocabulary(tokenizer_path)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(
            self._vocabulary, _BacktrackingEncoder(self._vocabulary).encode_words
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._memo.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ids with a single gather over the vocabulary's byte buffer and offset table."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= self._vocabulary.size)
        )
        data, offsets = text_bytes(
            self._vocabulary.tokens.take(valid_ids).fill_null(b"")
        )
        texts = binary_array(
            data, offsets[lengths_to_offsets(ids.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))


class _PairCompatibilityCache(dict):
    """Lazily caches whether two tokens may be adjacent, keyed by ``left * size + right``."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        self._size = size
        self._never = len(merges)
        self._rank_of_pair = {}
        self._made_at = [-1] * size
        self._parts = [None] * size
        for rank, (left, right, merged) in enumerate(merges):
            if self._parts[merged]:
                raise ValueError(
                    "backtracking needs each token to come from a single merge"
                )
            self._rank_of_pair[left * size + right] = self._made_at[merged] = rank
            self._parts[merged] = left, right

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_compatible = self._stay_apart(
            *divmod(pair, self._size), self._never
        )
        return is_compatible

    def is_own_encoding(self, token: int) -> bool:
        """Return whether applying the merges to this token's bytes produces the token itself."""
        parts = self._parts[token]
        return not parts or (
            all(map(self.is_own_encoding, parts))
            and self._stay_apart(*parts, self._made_at[token])
        )

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Undo boundary merges, latest first, checking that no cross-boundary merge precedes them."""
        while (
            self._rank_of_pair.get(left * self._size + right, self._never) >= rank_limit
        ):
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._parts[right]:
                # Rank ties go to the leftmost merge, which is the cross-boundary one.
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class _BacktrackingEncoder:
    def __init__(self, vocabulary: Vocabulary):
        model = vocabulary.settings()["model"]
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._size = vocabulary.size
        self._compatible = _PairCompatibilityCache(merges, vocabulary.size)
        merged_ids = {token for *_, token in merges}
        token_ids = {
            decode_token_bytes(token_text): token
            for token_text, token in vocab.items()
            if len(token_text) == 1
            or (token in merged_ids and self._compatible.is_own_encoding(token))
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._length = [0] * self._size
        self._next_shorter = [_NO_TOKEN] * self._size
        for token_text, token in token_ids.items():
            self._automaton.add_word(token_text, token)
            self._length[token] = len(token_text)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            prefix_ids = (
                token_ids[prefix] for prefix in prefixes if prefix in token_ids
            )
            self._next_shorter[token] = next(prefix_ids, _NO_TOKEN)
        self._automaton.make_automaton()
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._library_splitter = ByteLevel(add_prefix_space=False)

    def encode_words(self, words: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for word in words.to_pylist():
            for segment in self._specials.split(word):
                if segment in self._special_ids:
                    ids.append(self._special_ids[segment])
                else:
                    for piece in self._pieces(segment):
                        ids += self._encode_piece(piece)
            offsets.append(len(ids))
        return list_array(np.array(ids, np.int32), np.array(offsets))

    def _pieces(self, text: str) -> Iterator[str]:
        if text.strip().isprintable():
            return (
                piece.encode().decode("latin-1")
                for piece in _PRETOKENIZE_PATTERN.findall(text)
            )
        # Unicode versions disagree on which recent characters are letters, so defer to tokenizers.
        return (
            decode_token_bytes(piece)
            for piece, _ in self._library_splitter.pre_tokenize_str(text)
        )

    def _encode_piece(self, piece: str) -> list[int]:
        lengths = self._length
        next_shorter = self._next_shorter
        compatible = self._compatible
        longest_match = [_NO_TOKEN] * len(piece)
        for last_index, token in self._automaton.iter(piece):
            longest_match[last_index + 1 - lengths[token]] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while True:
            if token == _NO_TOKEN:
                dead_ends.add(position)
                token = tokens.pop()
                position -= lengths[token]
            end = position + lengths[token]
            if end in dead_ends or (
                tokens and not compatible[tokens[-1] * self._size + token]
            ):
                token = next_shorter[token]
                continue
            tokens.append(token)
            if end == len(piece):
                return tokens
            position, token = end, longest_match[end]
