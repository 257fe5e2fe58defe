"""Byte-level BPE vocabularies, and a cache that avoids re-encoding repeated words."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twinledger.llm.arrays import binary_array, list_array, list_values, text_bytes

MAX_CACHED_WORDS = 1_500_000

# Vocabulary files map printable bytes to themselves and all others to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100)
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


def decode_token_bytes(token_text: str) -> str:
    """Decode a vocabulary entry to its raw bytes, as one character (0 to 255) per byte."""
    return token_text.translate(_CODEPOINT_TO_BYTE)


class Vocabulary:
    """A vocabulary loaded from a ``tokenizers`` file. Only plain byte-level BPE is accepted."""

    def __init__(self, path: str):
        self.source = Path(path).read_text(encoding="utf-8")
        settings = self.settings()
        model = settings["model"]
        pre_tokenizer = settings["pre_tokenizer"] or {}
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or settings["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported)
            or not all(map(_is_plain_token, settings["added_tokens"]))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self.size = max([*model["vocab"].values(), *self.special_ids.values()]) + 1

    def settings(self) -> dict:
        return json.loads(self.source)

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        tokens = [b""] * self.size
        for token_text, token in self.settings()["model"]["vocab"].items():
            tokens[token] = decode_token_bytes(token_text).encode("latin-1", "replace")
        for content, token in self.special_ids.items():
            tokens[token] = content.encode()
        return pa.array(tokens, pa.binary())

    def word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts into words that encode the same alone as in context.

        A word starts at the last space or line feed before a visible character, which is always a
        pre-tokenizer boundary too. Whitespace before a special token is split differently.
        """
        is_visible = np.ones(256, bool)
        is_visible[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.encode()[0] for token in self.special_ids),
            ]
        ] = False
        separator_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[separator_indices] = is_visible.take(
            data[1:].take(separator_indices)
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts by splitting them into words and calling ``encode_words`` only on cache misses.

    When the cache exceeds ``capacity`` words, it evicts the least frequently used until half full.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_words: Callable[[pa.Array], pa.Array],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = text_bytes(texts)
        word_offsets = self._vocabulary.word_offsets(data, text_offsets)
        words = binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        ids, id_offsets = list_values(self._ids.take(cache_indices).take(words.indices))
        self._forget_rare_words(cache_indices)
        return list_array(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, inserting any missing ones."""
        # Arrow builds a hash table on every call, so use the smaller array as the build side.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            encoded = self._encode_words(new_words.cast(pa.string()))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encoded])
        return cache_indices

    def _forget_rare_words(self, used_indices: np.ndarray) -> None:
        use_counts = np.bincount(used_indices, minlength=len(self._words))
        use_counts[: len(self._uses)] += self._uses
        self._uses = use_counts
        if len(use_counts) > self._capacity:
            top_indices = np.argsort(-use_counts)[: self._capacity // 2]
            self._words, self._ids = self._words.take(top_indices), self._ids.take(
                top_indices
            )
            self._uses = use_counts[top_indices]


def _is_plain_token(token: dict) -> bool:
    options = ("single_word", "lstrip", "rstrip")
    return token["content"].split() == [token["content"]] and not any(
        map(token.get, options)
    )
