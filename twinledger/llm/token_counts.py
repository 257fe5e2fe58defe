"""How many tokens each text has, as the tokenizer's own library counts them."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from twinledger.llm.batches import apply_in_batches, slice_by_size, sanitize_text

# One space between two letters or digits: no token of a word-based vocabulary reaches across it.
_SAFE_BOUNDARY = re.compile(r"(?<=[^\W_]) (?=[^\W_])")
_WORD_SPLITTERS = {"ByteLevel", "Whitespace", "WhitespaceSplit", "BertPreTokenizer"}


def count_tokens(
    text: Column | str,
    tokenizer_path: str,
    piece_chars: int = 8192,
    call_bytes: int = 1 << 19,
) -> Column:
    """The number of tokens in a whole text, without begin and end tokens, truncation or padding.

    ``tokenizer_path`` names a ``.model`` file of sentencepiece or a ``.json`` file of tokenizers.
    Texts are cut into pieces of about ``piece_chars`` at boundaries that no token crosses, and the
    library gets about ``call_bytes`` at a time. Only the lengths leave the task.

    Null and empty texts have 0 tokens. A stretch without a safe boundary is encoded whole, as is
    every text if the vocabulary has tokens that span words. Each row is counted on its own, so
    repeated rows get equal counts, other columns play no part, and an empty table stays empty.
    """
    path = Path(tokenizer_path)
    libraries = {".model": _SentencePieceBackend, ".json": _TokenizersBackend}
    if path.suffix not in libraries:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    library = libraries[path.suffix](path.read_bytes())
    work = partial(_count, library, piece_chars, call_bytes)
    return apply_in_batches(work, sanitize_text(text), "long")


def load_tokenizer(source: str) -> Tokenizer:
    """A tokenizer for use in a task: it neither truncates nor pads, and keeps to one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _SentencePieceBackend:
    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def splits_words(self) -> bool:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return not any("▁" in piece.lstrip("▁") or " " in piece for piece in pieces)

    @cached_property
    def prepends_space(self) -> bool:
        return self._processor.encode("a", out_type=str)[0].startswith("▁")

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


class _TokenizersBackend:
    prepends_space = False

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._model.decode())

    @cached_property
    def splits_words(self) -> bool:
        settings = json.loads(self._model)
        normalizer = self._tokenizer.normalizer
        if normalizer is not None and normalizer.normalize_str(" a") != " a":
            return False
        if any(" " in token["content"] for token in settings["added_tokens"]):
            return False
        splitter = settings["pre_tokenizer"] or {}
        return any(
            step.get("type") in _WORD_SPLITTERS and step.get("use_regex", True)
            for step in splitter.get("pretokenizers", [splitter])
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


def _count(
    library: _SentencePieceBackend | _TokenizersBackend,
    piece_chars: int,
    call_bytes: int,
    texts: pa.Array,
) -> pa.Array:
    rows, pieces = [], []
    for row, text in enumerate(texts.to_pylist()):
        for piece in _pieces(text, library, piece_chars):
            rows.append(row)
            pieces.append(piece)
    counts = np.zeros(len(texts), np.int64)
    for part in slice_by_size(
        np.array([len(piece.encode()) for piece in pieces]), call_bytes
    ):
        np.add.at(counts, rows[part], library.lengths(pieces[part]))
    return pa.array(counts)


def _pieces(
    text: str, library: _SentencePieceBackend | _TokenizersBackend, piece_chars: int
) -> Iterator[str]:
    """The space at a cut goes to the next piece, unless the library puts one there itself."""
    start = 0
    while library.splits_words and (
        cut := _SAFE_BOUNDARY.search(text, start + piece_chars)
    ):
        yield text[start : cut.start()]
        start = cut.end() if library.prepends_space else cut.start()
    yield text[start:]
