"""Test token counts, BPE and token shards against the reference tokenizer libraries."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
    write_tables,
)
from twinledger.llm import bpe, queries
from twinledger.llm.batches import slice_by_size
from twinledger.llm.byte_level import Vocabulary, WordCache
from twinledger.llm.grammar import Shard
from twinledger.llm.tables import BYTE_TOKENIZER, PIECE_TOKENIZER, tokenizer_path
from twinledger.llm.token_counts import count_tokens
from twinledger.llm.token_shards import (
    TokenizersEncoder,
    read_token_range,
    read_token_shards,
    write_token_shards,
)

BYTE_TOKENIZER_PATH = tokenizer_path(BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
VOCABULARY = Vocabulary(BYTE_TOKENIZER_PATH)
ENCODER = TokenizersEncoder(VOCABULARY, end_id=0)
CODEC = bpe.Codec(BYTE_TOKENIZER_PATH)
FRAGMENTS = [*" \n\t'aes1.<é\xa0\u2003日", "  ", "\n\n", "'ll", "the", "<|endoftext|>"]
# Edge-case texts, a very long text, a duplicate row, a duplicate ID and a null ID.
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)]),
    *[(50, "twice"), (50, "twice"), (50, "same id"), (None, "no id")],
]


def encode_with_reference(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_handle_edge_case_rows(spark, tmp_path):
    model = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    counts = [len(model.encode(text or "")) for _, text in ROWS]
    expected = [
        (doc_id, len((text or "").encode()), count, count > 4096)
        for (doc_id, text), count in zip(ROWS, counts)
    ]
    actual = queries.token_counts(
        spark, write_tables(tmp_path, documents=ROWS)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("name", [PIECE_TOKENIZER, BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_at_every_safe_boundary_preserves_token_counts(spark, samples, name):
    path = tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS[1:], *load_sample_texts(samples)[:30]]
    if name.endswith(".model"):
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    counts_df = create_documents_df(spark, texts).select(
        count_tokens("text", path, piece_chars=1, call_bytes=500)
    )
    assert [count for (count,) in counts_df.collect()] == [len(ids) for ids in expected]


def test_slices_are_balanced_by_size_not_row_count():
    sizes = np.array([100, 100, *[1] * 200])
    assert [sizes[batch_slice].sum() for batch_slice in slice_by_size(sizes, 100)] == [
        100
    ] * 4
    assert list(slice_by_size(np.zeros(3, int), 100)) == [slice(0, 3)]


def test_bpe_digests_handle_edge_case_rows(spark, tmp_path):
    def compute_digests(text: str | None) -> tuple:
        ids = encode_with_reference(text)
        texts = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    actual = queries.bpe_codec(spark, write_tables(tmp_path, documents=ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in ROWS
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_backtracking_bpe_matches_reference_and_round_trips(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == texts


def test_backtracking_bpe_matches_reference_on_prose_and_concatenated_tokens(samples):
    rng = random.Random(1)
    concatenated = [
        REFERENCE_TOKENIZER.decode(rng.sample(range(50256), 4)).replace(" ", "")
        for _ in range(5000)
    ]
    texts = [*load_sample_texts(samples), *concatenated]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        encode_with_reference(text) for text in texts
    ]


def test_tokens_unreachable_by_merges_are_not_emitted(tmp_path):
    config = VOCABULARY.settings() | {"added_tokens": []}
    merges = [
        ["b", "c"],
        ["a", "b"],
        ["ab", "c"],
        ["a", "a"],
        ["a", "aa"],
        ["aa", "bc"],
    ]
    tokens = [*map("".join, reversed(merges)), *"abc"]
    config["model"] |= {
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config))
    texts = [
        "".join(letters) for size in range(7) for letters in product("abc", repeat=size)
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [encode_with_reference(text, tokenizer) for text in texts]
    assert bpe.Codec(str(path)).encode(pa.array(texts)).to_pylist() == expected


def test_decode_handles_invalid_utf8_and_unknown_ids(spark):
    id_lists = [[127], [162, 245, 64], [50256, 99_999, 65], []]
    rows = [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        bpe.decode("ids", BYTE_TOKENIZER_PATH)
    )
    expected = [
        *REFERENCE_TOKENIZER.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]
    assert [text for (text,) in decoded_df.collect()] == expected


def test_word_cache_stays_correct_after_eviction(samples):
    cache = WordCache(VOCABULARY, CODEC.encode, capacity=50)
    for text in load_sample_texts(samples)[:10]:
        assert cache.encode(pa.array([text])).to_pylist() == [
            encode_with_reference(text)
        ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join), max_size=8)
)
@example(["a\n", "\n", "b"])
def test_batch_encoding_does_not_merge_across_words(texts):
    ids = WordCache(VOCABULARY, ENCODER.encode_words).encode(
        pa.array(texts, pa.string())
    )
    assert ids.to_pylist() == [encode_with_reference(text) for text in texts]


def test_vocabulary_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_path("word_bpe_49k.json"))


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), max_size=20).map(lambda ids: ids * 9), max_size=5
    ),
    st.sampled_from([3, 100_000]),
    st.data(),
)
def test_grammar_compressed_shard_round_trips_any_range(documents, terminals, data):
    doc_ids = pa.array([None, *range(len(documents))][: len(documents)], pa.int64())
    compressed = Shard.compress(
        doc_ids, pa.array(documents, pa.list_(pa.int32())), terminals
    )
    shard = Shard.from_bytes(compressed.to_bytes())
    flat_ids = sum(documents, [])
    start = data.draw(st.integers(0, len(flat_ids)))
    stop = data.draw(st.integers(start, len(flat_ids) + 3))
    assert shard.read(start, stop).tolist() == flat_ids[start:stop]
    assert shard.document_offsets().tolist() == [0, *accumulate(map(len, documents))]
    assert shard.doc_ids == doc_ids


def test_grammar_rules_nest_on_repetitive_ids():
    shard = Shard.compress(pa.array([1]), pa.array([[1, 2, 3, 4, 5] * 2000]), 10)
    assert len(shard.to_bytes()) < 500 and shard.lengths.max() > 1000


def test_token_shards_handle_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=ROWS[::-1])
    actual = queries.token_shards(spark, data_dir).orderBy("start").collect()
    id_arrays = [np.array([*encode_with_reference(text), 0], "<u4") for _, text in ROWS]
    expected = [
        (doc_id, len(ids), zlib.crc32(ids)) for (doc_id, _), ids in zip(ROWS, id_arrays)
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in ROWS[:-1]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_shards_are_smaller_than_raw_ids_and_support_random_access(
    spark, samples, tmp_path
):
    texts = load_sample_texts(samples)
    shard_dir = tmp_path / "token shards"
    docs_df = create_documents_df(spark, texts)
    write_token_shards(
        docs_df, str(shard_dir), BYTE_TOKENIZER_PATH, end_id=50256, shard_bytes=100_000
    )
    expected = [[*encode_with_reference(text), 50256] for text in texts]
    actual = read_token_shards(spark, str(shard_dir)).orderBy("start").collect()
    assert [row.ids for row in actual] == expected
    flat_ids = sum(expected, [])
    assert sum(
        file.stat().st_size for file in shard_dir.glob("*.tokens")
    ) < 0.9 * 2 * len(flat_ids)
    chunks = sorted(read_token_range(spark, str(shard_dir), 1001, 90_000).collect())
    assert (
        len(chunks) > 1
        and sum((chunk.ids for chunk in chunks), []) == flat_ids[1001:90_000]
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(shard_dir), BYTE_TOKENIZER_PATH, end_id=0)
