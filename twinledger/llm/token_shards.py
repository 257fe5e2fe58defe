"""Store a corpus as binary shards of grammar-compressed token ids, with random access."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, xxhash64
from tokenizers import Tokenizer

from twinledger.llm.arrays import (
    binary_array,
    list_array,
    list_values,
    lengths_to_offsets,
    text_bytes,
)
from twinledger.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    configure_executors,
    share,
    sanitize_text,
)
from twinledger.llm.byte_level import Vocabulary, WordCache
from twinledger.llm.files import (
    create_file,
    open_file,
    partition_file_name,
    require_empty_output_dir,
)
from twinledger.llm.grammar import Shard
from twinledger.llm.token_counts import load_tokenizer
from twinledger.operators.skew import get_shuffle_partitions
from twinledger.sources.folder import Folder
from twinledger.sources.scratch import materialize, scratch_scope

INDEX_DIR = "index"
_INDEX_SCHEMA = "file string, position long, n_bytes long, start long, n_tokens long"
_WORDS_PER_CALL = 200


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = BATCH_BYTES,
) -> None:
    """Encode each text with the ``tokenizers`` library, append ``end_id`` and write the token ids.

    Documents are sorted by integer id in the only shuffle. Each partition is written as one file
    of shards (see :mod:`twinledger.llm.grammar`), each covering about ``shard_bytes`` of text.
    The ``index`` Parquet table records the shard locations. It is written last and serves as the
    completion marker. A non-empty output directory is rejected.

    A null or empty text is stored as just ``end_id``; a very long one produces an oversized shard.
    Null ids sort first. Rows with duplicate ids are all kept, ordered by a hash of their text.
    Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = require_empty_output_dir(spark, path)
    encoder = share(spark, TokenizersEncoder(Vocabulary(tokenizer_path), end_id))
    sort_keys = ("doc_id", "tiebreak")
    sorted_docs = (
        docs.select(
            col(id_col).cast("long").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        .withColumn("tiebreak", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with scratch_scope():
        write_file = partial(_write_file, encoder, folder, shard_bytes)
        shard_index = materialize(sorted_docs.mapInArrow(write_file, _INDEX_SCHEMA))
        _with_global_offsets(shard_index).write.parquet(f"{folder}/{INDEX_DIR}")


def read_token_shards(
    spark: SparkSession, path: str, packed: bool = False
) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``packed`` is true, ``ids`` is a single binary value of little-endian 32-bit integers.
    """
    folder, shard_index = _index(spark, path)
    return shard_index.repartition(get_shuffle_partitions(shard_index)).mapInArrow(
        partial(_read_documents, folder, packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at corpus offsets ``[start, stop)`` as columns ``start`` and ``ids``.

    Returns one row per overlapping shard; all other shards are pruned. Grammar rule lengths are
    used to seek to the offset without decompressing the preceding tokens.
    """
    folder, shard_index = _index(spark, path)
    overlap_start = greatest("start", lit(start))
    overlapping = shard_index.filter(
        overlap_start < least(col("start") + col("n_tokens"), lit(stop))
    )
    return overlapping.repartition(get_shuffle_partitions(shard_index)).mapInArrow(
        partial(_read_range, folder, start, stop), "start long, ids array<int>"
    )


class TokenizersEncoder:
    """Encodes Arrow batches with ``tokenizers``, caching so each distinct word is encoded once."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        if end_id < 0:
            raise ValueError("the end id must not be negative")
        self._vocabulary = vocabulary
        self._end_id = end_id
        self.terminals = max(vocabulary.size, end_id + 1)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = list_values(self._memo.encode(texts))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return list_array(terminated_ids, offsets + np.arange(len(offsets)))

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._vocabulary, self.encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._vocabulary.source)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then recover word boundaries from token lengths."""
        data, offsets = text_bytes(words)
        is_chunk_boundary = ~np.isin(
            offsets, self._vocabulary.word_offsets(data, offsets[[0, -1]])
        )
        # A single space can falsely appear to start a word because of the word concatenated next.
        is_chunk_boundary[:-1] |= np.diff(offsets) == 1
        is_chunk_boundary[::_WORDS_PER_CALL] = is_chunk_boundary[-1] = True
        ids = []
        for chunk in (
            binary_array(data, offsets[is_chunk_boundary]).cast(pa.string()).to_pylist()
        ):
            ids += self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        token_offsets = lengths_to_offsets(
            pc.binary_length(self._vocabulary.tokens).to_numpy()[ids]
        )
        return list_array(ids, np.searchsorted(token_offsets, offsets))


def _write_file(
    encoder: Broadcast, folder: str, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_batches = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], shard_bytes)
    )
    if (first_batch := next(shard_batches, None)) is None:
        return
    file_name = partition_file_name(".tokens")
    entries = []
    start = 0
    with create_file(folder, file_name) as stream:
        for shard_batch in chain([first_batch], shard_batches):
            ids = encoder.value.encode(shard_batch["text"])
            shard = Shard.compress(shard_batch["doc_id"], ids, encoder.value.terminals)
            entry = {"file": file_name, "position": stream.tell()}
            entry |= {"n_bytes": stream.write(shard.to_bytes())}
            entries.append(entry | {"start": start, "n_tokens": len(ids.values)})
            start += len(ids.values)
            pa.default_memory_pool().release_unused()
    yield pa.RecordBatch.from_pylist(entries)


def _with_global_offsets(shard_index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global offset by adding the token counts of all preceding files.

    Only one total per shuffle partition is collected to the driver.
    """
    totals = sorted(
        shard_index.groupBy("file").agg(F.sum("n_tokens").alias("total")).collect()
    )
    prefix_sums = accumulate((row.total for row in totals), initial=0)
    base_offsets = shard_index.sparkSession.createDataFrame(
        [(row.file, base) for row, base in zip(totals, prefix_sums)],
        "file string, base long",
    )
    joined = shard_index.join(broadcast(base_offsets), "file")
    return joined.withColumn("start", col("base") + col("start")).drop("base")


def _index(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    configure_executors(spark)
    folder = Folder(spark, path)
    return folder.qualified(), spark.read.schema(_INDEX_SCHEMA).parquet(
        folder.child(INDEX_DIR)
    )


def _read_shards(
    folder: str, index: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in index):
        with open_file(f"{folder}/{entry['file']}") as file:
            data = file.read_at(entry["n_bytes"], entry["position"])
        yield entry["start"], Shard.from_bytes(data)


def _read_documents(
    folder: str, packed: bool, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_start, shard in _read_shards(folder, index):
        offsets = shard.document_offsets()
        ids = shard.read(0, offsets[-1]).astype("<i4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    binary_array(ids, 4 * offsets)
                    if packed
                    else list_array(ids, offsets)
                ),
            }
        )


def _read_range(
    folder: str, start: int, stop: int, index: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_start, shard in _read_shards(folder, index):
        overlap_start = max(start, shard_start)
        ids = shard.read(overlap_start - shard_start, stop - shard_start)
        yield pa.record_batch(
            {"start": [overlap_start], "ids": list_array(ids, np.array([0, len(ids)]))}
        )
