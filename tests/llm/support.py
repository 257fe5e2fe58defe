"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "score n_tokens ids start size count rank label spans found coded fingerprint text_id "
    "component_id digest payload held_out vector term"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "ends with blanks  ",
    "it's  we'll\n\nthey'd \n x\xa0 \xa0y \u2003z \u3000 \x85 \x1c \x1f.",
    "one\n\n<|endoftext|>  <|endoftext|>two <s> </s> <unk> <|endoftext",
    "▁ marks ▁▁ spaces▁ x",
    "日本語のテキスト 😀👩\u200d👧 Ünïcödé İstanbul ǅ e\u0301",
    "\ufeff\ufffd \x00 \U000323b0a \u1c89b",
    "12345678901234567890 3.14 ----- ===== ...... !!!!",
    "a" * 3001,
    " " * 700 + "x",
]


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table as Parquet, padding rows with nulls and adding ``CLASHING_COLUMNS``."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        for column in CLASHING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "zx qy wv jh"
        ).split()
    return " ".join(words)


def load_sample_texts(samples_dir: Path, scale_factor: str = "sf0.001") -> list[str]:
    return pq.read_table(samples_dir / scale_factor / "documents.parquet")[
        "text"
    ].to_pylist()
