"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_arrow_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ru", "ten"],
    "bb": ["zé", "qui", "öf", "sch", "wy"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "12 34 !?",
    "One",
    "ONE",
    "it's  we'll\n\n'tis  x 　 ▁y <s> <|endoftext|>z",
    "É漢字😀\x00\x85 İß",
    "a" * 30_000,
]


def generate_text(n_words: int, seed: int = 0, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def random_strings(
    alphabet: list[str], count: int, max_symbols: int, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_symbols)))
        for _ in range(count)
    ]


def make_document_table(
    texts: list, ids: list | None = None, langs: list | None = None
) -> pa.Table:
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    char_counts = [text and len(text) or None for text in texts]
    return make_arrow_table(
        list(zip(ids, texts, langs, [None] * len(texts), char_counts)), DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    return spark.createDataFrame(make_document_table(texts, **columns)).coalesce(2)


def write_documents(folder: Path, texts: list, **columns: list) -> str:
    pq.write_table(make_document_table(texts, **columns), folder / "documents.parquet")
    return str(folder)


def read_input_texts(folder: str) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
