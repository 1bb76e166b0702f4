"""Test encoding, decoding and token counting against the reference tokenizer libraries."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, read_input_texts, random_strings, sha256
from tests.support import physical_plan, to_sorted_tuples
from yardlake.llm import bpe, queries, token_counts

TEXT_FRAGMENTS = [
    *"ast1!=-é漢😀\n\t\x00\x1c\x85  ▁''  ",
    "re",
    "ll",
    "ing",
    "<s>",
    "<|endoftext|>",
]
LONG_PIECES = [
    " " * 3001,
    "=" * 777,
    "ab" * 900,
    *random_strings(list("aeinst"), 20, 3000),
]


@pytest.fixture(scope="module")
def byte_file():
    return queries.tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def piece_file():
    return queries.tokenizer_path(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(byte_file):
    return Tokenizer.from_file(byte_file)


def test_bpe_encoding_matches_reference_on_fragments_and_long_pieces(
    byte_file, library
):
    unicode_sample = "".join(
        chr(code_point)
        for code_point in range(1, 0x32000, 61)
        if code_point >> 11 != 0x1B
    )
    texts = [*random_strings(TEXT_FRAGMENTS, 5000, 12), *LONG_PIECES, unicode_sample]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert bpe.load_tokenizer(byte_file).encode(pa.array(texts)).to_pylist() == expected


def test_bpe_round_trip_matches_reference_ids_and_restores_text(spark, corpus, library):
    expected = []
    for doc_id, text in read_input_texts(corpus).items():
        ids = library.encode(text, add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert to_sorted_tuples(queries.bpe_round_trip(spark, corpus)) == sorted(expected)


def test_decode_replaces_malformed_utf8_and_skips_invalid_ids(
    spark, byte_file, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    ids_table = pa.table(
        {"n": range(3), "ids": [truncated_ids, None, [64, None, -1, 10**6, 50256]]}
    )
    decoded_df = bpe.decode(spark.createDataFrame(ids_table), byte_file)
    expected = [library.decode(truncated_ids), "", "a<|endoftext|>"]
    assert to_sorted_tuples(decoded_df, "n", "text") == list(enumerate(expected))


def test_token_counts_match_sentencepiece_on_fragments_and_long_pieces(piece_file):
    texts = [*random_strings(TEXT_FRAGMENTS, 5000, 12), *LONG_PIECES]
    expected = list(
        map(len, SentencePieceProcessor(model_file=piece_file).encode(texts))
    )
    assert (
        token_counts.load_counter(piece_file).count(pa.array(texts)).to_pylist()
        == expected
    )


def test_counts_document_tokens_without_truncation(spark, corpus, piece_file):
    texts = read_input_texts(corpus)
    counts = map(
        len, SentencePieceProcessor(model_file=piece_file).encode(list(texts.values()))
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in zip(texts, counts)
    ]
    assert to_sorted_tuples(queries.document_token_counts(spark, corpus)) == sorted(
        expected
    )


def test_preserves_rows_and_overwrites_output_columns_without_shuffle(
    spark, byte_file, piece_file
):
    docs = make_documents_df(spark, ["a", "a", None], ids=[1, 1, None])
    docs = docs.withColumns({"ids": F.lit("old"), "n_tokens": F.lit("old")})
    result_df = token_counts.count_tokens(bpe.encode(docs, byte_file), piece_file)
    assert to_sorted_tuples(result_df, "doc_id", "ids", "n_tokens") == [
        (None, [], 0),
        *[(1, [64], 1)] * 2,
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(queries.tokenizer_path("word_bpe_49k.json"))
