from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, read_input_texts, generate_text
from tests.support import records, to_sorted_tuples
from yardlake.llm import packing, queries


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }


def check_contiguous_totals(chunks, key_col, start_col):
    """Assert that each key's chunks are contiguous from zero and return the total length per key."""
    spans = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[start_col]):
        spans[chunk[key_col]].append((chunk[start_col], chunk["length"]))
    for starts, lengths in (zip(*group) for group in spans.values()):
        assert min(lengths) > 0 and starts == (0, *accumulate(lengths[:-1]))
    return {key: sum(group[-1]) for key, group in spans.items()}


def assert_valid_packing(chunks, texts):
    token_ids_by_doc = reference_token_ids(texts)
    assert check_contiguous_totals(chunks, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in token_ids_by_doc.items()
    }
    for chunk in chunks:
        doc_token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert chunk["ids_crc32"] == zlib.crc32(
            doc_token_ids[chunk["start"] :][: chunk["length"]]
        )
        assert chunk["doc_tokens"] == len(doc_token_ids)
    seq_lengths = check_contiguous_totals(chunks, "sequence_id", "offset").values()
    assert max(seq_lengths, default=0) <= 1024 and 1024 * (
        len(seq_lengths) - 2
    ) <= 1.02 * sum(seq_lengths)


def test_differencing_pairs_most_and_least_loaded_windows():
    lengths = [8, 7, 6, 5, 4]
    for n_windows, expected_loads in [(2, [14, 16]), (3, [8, 11, 11])]:
        loads = np.bincount(
            packing.partition_by_differencing(lengths, n_windows, 99), lengths
        )
        assert sorted(loads[loads > 0]) == expected_loads


@pytest.mark.parametrize(
    ("lengths", "windows"), [([5] * 40, 20), ([6] * 40, 40), ([1], 1)]
)
def test_window_count_increases_until_all_chunks_fit(lengths, windows):
    assignments = packing.pack(lengths, 10)
    assert (
        len(set(assignments)) == windows
        and np.bincount(assignments, lengths).max() <= 10
    )


def test_packs_each_token_exactly_once_with_low_padding(spark, corpus):
    assert_valid_packing(
        records(queries.packed_sequences(spark, corpus)), read_input_texts(corpus)
    )


def test_sequences_from_multiple_groups_contain_chunks_followed_by_padding(spark):
    docs = make_documents_df(
        spark, [generate_text(n_words, n_words) for n_words in range(60)]
    )
    chunks_df = packing.chunk_documents(
        docs, queries.tokenizer_path(queries.BYTE_TOKENIZER), 24, end_id=0
    )
    assigned_df = packing.assign_sequences(chunks_df, 24, group_pieces=7)
    sequences = {
        sequence_id: fields
        for sequence_id, *fields in to_sorted_tuples(
            packing.assemble_sequences(assigned_df, 24, 99_999)
        )
    }
    for sequence_id, offset, ids in to_sorted_tuples(
        assigned_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][1][4 * offset :].startswith(ids)
    for n_tokens, ids in sequences.values():
        padding = [] if n_tokens.bit_count() == 1 else [99_999] * (24 - n_tokens)
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == padding


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    colliding_columns = dict.fromkeys(
        ["offset", "sequence_id", "pieces"], F.lit("mine")
    )
    docs = make_documents_df(spark, ["a", "a", None], ids=[1, 1, None]).withColumns(
        colliding_columns
    )
    chunks_df = packing.chunk_documents(
        docs, queries.tokenizer_path(queries.BYTE_TOKENIZER), 8, end_id=0
    )
    assigned_chunks = records(
        packing.assign_sequences(chunks_df.withColumns(colliding_columns), 8)
    )
    assert list(
        check_contiguous_totals(assigned_chunks, "sequence_id", "offset").values()
    ) == [5]
