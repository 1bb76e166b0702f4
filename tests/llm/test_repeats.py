from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    read_input_texts,
    generate_text,
    random_strings,
    sha256,
)
from tests.support import records, to_sorted_tuples
from yardlake.llm import queries
from yardlake.llm.repeats import RepeatRemover


def brute_force_deduplicate(texts, window_bytes):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]

    def iter_windows(text):
        return (
            text[start : start + window_bytes]
            for start in range(len(text) - window_bytes + 1)
        )

    counts = Counter(hash(window) for text in texts for window in iter_windows(text))
    for text in texts:
        removal_mask = bytearray(len(text))
        for start, window in enumerate(iter_windows(text)):
            if counts[hash(window)] > 1:
                removal_mask[start : start + window_bytes] = b"x" * window_bytes
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], remaining


def collect_removals(deduped_df):
    rows = sorted(records(deduped_df), key=lambda row: row["doc_id"] or 0)
    return [
        ([tuple(span.values()) for span in row["removed"]], row["kept"]) for row in rows
    ]


def test_query_matches_brute_force_deduplication(spark, corpus):
    texts = read_input_texts(corpus)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            sha256(remaining),
        )
        for (doc_id, text), (spans, remaining) in zip(
            texts.items(), brute_force_deduplicate(texts.values(), 400)
        )
    ]
    assert to_sorted_tuples(queries.repeated_passages(spark, corpus)) == sorted(
        expected
    )


def test_repeats_require_full_window_and_do_not_span_documents(spark):
    long_text, short_text, split_text = (
        generate_text(100, seed)[:size] for seed, size in enumerate([400, 399, 500])
    )
    texts = [
        f"A{long_text}B",
        f"C{long_text}D",
        f"E{short_text}F",
        f"G{short_text}H",
        split_text[:250],
        split_text[250:],
        split_text,
    ]
    removals = collect_removals(RepeatRemover().remove(make_documents_df(spark, texts)))
    assert [spans for spans, _ in removals] == [
        [(1, 401)],
        [(1, 401)],
        [],
        [],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("window", [1, 36])
def test_skewed_anchors_and_shard_spills_do_not_affect_results(spark, window):
    passage = generate_text(12)
    texts = [
        f"{prefix}{passage}{prefix[::-1]}"
        for prefix in random_strings(["a", "b"], 40, 30)
    ]
    texts += [
        *random_strings(["abab", "b" * 20, "é"], 20, 12),
        "z" * (window + 1),
        "y" * window,
    ]
    remover = RepeatRemover(
        window, shard_bytes=20_000, memory_bytes=30_000, anchor_segments=3
    )
    assert collect_removals(remover.remove(make_documents_df(spark, texts))) == list(
        brute_force_deduplicate(texts, window)
    )


def test_handles_duplicate_rows_null_ids_column_collisions_and_multibyte_characters(
    spark,
):
    texts = ["twice over", "twice over", "1äcommon part¡2", "3¤common part¢4"]
    docs = make_documents_df(spark, texts, ids=[None, None, 1, 1])
    docs = docs.withColumns(
        dict.fromkeys(["kept", "owner", "row", "spans", "a.b"], F.lit("mine"))
    )
    deduped_df = RepeatRemover(10).remove(docs, whole_characters=True)
    assert to_sorted_tuples(deduped_df, "kept", "row") == [
        (remaining, "mine") for remaining in (b"", b"", b"12", b"34")
    ]


def test_heavily_duplicated_row_is_sent_to_shards_once_per_task(spark, monkeypatch):
    text = generate_text(120)
    digest_counts = []
    original_search = RepeatRemover._search_shards

    def search_spy(remover, segments):
        digest_counts.extend(
            count for _, count in to_sorted_tuples(segments.groupBy("digest").count())
        )
        return original_search(remover, segments)

    monkeypatch.setattr(RepeatRemover, "_search_shards", search_spy)
    texts = [text] * 300 + [f"A{text[50:650]}B"]
    deduped_df = RepeatRemover().remove(
        make_documents_df(spark, texts, ids=[1] * 300 + [2])
    )
    assert collect_removals(deduped_df) == list(brute_force_deduplicate(texts, 400))
    assert max(digest_counts) <= 2
