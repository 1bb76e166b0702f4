from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_documents,
)
from tests.llm.test_packing import assert_valid_packing
from tests.support import records, to_sorted_tuples
from yardlake.storage.scratch import stored


def test_each_stage_processes_previous_stage_output(spark):
    langs = ["aa", "bb"] * 15
    clean_texts = {
        doc_id: generate_text(80, doc_id, lang) for doc_id, lang in enumerate(langs)
    }
    long_text = generate_text(4000, 100)
    passage = generate_text(100, 101)
    edge_cases = {
        30: None,
        31: "1 2 3",
        32: long_text,
        33: f"{long_text} ka",
        34: passage,
    }
    texts_with_passage = {
        35: f"{generate_text(90, 102)}.{passage}",
        36: f"{passage}é{generate_text(90, 103)}",
    }
    texts = clean_texts | edge_cases | texts_with_passage
    docs = make_documents_df(spark, list(texts.values()), langs=langs + [None] * 7)
    docs = docs.union(docs.filter("doc_id = 0"))
    docs = docs.withColumns(
        dict.fromkeys(["score", "row", "kept", "key", "start"], F.lit("mine"))
    )

    deduped_texts = {
        doc_id: text.replace(passage, "") for doc_id, text in texts_with_passage.items()
    }
    expected_ids_by_stage = [
        [0, *clean_texts, 32, 33, 34, 35, 36],
        [*clean_texts, 32, 34, 35, 36],
        [*clean_texts, 32, 35, 36],
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        output_df = stored(stage(spark, docs, ""))
        assert output_df.dtypes == docs.dtypes
        assert to_sorted_tuples(docs := output_df, "doc_id", "score") == [
            (doc_id, "mine") for doc_id in expected_ids
        ]
    expected_texts = clean_texts | {32: long_text} | deduped_texts
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert to_sorted_tuples(docs, "doc_id", "text", "n_chars") == expected
    assert_valid_packing(records(pack(spark, docs, "")), expected_texts)


@pytest.mark.parametrize(("texts", "kept"), [([], []), (EDGE_CASE_TEXTS, [4, 6, 7])])
def test_run_without_labels_packs_deduplicated_documents_containing_letters(
    spark, tmp_path, texts, kept
):
    chunks = records(corpus_pipeline.run(spark, write_documents(tmp_path, texts)))
    assert_valid_packing(chunks, {doc_id: texts[doc_id] for doc_id in kept})


def test_removes_only_repeats_of_at_least_51_words_or_400_bytes(spark):
    # These words are synthetic test data.
    passage = " ".join(f"a{n:02}" for n in range(51))
    phrase = " ".join(f"word{n:02}" for n in range(50))
    unspaced = "".join(f"b{n:03}" for n in range(100))
    texts = [
        f"{delimiter}{repeat}{delimiter}"
        for repeat in (passage, unspaced, phrase)
        for delimiter in "XY"
    ]
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents_df(spark, texts), ""
    )
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == list(
        enumerate(["XX", "YY", "XX", "YY", *texts[4:]])
    )
