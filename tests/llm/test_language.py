from __future__ import annotations

import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_documents,
)
from tests.support import query_duckdb, data_folder, records, to_sorted_tuples
from yardlake.llm import language, queries
from yardlake.llm.gru import PADDING, ByteGru

LANGS = ["aa", "bb"] * 10
TEXTS = [generate_text(60, seed, lang) for seed, lang in enumerate(LANGS)]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [*TEXTS, None, "123", "x"], langs=[*LANGS, "cc", "dd", None]
    )
    return language.train(docs, steps=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.untrained(3, 2, rng))
    )
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 2, 5)
    windows[4:, 0] = PADDING

    def compute_loss(perturbed_network):
        target_probs = perturbed_network.probabilities(windows)[:, labels, range(5)]
        return -np.log(target_probs[windows != PADDING]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step, weights = rng.normal(0, 1e-6, gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_padding_does_not_affect_predictions():
    network = ByteGru.untrained(4, 3, np.random.default_rng(0))
    padded = np.array([[1], [2], [PADDING], [PADDING]])
    assert network.probabilities(padded)[:2] == pytest.approx(
        network.probabilities(padded[:2])
    )


def test_identifies_language_of_held_out_documents(spark):
    folder = data_folder("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in query_duckdb(folder, "FROM documents")
    }
    result = records(queries.document_languages(spark, folder))
    assert sorted(row["doc_id"] for row in result) == sorted(labels)
    for row in result:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        assert 0 < row["score"] <= 1
    held_out_rows = [row for row in result if row["held_out"]]
    assert (
        fmean(row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows)
        >= 0.99
    )


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    prefix = generate_text(3000, 50, "aa")
    text = f"{prefix} {generate_text(9000, 51, 'bb')}"
    (row,) = records(model.segment(model.identify(make_documents_df(spark, [text]))))
    assert row["lang_pred"] == "bb" and 0.6 < row["score"] < 0.9
    labels = [
        span["lang"]
        for span in row["lang_spans"]
        for _ in range(span["start"], span["end"])
    ]
    assert len(labels) == len(text.encode())
    assert labels.index("bb", len(prefix) - 99) == pytest.approx(len(prefix), abs=64)


def test_marks_text_without_letters_undetermined_and_preserves_all_rows(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": F.lit("x"), "lang_pred": F.lit(1)}
    )
    result = to_sorted_tuples(
        model.segment(model.identify(docs)), "text", "lang_pred", "score"
    )
    assert model.languages == ("aa", "bb") and len(result) == 2 * len(EDGE_CASE_TEXTS)
    for text, lang, score in result:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )


def test_training_is_independent_of_row_order_ids_and_duplicates(spark, model):
    docs = make_documents_df(spark, TEXTS[::-1] * 2, langs=LANGS[::-1] * 2)
    assert all(
        map(np.array_equal, language.train(docs, steps=40).network, model.network)
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    langs = [
        "secret" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "aa"
        for doc_id in range(20)
    ]
    result = queries.document_languages(
        spark, write_documents(tmp_path, TEXTS, langs=langs)
    )
    assert set(to_sorted_tuples(result, "lang_pred", "score")) == {("aa", 1.0)}


@pytest.mark.parametrize("texts", [[], ["no label"]])
def test_predicts_undetermined_without_training_data(spark, tmp_path, texts):
    result = queries.document_languages(spark, write_documents(tmp_path, texts))
    assert to_sorted_tuples(result, "lang_pred", "score") == [("und", 0.0)] * len(texts)


def test_training_samples_every_label_or_raises(spark):
    langs = [f"l{n:03}" for n in range(230)] + ["copied"] * 5000
    texts = [generate_text(5, seed) for seed in range(230)] + ["the same words"] * 5000
    docs = make_documents_df(spark, texts, langs=langs)
    assert set(language.train(docs, steps=1).languages) == set(langs)
    with pytest.raises(ValueError, match="raise sample_size"):
        language.train(docs, sample_size=200)
