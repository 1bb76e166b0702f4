from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, read_input_texts, sha256
from tests.support import physical_plan, records, to_sorted_tuples
from yardlake.llm import queries
from yardlake.llm.fingerprints import MinHash
from yardlake.llm.successors import with_successor


def estimate_similarities(minhash, left, right):
    sketches = (minhash.sketch(pa.array(texts, pa.string())) for texts in (left, right))
    return minhash.estimate(pc.binary_join_element_wise(*sketches, b"")).to_numpy()


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(("shared", "own"), [(2, 1), (8, 1), (300, 450), (4000, 500)])
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_bins(bits, shared, own):
    def make_texts(prefix):
        words = [f"w{n}" for n in range(shared)] + [f"{prefix}{n}" for n in range(own)]
        return [" ".join(f"{word}.{trial}" for word in words) for trial in range(100)]

    estimates = estimate_similarities(
        MinHash(bits=bits, shingle_words=1), make_texts("l"), make_texts("r")
    )
    assert estimates.mean() == pytest.approx(
        shared / (shared + 2 * own), abs=4 * estimates.std() / 10
    )
    assert shared < 100 or estimates.std() < 0.08


def test_densification_fills_all_bins_from_single_shingle():
    (fingerprint,) = MinHash(bits=8).sketch(pa.array(["three short words"])).to_pylist()
    assert len(fingerprint) == 256 and len(set(fingerprint)) == 1


def test_compares_each_document_with_edited_copy_and_next_document(spark, corpus):
    ids, texts = sorted(texts_by_id := read_input_texts(corpus)), [
        text for _, text in sorted(texts_by_id.items())
    ]
    next_texts = texts[1:] + texts[:1]
    edited_texts = [
        a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, next_texts)
    ]
    result = (
        queries.fingerprint_similarity(spark, corpus)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert (result["doc_id"], result["n_chars"]) == (ids, list(map(len, texts)))
    assert result["edited_sha256"] == list(map(sha256, edited_texts))
    expected_fingerprints = [
        MinHash().sketch(pa.array([text]))[0].as_py().hex() for text in texts
    ]
    assert result["fingerprint"] == expected_fingerprints
    assert np.array_equal(
        result["near_edited"], estimate_similarities(MinHash(), texts, edited_texts)
    )
    assert np.array_equal(
        result["near_next"], estimate_similarities(MinHash(), texts, next_texts)
    )


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    docs = make_documents_df(spark, [None, "a b", "a b"], ids=[None, 1, 1])
    docs = docs.withColumns({"fingerprint": F.lit(0), "none": F.expr("binary(NULL)")})
    docs = MinHash().with_fingerprints(docs, fingerprint="text", copy=F.upper("text"))
    docs = MinHash().with_similarities(
        docs, copy=("fingerprint", "copy"), none=("copy", "none")
    )
    assert to_sorted_tuples(docs, "copy", "none") == [(1.0, None)] * 3


@pytest.mark.parametrize("ids", [[7], [None, 1, 1, 1, None, 2]])
def test_successors_form_single_cycle_with_duplicate_and_null_keys(spark, ids):
    docs = make_documents_df(spark, list("abcdef")[: len(ids)], ids=ids)
    successors_df = with_successor(docs, "doc_id", "text", "to")
    successor_by_text = {row["text"]: row["to"] for row in records(successors_df)}
    path = ["a"]
    for _ in ids:
        path.append(successor_by_text[path[-1]])
    assert path[-1] == "a" and len(set(path)) == len(ids)


def test_successors_use_single_shuffle_with_balanced_partitions(spark):
    successors_df = with_successor(
        spark.range(100_000).selectExpr("id * id AS id"), "id", "id", "to"
    )
    assert physical_plan(successors_df).count("Exchange") == 1
    partition_sizes = [
        size
        for _, size in to_sorted_tuples(
            successors_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 100_000 / 5
