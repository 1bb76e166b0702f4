from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import make_documents_df, read_input_texts, generate_text
from tests.rows import make_df
from tests.support import to_sorted_tuples
from yardlake.llm import queries, simhash


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints, radius):
    components = {node_id: {node_id} for node_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(members) for node_id, members in components.items()}


def test_covering_masks_cover_all_four_bit_differences():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    masks = np.array(simhash.covering_masks(0, 4)).view(np.uint64)
    assert (
        len(masks) == 31 and (bits.sum(axis=1)[:, None] & masks == 0).any(axis=1).all()
    )


def test_simhash_classes_match_brute_force(spark, corpus):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_input_texts(corpus).items()
    }
    component_ids = reference_component_ids(fingerprints, 4)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert to_sorted_tuples(queries.simhash_classes(spark, corpus)) == sorted(expected)


@pytest.mark.parametrize(("radius", "bucket_rows"), [(4, 8192), (2, 6)])
def test_clustering_handles_long_chains_and_skewed_buckets(
    spark, monkeypatch, radius, bucket_rows
):
    monkeypatch.setattr(simhash, "_LINKS_PER_TASK", 50)
    rng, chain = random.Random(0), [-1]
    for step in range(120):
        flipped_bits = rng.sample(range(63), radius + (step % 40 == 0))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flipped_bits))
    dense_cluster = [
        sum(1 << bit for bit in rng.sample(range(24), 3)) for _ in range(150)
    ]
    fingerprints = {value: value for value in chain + dense_cluster}
    df = make_df(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    expected = [
        pair
        for pair in reference_component_ids(fingerprints, radius).items()
        if len(set(pair)) > 1
    ]
    assert to_sorted_tuples(
        simhash.cluster_fingerprints(df, radius, bucket_rows)
    ) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster_regardless_of_ids_and_columns(
    spark,
):
    long_text = generate_text(3000)
    other_text = generate_text(50, 1)
    texts = [
        long_text + " more",
        long_text.upper(),
        other_text,
        other_text,
        "unnamed",
        None,
        " ",
        "same id",
    ]
    docs = make_documents_df(spark, texts, ids=[5, 3, 7, 7, None, None, 9, 7])
    docs = docs.withColumns(
        dict.fromkeys(["fingerprint", "key", "row", "copy"], F.lit("mine"))
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    expected = [
        (None, "unnamed"),
        (3, long_text.upper()),
        (7, other_text),
        (7, "same id"),
        (9, " "),
    ]
    assert deduped_df.dtypes == docs.dtypes and set(
        to_sorted_tuples(deduped_df, "doc_id", "text")
    ) == set(expected)
    assert deduped_df.count() == len(expected)
