"""Near-duplicate clustering using SimHash and covering LSH (Pagh 2016).

For a Hamming radius r, each bit position gets a non-zero label of r + 1 bits, and each non-zero
vector v of that size defines a mask: the positions whose label has an odd dot product with v. The
labels of r positions cannot span the space, so some v is orthogonal to all of them. Fingerprints
that differ only at those positions collide under its mask, so there are no false negatives.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on their
unmasked bits, and each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlake.llm import ragged, tasks
from yardlake.llm.words import shingle_hashes
from yardlake.operators.components import connected_components
from yardlake.operators.joins import broadcast_if_small, salted_join, union_all
from yardlake.storage.scratch import stored

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_EDGE_SCHEMA = "a long, b long"
_LINKS_PER_TASK = 2_000_000
_FINGERPRINTS_PER_TASK = 100_000


def with_simhash(
    docs: DataFrame,
    text_column: str = "text",
    shingle_words: int = 4,
    output: str = "fingerprint",
) -> DataFrame:
    """Add a 64-bit SimHash: the bits set in over half of a text's shingle hashes, counting repeats.

    Null texts and texts without words hash to zero. An existing ``output`` column is replaced.
    """
    simhash_udf = tasks.batched_udf(
        docs.sparkSession, lambda texts: _compute_simhash(texts, shingle_words), "long"
    )
    return docs.withColumn(output, simhash_udf(text_column))


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Fingerprints within Hamming distance ``radius`` are connected. Each cluster is a connected
    component, identified by the id of its first document (ascending, nulls last). Rows with the
    same id and text produce duplicate output rows, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    hashed = with_simhash(
        texts.withColumn("text_hash", F.xxhash64("text")), "text", shingle_words
    )
    members = stored(hashed.drop("text"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = stored(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = cluster_fingerprints(distinct.select("fingerprint"), radius)
    with_roots = stored(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    clusters = salted_join(
        with_roots.drop("first"), representatives, "root", ["fingerprint"]
    )
    return salted_join(members, clusters, "fingerprint", ["doc_id"]).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Keep one copy of the first row per ``near_duplicate_classes`` cluster, with all columns."""
    clusters = near_duplicate_classes(
        docs, id_column, text_column, shingle_words, radius
    )
    representatives = clusters.filter("is_first").groupBy(
        F.struct("doc_id", "text_hash").alias("key")
    )
    join_key = F.struct(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")
    )
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    key_counts = stored(representatives.count())

    def filter_by_count(condition: str) -> DataFrame:
        return keyed.join(
            broadcast_if_small(key_counts.filter(condition).select("key")),
            "key",
            "left_semi",
        )

    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
    )
    deduplicated = (
        filter_by_count("count > 1")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )
    return filter_by_count("count = 1").unionByName(deduplicated).select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int = 8192
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the smallest fingerprint in its cluster.

    The input must be distinct and materialized with ``stored``. Buckets are split until they hold
    at most ``max(bucket_rows, 2 ** radius)`` rows before their members are compared.
    """
    spark = fingerprints.sparkSession
    refine_masks_udf = tasks.batched_udf(
        spark, lambda masks: _refine_masks(masks, radius), "array<long>"
    )
    n_partitions = tasks.choose_partition_count(
        spark, fingerprints.count(), _FINGERPRINTS_PER_TASK
    )
    entries = fingerprints.repartition(n_partitions, "fingerprint").withColumn(
        "mask", F.explode(F.lit(covering_masks(0, radius)).cast("array<long>"))
    )
    bucket_keys, searchable = ["mask", "bits"], []
    while True:
        entries = entries.withColumn("bits", F.expr("fingerprint & mask"))
        bucket_sizes = entries.groupBy(*bucket_keys).count()
        oversized = stored(
            bucket_sizes.filter(F.col("count") > max(bucket_rows, 2**radius)).drop(
                "count"
            )
        )
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        searchable.append(entries.join(oversized, bucket_keys, "left_anti"))
        entries = stored(entries.join(oversized, bucket_keys, "left_semi"))
        entries = entries.withColumn("mask", refine_masks_udf("mask"))
        entries = entries.withColumn("mask", F.explode("mask"))

    buckets = (
        union_all([*searchable, entries])
        .repartition(*bucket_keys)
        .groupBy(*bucket_keys)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
    )
    edges = stored(
        tasks.map_partitions(
            buckets, lambda batches: _find_edges(batches, radius), _EDGE_SCHEMA
        )
    )
    coalesced = edges.coalesce(max(math.ceil(edges.count() / _LINKS_PER_TASK), 1))
    contracted = tasks.map_partitions(coalesced, _contract_edges, _EDGE_SCHEMA)
    return connected_components(contracted, []).withColumnRenamed("node", "fingerprint")


@cache
def covering_masks(mask: int, radius: int) -> list[int]:
    """Return signed 64-bit masks that extend ``mask``.

    For any ``radius`` bits not set in ``mask``, at least one returned mask excludes all of them.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_labels = list(
        zip((bit for bit in range(64) if not mask >> bit & 1), cycle(vectors))
    )
    extensions = (
        sum((label & v).bit_count() % 2 << bit for bit, label in bit_labels)
        for v in vectors
    )
    return sorted({((mask | bits) + 2**63) % 2**64 - 2**63 for bits in extensions})


def _refine_masks(masks: pa.Array, radius: int) -> pa.Array:
    masks = masks.dictionary_encode()
    refined = [covering_masks(mask, radius) for mask in masks.dictionary.to_pylist()]
    return pa.array(refined, pa.list_(pa.int64())).take(masks.indices)


def _compute_simhash(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, offsets = shingle_hashes(texts, shingle_words)
    bin_offsets = ragged.offsets_to_row_indices(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]).view(
            np.int64
        )
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket, one lag at a time, and yield spanning forest edges."""
    for batch in batches:
        members, offsets = ragged.to_values(batch["members"])
        forest = _UnionFind(members)
        bits = members.view(np.uint64)
        indices = np.arange(len(members))
        n_following = np.repeat(offsets[1:], np.diff(offsets)) - indices - 1
        for lag in range(1, n_following.max() + 1):
            indices = indices[n_following[indices] >= lag]
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + lag]) <= radius
            ]
            forest.unite(matches, matches + lag)
        yield forest.links()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if pairs:
        forest = _UnionFind(endpoints := np.concatenate(pairs).ravel())
        forest.unite(np.arange(0, len(endpoints), 2), np.arange(1, len(endpoints), 2))
        yield forest.links()


class _UnionFind:
    """Union-find over the distinct values of an array, addressed by array index."""

    def __init__(self, values: np.ndarray):
        self._values, self._node = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self._values))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        a, b = self._node[left], self._node[right]
        while (disjoint := self._root[a] != self._root[b]).any():
            a = self._root[a[disjoint]]
            b = self._root[b[disjoint]]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def links(self) -> pa.RecordBatch:
        roots = self._values[self._root]
        non_root = roots != self._values
        return pa.record_batch({"a": self._values[non_root], "b": roots[non_root]})
