"""Exact counts and lookups of symbol n-grams, with a shard count that scales with the corpus.

Each block of texts deduplicates its n-grams before the shuffle, and the full n-gram is the shard
key, so neither a frequent context nor a heavily repeated passage causes skew. N-grams are shuffled
as compressed arrays.

A membership filter is a single-hash Bloom filter of all frequent n-grams. Any n-gram it rejects is
guaranteed to be rare and need not be shuffled. A saturated filter has more false positives, which
costs time but does not change the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yardlake.llm import ragged, tasks

END_SYMBOL = 0
SHARD_BATCH_SCHEMA = "block long, length long, shard long, grams binary, values binary"

_FROM_TABLE = -1
_GRAMS_PER_SHARD = 1_000_000
_MIN_SHARDS = 64
_BATCHES_PER_FLUSH = 32
_FILTER_BYTES_PER_GRAM = 4
_LARGEST_SIEVE_BYTES = 32 << 20
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class NgramOccurrences(NamedTuple):
    """N-grams from a block, their counts, and their end positions (``places``) grouped by n-gram."""

    grams: np.ndarray
    counts: np.ndarray
    places: np.ndarray


def compute_shard_count(n_tokens: int) -> int:
    return max(_MIN_SHARDS, -(-n_tokens // _GRAMS_PER_SHARD))


def filter_ngrams(
    symbols: np.ndarray, max_length: int, filters: Mapping[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, the hash of the n-gram ending at each position, and a mask of those kept.

    A leading ``END_SYMBOL`` marks the start of a text, and no kept n-gram has one in its interior.
    An n-gram is dropped if it, or any part of it, is rejected by the filter for that length.
    """
    hashes = np.zeros(len(symbols), np.uint64)
    mask = np.ones(len(symbols), bool)
    for length in range(1, max_length + 1):
        hashes = _update_hashes(np.roll(hashes, 1), symbols)
        mask = mask & np.roll(mask & (symbols != END_SYMBOL) if length > 2 else mask, 1)
        if length in filters:
            positions = np.flatnonzero(mask)
            byte_indices, bit_masks = _bits(
                hashes.take(positions), len(filters[length])
            )
            mask[positions] = (filters[length].take(byte_indices) & bit_masks) > 0
        yield length, hashes, mask


def distinct(
    symbols: np.ndarray, length: int, hashes: np.ndarray, mask: np.ndarray
) -> NgramOccurrences:
    """Deduplicate and count the n-grams ending where ``mask`` is set, in one sort for any length.

    N-grams are sorted by hash and then compared by symbol. A hash collision therefore never merges
    different n-grams, though it may split one n-gram across several entries.
    """
    positions, position_mask = (
        np.flatnonzero(mask),
        (1 << len(symbols).bit_length()) - 1,
    )
    positions |= hashes.take(positions).view(np.int64) & ~position_mask
    positions.view(np.uint64).sort()
    positions &= position_mask
    columns = [symbols.take(positions - lag) for lag in reversed(range(length))]
    run_starts = np.flatnonzero(
        np.logical_or.reduce([ragged.run_start_mask(col) for col in columns])
    )
    grams = np.stack([col.take(run_starts) for col in columns], axis=1, dtype=np.int32)
    return NgramOccurrences(
        grams, np.diff(run_starts, append=len(positions)).astype(np.int32), positions
    )


def build_membership_filter(table: DataFrame, length: int) -> np.ndarray:
    """Build a Bloom filter of every ``gram`` in a stored table. All must have the given length."""
    chunk_size = (
        min(_FILTER_BYTES_PER_GRAM * table.count(), _LARGEST_SIEVE_BYTES) // _MIN_SHARDS
        + 1
    )

    def build_partial_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(chunk_size * _MIN_SHARDS, np.uint8)
        bounds = np.arange(_MIN_SHARDS + 1) * chunk_size
        for batch in batches:
            grams = batch["gram"].flatten().to_numpy().reshape(-1, length)
            np.bitwise_or.at(bits, *_bits(_hash_ngrams(grams), len(bits)))
        yield pa.record_batch(
            {"start": bounds[:-1], "bits": ragged.from_bytes(bits, bounds)}
        )

    def merge_chunks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(chunk_size, np.uint8)
        for batch in batches:
            bits |= np.bitwise_or.reduce(
                ragged.to_bytes(batch["bits"])[0].reshape(-1, chunk_size)
            )
        yield pa.record_batch({"start": [key[0].as_py()], "bits": [bits.tobytes()]})

    schema = "start long, bits binary"
    bits = np.zeros(chunk_size * _MIN_SHARDS, np.uint8)
    chunks = tasks.map_partitions(
        table.select("gram"), build_partial_filter, schema
    ).groupBy("start")
    for start, chunk in chunks.applyInArrow(merge_chunks, schema).collect():
        bits[start : start + chunk_size] = np.frombuffer(chunk, np.uint8)
    return bits


def to_shard_batches(
    block: int, grams: np.ndarray, n_shards: int, values: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """Pack same-length n-grams and optional values into one ``SHARD_BATCH_SCHEMA`` row per shard."""
    rows = [
        {
            "block": block,
            "length": grams.shape[1],
            "shard": shard,
            "grams": compress_array(grams.take(indices, axis=0)),
            "values": b"" if values is None else compress_array(values[indices]),
        }
        for shard, indices in _partition_by_shard(grams, n_shards)
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def aggregate_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Sum shard batches of counts per ``gram``, keeping those seen at least ``min_count`` times."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        grams, gram_ids, _ = _opened(shard)
        counts = np.concatenate(
            [decompress_array(blob, np.int32) for blob in shard["values"].to_pylist()]
        )
        totals = np.bincount(gram_ids, counts).astype(np.int64)
        row_by_id = np.empty(len(totals), np.int64)
        row_by_id[gram_ids] = np.arange(len(gram_ids))
        frequent_grams = grams[row_by_id[totals >= min_count]]
        lengths = np.full(len(frequent_grams), grams.shape[1])
        gram_lists = ragged.from_values(
            frequent_grams.ravel(), ragged.lengths_to_offsets(lengths)
        )
        return pa.table(
            {
                "length": lengths,
                "gram": gram_lists,
                "count": totals[totals >= min_count],
            }
        )

    shards = partial_counts.groupBy("length", "shard")
    return shards.applyInArrow(sum_counts, "length long, gram array<int>, count long")


def answers(asked: DataFrame, table: DataFrame, n_shards: int) -> DataFrame:
    """Look up each shard batch's n-grams in ``table``, summing ``value`` over matching rows."""

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tasks.merge_batches(batches, _BATCHES_PER_FLUSH):
            symbols, offsets = ragged.to_values(batch["gram"])
            for length in np.unique(np.diff(offsets)):
                rows = np.flatnonzero(np.diff(offsets) == length)
                grams = symbols[offsets[rows, None] + np.arange(length)]
                yield from to_shard_batches(
                    _FROM_TABLE, grams, n_shards, batch["value"].to_numpy()[rows]
                )

    def look_up_values(shard: pa.Table) -> pa.Table:
        _, gram_ids, offsets = _opened(shard)
        totals = np.zeros(len(gram_ids))
        ids_by_row = np.split(gram_ids, offsets[1:-1])
        is_request = shard["block"].to_numpy() != _FROM_TABLE
        for row in np.flatnonzero(~is_request):
            np.add.at(
                totals,
                ids_by_row[row],
                decompress_array(shard["values"][row].as_py(), np.float64),
            )
        results = [
            compress_array(totals[ids_by_row[row]])
            for row in np.flatnonzero(is_request)
        ]
        request_keys = shard.select(["block", "length", "shard"]).filter(is_request)
        return request_keys.append_column("values", pa.array(results, pa.binary()))

    entries_df = tasks.map_partitions(
        table.select("gram", "value"), shard_entries, SHARD_BATCH_SCHEMA
    )
    shards = asked.unionByName(entries_df).groupBy("length", "shard")
    return shards.applyInArrow(
        look_up_values, "block long, length long, shard long, values binary"
    )


def unpack_lookup_values(
    grams: np.ndarray, results: pa.Table, n_shards: int
) -> np.ndarray:
    """Return the value of each n-gram that a block requested, from that block's lookup results."""
    results = results.filter(results["length"].to_numpy() == grams.shape[1])
    by_shard = dict(zip(results["shard"].to_pylist(), results["values"].to_pylist()))
    values = np.zeros(len(grams))
    for shard, indices in _partition_by_shard(grams, n_shards):
        values[indices] = decompress_array(by_shard[shard], np.float64)
    return values


def compress_array(values: np.ndarray) -> bytes:
    """Compress with zstd after transposing rows into byte planes, so small values compress well."""
    planes = values.view(np.uint8).reshape(len(values), -1).T.ravel()
    return np.int64([len(values), len(planes)]).tobytes() + pa.compress(
        planes, "zstd", True
    )


def decompress_array(blob: bytes, kind: type) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array of dtype ``kind``."""
    n_rows, size = np.frombuffer(blob, np.int64, 2)
    planes = np.frombuffer(pa.decompress(blob[16:], size, "zstd"), np.uint8)
    return planes.reshape(-1, n_rows).T.ravel().view(kind)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique keys and inverse indices. Much faster if a key and its index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    inverse = np.empty_like(keys)
    is_run_start = ragged.run_start_mask(packed >> index_bits)
    inverse[packed & (1 << index_bits) - 1] = is_run_start.cumsum() - 1
    return packed[is_run_start] >> index_bits, inverse


def _update_hashes(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Add a symbol to each of the ``hashes``, in place. Only their high bits are well mixed."""
    hashes += symbols.astype(np.uint32)
    hashes *= _HASH_MULTIPLIER
    return hashes


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    return reduce(_update_hashes, grams.T, np.zeros(len(grams), np.uint64))


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _bits(hashes: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's byte index and bit mask in a membership filter."""
    bit_indices = _hash_to_bucket(hashes, 8 * n_bytes)
    return bit_indices >> 3, 1 << (bit_indices.astype(np.uint8) & 7)


def _partition_by_shard(
    grams: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the n-grams, returning each non-empty shard with its row indices."""
    shards = _hash_to_bucket(_hash_ngrams(grams), n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = shards.argsort(stable=True)
    run_starts = np.flatnonzero(ragged.run_start_mask(shards[order]))
    return zip(shards[order[run_starts]].tolist(), np.split(order, run_starts[1:]))


def _opened(shard: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a shard into its n-grams, their ids (one per distinct n-gram) and batch offsets."""
    length = shard["length"][0].as_py()
    batches = [
        decompress_array(blob, np.int32).reshape(-1, length)
        for blob in shard["grams"].to_pylist()
    ]
    grams = np.concatenate(batches)
    gram_ids = (
        grams[:, 0].astype(np.int64) if length > 1 else np.zeros(len(grams), np.int64)
    )
    for symbols in grams.T[1:] if length > 1 else grams.T:
        _, gram_ids = _unique_with_inverse(
            gram_ids << int(symbols.max()).bit_length() | symbols
        )
    return grams, gram_ids, ragged.lengths_to_offsets([len(batch) for batch in batches])
