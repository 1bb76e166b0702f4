"""Document fingerprints using one-permutation MinHash with b-bit packing.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in a probe sequence that depends only on its own index, which is
optimal densification (Shrivastava 2017). Only the low bits of each bin are stored, and the Jaccard
similarity estimate is corrected for the resulting chance collisions (Li, König 2010).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.llm import ragged, tasks
from yardlake.llm.words import shingle_hashes

_EMPTY = np.iinfo(np.uint64).max
_PROBE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters. Only fingerprints built with the same parameters are comparable."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if not 1 <= self.bits <= 8 or self.bins < 1 or self.bins * self.bits % 8:
            raise ValueError(
                "a fingerprint keeps 1 to 8 bits per bin, and whole bytes in all"
            )

    def with_fingerprints(self, docs: DataFrame, **texts: Column | str) -> DataFrame:
        """Add a fingerprint column for each keyword argument, such as ``fingerprint="text"``.

        A fingerprint has ``bins * bits / 8`` bytes and covers the full text. A text shorter than
        a shingle counts as one shingle. Null texts and texts without words have all bits set. All
        rows are preserved, existing columns with these names are replaced, and there is no shuffle.
        """

        def sketch_distinct(values: pa.Array) -> pa.Array:
            encoded = values.dictionary_encode(null_encoding="encode")
            return self.sketch(encoded.dictionary).take(encoded.indices)

        return _apply_to_columns(docs, sketch_distinct, texts, "binary")

    def with_similarities(self, df: DataFrame, **pairs: tuple[str, str]) -> DataFrame:
        """Add each named fingerprint pair's estimated Jaccard similarity (null if either is null)."""
        concatenated = {name: F.concat(*pair) for name, pair in pairs.items()}
        return _apply_to_columns(df, self.estimate, concatenated, "double")

    def sketch(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, self.shingle_words)
        min_hashes = np.full((len(texts), self.bins), _EMPTY)
        flat_indices = ragged.offsets_to_row_indices(
            offsets
        ) * self.bins + self._bin_of(hashes)
        np.minimum.at(min_hashes.ravel(), flat_indices, hashes & np.uint64(0xFFFFFFFF))
        self._densify(min_hashes)
        bits = np.unpackbits(min_hashes.astype(np.uint8)[..., None], axis=2)[
            ..., -self.bits :
        ]
        n_bytes = self.bins * self.bits // 8
        return ragged.from_bytes(np.packbits(bits), np.arange(len(texts) + 1) * n_bytes)

    def estimate(self, pairs: pa.Array) -> pa.Array:
        """Estimate the Jaccard similarity of the two concatenated fingerprints in each value."""
        bits = np.unpackbits(ragged.to_bytes(pairs)[0]).reshape(
            -1, 2, self.bins, self.bits
        )
        is_valid = pairs.is_valid().to_numpy(zero_copy_only=False)
        match_rate = np.zeros(len(pairs))
        match_rate[is_valid] = (bits[:, 0] == bits[:, 1]).all(axis=2).mean(axis=1)
        p_collision = 0.5**self.bits
        return pa.array(
            ((match_rate - p_collision) / (1 - p_collision)).clip(0, 1), mask=~is_valid
        )

    def _densify(self, min_hashes: np.ndarray) -> None:
        filled = min_hashes != _EMPTY
        rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
        n_probes = 0
        while len(rows):
            attempts = np.arange(
                n_probes, n_probes + min(_PROBE_BATCH_SIZE // len(rows), 63) + 1
            )
            probes = self._bin_of(
                _splitmix64(np.arange(self.bins)[:, None] << 32 | attempts)
            )[empty_bins]
            hits = filled[rows[:, None], probes]
            done = hits.any(axis=1)
            source_bins = probes[done, hits[done].argmax(axis=1)]
            min_hashes[rows[done], empty_bins[done]] = min_hashes[
                rows[done], source_bins
            ]
            rows = rows[~done]
            empty_bins = empty_bins[~done]
            n_probes = n_probes + len(attempts)

    def _bin_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) * self.bins >> 32


def _apply_to_columns(
    df: DataFrame, function: Callable, inputs: dict, result_type: str
) -> DataFrame:
    """Apply an array function to several columns in one round trip to the Python worker."""

    def apply(lists: pa.Array) -> pa.Array:
        offsets = ragged.lengths_to_offsets(lists.value_lengths().to_numpy())
        return ragged.from_values(function(lists.flatten()), offsets)

    first_column = next(iter(inputs))
    apply_udf = tasks.batched_udf(df.sparkSession, apply, f"array<{result_type}>")
    packed_df = df.withColumn(first_column, apply_udf(F.array(*inputs.values())))
    return packed_df.withColumns(
        {name: F.col(first_column)[i] for i, name in enumerate(inputs)}
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31)
