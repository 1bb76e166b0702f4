"""Pack token ids into training sequences using Karmarkar-Karp multiway differencing.

``chunk_documents`` splits each document into full-length pieces and a remainder,
``assign_sequences`` gives each piece a sequence and an offset, and ``assemble_sequences``
concatenates the pieces into padded sequences. A remainder longer than half the capacity is split
again at that length, because differencing balances small pieces far better than large ones.

Remainders are hash-partitioned into groups of a few thousand, so every group has the same length
distribution regardless of source. The groups are then packed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardlake.llm import ragged, tasks
from yardlake.llm.bpe import load_tokenizer
from yardlake.storage.scratch import stored

_PIECES_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers). ``end_id`` is appended to every document, so a null or empty
    text has one token. Duplicate rows and null document ids get no special handling.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    chunk_udf = tasks.batched_udf(
        spark,
        lambda texts: _split_into_pieces(
            tokenizer_bc.value.encode(texts), capacity, end_id
        ),
        _PIECES_SCHEMA,
    )
    chunked_df = docs.select(id_column, chunk_udf(F.make_valid_utf8(text_column))).toDF(
        "doc_id", "pieces"
    )
    return chunked_df.select("doc_id", F.inline_outer("pieces"))


def assign_sequences(
    pieces: DataFrame, capacity: int, group_pieces: int = 4096
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, packing pieces contiguously within capacity.

    Each piece must have a ``length`` from 1 to ``capacity``; other columns are passed through.
    A full-length piece forms its own sequence and is not shuffled. Sequence ids are not
    consecutive. Empty input produces no rows.
    """
    pieces = pieces.drop("offset", "sequence_id")
    pieces = stored(pieces.withColumn("sequence_id", F.monotonically_increasing_id()))
    is_full = F.col("length") == capacity
    remainders_df = pieces.filter(~is_full)
    n_groups = max(math.ceil(remainders_df.count() / group_pieces), 1)
    tasks.prepare_session(pieces.sparkSession)
    packed_df = remainders_df.groupBy(
        F.pmod(F.xxhash64("sequence_id"), F.lit(n_groups))
    ).applyInArrow(
        lambda group: _pack_group(group, capacity),
        StructType([*pieces.schema]).add("offset", "long"),
    )
    return (
        pieces.filter(is_full)
        .withColumn("offset", F.lit(0).cast("long"))
        .unionByName(packed_df)
    )


def assemble_sequences(
    assigned_df: DataFrame, capacity: int, padding_id: int
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = assigned_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded = F.rpad(
        "ids",
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(padding_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    unpadded = F.when(F.bit_count("n_tokens") == 1, F.col("ids"))
    return sequences.withColumn("ids", unpadded.otherwise(padded))


def pack(lengths: Sequence[int], capacity: int) -> np.ndarray:
    """Pack pieces into bins and return, for each piece, the index of its bin's representative.

    The bin count starts at its lower bound and grows in doubling steps until no bin exceeds the
    capacity. A binary search then corrects any overshoot from the last step.
    """
    if max(lengths) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    low = math.ceil(sum(lengths) / capacity) - 1
    step = 1
    while (best := partition_by_differencing(lengths, low + step, capacity)) is None:
        low, step = low + step, 2 * step
    while step := step // 2:
        if (
            candidate := partition_by_differencing(lengths, low + step, capacity)
        ) is None:
            low += step
        else:
            best = candidate
    return best


def partition_by_differencing(
    lengths: Sequence[int], n_bins: int, capacity: int
) -> np.ndarray | None:
    """Partition the pieces into ``n_bins`` balanced bins, or return None if one exceeds capacity.

    Every piece starts as a partial partition. The two partitions with the largest spread between
    their maximum and minimum loads are merged, pairing the fullest bins with the emptiest, until
    one remains. Each partition is a heap of its non-empty bins, so the cost of a merge scales with
    the smaller side.
    """
    partitions = [
        (-size, piece, size, [(size, piece)]) for piece, size in enumerate(lengths)
    ]
    heapify(partitions)
    parent = np.arange(len(lengths))
    while len(partitions) > 1:
        (_, tiebreaker, max_load, large), (_, _, other_max, small) = heappop(
            partitions
        ), heappop(partitions)
        if len(large) < len(small):
            large, small = small, large
        small.sort(reverse=True)
        n_empty = n_bins - len(large)
        max_load = max(max_load, other_max)
        merged = small[:n_empty]
        for load, piece in small[n_empty:]:
            min_load, parent[piece] = heappop(large)
            merged.append((load + min_load, parent.item(piece)))
            max_load = max(max_load, load + min_load)
        if max_load > capacity:
            return None
        for merged_bin in merged:
            heappush(large, merged_bin)
        spread = max_load - (large[0][0] if len(large) == n_bins else 0)
        heappush(partitions, (-spread, tiebreaker, max_load, large))
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def _split_into_pieces(encoded: pa.Array, capacity: int, end_id: int) -> pa.Array:
    ids, offsets = ragged.to_values(encoded)
    ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    offsets = ragged.lengths_to_offsets(doc_tokens)
    n_full, remainder = np.divmod(doc_tokens, capacity)
    full_bounds = ragged.concat_ranges(offsets[:-1], n_full + 1, capacity)
    remainder_bounds = offsets[1:] - np.maximum(remainder - capacity // 2, 0)
    bounds = np.unique(np.concatenate([offsets, full_bounds, remainder_bounds]))
    doc_indices = ragged.offsets_to_row_indices(
        piece_offsets := bounds.searchsorted(offsets)
    )
    content = ragged.from_bytes(ids, bounds * _TOKEN_ID_DTYPE.itemsize)
    pieces = pa.StructArray.from_arrays(
        [
            bounds[:-1] - offsets[doc_indices],
            np.diff(bounds),
            doc_tokens[doc_indices],
            content,
        ],
        ["start", "length", "doc_tokens", "ids"],
    )
    return ragged.from_values(pieces, piece_offsets)


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack one group of pieces, sorting first so that task retries produce the same assignment."""
    group = group.sort_by("sequence_id")
    lengths = group["length"].to_numpy()
    bin_ids = pack(lengths.tolist(), capacity)
    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    starts = ragged.lengths_to_offsets(lengths[order])[:-1]
    packed = group.take(order).drop_columns("sequence_id")
    packed = packed.append_column("sequence_id", group["sequence_id"].take(bin_ids))
    return packed.append_column(
        "offset", pa.array(starts - starts[bin_ids.searchsorted(bin_ids)])
    )
