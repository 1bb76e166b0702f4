"""Token counting for SentencePiece BPE models, using a heap and a linked list to apply merges.

The adjacent pair with the lowest rank is merged until no mergeable pairs remain. The token count is
the number of initial symbols minus the number of merges, so token IDs are never generated.

Texts are first split at boundaries that no vocabulary piece can span. The resulting segments are
mostly words, and each worker keeps their counts in an LRU cache. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from yardlake.llm import ragged, tasks

_SPACE_MARK = "▁"
_MAX_CACHED_SEGMENTS = 500_000


def count_tokens(
    docs: DataFrame,
    model_file: str,
    text_column: str = "text",
    output_column: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens. Strings such as ``<s>`` are treated as plain text, and
    out-of-vocabulary characters count as one token per byte. All rows are preserved, and an
    existing ``output_column`` is overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(load_counter(model_file))
    count_udf = tasks.batched_udf(
        docs.sparkSession, lambda texts: counter.value.count(texts), "long"
    )
    return docs.withColumn(output_column, count_udf(F.make_valid_utf8(text_column)))


def load_counter(path: str) -> BpeTokenCounter:
    """Load a BPE model, requiring byte fallback and identity normalization (apart from spaces)."""
    model = SentencePieceProcessor(model_file=path)
    probe = " ﬁ  A\t"
    has_identity_normalizer = model.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARK
    )
    if not has_identity_normalizer or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"{path} must have byte fallback and the identity normalizer")
    reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    ranks = {
        score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1], 1)
    }
    return BpeTokenCounter({piece: ranks[score] for piece, score in scores.items()})


class BpeTokenCounter:
    """BPE token counter. ``ranks`` maps pieces to 1-based merge ranks; ties merge leftmost first."""

    def __init__(self, ranks: dict[str, int]):
        self._ranks = ranks
        self._characters = frozenset("".join(ranks))
        if not self._characters <= ranks.keys():
            raise ValueError("every character of a piece must be a piece itself")
        # Whether a text can be split between two bytes, indexed by [second byte, first byte].
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[0x80:0xC0] = False
        data = np.frombuffer(b"\xff".join(piece.encode() for piece in ranks), np.uint8)
        self._can_cut[data[1:], data[:-1]] = False

    def count(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.to_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        # SentencePiece prepends a space to every non-empty text.
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + ragged.lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data[1:].astype(np.uint16) << 8 | data[:-1]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = ragged.from_bytes(data, bounds).dictionary_encode()
        unique_segments = segments.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        counts = np.fromiter(
            map(self._remembered, unique_segments), np.int64, len(unique_segments)
        )
        segment_counts = counts[segments.indices.to_numpy()]
        return pa.array(ragged.row_sums(segment_counts, bounds.searchsorted(offsets)))

    @cached_property
    def _remembered(self) -> Callable[[str], int]:
        return lru_cache(_MAX_CACHED_SEGMENTS)(self._count_stretch)

    def _count_stretch(self, text: str) -> int:
        n_symbols = len(text)
        if not self._characters.issuperset(text):
            n_symbols += sum(
                len(char.encode()) - 1 for char in text if char not in self._characters
            )
        return n_symbols - self._merges(text)

    def _merges(self, text: str) -> int:
        """Count the BPE merges applied to ``text``.

        Symbols are indexed by start offset. ``ends`` points to the next symbol, or is 0 for a
        symbol that has been merged into its predecessor.
        """
        get_rank, size = self._ranks.get, len(text)
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        pair_ranks = enumerate(map(get_rank, map(add, text, text[1:])))
        heap = [(rank, start, start + 2) for start, rank in pair_ranks if rank]
        heapify(heap)
        n_merges = 0
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            n_merges += 1
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(text[previous[start] : end])):
                heappush(heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(text[start : ends[end]])):
                heappush(heap, (rank, start, ends[end]))
        return n_merges
