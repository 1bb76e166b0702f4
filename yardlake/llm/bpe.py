"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

Two tokens are compatible if applying the merges to their concatenated bytes in rank order yields
the same two tokens. A text's BPE encoding is its only tokenization in which all adjacent tokens are
compatible. The encoder therefore takes the longest matching token, tries shorter ones while it is
incompatible with the previous token, and backtracks if none is left. Dead-end positions are never
revisited, so encoding takes linear time.

Neither encoding nor decoding shuffles. A task encodes each distinct piece (pre-token) once per
block of texts.
"""

from __future__ import annotations

import json
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlake.llm import ragged, tasks
from yardlake.llm.automaton import TokenAutomaton, longest_prefix_id
from yardlake.llm.pretokens import find_piece_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Longer pieces are too rare to benefit from vectorization, so they are encoded one at a time.
_MAX_VECTORIZED_BYTES = 96


def encode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text", output: str = "ids"
) -> DataFrame:
    """Add each full text's token ids, matching the tokenizers library with no tokens added.

    Null and empty texts have no ids, and a special token's string is encoded as its id. All rows
    are preserved, and an existing ``output`` column is replaced.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path)
    )
    encode_udf = tasks.batched_udf(
        docs.sparkSession, lambda texts: tokenizer_bc.value.encode(texts), "array<int>"
    )
    return docs.withColumn(output, encode_udf(F.make_valid_utf8(text_column)))


def decode(
    docs: DataFrame, tokenizer_path: str, ids_column: str = "ids", output: str = "text"
) -> DataFrame:
    """Add the decoded text of each list of token ids, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. All rows are preserved, and an existing ``output`` column is replaced.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        load_tokenizer(tokenizer_path).spellings
    )
    decode_udf = tasks.batched_udf(
        docs.sparkSession, lambda ids: _decode_token_ids(ids, vocab_bc.value), "binary"
    )
    return docs.withColumn(
        output, F.make_valid_utf8(decode_udf(ids_column).cast("string"))
    )


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> BacktrackingEncoder:
    """Load a byte-level BPE tokenizer saved in the tokenizers library's JSON format."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    kind = (
        model["type"],
        pre_tok.get("type"),
        pre_tok.get("add_prefix_space"),
        config["normalizer"],
    )
    if kind != ("BPE", "ByteLevel", False, None) or not pre_tok.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    # The file stores visible bytes unchanged and maps the rest to code points starting at U+0100.
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped, 256))
    vocab = model["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    return BacktrackingEncoder(
        {
            token.translate(to_latin).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        },
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges],
        {added["content"].encode(): added["id"] for added in config["added_tokens"]},
    )


class BacktrackingEncoder:
    """BPE encoder for one vocabulary. ``merges`` holds (left, right, merged) ids in rank order."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[int, int, int]],
        specials: dict[bytes, int],
    ):
        ids = ids | specials
        self._size = max(ids.values()) + 1
        id_to_token = {token_id: token for token, token_id in ids.items()}
        tokens = [id_to_token.get(token_id, b"") for token_id in range(self._size)]
        self.spellings = pa.array([*tokens, b""], pa.binary())
        self._specials = list(specials)
        self._automaton = TokenAutomaton(ids)
        self._length = np.array([len(token) for token in tokens])
        self._shorter = np.array(
            [longest_prefix_id(token[:-1], ids) for token in tokens]
        )

        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._merges = pd.Index(left * self._size + right)
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged] = np.arange(len(merged))
        self._left[merged], self._right[merged] = left, right
        is_reachable = self._compatible(left, right, self._rank[merged])
        if len(set(merged)) < len(merged) or not is_reachable.all():
            raise ValueError(
                "each token must be made by one merge, which its own bytes lead to"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = ragged.to_bytes(texts)
        bounds = find_piece_offsets(data, offsets, self._specials)
        pieces = ragged.from_bytes(data, bounds).dictionary_encode()
        ids = self._encode_pieces(*ragged.to_bytes(pieces.dictionary)).take(
            pieces.indices
        )
        return ragged.from_values(
            ids.values, ids.offsets.to_numpy()[bounds.searchsorted(offsets)]
        )

    def _encode_pieces(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        longest_match = np.append(self._automaton.longest_tokens(data, offsets), 0)
        # Each selected token is stored at the position of its last byte.
        selected = np.full(len(data), -1)
        starts, ends = offsets[:-1], offsets[1:]
        is_short = ends - starts <= _MAX_VECTORIZED_BYTES
        self._backtrack_together(
            longest_match, selected, starts[is_short], ends[is_short]
        )
        for start, end in zip(starts[~is_short], ends[~is_short]):
            selected[start:end] = self._backtrack_alone(
                longest_match[start : end + 1].tolist()
            )
        last_byte_positions = np.flatnonzero(selected >= 0)
        ids = selected[last_byte_positions].astype(np.int32)
        return ragged.from_values(ids, last_byte_positions.searchsorted(offsets))

    def _backtrack_together(
        self,
        longest_match: np.ndarray,
        selected: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> None:
        """Encode pieces in lockstep: accept, shorten or undo one token per piece per iteration."""
        dead_end = np.zeros(len(selected), bool)
        pos, token = start, longest_match[start]
        while len(pos):
            token_end = pos + self._length[token]
            prev_token = selected[pos - 1]
            is_valid = ~dead_end[token_end - 1]
            to_check = np.flatnonzero(is_valid & (pos > start))
            is_valid[to_check] = self._compatible(prev_token[to_check], token[to_check])
            selected[token_end[is_valid] - 1] = token[is_valid]
            pos = np.where(is_valid, token_end, pos)
            token = np.where(is_valid, longest_match[pos], self._shorter[token])

            exhausted = np.flatnonzero(token < 0)
            dead_end[pos[exhausted] - 1], selected[pos[exhausted] - 1] = True, -1
            token[exhausted] = prev_token[exhausted]
            pos[exhausted] -= self._length[token[exhausted]]
            active = np.flatnonzero(pos < end)
            pos = pos[active]
            token = token[active]
            start = start[active]
            end = end[active]

    def _backtrack_alone(self, longest_match: list[int]) -> list[int]:
        length = memoryview(self._length)
        shorter = memoryview(self._shorter)
        selected = [-1] * (len(longest_match) - 1)
        dead_end = bytearray(len(longest_match))
        pos = 0
        token = longest_match[0]
        is_compatible = cache(self._is_compatible)
        while pos < len(selected):
            token_end = pos + length[token]
            if not dead_end[token_end] and (
                pos == 0 or is_compatible(selected[pos - 1], token)
            ):
                selected[token_end - 1] = token
                pos, token = token_end, longest_match[token_end]
            elif (token := shorter[token]) < 0:
                dead_end[pos], token, selected[pos - 1] = True, selected[pos - 1], -1
                pos -= length[token]
        return selected

    def _compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Undo each pair's merges, latest first, checking for an earlier cross-boundary merge."""
        compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        while len(indices):
            boundary_rank = self._merges.get_indexer(left * self._size + right)
            has_conflict = (boundary_rank >= 0) & (boundary_rank < limit)
            compatible[indices[has_conflict]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # When two merges have equal rank, the leftmost is applied first.
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~has_conflict & (right >= 0))
            indices = indices[active]
            left = left[active]
            right = right[active]
            limit = limit[active]
        return compatible

    def _is_compatible(self, left: int, right: int) -> bool:
        limit = _NO_MERGE_RANK
        while right >= 0:
            pair_key = left * self._size + right
            if pair_key in self._merges and self._merges.get_loc(pair_key) < limit:
                return False
            if self._rank.item(left) > self._rank.item(right):
                limit = self._rank.item(left)
                left = self._right.item(left)
            else:
                limit = self._rank.item(right) + 1
                right = self._left.item(right)
        return True


def _decode_token_ids(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    """Look up each token's bytes in ``vocab``. Unknown ids map to its empty last entry."""
    unk_id = len(vocab) - 1
    ids, offsets = ragged.to_values(id_lists, missing=unk_id)
    data, bounds = ragged.to_bytes(
        vocab.take(np.where(ids < 0, unk_id, ids.clip(0, unk_id)))
    )
    return ragged.from_bytes(data, bounds[offsets])
