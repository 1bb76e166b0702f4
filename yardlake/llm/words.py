"""Word tokenization and shingling. Text is split on ASCII whitespace, and A-Z is lowercased."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from yardlake.llm import ragged

SHINGLE_SEED = 42

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r",
    string.ascii_lowercase.encode() + b" " * 5,
)


class Words(NamedTuple):
    """Tokenized texts in a flat byte buffer, ``data``, with one space after each word.

    ``bounds`` holds each word's byte offset in ``data``; ``offsets`` holds each text's word offset.
    """

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    data, offsets = ragged.to_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    data = np.insert(normalized, offsets[1:], _SPACE)
    offsets = offsets + np.arange(len(offsets))
    is_extra_space = data == _SPACE
    is_extra_space[1:] &= data[:-1] == _SPACE
    offsets -= np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    data = data[~is_extra_space]
    bounds = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
    return Words(data, bounds, np.searchsorted(bounds, offsets))


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each shingle and the per-text offsets into those hashes.

    A shingle is ``shingle_size`` consecutive words joined by spaces. A shorter text produces one
    shingle containing all its words, and a text with no words produces none.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    start_idx = ragged.concat_ranges(words.offsets[:-1], n_shingles)
    end_idx = start_idx + np.repeat(np.minimum(n_words, shingle_size), n_shingles)
    spans = zip(
        memoryview(words.bounds[start_idx]), memoryview(words.bounds[end_idx] - 1)
    )
    data, seed = words.data.tobytes(), SHINGLE_SEED
    hashes = (xxh64_intdigest(data[start:end], seed) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(start_idx)), ragged.lengths_to_offsets(
        n_shingles
    )
