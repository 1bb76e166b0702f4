"""Vectorized byte-level pre-tokenization for a batch of texts.

A piece (pre-token) is a contraction, a run of whitespace, or a run of letters, digits or other
symbols with an optional leading space. Tokens never cross piece boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from yardlake.llm import ragged

# Contraction suffixes that form one piece with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# An example letter, digit and symbol. A character that merges with none of them is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def find_piece_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the piece offsets for a batch of UTF-8 texts. Each special token is its own piece."""
    special_starts, special_ends = _find_special_tokens(data, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 3, bool)
    is_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
    data = np.concatenate([data, np.zeros(3, np.uint8)])
    char_classes = _classify_bytes(data)
    is_start = ragged.run_start_mask(char_classes) | is_boundary

    is_whitespace = char_classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= data[last_whitespace] >> 6 == 0b10
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == letter) & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[
        ragged.concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return np.flatnonzero(is_start[:-2])


def _find_special_tokens(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    spans = []
    if special_tokens and pattern.search(data.data):
        for start, end in zip(offsets, offsets[1:]):
            spans += [match.span() for match in pattern.finditer(data.data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    encoded = data[non_ascii]
    code_points = np.frombuffer(
        encoded.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    class_lookup = np.array(
        [_classify_code_point(point) for point in distinct.tolist()], np.uint8
    )
    char_classes[non_ascii] = class_lookup[inverse][np.cumsum(encoded >> 6 == 0b11) - 1]
    return char_classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        len(pre_tokenize(example + chr(code_point))) == 1
        for example in _CHAR_CLASS_EXAMPLES
    )
    return next(
        (char_class for char_class, is_match in enumerate(matches) if is_match),
        _WHITESPACE_CLASS,
    )
