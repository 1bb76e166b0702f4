"""An Aho-Corasick automaton that finds the longest token starting at every byte."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from yardlake.llm import ragged

_LANE_BYTES = 256


def longest_prefix_id(text: bytes, prefix_ids: Mapping[bytes, int]) -> int:
    """Return the id of the longest prefix of ``text`` in ``prefix_ids``, or -1 if there is none."""
    for length in range(len(text), -1, -1):
        if text[:length] in prefix_ids:
            return prefix_ids[text[:length]]
    return -1


class TokenAutomaton:
    """Scans right to left, so its states are token suffixes. Every byte must be a token."""

    def __init__(self, ids: Mapping[bytes, int]):
        suffixes = sorted(
            {token[start:] for token in ids for start in range(len(token) + 1)}
        )
        states = {suffix: state for state, suffix in enumerate(suffixes)}
        # Each non-root state has exactly one incoming edge, so an edge's index is its target state.
        self._edges = pd.Index(
            [-1, *(states[text[1:]] << 8 | text[0] for text in suffixes[1:])]
        )
        self._failure = np.array(
            [longest_prefix_id(text[:-1], states) for text in suffixes]
        )
        self._token = np.array(
            [longest_prefix_id(text, ids) for text in suffixes], np.int32
        )
        self._reach = max(map(len, ids))

    def longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the longest token that starts at each byte and fits within its piece.

        The scan is vectorized across pieces, with long pieces split into overlapping lanes.
        """
        n_lanes = -(-np.diff(offsets) // _LANE_BYTES)
        starts = ragged.concat_ranges(offsets[:-1], n_lanes, _LANE_BYTES)
        pos = (
            np.minimum(
                np.repeat(offsets[1:], n_lanes), starts + _LANE_BYTES + self._reach
            )
            - 1
        )
        state = np.zeros(len(pos), np.int64)
        token_ids = np.zeros(len(data) + 1, np.int32)
        while len(pos):
            target = self._edges.get_indexer(state << 8 | data[pos])
            has_edge = target > 0
            state = np.where(has_edge, target, self._failure[state])
            token_ids[np.where(pos < starts + _LANE_BYTES, pos, -1)] = self._token[
                state
            ]
            pos -= has_edge
            active = np.flatnonzero(pos >= starts)
            pos = pos[active]
            starts = starts[active]
            state = state[active]
        return token_ids[:-1]
