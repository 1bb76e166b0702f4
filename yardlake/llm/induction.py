"""One pass of induced suffix sorting, using a priority queue that spills to disk.

Popping a suffix pushes the suffix that starts one position earlier, provided that its first symbol
is no smaller. The descending pass runs the same algorithm on complemented symbols. Each queued
tuple has these fields, where LCP is the length of the longest common prefix:

``key``        the first symbol, a seed flag, and the time at which the parent was emitted
``position``   the start offset in the text
``run``        the run length of the first symbol
``chain``      the first symbol and those preceding it, back to the previous S* position
``lcp``        for a seed, the LCP with the previous seed. Otherwise the minimum LCP emitted up to
               the parent, since the parent of the block's previous tuple for this bucket, if any
``lcp_after``  the minimum LCP emitted after the parent, within the parent's block
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from yardlake.llm import ragged
from yardlake.llm.spill_queue import SpillQueue, SpillWorkspace

MAX_SYMBOL = 2**30 - 1
MAX_TIME = 2**32 - 1
_UNLIMITED = np.int32(2**31 - 1)


def pack_key(symbol, is_seed, time) -> np.ndarray:
    return (np.int64(2) * symbol + is_seed) << 32 | time


def unpack_key(key):
    return key >> 33, key >> 32 & 1 == 1, key & MAX_TIME


def induce(
    seeds: Iterator[pa.RecordBatch], n_seeds: int, workspace: SpillWorkspace
) -> Iterator[Block]:
    """Yield blocks of the sorted seeds and all suffixes they induce, in ascending order.

    A block holds either complete buckets, which are induced in one step, or part of a large bucket.
    """
    queue = SpillQueue(workspace)
    queue.attach(seeds, n_seeds)
    block_starts = [0]
    min_lcps = []
    prev_row = None
    lcp_since_turn = _UNLIMITED
    while queue:
        min_key, max_key = queue.least(), queue.horizon()
        bucket = unpack_key(min_key)[0]
        last_complete = MAX_SYMBOL if max_key is None else unpack_key(max_key)[0] - 1
        bucket_started = (
            prev_row is not None and unpack_key(prev_row["key"][0].as_py())[0] == bucket
        )
        if bucket_started or last_complete < bucket:
            last_complete = bucket - 1
            max_key = min(min_key | MAX_TIME, max_key or min_key | MAX_TIME)
        else:
            max_key = pack_key(last_complete, True, MAX_TIME)
        rows = queue.pop(max_key)
        lcp = _compute_popped_lcps(
            prev_row, rows, np.array(block_starts), np.array(min_lcps, np.int32)
        )
        block = Block(rows, lcp, last_complete, block_starts[-1], lcp_since_turn)
        queue.push(**block.deferred())
        yield block
        block_starts.append(block_starts[-1] + len(block.lcp))
        min_lcps.append(block.lcp.min())
        prev_row = rows[len(rows) - 1 :]
        lcp_since_turn = block.lcp_since_turn()


class Block:
    """Sorted popped tuples and the suffixes they induce into buckets up to ``last_complete``."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        popped_lcp: np.ndarray,
        last_complete: int,
        start_time: int,
        lcp_since_turn: int,
    ):
        self._chains, offsets = ragged.from_packed(rows["chain"])
        self._ends = offsets[1:]
        self._since_turn = lcp_since_turn
        is_descent = np.concatenate(
            [[False], self._chains[1:] < self._chains[:-1], [False]]
        )
        boundaries = is_descent | np.append(self._chains > last_complete, True)
        boundaries[offsets], is_descent[offsets] = True, False
        boundaries = np.flatnonzero(boundaries)
        self._stops = boundaries[boundaries.searchsorted(offsets[:-1], "right")]
        self._turns_at_stop = is_descent[self._stops]

        # Before sorting, each popped tuple is followed by its descendants, ``depth`` symbols longer.
        group_offsets = ragged.lengths_to_offsets(self._stops - offsets[:-1])
        root = ragged.offsets_to_row_indices(group_offsets)
        index = np.arange(group_offsets[-1])
        depth = index - group_offsets[root]
        symbol = self._chains[offsets[root] + depth]
        run_start = np.maximum.accumulate(
            index * (ragged.run_start_mask(symbol) | (depth == 0))
        )
        run = (
            index
            - run_start
            + np.where(depth[run_start] == 0, rows["run"].to_numpy()[root], 1)
        )
        keys = pack_key(symbol, False, MAX_TIME)
        keys[group_offsets[:-1]] = rows["key"].to_numpy()

        order, ranks = _sort_by_ancestry(keys)
        self._youngest = ranks[group_offsets[1:] - 1]
        self.symbol, self.is_seed, _ = unpack_key(keys[order])
        self.position = (rows["position"].to_numpy()[root] - depth)[order]
        self.run = run[order].astype(np.int32)
        self.time = start_time + index
        self.lcp = _compute_adjacent_lcps(order, symbol, run, depth, root, popped_lcp)

    def suffixes(self, key: np.ndarray, selection: np.ndarray) -> dict:
        columns = {
            "key": key,
            "position": self.position,
            "run": self.run,
            "lcp": self.lcp,
        }
        return {name: values[selection] for name, values in columns.items()}

    def deferred(self) -> dict:
        """Return the tuples that this block induces into later blocks."""
        rows = np.flatnonzero((self._stops < self._ends) & ~self._turns_at_stop)
        key = pack_key(
            self._chains[self._stops[rows]], False, self.time[self._youngest[rows]]
        )
        order = key.argsort()
        rows, key = rows[order], key[order]
        parent = self._youngest[rows]
        stop = self._stops[rows]
        symbol = self._chains[stop]
        range_starts = np.where(
            ragged.run_start_mask(symbol), 0, np.roll(parent, 1) + 1
        )
        return {
            "key": key,
            "position": self.position[parent] - 1,
            "run": self.run[parent] * (symbol == self.symbol[parent]) + 1,
            "chain": ragged.pack_ranges(self._chains, stop, self._ends[rows] - stop),
            "lcp": _range_minima(self.lcp, range_starts, parent + 1),
            "lcp_after": np.minimum.accumulate(np.append(self.lcp, _UNLIMITED)[::-1])[
                -2 - parent
            ],
        }

    def turns(self) -> dict:
        """Return suffixes preceded by a smaller symbol, complemented to seed the opposite pass."""
        rows = np.flatnonzero(self._turns_at_stop)
        rows = rows[self._youngest[rows].argsort()]
        rank = self._youngest[rows]
        start = self._stops[rows] - 1
        lcp = _range_minima(self.lcp, np.append(0, rank + 1)[:-1], rank + 1)
        lcp[:1] = np.minimum(lcp[:1], self._since_turn)
        return {
            "key": pack_key(
                MAX_SYMBOL - self.symbol[rank], True, MAX_TIME - self.time[rank]
            ),
            "position": self.position[rank],
            "run": self.run[rank],
            "chain": ragged.pack_ranges(
                MAX_SYMBOL - self._chains, start, self._ends[rows] - start
            ),
            "lcp": lcp,
        }

    def lcp_since_turn(self) -> int:
        """Return the minimum LCP emitted since this pass last produced a seed (see ``turns``)."""
        last_turn = self._youngest[self._turns_at_stop].max(initial=-1)
        return self.lcp[last_turn + 1 :].min(
            initial=self._since_turn if last_turn < 0 else _UNLIMITED
        )


def _compute_popped_lcps(
    prev_row: pa.RecordBatch | None,
    rows: pa.RecordBatch,
    block_starts: np.ndarray,
    min_lcps: np.ndarray,
) -> np.ndarray:
    """Return each popped tuple's LCP with its predecessor, given block starts and minimum LCPs."""
    combined = pa.concat_batches([rows[:1] if prev_row is None else prev_row, rows])
    symbol, is_seed, time = unpack_key(combined["key"].to_numpy())
    run = combined["run"].to_numpy()
    lcp = rows["lcp"].to_numpy().copy()
    same_bucket = symbol[1:] == symbol[:-1]
    same_bucket[0] &= prev_row is not None
    is_induced = same_bucket & ~is_seed[1:]
    parent_block = block_starts.searchsorted(time, "right") - 1
    cross_block = np.flatnonzero(is_induced & (parent_block[1:] != parent_block[:-1]))
    gap_lcp = _range_minima(
        min_lcps, parent_block[cross_block] + 1, parent_block[cross_block + 1]
    )
    lcp[cross_block] = np.minimum.reduce(
        [combined["lcp_after"].to_numpy()[cross_block], gap_lcp, lcp[cross_block]]
    )
    is_first_seed = is_seed[1:] != is_seed[:-1]
    return (
        np.where(is_first_seed, np.minimum(run[1:], run[:-1]), lcp + is_induced)
        * same_bucket
    )


def _sort_by_ancestry(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and ranks, breaking ties by the parent suffix at the previous index."""
    order = np.arange(len(keys))
    tied = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    stride = 1
    while len(tied):
        key_order = keys.argsort()
        members = order[tied] = order[tied[key_order]]
        is_first = ragged.run_start_mask(keys[key_order])
        ranks[members] = np.maximum.accumulate(tied * is_first)
        still_tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        tied = tied[still_tied]
        members = members[still_tied]
        keys = ranks[members] << 32 | ranks[members - stride]
        stride *= 2
    return order, ranks


def _compute_adjacent_lcps(order, symbol, run, depth, root, popped_lcp) -> np.ndarray:
    """Compute LCPs of adjacent suffixes by following matching ancestors up to the popped tuples."""
    lcp = np.zeros(len(order), np.int32)
    low, high = np.zeros((2, len(order)), np.int64)
    high[0] = 1
    rank = np.arange(1, len(order))
    a = order[:-1]
    b = order[1:]
    while len(rank):
        matching = np.flatnonzero(symbol[a] == symbol[b])
        rank = rank[matching]
        a = a[matching]
        b = b[matching]
        depth_a = depth[a]
        depth_b = depth[b]
        shared_run = np.minimum(run[a], run[b])
        step = np.minimum(shared_run, np.minimum(depth_a, depth_b))
        popped = np.flatnonzero(depth_a + depth_b == 0)
        low[rank[popped]], high[rank[popped]] = root[a[popped]] + 1, root[b[popped]] + 1
        shared_run[popped] = 0
        lcp[rank] += np.where(step > 0, step, shared_run)
        active = np.flatnonzero(step)
        rank = rank[active]
        a = (a - step)[active]
        b = (b - step)[active]
    return lcp + _range_minima(popped_lcp, low, high) * (high > low)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each ``values[start:end]``, using one sparse-table level at a time."""
    minima = np.full(len(starts), _UNLIMITED)
    lengths = ends - starts
    width = 1
    pending = np.flatnonzero(lengths > 0)
    while len(pending):
        is_long = lengths[pending] > 2 * width
        ready = pending[~is_long]
        pending = pending[is_long]
        minima[ready] = np.minimum(values[starts[ready]], values[ends[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
