"""Suffix and LCP arrays by external induced sorting (eSAIS: Bingmann, Fischer, Osipov 2013).

A suffix is S-type if it is smaller than the next suffix and L-type otherwise. An S-type suffix that
follows an L-type is S*. The substrings between S* positions are assigned lexicographic names, and
the reduced text of names is sorted recursively to order the S* suffixes. An ascending pass then
induces all L-type suffixes from them, and a descending pass induces all S-type suffixes. Longest
common prefix (LCP) lengths are induced along with the order.

No step holds the full text, or an array of that size, in memory. All intermediate data goes through
spillable priority queues, and each suffix tuple carries the symbols it needs for induction.

The text consists of many short, 0-terminated strings of symbols below 2 ** 30, with fewer than
2 ** 32 symbols in total. Terminators sort by position and are excluded from common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardlake.llm import ragged
from yardlake.llm.induction import MAX_TIME, MAX_SYMBOL, induce, pack_key, unpack_key
from yardlake.llm.spill_queue import SpillQueue, SpillWorkspace, with_previous_row


def sort_suffixes(
    chunks: Iterable[np.ndarray], workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Return sorted blocks of each suffix's ``position`` and its ``lcp`` with the previous suffix.

    Each chunk must be an int32 array of complete strings.
    """
    text = SpillQueue(workspace)
    names, n_stars, are_distinct = _names(
        _queue_s_star_substrings(chunks, text, workspace), workspace
    )
    ranks = SpillQueue(workspace)
    if are_distinct:
        for block in names.drain():
            star_ids = block["key"].to_numpy()
            name = block["name"].to_numpy()
            zeros = np.zeros_like(name)
            ranks.push(
                key=star_ids,
                rank=pack_key(name, False, star_ids),
                below=zeros,
                above=zeros,
            )
    else:
        _push_ranks(sort_suffixes(_chunk_at_string_ends(names), workspace), ranks)

    suffixes = SpillQueue(workspace)
    l_stars = SpillQueue(workspace)
    n_l_stars = 0
    for block in induce(
        _build_s_star_seeds(text, ranks, workspace), n_stars, workspace
    ):
        key = pack_key(block.symbol, False, block.time)
        suffixes.push(**block.suffixes(key, ~block.is_seed | (block.symbol == 0)))
        l_star_columns = block.turns()
        l_stars.push(**l_star_columns)
        n_l_stars += len(l_star_columns["key"])
    for block in induce(
        map(_build_l_star_seeds, with_previous_row(l_stars.drain())),
        n_l_stars,
        workspace,
    ):
        key = pack_key(MAX_SYMBOL - block.symbol, True, MAX_TIME - block.time)
        suffixes.push(**block.suffixes(key, ~block.is_seed))
    return map(_merge_passes, with_previous_row(suffixes.drain()))


def _find_s_star_positions(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the S* positions, including terminators, and the run length starting at each."""
    run_starts = np.flatnonzero(ragged.run_start_mask(symbols) | (symbols == 0))
    values = symbols[run_starts]
    is_star = values == 0
    is_star[1:-1] |= (values[1:-1] < values[:-2]) & (values[1:-1] < values[2:])
    return run_starts[is_star], np.diff(run_starts, append=len(symbols))[is_star]


def _queue_s_star_substrings(
    chunks: Iterable[np.ndarray], text: SpillQueue, workspace: SpillWorkspace
) -> SpillQueue:
    """Enqueue the substring from each S* through the next, and buffer the chunks in ``text``."""
    substrings = SpillQueue(workspace)
    n_symbols = 0
    n_stars = 0
    for symbols in chunks:
        text.push(
            key=[n_symbols],
            symbols=ragged.from_values(symbols, np.array([0, len(symbols)])),
        )
        stars, _ = _find_s_star_positions(symbols)
        lengths = np.where(symbols[stars] == 0, 0, np.diff(stars, append=0)) + 2
        offsets = ragged.lengths_to_offsets(lengths)
        encoded = symbols.take(
            ragged.concat_ranges(stars, lengths), mode="clip"
        ).astype(">i4")
        # A substring that is a prefix of another must sort after it: its last symbol is S-type
        # where the other's is L-type.
        encoded[offsets[1:] - 1] = -1
        distinct = ragged.from_bytes(encoded, 4 * offsets).dictionary_encode()
        codes = distinct.indices.to_numpy()
        stars_by_code = n_stars + codes.argsort(), ragged.lengths_to_offsets(
            np.bincount(codes)
        )
        substrings.push(
            key=distinct.dictionary, stars=ragged.from_values(*stars_by_code)
        )
        n_symbols = n_symbols + len(symbols)
        n_stars = n_stars + len(stars)
    return substrings


def _names(
    substrings: SpillQueue, workspace: SpillWorkspace
) -> tuple[SpillQueue, int, bool]:
    """Assign a lexicographic name to each S* substring.

    Return the names, the S* count, and whether all non-terminator names are unique.
    """
    names = SpillQueue(workspace)
    last_name = 0
    n_stars = 0
    n_non_terminators = 0
    for block in with_previous_row(substrings.drain()):
        is_new = pc.not_equal(block["key"][1:], block["key"][:-1]).to_numpy(
            zero_copy_only=False
        )
        star_ids, offsets = ragged.to_values(block["stars"][1:])
        name = np.repeat(last_name + is_new.cumsum(dtype=np.int32), np.diff(offsets))
        names.push(key=star_ids, name=name)
        last_name = name[-1]
        n_stars = n_stars + len(star_ids)
        n_non_terminators += np.count_nonzero(name)
    return names, n_stars, last_name == n_non_terminators


def _chunk_at_string_ends(names: SpillQueue) -> Iterator[np.ndarray]:
    pending = np.zeros(0, np.int32)
    for block in names.drain():
        pending = np.concatenate([pending, block["name"]])
        if chunk_end := np.flatnonzero(pending == 0).max(initial=-1) + 1:
            yield pending[:chunk_end]
            pending = pending[chunk_end:]


def _push_ranks(sorted_suffixes: Iterator[pa.RecordBatch], ranks: SpillQueue) -> None:
    """Enqueue each S* suffix's rank and its LCP, in names, with its predecessor and successor."""
    star_ids = np.zeros(0, np.int64)
    lcp = np.zeros(0, np.int32)
    n_ranked = 0
    for block in sorted_suffixes:
        star_ids = np.append(star_ids[-1:], block["position"])
        lcp = np.append(lcp[-1:], block["lcp"])
        rank = n_ranked + np.arange(len(star_ids) - 1)
        ranks.push(key=star_ids[:-1], rank=rank, below=lcp[:-1], above=lcp[1:])
        n_ranked += len(rank)
    ranks.push(
        key=star_ids[-1:], rank=[n_ranked], below=lcp[-1:], above=np.zeros(1, np.int32)
    )


def _build_s_star_seeds(
    text: SpillQueue, ranks: SpillQueue, workspace: SpillWorkspace
) -> Iterator[pa.RecordBatch]:
    """Yield the S* tuples in sorted order, converting LCP lengths from names to symbols."""
    seeds, n_stars = SpillQueue(workspace), 0
    for start, chunk in (row for block in text.drain() for row in zip(*block.columns)):
        symbols = chunk.values.to_numpy()
        stars, run_lengths = _find_s_star_positions(symbols)
        n_stars += len(stars)
        ranked = pa.concat_batches(list(ranks.drain(through=n_stars - 1)))
        is_terminator = symbols[stars] == 0
        # Substrings with different names differ no later than the symbol after the next S*'s run.
        compare_lengths = np.where(
            is_terminator, 1, np.roll(stars + run_lengths + ~is_terminator, -1) - stars
        )
        prev_mismatch, next_mismatch = (
            np.arange(len(stars)) + ranked[side] for side in ("below", "above")
        )
        chain_lengths = np.diff(stars, prepend=-1) + ~np.roll(is_terminator, 1)
        seeds.push(
            key=ranked["rank"],
            position=start.as_py() + stars,
            run=run_lengths.astype(np.int32),
            chain=ragged.pack_ranges(symbols, stars, chain_lengths, step=-1),
            named_alike=(stars[prev_mismatch] - stars).astype(np.int32),
            unlike_below=ragged.pack_ranges(
                symbols, stars[prev_mismatch], compare_lengths[prev_mismatch]
            ),
            unlike_above=ragged.pack_ranges(
                symbols, stars[next_mismatch], compare_lengths[next_mismatch]
            ),
        )
    time = 0
    for both in with_previous_row(seeds.drain()):
        block = both[1:]
        residual_lcp = _common_prefix_lengths(
            both["unlike_above"][:-1], block["unlike_below"]
        )
        lcp = block["named_alike"].to_numpy() + residual_lcp
        chains, offsets = ragged.from_packed(block["chain"])
        key = pack_key(chains[offsets[:-1]], True, time + np.arange(len(block)))
        yield _build_seeds(key, block, lcp)
        time += len(block)


def _common_prefix_lengths(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return row-wise LCPs. Each pair must differ or reach a terminator before either row ends."""
    (a, a_offsets), (b, b_offsets) = ragged.from_packed(left), ragged.from_packed(right)
    lengths = np.minimum(np.diff(a_offsets), np.diff(b_offsets))
    a = a[ragged.concat_ranges(a_offsets[:-1], lengths)]
    b = b[ragged.concat_ranges(b_offsets[:-1], lengths)]
    mismatches = np.flatnonzero((a != b) | (a == 0))
    starts = ragged.lengths_to_offsets(lengths)[:-1]
    return (mismatches[mismatches.searchsorted(starts)] - starts).astype(np.int32)


def _build_l_star_seeds(both: pa.RecordBatch) -> pa.RecordBatch:
    """Build the seeds for the descending pass, shifting LCPs by one row.

    Each L* suffix stores its LCP with the next smaller L* suffix, which follows it in this pass.
    """
    return _build_seeds(both["key"][1:], both[1:], both["lcp"][:-1])


def _build_seeds(key, block: pa.RecordBatch, lcp) -> pa.RecordBatch:
    passthrough_columns = {name: block[name] for name in ("position", "run", "chain")}
    return pa.record_batch(
        {"key": key, **passthrough_columns, "lcp": lcp, "lcp_after": lcp}
    )


def _merge_passes(both: pa.RecordBatch) -> pa.RecordBatch:
    """Combine the output of both passes into each suffix's LCP with its predecessor.

    An S-type suffix stores its LCP with its successor. The first S-type suffix in a bucket shares
    only the shorter of their leading runs with the preceding L-type suffix.
    """
    symbol, is_s, _ = unpack_key(both["key"].to_numpy())
    lcp = both["lcp"].to_numpy()
    run_lengths = both["run"].to_numpy()
    s_type_lcp = np.where(
        is_s[:-1], lcp[:-1], np.minimum(run_lengths[1:], run_lengths[:-1])
    )
    lcp = np.where(is_s[1:], s_type_lcp, lcp[1:]) * (symbol[1:] == symbol[:-1])
    return pa.record_batch({"position": both["position"][1:], "lcp": lcp})
