from __future__ import annotations

import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text
from yardlake.llm.spill_queue import SpillQueue, SpillWorkspace
from yardlake.llm.suffix_sort import sort_suffixes


def reference_suffix_sort(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        0,
        *(
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in pairwise(suffix_array)
        ),
    ]
    return pa.table({"position": suffix_array, "lcp": pa.array(lcp, pa.int32())})


def generate_strings(alphabet_size, seed):
    """Generate random, overlapping and periodic strings, plus an empty string."""
    rng = random.Random(seed)
    base = rng.choices(range(1, alphabet_size + 1), k=70)
    overlapping = [base[rng.randint(0, 20) : rng.randint(20, 70)] for _ in range(5)]
    periodic = [
        base[: rng.randint(1, 4)] * rng.randint(1, 15) + base[-n:] for n in range(1, 6)
    ]
    return [*overlapping, [], *periodic, rng.choices(base, k=60)]


@pytest.mark.parametrize("memory_bytes", [2000, 20_000, 1 << 24])
@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_suffix_array_and_lcp_match_reference(tmp_path, letters, memory_bytes):
    strings = generate_strings(letters, memory_bytes)
    with SpillWorkspace(str(tmp_path), memory_bytes) as workspace:
        batches = sort_suffixes(
            (np.array([*string, 0], np.int32) for string in strings), workspace
        )
        assert pa.Table.from_batches(batches).equals(reference_suffix_sort(strings))
    assert memory_bytes > 2000 or workspace.files_written
    assert not any(tmp_path.iterdir())


def test_peak_memory_stays_bounded_as_input_grows(tmp_path):
    def measure_peak_bytes(n_chunks):
        rng = np.random.default_rng(0)
        non_terminator_mask = np.arange(1, 4001) % 200 > 0
        chunks = (
            rng.integers(1, 5, 4000, np.int32) * non_terminator_mask
            for _ in range(n_chunks)
        )
        tracemalloc.start()
        with SpillWorkspace(str(tmp_path), 1 << 19) as workspace:
            assert sum(map(len, sort_suffixes(chunks, workspace))) == 4000 * n_chunks
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(64) < 2.5 * measure_peak_bytes(8)


def test_queue_pops_in_order_with_interleaved_pushes_and_spills(tmp_path):
    rng = np.random.default_rng(0)
    pushed = []
    popped = [0]
    with SpillWorkspace(tmp_path.as_uri(), 2000) as workspace:
        queue = SpillQueue(workspace)
        for _ in range(200):
            pushed.append(popped[-1] + rng.integers(0, 10**6, 100))
            queue.push(key=pushed[-1])
            popped += queue.pop(queue.horizon())["key"].to_pylist()
        assert workspace.files_written > 40
        popped += pa.Table.from_batches(queue.drain())["key"].to_pylist()
        assert not list(tmp_path.glob("*/*"))
    assert popped[1:] == sorted(np.concatenate(pushed))


@pytest.mark.parametrize("memory_bytes", [1 << 18, 1 << 20])
def test_sorts_input_larger_than_memory_budget(tmp_path, memory_bytes):
    text = generate_text(8000).encode()
    strings = [text[start : start + 300] for start in range(0, len(text), 130)]
    chunks = (
        b"\0".join([*strings[n : n + 20], b""]) for n in range(0, len(strings), 20)
    )
    with SpillWorkspace(str(tmp_path), memory_bytes) as workspace:
        batches = sort_suffixes(
            (np.array(list(chunk), np.int32) for chunk in chunks), workspace
        )
        assert pa.Table.from_batches(batches).equals(reference_suffix_sort(strings))
    assert workspace.files_written > 4


def test_queue_pops_unread_batches_of_sorted_run_in_order(tmp_path):
    queue = SpillQueue(SpillWorkspace(str(tmp_path), 1 << 20))
    queue.attach((pa.record_batch({"key": [key]}) for key in (1, 2)), n_rows=2)
    queue.push(key=[3])
    assert queue.pop(queue.horizon())["key"].to_pylist() == [1, 2, 3]
