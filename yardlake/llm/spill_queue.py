"""Memory-bounded priority queues of Arrow rows that spill to files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import merge
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

_FAN_IN = 32
_BLOCKS_IN_MEMORY = 8


class SpillWorkspace:
    """Per-task spill directory, created lazily and deleted on exit.

    Each queue buffers about ``memory_bytes`` and yields blocks one eighth of that size.
    """

    def __init__(self, parent_dir: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block_bytes = memory_bytes // _BLOCKS_IN_MEMORY
        self.files_written = 0
        self._uri = f"{parent_dir.replace('s3a://', 's3://')}/spill-{uuid4().hex}"
        self._files: FileSystem | None = None

    def __enter__(self) -> SpillWorkspace:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._files:
            self._files.delete_dir(self._folder)

    def spilled(self, pages: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator:
        """Eagerly write the pages to a spill file and return a single-use iterator over them."""
        if not self._files:
            self._files, self._folder = FileSystem.from_uri(self._uri)
            self._files.create_dir(self._folder)
        self.files_written += 1
        # PyArrow infers zstd compression from the file extension.
        path = f"{self._folder}/{self.files_written}.arrows.zst"
        with self._files.open_output_stream(path) as file, pa.ipc.new_stream(
            file, schema
        ) as writer:
            for page in pages:
                writer.write(page)
        return self._read_once(path)

    def _read_once(self, path: str) -> Iterator[pa.RecordBatch]:
        with self._files.open_input_stream(path) as file:
            yield from pa.ipc.open_stream(file)
        self._files.delete_file(path)


class SpillQueue:
    """Priority queue backed by sorted runs. Yields blocks of rows in ascending ``key`` order."""

    def __init__(self, workspace: SpillWorkspace):
        self._workspace = workspace
        self._runs: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, **columns: np.ndarray | pa.Array) -> None:
        if len(batch := pa.record_batch(columns)):
            self._runs.append(_SortedRun.in_memory([batch]))
        in_memory_runs = [run for run in self._runs if run.held_bytes]
        if sum(run.held_bytes for run in in_memory_runs) > self._workspace.memory_bytes:
            self._spill(in_memory_runs)
            if len(self._runs) > _FAN_IN:
                self._spill(_smaller_half(self._runs))
        elif len(in_memory_runs) > _FAN_IN:
            to_merge = self._split_off(_smaller_half(in_memory_runs))
            self._runs.append(
                _SortedRun.in_memory([run.head for run in to_merge._runs])
            )

    def attach(self, pages: Iterator[pa.RecordBatch], n_rows: int) -> None:
        """Add pre-sorted pages as a run that is read lazily."""
        if n_rows:
            self._runs.append(_SortedRun(pages, n_rows))

    def least(self):
        return min(run.keys[0] for run in self._runs)

    def horizon(self):
        """Return an upper key bound for about one block of rows, or None if all rows fit."""
        fence_keys = merge(
            *(run.fences(self._workspace.block_bytes / _FAN_IN) for run in self._runs)
        )
        return next(islice(fence_keys, _FAN_IN // 2, None), None)

    def pop(self, through) -> pa.RecordBatch:
        """Pop rows with keys up to and including ``through``, which must not exceed ``horizon``."""
        eligible_runs = [
            run for run in self._runs if through is None or run.keys[0] <= through
        ]
        batches = [run.take(through) for run in eligible_runs]
        self._runs = [run for run in self._runs if run.n_rows]
        return batches[0] if len(batches) == 1 else _concat_and_sort(batches)

    def drain(self, through=None) -> Iterator[pa.RecordBatch]:
        """Pop and yield blocks up to and including the key ``through``, or until empty if None."""
        batches, n_bytes = [], 0
        while self and (through is None or self.least() <= through):
            upper_bounds = [key for key in (self.horizon(), through) if key is not None]
            batches.append(self.pop(min(upper_bounds, default=None)))
            n_bytes += batches[-1].nbytes
            if 2 * n_bytes > self._workspace.block_bytes:
                yield pa.concat_batches(batches)
                batches, n_bytes = [], 0
        if batches:
            yield pa.concat_batches(batches)

    def _split_off(self, runs: list[_SortedRun]) -> SpillQueue:
        other = SpillQueue(self._workspace)
        other._runs, self._runs = runs, [run for run in self._runs if run not in runs]
        return other

    def _spill(self, runs: list[_SortedRun]) -> None:
        n_rows = sum(run.n_rows for run in runs)
        n_bytes = sum(run.size for run in runs)
        page_rows = int(n_rows * self._workspace.block_bytes / _FAN_IN / n_bytes) + 1
        pages = (
            block.slice(start, page_rows)
            for block in self._split_off(runs).drain()
            for start in range(0, len(block), page_rows)
        )
        self.attach(self._workspace.spilled(pages, runs[0].head.schema), n_rows)


def with_previous_row(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prepend the preceding row to each block. The first block repeats its own first row."""
    previous_row = None
    for block in blocks:
        yield pa.concat_batches(
            [block[:1] if previous_row is None else previous_row, block]
        )
        previous_row = block[len(block) - 1 :]


class _SortedRun:
    """Sorted run of rows with a read buffer, ``head``, that is never empty while rows remain."""

    def __init__(
        self, pages: Iterator[pa.RecordBatch], n_rows: int, held_bytes: int = 0
    ):
        self._pages = pages
        self.n_rows = n_rows
        self.held_bytes = held_bytes
        self._set_head(next(pages))
        self._row_bytes = self.head.nbytes / len(self.head)

    @classmethod
    def in_memory(cls, batches: list[pa.RecordBatch]) -> _SortedRun:
        rows = _concat_and_sort(batches)
        return cls(iter([rows]), len(rows), rows.nbytes)

    @property
    def size(self) -> float:
        return self.n_rows * self._row_bytes

    def fences(self, page_bytes: float) -> Iterator:
        """Yield the last key of each full page, reading ahead only as keys are consumed."""
        page_rows = int(page_bytes / self._row_bytes) + 1
        for index in range(page_rows - 1, self.n_rows, page_rows):
            if index >= len(self.keys):
                self._read(2 * index)
            yield self.keys[index]
        self._read(self.n_rows)

    def take(self, through) -> pa.RecordBatch:
        count = len(self.keys) if through is None else self._count_through(through)
        batch, self.head, self.keys = (
            self.head[:count],
            self.head[count:],
            self.keys[count:],
        )
        self.n_rows -= count
        self._read(1)
        return batch

    def _read(self, n_rows: int) -> None:
        batches, n_loaded = [self.head], len(self.keys)
        while n_loaded < min(n_rows, self.n_rows):
            batches.append(next(self._pages))
            n_loaded += len(batches[-1])
        if len(batches) > 1:
            self._set_head(pa.concat_batches(batches))

    def _count_through(self, key) -> int:
        return int(self.keys.searchsorted(np.array(key, self.keys.dtype), "right"))

    def _set_head(self, head: pa.RecordBatch) -> None:
        self.head, self.keys = head, head["key"].to_numpy(zero_copy_only=False)
        if len(head) == self.n_rows:
            next(self._pages, None)


def _smaller_half(runs: list[_SortedRun]) -> list[_SortedRun]:
    return sorted(runs, key=lambda run: run.size)[: len(runs) // 2]


def _concat_and_sort(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = batches[0] if len(batches) == 1 else pa.concat_batches(batches)
    if not pa.types.is_integer(rows["key"].type):
        return rows.sort_by("key")
    keys = rows["key"].to_numpy()
    descents = np.count_nonzero(keys[1:] < keys[:-1])
    if not descents:
        return rows
    # Stable sort merges long sorted runs in linear time, but is slower on unordered keys.
    has_runs = descents <= 2 * _FAN_IN or descents == len(keys) - 1
    return rows.take(np.argsort(keys, stable=has_runs))
