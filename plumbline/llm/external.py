"""Arrays and a priority queue that spill to the executor's local disk when they outgrow memory.

Spill files are anonymous and are released with the task, like Spark's own. They need not be
durable: a retried task rebuilds them from its input.
"""

import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Workspace:
    """A task's memory budget, roughly `block` kilobytes in total.

    Attributes:
        block: Number of elements processed at a time.
        resident_blocks: Number of blocks an array or queue may hold before it spills to disk.
    """

    block: int = 1 << 16
    resident_blocks: int = 8

    def blocks(self, size: int) -> list[slice]:
        """Split `size` elements into consecutive slices of at most one block each."""
        return [slice(i, min(i + self.block, size)) for i in range(0, size, self.block)]

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if size <= self.block * self.resident_blocks:
            return np.zeros(size, dtype)
        with _spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def spill(self, chunks: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Write `chunks` to disk as a flat memory-mapped array. At least one must be non-empty."""
        with _spill_file() as file:
            for chunk in chunks:
                file.write(np.ascontiguousarray(chunk, dtype))
            file.flush()
            return np.asarray(np.memmap(file, dtype, "r"))


class ExternalPriorityQueue:
    """A priority queue of integer tuples that are pushed and popped in bulk.

    Tuples are the columns of a matrix whose first row holds their unique keys. The queue is a set
    of sorted runs. When the in-memory runs exceed the budget, they are merged into one run on disk,
    which is then only read from the front.
    """

    def __init__(self, space: Workspace):
        self._space = space
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []

    def push(self, run: np.ndarray) -> None:
        """Add a run of tuples, which must be sorted by key."""
        if run.size:
            self._in_memory.append(run)
        n_buffered = sum(buffered.shape[1] for buffered in self._in_memory)
        if n_buffered > self._space.block * self._space.resident_blocks:
            merged, self._in_memory = _merge(self._in_memory), []
            self._on_disk.append(
                self._space.spill([merged], np.int64).reshape(merged.shape)
            )

    def pop(self, bound: int) -> np.ndarray | None:
        """Pop up to one block of the smallest tuples with keys below `bound`.

        Returns all such tuples if they fit in a block, and None if there are none.
        """
        runs = self._on_disk + self._in_memory
        while True:
            heads = [
                run[:, : run[0].searchsorted(bound)]
                for run in runs
                if run[0, 0] < bound
            ]
            if sum(head.shape[1] for head in heads) <= self._space.block:
                break
            min_key = min(int(head[0, 0]) for head in heads)
            bound = (min_key + max(int(head[0, -1]) for head in heads) + 1) // 2
        self._on_disk = [
            _slice_from_key(run, bound) for run in self._on_disk if run[0, -1] >= bound
        ]
        tails = (
            _slice_from_key(run, bound)
            for run in self._in_memory
            if run[0, -1] >= bound
        )
        self._in_memory = list(map(_compact_run, tails))
        return _merge(heads) if heads else None


def _slice_from_key(run: np.ndarray, key: int) -> np.ndarray:
    return run if run[0, 0] >= key else run[:, run[0].searchsorted(key) :]


def _compact_run(run: np.ndarray) -> np.ndarray:
    """Copy the run if it is a view that keeps an array more than twice its size alive."""
    return run.copy() if run.base is not None and 2 * run.size < run.base.size else run


def _merge(runs: list[np.ndarray]) -> np.ndarray:
    joined = np.concatenate(runs, axis=1)
    return (
        joined
        if len(runs) == 1
        else joined.take(joined[0].argsort(kind="stable"), axis=1)
    )


def _spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
