"""An external-memory priority queue that spills to storage."""

import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import batched, chain

from halfstar.sources.folders import task_storage

ITEMS_PER_BLOCK = 1024
MAX_OPEN_RUNS = 64


class SpillingQueue(AbstractContextManager):
    """A min-priority queue of tuples.

    New items go into an in-memory heap. When it reaches `capacity`, it is spilled to `folder` as a sorted
    run, which is read back one block at a time. Spill files have unique names to avoid collisions between
    task attempts, and any that remain are deleted when the context exits.
    """

    def __init__(self, folder: str, capacity: int) -> None:
        self._folder, self._capacity = folder, capacity
        self._heap: list[tuple] = []
        self._runs: list[tuple[tuple, str, Iterator[tuple]]] = []
        self._run_sizes: dict[str, int] = {}
        self.n_spills = 0

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._heap, item)
        if len(self._heap) >= self._capacity:
            self._write_run(sorted(self._heap))
            self._heap, self.n_spills = [], self.n_spills + 1
            if len(self._runs) >= MAX_OPEN_RUNS:
                self._merge_shorter_runs()

    def pop_all(self, *prefix: object) -> Iterator[tuple]:
        """Pop and yield items in ascending order while the smallest one starts with `prefix`."""
        while self._heap or self._runs:
            in_memory = not self._runs or (
                self._heap and self._heap[0] <= self._runs[0][0]
            )
            min_item = self._heap[0] if in_memory else self._runs[0][0]
            if min_item[: len(prefix)] != prefix:
                return
            if in_memory:
                heapq.heappop(self._heap)
            else:
                self._advance(*heapq.heappop(self._runs)[1:])
            yield min_item

    def _write_run(self, items: Iterable[tuple]) -> None:
        storage, folder = task_storage(self._folder)
        storage.create_dir(folder)
        path = f"{folder}/queue-{uuid.uuid4().hex}"
        with storage.open_output_stream(path, compression=None) as file:
            self._run_sizes[path] = 0
            for block in map(pickle.dumps, batched(items, ITEMS_PER_BLOCK)):
                self._run_sizes[path] += file.write(len(block).to_bytes(8) + block)
        self._advance(path, self._read_run(path))

    def _read_run(self, path: str) -> Iterator[tuple]:
        storage, _ = task_storage(self._folder)
        with storage.open_input_stream(path, compression=None) as file:
            while size := int.from_bytes(file.read(8)):
                yield from pickle.loads(file.read(size))
        storage.delete_file(path)
        del self._run_sizes[path]

    def _advance(self, path: str, reader: Iterator[tuple]) -> None:
        if (head := next(reader, None)) is not None:
            heapq.heappush(self._runs, (head, path, reader))

    def _merge_shorter_runs(self) -> None:
        by_size = sorted(self._runs, key=lambda run: self._run_sizes[run[1]])
        smallest_runs, self._runs = by_size[: MAX_OPEN_RUNS // 2], sorted(
            by_size[MAX_OPEN_RUNS // 2 :]
        )
        self._write_run(
            heapq.merge(*(chain([head], reader) for head, _, reader in smallest_runs))
        )

    def __exit__(self, *error: object) -> None:
        self._runs = []
        for path in self._run_sizes:
            task_storage(self._folder)[0].delete_file(path)
