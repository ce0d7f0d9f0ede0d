"""Array helpers for tasks that work on whole Arrow batches.

Texts are handled as lists of words. Costly work on a word (tokenizing, hashing)
runs once per distinct word and is looked up at its other places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4_000_000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans [start, start + length), one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Start of each item in the concatenation of items of these lengths, and the total."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def as_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column whose rows are consecutive slices of ``values`` of these lengths."""
    edges = offsets(lengths) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))]
    ).cast(pa.binary())


def by_size(column: str, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
            limit: int = BATCH_BYTES, after: Callable[[], None] = lambda: None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``work`` on slices holding about ``limit`` bytes of ``column``.

    A row is never divided: a longer text is a slice of its own. This bounds
    the memory of a task by the larger of ``limit`` and the longest text. ``after``
    runs at the end of the task; Python workers live on, so it should free tables.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            group = np.cumsum(sizes.astype(np.int64) + 1) // limit
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
            for start, end in zip(edges, edges[1:]):
                if end > start and (out := work(batch.slice(start, end - start))) is not None:
                    yield out
        after()
    return run



class EncodedWords:
    """Encoded bytes of the words a task has met, so that each word is encoded once.

    ``encode`` turns a list of words into a list of bytes. The table is emptied
    when it holds more than ``limit`` words, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = 150_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def join(self, texts: list[list]) -> list[bytes]:
        """The encoded words of each text, one after the other."""
        seen = set().union(*texts)
        if len(self.known) > self.limit:
            self.known = {}
        new = [w for w in seen if w not in self.known]
        self.known.update(zip(new, self.encode(new)))
        return [b"".join(map(self.known.__getitem__, words)) for words in texts]
