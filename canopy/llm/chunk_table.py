"""Token ids of texts through a table of their distinct chunks.

Where no token can cross the boundary between two chunks (say, words), a text's
ids are its chunks' ids in a row.  A task therefore segments every distinct
chunk once and joins the ids back by the chunks' positions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canopy.functions.shipping import ship_by_value

ship_by_value(__name__)


class ChunkTable:
    """Distinct chunks seen so far, the ids of each and a note on each.

    ``encode`` takes a list of chunks and returns them in an order of its own,
    with all their ids in a row, the number of ids of each and a note on each,
    such as its decoded text.  The table starts afresh when it holds ``limit``
    chunks, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray, list[str]]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.chunks = self.notes = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def rows(self, chunks: pa.Array) -> np.ndarray:
        """Row of each chunk in the table, valid until the next call."""
        if len(self.chunks) > self.limit:
            self._clear()
        coded = chunks.dictionary_encode()
        new = coded.dictionary.filter(pc.is_null(pc.index_in(coded.dictionary, self.chunks)))
        if len(new):
            found, ids, sizes, notes = self.encode(new.to_pylist())
            self.chunks = pa.concat_arrays([self.chunks, pa.array(found, pa.string())])
            self.notes = pa.concat_arrays([self.notes, pa.array(notes, pa.string())])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return pc.index_in(coded.dictionary, self.chunks).to_numpy().astype(np.int64)[coded.indices.to_numpy()]

    def joined(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks in a row, and the number of ids of each."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes


def split_at(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of ids of each run that starts where ``first`` is true."""
    return np.diff(np.append(np.flatnonzero(first), len(ids)))
