"""Tokenizing text by its separate parts, each distinct part encoded once by a task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KNOWN_PARTS = 1 << 19


def take_runs(flat: np.ndarray, offsets: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[offsets[i]:offsets[i + 1]]`` for each ``i`` of ``places``, joined, and their own offsets."""
    counts = np.diff(offsets)[places]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    picked = np.repeat(offsets[places] - (ends - counts), counts) + np.arange(total)
    return flat[picked], np.concatenate([[0], ends])


class PartEncoder:
    """Encodes arrays of text parts and remembers up to about ``KNOWN_PARTS`` of them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.string())
        self.flat, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __call__(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids of all ``parts`` and ``len(parts) + 1`` offsets."""
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.cast(pa.string())
        if len(self.parts) > KNOWN_PARTS:
            self._forget()
        places = pc.index_in(distinct, value_set=self.parts)
        unknown = pc.is_null(places)
        new = distinct.filter(unknown)
        places = pc.fill_null(places, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        places[unknown.to_numpy(zero_copy_only=False)] = len(self.parts) + np.arange(len(new))
        found = self.encode(new.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.parts = pa.concat_arrays([self.parts, new])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        return take_runs(self.flat, self.ends, places[coded.indices.to_numpy(zero_copy_only=False)])
