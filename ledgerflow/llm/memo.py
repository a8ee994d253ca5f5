"""A bounded store of what a Python worker has already encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Memo:
    """Remember values by text in Arrow arrays, at most ``size`` of them, and look up whole arrays at once.

    When the store is full, it keeps what was asked for again since it was last
    full, so frequent words stay and rare ones go.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], size: int = 400_000) -> None:
        self.compute, self.size = compute, size
        self.keys, self.values = pa.array([], pa.string()), pa.array([], pa.binary())
        self.used = np.zeros(0, bool)

    def get(self, keys: pa.Array) -> pa.Array:
        """The value of each of ``keys``, which differ from each other."""
        found = pc.index_in(keys, value_set=self.keys)
        new = np.flatnonzero(np.asarray(pc.is_null(found)))
        places = np.array(pc.fill_null(found, 0))
        self.used[np.delete(places, new)] = True
        if not len(new):
            return self.values.take(pa.array(places))
        missing = keys.take(pa.array(new))
        values = pa.concat_arrays([self.values, self.compute(missing)])
        places[new] = len(self.values) + np.arange(len(new))
        out = values.take(pa.array(places))
        if len(values) <= self.size:
            self.keys, self.values = pa.concat_arrays([self.keys, missing]), values
            self.used = np.concatenate([self.used, np.zeros(len(new), bool)])
        else:
            kept = pa.array(np.flatnonzero(self.used)[: self.size // 2])
            self.keys, self.values = self.keys.take(kept), self.values.take(kept)
            self.used = np.zeros(len(kept), bool)
        return out
