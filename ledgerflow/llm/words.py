"""Words of whole texts, split and numbered in Arrow so that tasks need no loop over words.

A word is a maximal run of characters other than space and the control
characters 0x09 to 0x0D. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task works on at a time; one longer text is still taken whole.
SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class Words:
    """Words of several texts: text ``d`` has words ``starts[d]`` to ``starts[d + 1]``."""

    starts: np.ndarray  # int64, one more than there are texts
    codes: np.ndarray  # int32, each word's place in ``distinct``
    distinct: pa.Array  # the different words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word, the same in every task."""
        own = np.fromiter(
            (xxhash.xxh3_64_intdigest(w, seed) for w in self.distinct.cast(pa.binary()).to_pylist()),
            np.uint64, len(self.distinct),
        )
        return own[self.codes]


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = np.asarray(lists.offsets, dtype=np.int64)
    numbered = lists.flatten().dictionary_encode()
    codes = np.asarray(numbered.indices)
    # White space at either end of a text leaves an empty string there.
    filled = np.asarray(pc.not_equal(numbered.dictionary, ""))[codes]
    before = np.concatenate([[0], np.cumsum(filled)])
    return Words(before[starts - starts[0]], codes[filled], numbered.dictionary)


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in batches of about ``size`` bytes of ``column``.

    Work on a slice takes many times the room of its text. That is given back after
    each slice, as workers live on while other stages of a job need the memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit numbers, one to one."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def run_hashes(words: np.ndarray, length: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from the hashes of the words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mixed(out * np.uint64(factor) + words[i : i + n]) if length <= 8 else out * np.uint64(factor) + words[i : i + n]
    return mixed(out)
