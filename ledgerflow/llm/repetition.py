"""Quality rules on a text's own repetition, from suffix arrays over its words.

The suffixes of every text of a batch are sorted together, by doubling the length
that they are compared on. Neighbours in that order share the longest common
prefixes, and a prefix shared by two suffixes is a repeated passage that cannot be
made longer to the right. The union of these passages, and the longest of them,
tell text that repeats itself from text that does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerflow.llm.words import Words, sliced, split_words

#: A suffix array takes about 100 bytes for each word, so tasks take less text at a time.
_SLICE = 2 << 20


def _split_groups(rank: np.ndarray, key: np.ndarray, active: np.ndarray) -> np.ndarray:
    """Order equal suffixes by ``key``; ``rank`` changes in place. Returns those that are still equal to another."""
    order = active[np.lexsort((key[active], rank[active]))]
    old, keys = rank[order], key[order]
    place = np.arange(len(order))
    new_group = np.concatenate([[True], old[1:] != old[:-1]])
    new_part = new_group | np.concatenate([[True], keys[1:] != keys[:-1]])
    group_start = np.maximum.accumulate(np.where(new_group, place, 0))
    part_start = np.maximum.accumulate(np.where(new_part, place, 0))
    rank[order] = old + (part_start - group_start)
    sizes = np.diff(np.append(np.flatnonzero(new_part), len(order)))
    return order[np.repeat(sizes > 1, sizes)]


def longest_repeats(words: Words) -> np.ndarray:
    """For every word, the length of the longest passage that starts there and also elsewhere in its text."""
    n = len(words.codes)
    if not n:
        return np.zeros(0, np.int64)
    text = words.text_of_word()
    end = words.starts[1:][text]
    # A rank is the place of a group of equal suffixes in sorted order. Texts never mix.
    rank = np.zeros(n, np.int32)
    key = text * (len(words.distinct) + 1) + words.codes
    active = _split_groups(rank, key, np.arange(n))
    levels, length = [rank.copy()], 1
    while len(active):
        after = np.full(n, -1, np.int32)  # a suffix that ends comes first
        inside = active[active + length < end[active]]
        after[inside] = rank[inside + length]
        active = _split_groups(rank, after, active)
        levels.append(rank.copy())
        length *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], -1)
        same = np.flatnonzero((ranks[left] == ranks[right]) & (left < n) & (right < n))
        for moved in (left, right, common):
            moved[same] += 1 << level
    out = np.zeros(n + 1, np.int64)
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out[:n]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that are equal to an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    starts = np.asarray(lists.offsets, dtype=np.int64)
    lines = lists.flatten().dictionary_encode()
    filled = np.asarray(pc.match_substring_regex(lines.dictionary, r"[^ \x09-\x0d]"))
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    key = text * (len(lines.dictionary) + 1) + np.asarray(lines.indices)
    earlier = np.ones(len(key), bool)
    earlier[np.unique(key, return_index=True)[1]] = False
    return _sums(earlier & filled[np.asarray(lines.indices)], starts - starts[0])


def measure(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """The figures that the rules use, for every text."""
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    n_words = words.counts
    repeats = longest_repeats(words)
    place = np.arange(len(repeats))
    reach = np.maximum.accumulate(np.where(repeats >= window, place + repeats, 0)) if len(repeats) else repeats
    longest = np.zeros(len(texts), np.int64)
    if filled := np.flatnonzero(n_words).tolist():
        longest[filled] = np.maximum.reduceat(repeats, words.starts[filled])
    lengths = np.asarray(pc.utf8_length(words.distinct), dtype=np.int64)
    marks = np.asarray(pc.count_substring_regex(texts, r"[#*$%&|<>]"), dtype=np.int64)
    return {
        "n_words": n_words,
        "word_chars": _sums(lengths[words.codes], words.starts),
        "n_symbols": marks,
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": _sums(reach > place, words.starts),
        "longest_repeat": longest,
    }


@dataclass(frozen=True)
class RepetitionRules:
    """When a text is kept.

    A text fails the base rules with fewer than ``least_words`` words, or with more than
    ``most_repeated`` percent of them inside repeated passages of ``window`` words or
    more. It is also not kept if a single passage of more than ``longest_passage`` words
    repeats, however small a part of a long text that is.
    """

    window: int = 8
    least_words: int = 20
    most_repeated: int = 30
    longest_passage: int = 100

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The figures of every text, with ``base_failed`` and ``kept``."""
        own = measure(texts, self.window)
        n, longest = own["n_words"], own["longest_repeat"]
        failed = (n < self.least_words) | (100 * own["n_repeat_words"] > self.most_repeated * n)
        return own | {"base_failed": failed, "kept": ~failed & (longest <= self.longest_passage)}


def judge_repetition(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """``doc_id``, the figures and the verdict ``kept`` for every whole text.

    Null and empty texts have no words and fail. Rows are kept as they are, repeated
    ones and those without a ``doc_id`` included; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=_SLICE):
            own = rules.judge(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, own.values())], ["doc_id", *own])

    return documents.select("doc_id", "text").mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " longest_repeat long, base_failed boolean, kept boolean",
    )


def keep_unrepetitive(documents: DataFrame, rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose texts the rules keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=_SLICE):
            yield batch.filter(pa.array(rules.judge(batch.column("text"))["kept"]))

    return documents.mapInArrow(run, documents.schema)
