"""Remove passages that occur more than once in a corpus.

In every window of words the short phrase with the smallest hash is its anchor, so
equal windows have equal anchors, and only windows around recurring anchors need a
closer look. Those are counted over the corpus by a 128-bit hash. The recurring ones
are compiled into automata, one for each few megabytes of documents, with just the
passages that these documents hold; every document then runs through its automaton,
which finds all places where a recurring passage stands.

Copies of a whole text are settled at once: one of them is searched for the sake of
other texts, and all of them go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import Words, run_hashes, sliced, split_words
from ledgerflow.session import scratch_path

ANCHOR = 8
#: Words, hashes and windows take many times the room of their text, so tasks take less text at a time.
_SLICE = 2 << 20
_OTHER_FACTOR = 0xD6E8FEB86659FD93


def _windows(words: Words, size: int) -> np.ndarray:
    """The words that start a window which ends in the same text."""
    last = np.repeat(words.starts[1:], words.counts) - size
    return np.flatnonzero(np.arange(len(words.codes)) <= last)


def _anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all windows."""
    starts = _windows(words, size)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    length = min(ANCHOR, size)
    phrases = run_hashes(hashes, length)
    lowest = sliding_window_view(phrases, size - length + 1).argmin(1)
    places = np.unique(starts + lowest[starts])
    return places, phrases[places]


def _chain(starts: np.ndarray, size: int) -> Iterator[int]:
    """As few of the sorted ``starts`` as cover the same words."""
    i = 0
    while i < len(starts):
        yield int(starts[i])
        i = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)


def _covered(words: Words, known: list[list[int] | None], size: int) -> np.ndarray:
    """Which words stand in a recurring passage, found by an automaton over the words' codes."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for first, starts in zip(words.starts.tolist(), known):
        for start in _chain(np.unique(starts), size) if starts else ():
            automaton.add_word(tuple(words.codes[first + start : first + start + size].tolist()))
    marks = np.zeros(len(words.codes) + 1, np.int64)
    if len(automaton):
        automaton.make_automaton()
        for first, end in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
            if end - first >= size:
                ends = np.array([place for place, _ in automaton.iter(tuple(words.codes[first:end].tolist()))], np.int64)
                np.add.at(marks, first + ends + 1 - size, 1)
                np.add.at(marks, first + ends + 1, -1)
    return np.cumsum(marks)[:-1] > 0


def remove_repeated_passages(documents: DataFrame, window: int = 35, keep_unchanged: bool = False) -> DataFrame:
    """Texts without the words of any ``window`` that also starts elsewhere in the corpus.

    Returns ``document`` (a struct of all columns but ``text``, as they are),
    ``n_words``, ``n_removed`` and ``text``: the words that are left, joined by one
    space. With ``keep_unchanged`` a text that loses nothing stays as it is.

    What counts is the input: a passage that occurs twice goes in both places. Null
    and empty texts, and texts shorter than a window, lose nothing; null becomes an
    empty text. Repeated rows count as different places.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "repeated-phrases")
    others = [c for c in documents.columns if c != "text"]
    keyed = documents.select(
        F.xxhash64(*[c for c in ("doc_id", "text") if c in documents.columns]).alias("key"),
        F.struct(*others).alias("document"), "text",
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=_SLICE):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            places, found = _anchors(words, hashes, window)
            text = np.searchsorted(words.starts, places, "right") - 1
            keys = np.asarray(batch.column("key"))
            columns = [found.view(np.int64), np.zeros(len(found), np.int64), keys[text], (places - words.starts[text]).astype(np.int32)]
            # A whole text is an anchor of its own, told apart by its second hash and place -1.
            whole = np.flatnonzero(words.counts >= window)
            sums = np.zeros((2, len(whole)), np.int64)
            for i, t in enumerate(whole.tolist()):
                own = hashes[words.starts[t] : words.starts[t + 1]]
                power = np.arange(1, len(own) + 1, dtype=np.uint64) * np.uint64(_OTHER_FACTOR)
                mix = (own ^ power) * (power | np.uint64(1))
                sums[:, i] = np.array([mix.sum(), (mix ^ (mix >> np.uint64(29))).sum() | np.uint64(1)], np.uint64).view(np.int64)
            extra = [sums[0], sums[1], keys[whole], np.full(len(whole), -1, np.int32)]
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(columns, extra)], ["anchor", "text_hash", "key", "place"])

    found_columns = "anchor long, text_hash long, key long, place int"
    keyed.select("key", "text").mapInArrow(anchors, found_columns).write.parquet(f"{path}/anchors")
    found = spark.read.schema(found_columns).parquet(f"{path}/anchors")
    recurring = found.groupBy("anchor", "text_hash").agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1")
    is_copy = F.col("place") == -1
    around = found.join(recurring, ["anchor", "text_hash"]).groupBy("key").agg(
        F.collect_set(F.when(~is_copy, F.struct("place", "n"))).alias("places"),
        F.max(F.when(is_copy, F.col("n")).otherwise(0)).alias("copies"),
        F.max(is_copy & (F.col("key") == F.col("first"))).alias("stands_for_copies"),
    )
    # What recurs in the text's own copies alone needs no closer look.
    elsewhere = F.transform(F.filter("places", lambda p: p["n"] > F.col("copies")), lambda p: p["place"])
    around = around.select("key", elsewhere.alias("places"), (F.col("copies") > 0).alias("copied"), "stands_for_copies")
    around.write.parquet(f"{path}/around")
    around = spark.read.parquet(f"{path}/around")

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = window - min(ANCHOR, window)
        for batch in sliced(batches, size=_SLICE):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            near = np.zeros(len(words.codes) + 1, np.int64)
            lists = batch.column("places")
            text = np.repeat(np.arange(batch.num_rows), np.asarray(pc.list_value_length(lists)))
            at = words.starts[text] + np.asarray(lists.flatten())
            np.add.at(near, np.maximum(at - reach, words.starts[text]), 1)
            np.add.at(near, at + 1, -1)
            starts = _windows(words, window)
            starts = starts[np.cumsum(near)[starts] > 0]
            text = np.searchsorted(words.starts, starts, "right") - 1
            both = [run_hashes(hashes, window, f)[starts].view(np.int64) if len(starts) else starts for f in (0x9E3779B97F4A7C15, _OTHER_FACTOR)]
            copied = np.asarray(batch.column("copied").cast(pa.int8()))[text].astype(np.int32)
            columns = [*both, np.asarray(batch.column("key"))[text], (starts - words.starts[text]).astype(np.int32), copied + np.int32(1)]
            yield pa.record_batch([pa.array(c) for c in columns], ["one", "two", "key", "start", "times"])

    near = keyed.select("key", "text").join(around.where("(not copied or stands_for_copies) and size(places) > 0"), "key")
    windows = near.select("key", "text", "places", "copied").mapInArrow(
        count_windows, "one long, two long, key long, start int, times int"
    )
    windows.write.parquet(f"{path}/windows")
    windows = spark.read.schema("one long, two long, key long, start int, times int").parquet(f"{path}/windows")
    repeated = windows.groupBy("one", "two").agg(F.sum("times").alias("n")).where("n > 1").select("one", "two")
    passages = windows.where("times = 1").join(repeated, ["one", "two"]).groupBy("key").agg(F.collect_set("start").alias("starts"))
    decided = passages.select("key", "starts", F.lit(False).alias("copied")).unionByName(
        around.where("copied").select("key", F.lit(None).cast("array<int>").alias("starts"), "copied")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, size=_SLICE):
            texts = pc.fill_null(batch.column("text"), "")
            words = split_words(texts)
            gone = _covered(words, batch.column("starts").to_pylist(), window)
            gone |= np.repeat(np.asarray(pc.fill_null(batch.column("copied"), False).cast(pa.int8())) > 0, words.counts)
            before = np.concatenate([[0], np.cumsum(~gone)])[words.starts]
            left = pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.distinct.take(pa.array(words.codes[~gone])))
            removed = words.counts - np.diff(before)
            kept = pc.binary_join(left, " ")
            if keep_unchanged:
                kept = pc.if_else(pa.array(removed == 0), texts, kept)
            columns = [batch.column("document"), pa.array(words.counts), pa.array(removed), kept]
            yield pa.record_batch(columns, ["document", "n_words", "n_removed", "text"])

    numbers = [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")]
    schema = T.StructType([keyed.schema["document"], *numbers, T.StructField("text", T.StringType())])
    return keyed.join(decided, "key", "left").select("document", "text", "starts", "copied").mapInArrow(remove, schema)
