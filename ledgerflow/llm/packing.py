"""Pack tokenized documents into training windows of a fixed length, in bounded memory.

Each partition keeps a fixed number of windows open. A document's full windows
leave at once; its rest goes into the open window that it fills best. When it fits
nowhere, the fullest window leaves and a new one opens. The windows still open at
the end of the partitions are few, and are merged with each other afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.byte_level import encoder
from ledgerflow.llm.words import sliced
from ledgerflow.session import scratch_path

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ROWS = 4096
_PLACE_BITS = 33  # a sequence's id is its partition and its number in there


class _Rows:
    """Pieces on their way out, in columns."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(self, pieces: list[tuple], sequence: int, is_open: bool) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, doc_tokens, sequence, offset, is_open))
            offset += len(ids) // 4

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "is_open"]
        columns = zip(*self.rows) if self.rows else [[] for _ in kinds]
        out = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        self.rows = []
        return out


def _pack_partition(
    documents: Iterator[tuple[int | None, bytes]], window: int, open_windows: int, first: int
) -> Iterator[pa.RecordBatch]:
    gaps = np.full(open_windows, window)
    held: list[list[tuple]] = [[] for _ in range(open_windows)]
    out, sequence = _Rows(), first
    for doc_id, ids in documents:
        total = len(ids) // 4
        full = total // window * window
        for start in range(0, full, window):
            out.add([(doc_id, start, ids[4 * start : 4 * (start + window)], total)], sequence, False)
            sequence += 1
        if rest := total - full:
            left = gaps - rest
            left[left < 0] = window
            best = int(left.argmin())
            if left[best] == window:
                best = int(gaps.argmin())
                out.add(held[best], sequence, False)
                sequence += 1
                held[best], gaps[best] = [], window
            held[best].append((doc_id, full, ids[4 * full :], total))
            gaps[best] -= rest
        if len(out.rows) >= _ROWS:
            yield out.batch()
    for pieces in held:
        if pieces:
            out.add(pieces, sequence, True)
            sequence += 1
    yield out.batch()


def _merge_partition(batches: Iterator[pa.RecordBatch], window: int, first: int) -> Iterator[pa.RecordBatch]:
    """Fill windows one after another, cutting the piece that crosses an end."""
    out, sequence, filled = _Rows(), first, 0
    pieces: list[tuple] = []
    for batch in batches:
        for row in batch.to_pylist():
            ids, start = row["ids"], row["start"]
            while ids:
                head = ids[: 4 * (window - filled)]
                pieces.append((row["doc_id"], start, head, row["doc_tokens"]))
                filled, start, ids = filled + len(head) // 4, start + len(head) // 4, ids[len(head) :]
                if filled == window:
                    out.add(pieces, sequence, False)
                    pieces, filled, sequence = [], 0, sequence + 1
        if len(out.rows) >= _ROWS:
            yield out.batch()
    out.add(pieces, sequence, False)
    yield out.batch()


def pack(
    documents: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, open_windows: int = 64, merged: int = 256
) -> DataFrame:
    """The pieces of every document, each with its ids, its sequence and its place there.

    A document is its text's ids followed by ``end_id``, so null and empty texts
    have one token. ``start`` counts the document's tokens before the piece and
    ``offset`` the sequence's. Rows are kept as they are, repeated ones and those
    without a ``doc_id`` included; other columns are not read. Windows left open
    by ``merged`` partitions are merged by one task.

    The packed pieces are written to the shared folder first: windows that stayed
    open are then merged from what was written, also if a task has to run again.
    """
    spark = documents.sparkSession
    end = np.array([end_id], "<u4").tobytes()
    numbered = PIECES + ", is_open boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        rows = (
            (doc_id, ids + end)
            for batch in sliced(batches)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text")).to_pylist())
        )
        return _pack_partition(rows, window, open_windows, TaskContext.get().partitionId() << _PLACE_BITS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids below zero, so that they differ from those of the first pass.
        return _merge_partition(batches, window, -(TaskContext.get().partitionId() + 1) << _PLACE_BITS)

    path = scratch_path(spark, "packing")
    documents.select("doc_id", "text").mapInArrow(run, numbered).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(numbered).parquet(path)
    left = packed.where("is_open")
    group = F.floor(F.shiftright("sequence_id", _PLACE_BITS) / merged)
    groups = int(left.agg(F.coalesce(F.max(group), F.lit(0))).first()[0]) + 1
    rest = left.repartition(groups, group).mapInArrow(merge, numbered)
    return packed.where("not is_open").unionByName(rest).drop("is_open")
