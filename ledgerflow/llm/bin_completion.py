"""Pack whole documents into as few training windows as possible, by bin completion.

How well documents fit together depends on their lengths alone, and there are at most
as many lengths as a window has places. So the search runs over counts of lengths,
however many documents there are, and its plan names ranks: the third document of
length 700 goes here. Each document then looks up its own place.

The search completes one window after the other around the longest document left. It
tries fillings that no other filling dominates, those that waste least first, gives
up a branch once its waste rules out fewer windows than the best plan so far, and
starts from the plan of best-fit decreasing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.llm.byte_level import encoder
from ledgerflow.llm.words import sliced
from ledgerflow.session import scratch_path

#: Text encoded at a time, which bounds a task's memory.
ENCODED_BYTES = 2 << 20
#: Fillings that the search tries for one window, and in all; then the best plan so far stands.
FILLINGS = 6
MOST_STEPS = 5_000
#: Up to so many counts of lengths by partition are sent to every task; more are joined by a shuffle.
SENT_COUNTS = 2_000_000
PIECE = "doc_id long, piece int, start long, length long, ids binary"

#: A window's lengths, longest first, and how many windows are filled like that.
Filling = tuple[tuple[int, ...], int]


@dataclass
class _Search:
    window: int
    steps: int = 0
    best: list[Filling] = field(default_factory=list)
    best_windows: int = 0

    def fillings(self, counts: np.ndarray, gap: int, waste: int) -> list[tuple[int, ...]]:
        """Undominated ways to fill ``gap`` with up to three more lengths and at most ``waste`` places left, fullest first.

        A filling is dominated if some of its documents could give way to one longer document.
        """
        lengths = np.flatnonzero(counts[: gap + 1])
        if not len(lengths):
            return [()] if gap <= waste else []
        # The longest length that is left and not above each number.
        below = np.zeros(gap + 1, np.int64)
        below[lengths] = lengths
        below = np.maximum.accumulate(below)
        longest = int(below[gap])
        found = {(longest,): longest}
        if longest < gap:
            for first in (lengths, lengths[-64:, None] + lengths[None, -256:]):
                rest = below[np.maximum(gap - first, 0)]
                total = np.where(first < gap, first + rest, 0)
                # Less than the longest single length is dominated by it.
                for at in np.argsort(-total, axis=None, kind="stable")[:FILLINGS]:
                    place = np.unravel_index(at, total.shape)
                    if total[place] <= longest:
                        break
                    parts = (int(lengths[at]),) if first.ndim == 1 else (int(lengths[-64:][place[0]]), int(lengths[-256:][place[1]]))
                    filling = tuple(sorted((p for p in (*parts, int(rest[place])) if p), reverse=True))
                    if all(counts[p] >= filling.count(p) for p in set(filling)):
                        found[filling] = int(total[place])
                if max(found.values()) == gap:
                    break
        ranked = sorted(found, key=lambda f: (-found[f], len(f), [-p for p in f]))
        return [f for f in ranked if gap - found[f] <= waste][:FILLINGS]

    def complete(self, counts: np.ndarray, waste: int) -> None:
        """Fill windows depth first; ``waste`` places may stay empty if the plan is to be better than the best."""
        plan: list[Filling] = []
        # Each level holds the fillings still to try and what was there before them.
        levels: list[tuple[np.ndarray, int, int, list[tuple[int, ...]]]] = []
        while True:
            left = np.flatnonzero(counts)
            if not len(left):
                self.best, self.best_windows = list(plan), sum(n for _, n in plan)
                return
            top = int(left[-1])
            after = counts.copy()
            after[top] -= 1
            levels.append((counts, waste, top, self.fillings(after, self.window - top, waste)))
            while levels and not levels[-1][3]:
                levels.pop()
                if plan:
                    plan.pop()
            self.steps += 1
            if not levels or self.steps > MOST_STEPS:
                return
            counts, waste, top, choices = levels[-1]
            del plan[len(levels) - 1 :]
            filling = (top, *choices.pop(0))
            empty = self.window - sum(filling)
            # The same filling again, as long as its lengths and the waste last.
            uses = {p: filling.count(p) for p in filling}
            times = min(int(counts[p]) // n for p, n in uses.items())
            if empty:
                times = max(1, min(times, waste // empty))
            counts = counts.copy()
            for p, n in uses.items():
                counts[p] -= n * times
            waste -= empty * times
            plan.append((filling, times))


def best_fit(counts: np.ndarray, window: int) -> list[Filling]:
    """Best-fit decreasing over counts of lengths: each window takes the longest lengths that still fit."""
    counts, plan = counts.copy(), []
    while len(left := np.flatnonzero(counts)):
        gap, uses = window, {}
        while len(fitting := left[left <= gap]):
            length = int(fitting[-1])
            uses[length] = min(gap // length, int(counts[length]))
            gap -= uses[length] * length
            left = left[left < length]
        times = min(int(counts[length]) // n for length, n in uses.items())
        for length, n in uses.items():
            counts[length] -= n * times
        plan.append((tuple(length for length, n in uses.items() for _ in range(n)), times))
    return plan


def fewest_windows(counts: np.ndarray, window: int) -> int:
    """No plan has fewer windows than this.

    Lengths below some bar are left out. Those over half a window need one each; what is
    left of these holds others only if neither is too long, and the rest needs windows of its own.
    """
    n, places = np.cumsum(counts), np.cumsum(counts * np.arange(len(counts)))
    half, bars = window // 2, np.arange(window // 2 + 1)
    alone = n[window] - n[window - bars]
    shared, taken = n[window - bars] - n[half], places[window - bars] - places[half]
    small = places[half] - np.where(bars > 0, places[bars - 1], 0)
    rest = -(-(small - (shared * window - taken)) // window)
    return int((alone + shared + np.maximum(rest, 0)).max())


def plan_windows(counts: np.ndarray, window: int) -> list[Filling]:
    """How to fill windows with ``counts[length]`` documents of each length: as few windows as the search finds.

    It ends at once when no plan can be better.
    """
    search = _Search(window, best=best_fit(counts, window))
    search.best_windows = sum(n for _, n in search.best)
    total = int(counts @ np.arange(len(counts)))
    least = fewest_windows(counts, window)
    while search.best_windows > least and search.steps <= MOST_STEPS:
        before = search.best_windows
        search.complete(counts, (before - 1) * window - total)
        if search.best_windows == before:
            break
    return search.best


def _places(plan: list[Filling]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length: from which rank to which (not included), how many to a window, the first window, and the offset there."""
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length in dict.fromkeys(filling):
            n = filling.count(length)
            first = used.get(length, 0)
            used[length] = first + n * times
            rows.append((length, first, used[length], n, sequence, offset))
            offset += n * length
        sequence += times
    return rows


def pack_whole(documents: DataFrame, tokenizer: str, end_id: int = 0, window: int = 2048) -> DataFrame:
    """The pieces of every document, each with its ids, its sequence and its place there.

    A document is its text's ids followed by ``end_id``, so null and empty texts have one
    token. Only documents longer than ``window`` are cut: into full windows, after a first
    piece with what is over. ``start`` counts the document's tokens before the piece
    and ``offset`` the sequence's. Rows are kept as they are, repeated ones and those without a
    ``doc_id`` included; other columns are not read. No documents give no pieces.
    """
    spark = documents.sparkSession
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        for batch in sliced(batches, size=ENCODED_BYTES):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text")).to_pylist()):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % window or window, n + 1, window)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop], task, int(seen[stop - start])))
                    seen[stop - start] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids", "task", "nth"])

    path = scratch_path(spark, "bin-completion")
    schema = PIECE + ", task int, nth long"
    documents.select("doc_id", "text").mapInArrow(run, schema).write.option("compression", "zstd").parquet(f"{path}/pieces")
    pieces = spark.read.schema(schema).parquet(f"{path}/pieces")

    # Ranks go on from task to task; there is one row for each length and task.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).write.parquet(f"{path}/ranks")
    ranks = spark.read.schema("length long, task int, n long, before long").parquet(f"{path}/ranks")
    # At most one row for each length.
    counts = np.zeros(window + 1, np.int64)
    for row in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = spark.createDataFrame(
        _places(plan_windows(counts, window)), "length long, first long, last long, together long, sequence long, place long"
    )
    ranks = ranks.drop("n")
    ranked = pieces.join(F.broadcast(ranks) if ranks.count() <= SENT_COUNTS else ranks, ["length", "task"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("nth"))
    here = (ranked["length"] == plan["length"]) & (ranked["rank"] >= plan["first"]) & (ranked["rank"] < plan["last"])
    # The plan grows with the window, not with the documents.
    placed = ranked.join(F.broadcast(plan), here)
    nth = F.col("rank") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", ranked["length"], "ids",
        (F.col("sequence") + F.floor(nth / F.col("together"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("together") * ranked["length"]).alias("offset"),
    )
