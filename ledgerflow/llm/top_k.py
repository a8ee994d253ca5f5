"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are sorted by length into buckets. A query's results so far set a bar that
later products must reach; divided by the query's and the bucket's lengths it is a
cosine. Buckets that would need a cosine above 1 are passed over. Where the cosine
is high, only vectors whose value in the query's largest coordinate allows it are
multiplied; where it is low, only those that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerflow.session import scratch_path

BUCKET, QUERIES = 4096, 512
#: From this cosine on, one coordinate tells more about a vector than its length does.
COORDINATE_COSINE = 0.8
_BLOCK = "block long, dims int, longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors by falling length, as matrices of at most ``size`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def block(rows: list[tuple[int, list[int]]]) -> pa.RecordBatch:
            nonlocal number
            number += 1
            values = np.array([v for _, v in rows], "<f8").reshape(len(rows), -1)
            longest = float(np.sqrt((values * values).sum(1)).max())
            ids = np.array([i for i, _ in rows], "<i8").tobytes()
            columns = [[number], [values.shape[1]], [longest], [ids], [values.tobytes()]]
            kinds = [pa.int64(), pa.int32(), pa.float64(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "dims", "longest", "ids", "vectors"])

        held: list[tuple[int, list[int]]] = []
        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                if held and (len(held) == size or len(held[0][1]) != len(vector)):
                    yield block(held)
                    held = []
                held.append((vec_id, vector))
        if held:
            yield block(held)

    order = [F.size("vector"), F.desc("length"), "vec_id"]
    return vectors.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector").mapInArrow(run, _BLOCK)


def _search(
    query_ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of the best ``k`` rows that reach each query's bar."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    for query_id, query, bar in zip(query_ids, queries, bars):
        size = float(np.sqrt(query @ query))
        rows = np.arange(len(ids))
        if bar > 0:
            cosine = bar / max(size * lengths[0], 1e-300)
            if cosine > 1 + 1e-9:
                continue
            if cosine >= COORDINATE_COSINE:
                at = int(np.abs(query).argmax())
                own = query[at] / size
                spread = np.sqrt(max(0.0, 1 - own * own) * max(0.0, 1 - cosine * cosine)) + 1e-9
                # Shorter vectors need a higher cosine still, so the bucket's longest sets the range.
                rows = np.flatnonzero(np.abs(unit[:, at] - own * cosine) <= spread) if own * own <= cosine * cosine else rows
            else:
                rows = rows[lengths >= bar / size * (1 - 1e-12)]
        rows = rows[ids[rows] != query_id]
        scores = vectors[rows] @ query
        good = np.flatnonzero(scores >= bar)
        for i in good[np.lexsort((ids[rows[good]], -scores[good]))[:k]].tolist():
            yield int(query_id), int(ids[rows[i]]), int(scores[i])


def _top(scores: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, a list of whole numbers; products must
    stay below 2^53. Queries are the rows where ``is_query`` holds; a row is no result
    of its own query, by ``vec_id``. Equal scores go to the smaller ``vec_id``. Rows
    that lack either column, or hold a null in ``vector``, take no part; vectors of
    different sizes are not compared. Other columns are not read.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    own = vectors.where(usable).select("vec_id", "vector", length.alias("length"), is_query.alias("asks"))
    path = scratch_path(spark, "top-k")
    _blocks(own, BUCKET).write.parquet(f"{path}/buckets")
    _blocks(own.where("asks"), QUERIES).write.parquet(f"{path}/queries")
    buckets, queries = spark.read.schema(_BLOCK).parquet(f"{path}/buckets"), spark.read.schema(_BLOCK).parquet(f"{path}/queries")
    asked = queries.select(*[F.col(c).alias(f"q_{c}") for c in queries.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                bars = np.frombuffer(row["bars"], "<f8") if row["bars"] else np.full(len(query_ids), -np.inf)
                matrices = (np.frombuffer(row[c], "<f8").reshape(-1, row["dims"]) if row["dims"] else np.zeros((n, 0))
                            for c, n in (("q_vectors", len(query_ids)), ("vectors", len(ids))))
                found = list(_search(query_ids, next(matrices), bars, ids, next(matrices), k))
                columns = zip(*found) if found else ([], [], [])
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    scored = "query_id long, vec_id long, score long"

    def compare(work: DataFrame, bars: DataFrame | None) -> DataFrame:
        """Search the pairs of blocks in ``work``, each pair a row of its own."""
        rows = work.join(asked, "q_block").join(buckets, "block")
        rows = rows.join(bars, "q_block", "left") if bars is not None else rows.withColumn("bars", F.lit(None).cast("binary"))
        return rows.repartition("q_block", "block").mapInArrow(run, scored)

    # One small row for each pair of blocks.
    heads = buckets.select("block", "dims", "longest")
    pairs = asked.select("q_block", F.col("q_dims").alias("dims")).join(heads, "dims")
    order = Window.partitionBy("q_block").orderBy(F.desc("longest"), "block")
    pairs = pairs.withColumn("place", F.row_number().over(order)).select("q_block", "block", "place")
    compare(pairs.where("place = 1"), None).write.parquet(f"{path}/first")
    first = spark.read.schema(scored).parquet(f"{path}/first")

    def bars_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = {r["query_id"]: r["bar"] for r in row["known"]}
                bars = np.array([known.get(i, -np.inf) for i in np.frombuffer(row["q_ids"], "<i8").tolist()], "<f8")
                yield pa.record_batch([pa.array([row["q_block"]]), pa.array([bars.tobytes()])], ["q_block", "bars"])

    # The k-th best score so far; fewer than k results set no bar.
    bar = _top(first, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("bar"))
    members = spark.read.schema(_BLOCK).parquet(f"{path}/queries").select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"))
    named = members.mapInArrow(_members, "q_block long, query_id long").join(bar, "query_id")
    known = named.groupBy("q_block").agg(F.collect_list(F.struct("query_id", "bar")).alias("known"))
    bars = members.join(known, "q_block").mapInArrow(bars_of, "q_block long, bars binary")
    rest = compare(pairs.where("place > 1"), bars)
    return _top(first.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column("q_block").to_pylist(), batch.column("q_ids").to_pylist()):
            own = np.frombuffer(ids, "<i8")
            yield pa.record_batch([pa.array([block] * len(own), pa.int64()), pa.array(own)], ["q_block", "query_id"])
