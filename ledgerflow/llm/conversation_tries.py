"""The trie of conversations that begin alike: every different beginning is a node.

A beginning is known by two 64-bit digests of its turns. A count-min sketch of all
digests screens them: where one of its counters is one, no other conversation begins
like that, and the node is complete at once. Only beginnings that may be shared are
shuffled and grouped exactly.

Figures over a node's subtree need no walk through it. A node belongs to the smallest
conversation that begins with it, so each conversation owns the end of its own path.
What a node's subtree holds is then a sum over the conversations that begin with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import lookup
from ledgerflow.operators.running import running
from ledgerflow.session import scratch_path

#: Rows of the sketch, and the most counters in one of them. Beyond that more beginnings look shared, which costs time only.
SKETCH_ROWS = 3
MOST_COUNTERS = 1 << 26
_BUCKET_BITS = 8 * 4096  # what Spark's bitmap functions put into one bucket
#: Members joined into one text before their digest is taken.
CHUNK = 20_000


def digest_turns(conversations: DataFrame) -> DataFrame:
    """Each turn without its texts: ``conv_id``, ``turn``, ``role``, two digests and ``length`` in code points.

    A null role or text counts as an empty one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return conversations.select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("d0"), F.xxhash64(F.lit(1), text, role).alias("d1"),
        F.length(text).cast("long").alias("length"),
    )


def _may_be_shared(steps: DataFrame) -> DataFrame:
    """``steps`` with ``shared`` and ``parent_shared``: whether the sketch allows others with this beginning, or with the one before."""
    n = steps.count()
    width = min(MOST_COUNTERS, max(1 << 16, 1 << (4 * n).bit_length()))

    def cells(b0: np.ndarray, b1: np.ndarray) -> list[np.ndarray]:
        b0, b1 = b0.view(np.uint64), b1.view(np.uint64)
        mask, size = np.uint64(width - 1), np.uint64(width)
        return [(b0 & mask), (b1 & mask) + size, ((b0 ^ b1) >> np.uint64(32) & mask) + size + size]

    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate(cells(*(np.asarray(batch.column(c)) for c in ("b0", "b1"))))
            different, times = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(different.astype(np.int64)), pa.array(times)], ["cell", "n"])

    counted = steps.select("b0", "b1").mapInArrow(counters, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    # Spark's buckets begin at one.
    place = F.col("cell") + 1
    several = counted.where("n > 1").groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    sketch = np.zeros(-(-SKETCH_ROWS * width // _BUCKET_BITS) * 4096, np.uint8)
    for row in several.toLocalIterator():
        start = (row.bucket - 1) * 4096
        sketch[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)

    def more_than_one(b0: np.ndarray, b1: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([sketch[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8) & 1 for c in cells(b0, b1)])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b0, b1, s0, s1 = (np.asarray(batch.column(c)) for c in ("b0", "b1", "s0", "s1"))
            # Without its last step a beginning is the one before. All conversations share the root.
            before = more_than_one(b0 ^ s0, b1 ^ s1) | (np.asarray(batch.column("depth")) == 1)
            yield pa.record_batch([*batch.columns, pa.array(more_than_one(b0, b1).astype(bool)), pa.array(before.astype(bool))], names)

    schema = steps.withColumns({"shared": F.lit(True), "parent_shared": F.lit(True)}).schema
    names = schema.fieldNames()
    return steps.mapInArrow(screen, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trie, and which conversation ends at which node.

    ``turns`` comes from ``digest_turns``. Turns are ordered by ``turn``, null first; those
    with the same number by role and digest, so repeated rows are turns of their own.
    ``conversations`` may name further ones, without turns, by ``conv_id``. Turns without a
    ``conv_id`` are one conversation that has a null id, and it is the largest. Without conversations there is no node.

    Nodes: ``conv_id`` (the smallest conversation that begins with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree), ``saved_tokens`` (over the subtree, code points of turns that are stored once
    instead of once for each conversation) and ``n_ends``. Ends: ``conv_id`` and ``depth`` of the node,
    and ``member``.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "prefix-trie")
    # A null id takes part as the largest number, and becomes null again at the end.
    no_id = F.lit(2**63 - 1)
    turns = turns.withColumn("conv_id", F.coalesce("conv_id", no_id))
    placed = running(turns, ["conv_id"], ["turn", "role", "d0", "d1"], {"depth": F.lit(1).cast("long")})
    placed = placed.select(
        "conv_id", "depth", "length", F.xxhash64("depth", "d0", "d1").alias("s0"), F.xxhash64("d1", "depth", "d0").alias("s1")
    )
    steps = running(
        placed, ["conv_id"], ["depth"], {"until": F.col("length")}, xors={"b0": F.col("s0"), "b1": F.col("s1")}, last="is_end"
    )
    steps.write.parquet(f"{path}/steps")
    steps = spark.read.schema(steps.schema).parquet(f"{path}/steps")
    _may_be_shared(steps).write.parquet(f"{path}/screened")
    steps = spark.read.parquet(f"{path}/screened")

    root = steps.where("depth = 1").select("conv_id", F.lit(False).alias("is_end"))
    if conversations is not None:
        ids = conversations.select(F.coalesce("conv_id", no_id).alias("conv_id")).distinct()
        root = root.unionByName(ids.join(root, "conv_id", "left_anti").withColumn("is_end", F.lit(True)))
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", zero.alias("depth"), zero.alias("b0"), zero.alias("b1"), zero.alias("length"), zero.alias("until"), "is_end")
    columns = root.columns
    steps.where("shared").select(*columns).unionByName(root).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    beginning = ["b0", "b1", "depth"]
    members.groupBy(*beginning).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.count_if("is_end").alias("n_ends")
    ).write.parquet(f"{path}/owners")
    owners = spark.read.parquet(f"{path}/owners")
    lookup(members, owners, beginning, "n_convs").write.parquet(f"{path}/owned")
    owned = spark.read.parquet(f"{path}/owned")

    # Of each conversation: the last node on its path that belongs to another one, and whether a leaf is its own.
    foreign = F.col("owner") != F.col("conv_id")
    paths = owned.groupBy("conv_id").agg(
        F.count("*").alias("n_steps"),
        F.coalesce(F.max(F.when(foreign, F.col("depth"))), F.lit(-1)).alias("foreign_depth"),
        F.coalesce(F.max(F.when(foreign, F.col("until"))), F.lit(0)).alias("foreign_until"),
        F.max_by("owner", F.when(foreign, F.col("depth"))).alias("foreign_owner"),
        F.coalesce(F.max(F.when(F.col("is_end"), foreign)), F.lit(False)).alias("owns_nothing"),
        F.coalesce(F.max(F.when(F.col("is_end"), ~foreign & (F.col("n_ends") == F.col("n_convs")))), F.lit(True)).alias("owns_leaf"),
    )
    paths.write.parquet(f"{path}/paths")
    paths = spark.read.parquet(f"{path}/paths")
    branches_here = foreign & ~F.col("owns_nothing") & (F.col("foreign_depth") == F.col("depth"))
    goes_on = ~foreign & ~F.col("is_end")
    parent = F.when(F.col("foreign_depth") == F.col("depth") - 1, F.col("foreign_owner")).otherwise(F.col("conv_id"))
    shared = lookup(owned, paths, ["conv_id"], "n_steps").groupBy(*beginning).agg(
        F.first("owner").alias("conv_id"), F.max(F.when(~foreign & (F.col("depth") > 0), parent)).alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        # An owner that goes on has one child of its own; each other child is where a conversation leaves its last foreign node.
        (F.count_if(branches_here) + F.max(goes_on.cast("int"))).cast("long").alias("n_children"),
        F.count_if("owns_leaf").alias("n_leaves"),
        F.sum(F.when(foreign, F.col("foreign_until") - F.col("until") + F.col("length")).otherwise(0)).alias("saved_tokens"),
        F.first("n_ends").alias("n_ends"),
    ).drop("b0", "b1")

    alone = steps.where("not shared").select(
        "conv_id", "depth", "parent_shared", F.lit(1).cast("long").alias("n_convs"), (~F.col("is_end")).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), zero.alias("saved_tokens"), F.col("is_end").cast("long").alias("n_ends"),
    )
    below_itself = alone.where("not parent_shared").withColumn("parent_conv_id", F.col("conv_id"))
    # Mostly one row for each conversation.
    below_shared = alone.where("parent_shared").join(paths, "conv_id").withColumn("parent_conv_id", parent)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"]
    nodes = shared.select(*names).unionByName(below_itself.select(*names)).unionByName(below_shared.select(*names))
    ends = owned.where("is_end").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member")).unionByName(
        steps.where("is_end and not shared").select("conv_id", "depth", F.col("conv_id").alias("member"))
    )

    def with_null(table: DataFrame, *ids: str) -> DataFrame:
        return table.withColumns({c: F.when(F.col(c) != no_id, F.col(c)) for c in ids})

    return with_null(nodes, "conv_id", "parent_conv_id"), with_null(ends, "conv_id", "member")


def digest_members(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every node where conversations end: of their ids in ascending order, with commas between them.

    The ids of a node are joined in pieces by many tasks. Only the finished pieces meet
    in one task, which reads them one after the other.
    """
    node = ["conv_id", "depth"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {c: batch.column(c).to_pylist() for c in (*node, "member")}
            places = list(zip(rows["conv_id"], rows["depth"]))
            cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1] or i % CHUNK == 0), len(places)]
            out = [
                {"conv_id": places[a][0], "depth": places[a][1], "first": rows["member"][a],
                 "ids": ",".join("" if m is None else str(m) for m in rows["member"][a:b])}
                for a, b in zip(cuts, cuts[1:]) if b > a
            ]
            yield pa.RecordBatch.from_pylist(out, pa.schema([*((c, pa.int64()) for c in (*node, "first")), ("ids", pa.string())]))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                place = row["conv_id"], row["depth"]
                if place == at:
                    digest.update(b",")
                else:
                    if digest:
                        out.append((*at, digest.hexdigest()))
                    at, digest = place, hashlib.sha256()
                digest.update(row["ids"].encode())
            yield _digests(out)
        if digest:
            yield _digests([(*at, digest.hexdigest())])

    def _digests(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())]
        return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])

    order = [*node, "member"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(joined, "conv_id long, depth long, first long, ids string")
    pieces = pieces.repartition(*node).sortWithinPartitions(*node, "first")
    return pieces.mapInArrow(hashed, "conv_id long, depth long, ends_sha256 string")
