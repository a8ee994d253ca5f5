"""Graph algorithms over address edge lists, as iterated joins and aggregates.

Every iteration is a join of the edge list with the vertex state followed by a
map-side-combined aggregate, so a hub vertex with millions of edges is summed
in partial aggregates rather than in one task. Iterations cut their lineage
with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Edges of one vertex that lie together; those of a hub are spread over several parts.
HUB_EDGES = 1_000_000


def _partitioned_by_source(edges: DataFrame) -> DataFrame:
    """The edge list hash-partitioned on ``u`` and kept in executor storage.

    ``copies`` says over how many parts a vertex's edges are spread, and ``part``
    in which of them an edge lies.

    Every iteration joins the edges with the vertex state on ``u``; a cached
    relation keeps its partitioning, so only the (smaller) vertex state is
    shuffled and the edge list is read in place. Its lineage is one short
    aggregate, so a lost block is cheap to rebuild.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hubs = edges.groupBy("u").agg(F.ceil(F.count("*") / HUB_EDGES).alias("copies")).where("copies > 1")
    # At most one hub for every HUB_EDGES edges.
    spread = edges.join(F.broadcast(hubs), "u", "left").withColumn("copies", F.coalesce("copies", F.lit(1).cast("long")))
    kept = spread.withColumn("part", F.pmod(F.xxhash64("v"), "copies")).repartition(parts, "u", "part").persist()
    kept.count()
    return kept


def _beside_edges(state: DataFrame, value: str, name: str) -> DataFrame:
    """Each vertex's ``value`` once for every part that holds edges of it."""
    parts = F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)
    return state.select(F.col("vertex").alias("u"), F.explode(parts).alias("part"), F.col(value).alias(name))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_iter: int = 200) -> DataFrame:
    """(vertex, component): component is the smallest vertex id in each connected set.

    Min-label propagation with pointer shortcutting: each round takes the
    smallest label among neighbours, then replaces a label by its own label's
    label, which roughly halves the remaining distance per round.
    """
    und = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
        .distinct()
    )
    und = _partitioned_by_source(und.unionByName(und.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    labels = und.select(F.col("u").alias("vertex"), "copies").distinct().withColumn("label", F.col("vertex")).checkpoint()
    for _ in range(max_iter):
        offered = (
            und.join(_beside_edges(labels, "label", "offer"), on=["u", "part"])
            .groupBy(F.col("v").alias("vertex"))
            .agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(offered, on="vertex", how="left").select(
            "vertex", "copies", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = stepped.join(
            stepped.select(F.col("vertex").alias("label"), F.col("label").alias("label2")), on="label", how="left"
        ).select("vertex", "copies", "old", F.least("label", F.coalesce("label2", "label")).alias("label"))
        # The previous label travels with each row, so convergence is read from the checkpoint alone.
        new_labels = jumped.checkpoint()
        changed = new_labels.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels.select("vertex", "copies", "label")
        if changed == 0:
            und.unpersist()
            return labels.select("vertex", F.col("label").alias("component"))
    raise RuntimeError("connected components did not converge")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 500,
) -> DataFrame:
    """(vertex, pagerank) for a directed weighted graph; ranks sum to 1.

    pr(v) = (1 - d)/N + d * (sum_u pr(u) w(u,v)/out(u) + sum_dangling pr/N).
    Iterates until the largest change of any rank relative to it is below
    ``tol``; the remaining error is then about tol / (1 - d).
    """
    e = (
        edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v"))
        .agg(F.sum(weight).cast("double").alias("w"))
    )
    out = e.groupBy("u").agg(F.sum("w").alias("out"))
    e = _partitioned_by_source(
        e.join(out, on="u").select("u", "v", (F.col("w") / F.col("out")).alias("share"))
    )
    vertices = (
        e.select(F.col("u").alias("vertex")).unionByName(e.select(F.col("v").alias("vertex"))).distinct()
        .join(e.select(F.col("u").alias("vertex"), "copies").distinct(), on="vertex", how="left")
        .select("vertex", F.coalesce("copies", F.lit(1).cast("long")).alias("copies"), F.col("copies").isNull().alias("dangling"))
        .checkpoint()
    )
    n = vertices.count()
    if n == 0:
        return vertices.select("vertex", F.lit(None).cast("double").alias("pagerank"))
    ranks = vertices.withColumn("pr", F.lit(1.0 / n)).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("pr")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = (
            e.join(_beside_edges(ranks, "pr", "pr"), on=["u", "part"])
            .groupBy(F.col("v").alias("vertex"))
            .agg(F.sum(F.col("pr") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.join(contrib, on="vertex", how="left")
            .select(
                "vertex", "copies", "dangling", F.col("pr").alias("old"),
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("pr"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.max(F.abs(F.col("pr") - F.col("old")) / F.col("pr")).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("pr")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        ranks = new.select("vertex", "copies", "dangling", "pr")
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            e.unpersist()
            return ranks.select("vertex", F.col("pr").alias("pagerank"))
    raise RuntimeError("page ranks did not converge")
