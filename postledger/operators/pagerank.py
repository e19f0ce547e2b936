"""Weighted PageRank using joins and aggregations, with one code path for all graph sizes.

PageRank is, up to scale, the solution of ``score = 1 + damping * inflow``. Edges are partitioned
once by source and never reshuffled; each iteration shuffles only partial sums per node. The edges
of a high-degree node are salted across several slots, and its score is replicated to each slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    nvl2,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.operators.joins import lookup_join
from postledger.sources.workspace import materialize

EDGES_PER_SLOT = 500_000
STEPS_PER_CHECKPOINT = 8
MAX_CHECKPOINTS = 200

_SLOT_KEYS = ["node", "slot"]


def _explode_slots() -> Column:
    return explode(sequence(lit(0), col("slots") - 1)).alias("slot")


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's slot, damped transition probability (``share``) and target attributes.

    Every node also gets a self-loop with a null share, which keeps it in each iteration's result.
    """
    transitions = lookup_join(edges, nodes, ["node"]).select(
        "node",
        pmod(xxhash64("target"), "slots").alias("slot"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    self_loops = nodes.select("node", lit(0), "node", lit(None))
    targets = nodes.select(col("node").alias("target"), "slots", "leak")
    return lookup_join(transitions.union(self_loops), targets, ["target"])


def _update_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    contributions = transitions.join(
        scores.select(*_SLOT_KEYS, "score").hint("shuffle_hash"), _SLOT_KEYS
    )
    return (
        contributions.select(
            col("target").alias("node"), _explode_slots(), "leak", "share", "score"
        )
        .groupBy(*_SLOT_KEYS)
        .agg(
            (1 + zeroifnull(F.sum(col("share") * col("score")))).alias("score"),
            F.sum(when(col("share").isNull(), col("score"))).alias("before"),
            F.max("leak").alias("leak"),
        )
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    edges_per_slot: int = EDGES_PER_SLOT,
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node``.

    Edges have ``source``, ``target`` and ``weight`` columns. Dangling nodes always teleport. Scores
    sum to 1, and iteration stops once their total absolute change is within ``tolerance``.
    """
    edges = edges.withColumnRenamed("source", "node")
    out_edge_stats = edges.groupBy("node").agg(
        F.sum("weight").alias("outgoing"),
        ceil(count("*") / edges_per_slot).alias("slots"),
    )
    teleport_prob = nvl2("outgoing", lit(1 - damping), lit(1.0))
    nodes = (
        nodes.join(out_edge_stats, "node", "left")
        .fillna(1, ["slots"])
        .withColumn("leak", teleport_prob)
    )
    nodes = materialize(nodes)
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    transitions = (
        materialize(_build_transitions(nodes, edges, damping))
        .repartition(num_partitions, *_SLOT_KEYS)
        .persist()
    )

    scores = nodes.select("node", _explode_slots(), lit(1.0).alias("score"))
    score = col("score")
    try:
        for _ in range(MAX_CHECKPOINTS):
            for _ in range(STEPS_PER_CHECKPOINT):
                scores = _update_scores(transitions, scores)
            scores = materialize(scores)
            node_scores = scores.filter("slot = 0")
            num_nodes, total_score, teleport_mass, residual = node_scores.agg(
                count("*"),
                F.sum(score),
                F.sum(score * col("leak")),
                F.sum(F.abs(score - col("before"))),
            ).first()
            if not num_nodes or residual <= tolerance * total_score:
                return node_scores.select("node", (score / total_score).alias("score"))
            # At convergence, the mass lost to teleportation equals the mass it adds back. Rescaling
            # to enforce this removes the slowest-decaying component of the error.
            scores = scores.withColumn("score", score * num_nodes / teleport_mass)
    finally:
        transitions.unpersist()
    raise RuntimeError(
        f"PageRank did not settle in {MAX_CHECKPOINTS * STEPS_PER_CHECKPOINT} steps"
    )
