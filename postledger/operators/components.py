"""Connected components by star contraction (Kiveris et al., 2014).

Edges point from the larger node ID to the smaller. They are repeatedly redirected to smaller nodes
until each component is a star centered on its minimum node. Path lengths shrink geometrically, and
each task also runs union-find on its own partition, so few iterations are needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from postledger.functions.shipping import register_modules_by_value
from postledger.operators.joins import lookup_join
from postledger.sources.workspace import materialize

register_modules_by_value(__name__)

EDGES_PER_MERGE = 1 << 20


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of indices in place, so ``roots`` maps each index to the minimum of its set."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pa.chunked_array(edges.columns).unique().sort()
    roots = np.arange(len(nodes))
    union_pairs(
        roots,
        *(pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns),
    )
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(roots[children])], schema=edges.schema
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering a bounded number of edges at a time."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += len(batch)
        if edge_count >= EDGES_PER_MERGE:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, edge_count = [], 0
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    min_parents = edges.groupBy(col("node").alias("via")).agg(
        F.min("parent").alias("least")
    )
    redirected = lookup_join(
        edges.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return redirected.select(
        "node", coalesce("least", "via").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_parents, ["node"])
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("as_child").alias("is_child"), count("*").alias("edges")
    )
    return node_stats.filter("is_child = 1 AND edges > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component is identified by its minimum node. Those minimum nodes are omitted from the output,
    as are isolated nodes.
    """
    edges = edges.select(greatest(*edges.columns), least(*edges.columns)).toDF(
        "node", "parent"
    )
    edges = edges.filter("node != parent").distinct()
    while True:
        edges = materialize(edges.mapInArrow(_merge_partition, edges.schema))
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))
