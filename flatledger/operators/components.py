"""Connected components by iterative graph contraction.

In each iteration, every node merges into whichever of itself and its neighbours ranks first in a pseudo-random order.
This shrinks any graph by a constant factor, so the number of iterations is logarithmic in the size of the largest
component (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flatledger.operators.skew import join_lookup
from flatledger.scratch import Measured, materialize_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the undirected `edges` (a, b) with its `component`, identified by a member node.

    Nodes may be of any orderable type, including structs. Nodes that only have self-loops are excluded.
    """
    merge_maps = []
    remaining_edges = materialize_with_stats(edges.filter("a != b").select("a", "b"))
    while remaining_edges.n_rows:
        merge_maps.append(
            materialize_with_stats(
                _choose_merge_targets(remaining_edges.rows, seed=len(merge_maps))
            )
        )
        remaining_edges = materialize_with_stats(
            _contract_edges(remaining_edges.rows, merge_maps[-1])
        )

    if not merge_maps:
        return remaining_edges.rows.toDF("node", "component")
    # Propagate labels from the last iteration back to the first, so that only the final join covers all nodes.
    labels = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        members = merge_map.rows.toDF("member", "node")
        joined = join_lookup(members, labels, ["node"], ["member"], "left")
        labels = materialize_with_stats(
            joined.select("member", coalesce("component", "node")).toDF(
                "node", "component"
            )
        )
    return labels.rows


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to the `component` it merges into: the node with the lowest hash on any of its edges."""
    hashed_endpoints = [
        struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    incident_edges = edges.withColumn("node", explode(array("a", "b")))
    return incident_edges.groupBy("node").agg(
        F.min(least(*hashed_endpoints)).node.alias("component")
    )


def _contract_edges(edges: DataFrame, merge_map: Measured) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in [("a", "b"), ("b", "a")]:
        joined = join_lookup(
            edges.withColumnRenamed(endpoint, "node"),
            merge_map,
            ["node"],
            [other_endpoint],
        )
        edges = joined.select(other_endpoint, col("component").alias(endpoint))
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
