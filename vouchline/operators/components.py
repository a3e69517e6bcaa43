"""Connected components for graphs of any size and diameter.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
Local Contractions", 2018): every node merges into the node with the lowest random priority within
two hops, until no edges remain. This takes a logarithmic number of iterations even for a long
chain, and one for a star. High-degree nodes add no extra cost, as neighbours are only aggregated.
"""

from contextlib import ExitStack
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from vouchline.operators.relational import lookup_join
from vouchline.sources.scratch import materialize, materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of an undirected graph.

    ``edges`` must have two non-null columns of the same type. Returns one row per ``node`` that has
    a neighbour other than itself, with ``component``, the smallest node in its component, and
    ``size``, the component's node count.
    """
    merge_maps = []
    remaining_edges = edges.toDF("left", "right")
    with ExitStack() as stack:
        for seed in count():
            # Release the previous iteration's edges as soon as the new ones are materialized.
            with stack.pop_all():
                edges_context = materialized(
                    edges.sparkSession, _normalize_edges(remaining_edges)
                )
                remaining_edges = stack.enter_context(edges_context)
            if merge_maps and remaining_edges.isEmpty():
                break
            targets = materialize(_merge_targets(remaining_edges, seed))
            merge_maps.append(targets)
            remaining_edges = _relabel(
                _relabel(remaining_edges, "left", targets), "right", targets
            )

    # Compose the mappings in reverse order, since the later ones are smaller.
    labels = merge_maps.pop()
    while merge_maps:
        labels = _relabel(merge_maps.pop(), "target", labels)
    labels = materialize(labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "target", "inner").drop("target")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    without_self_loops = edges.filter(col("left") != col("right"))
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return without_self_loops.select(*endpoints).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge ``target``, the lowest-priority node within two hops."""
    directed_edges = edges.selectExpr(
        "stack(2, left, right, right, left) AS (node, neighbour)"
    )

    def priority(node_col: str):
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("id")
        )

    one_hop_min = directed_edges.groupBy(col("node").alias("neighbour")).agg(
        F.min(least(priority("node"), priority("neighbour"))).alias("best")
    )
    # A neighbour's one-hop minimum already covers both that neighbour and the node itself.
    two_hop_groups = lookup_join(
        directed_edges, one_hop_min, "neighbour", "inner"
    ).groupBy("node")
    return two_hop_groups.agg(F.min("best")["id"].alias("target"))


def _relabel(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, leaving unmapped nodes unchanged."""
    targets = merge_map.select(
        col("node").alias(column), col("target").alias("merged_into")
    )
    relabelled = lookup_join(df, targets, column).withColumn(
        column, coalesce("merged_into", column)
    )
    return relabelled.drop("merged_into")
