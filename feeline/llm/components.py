"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows logarithmically with component size, and no step increases the edge count.
"""

from pyspark.sql import DataFrame

from feeline.frames import project, summarize
from feeline.llm.runtime import MIN_HOT_DOCUMENTS
from feeline.operators.skew import with_group_totals
from feeline.sources.scratch import stage_to_parquet


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node reachable from it.

    Every step is staged to shared storage, so executor loss requires recomputing at most one step.
    """
    oriented_edges = _orient_edges(edges, src, dst)
    while not _is_star_forest(oriented_edges):
        symmetric_edges = oriented_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        large_star = _with_min_neighbour(symmetric_edges).filter("other > node")
        small_star = _with_min_neighbour(
            _orient_edges(large_star, "other", "least(node, lowest)")
        )
        oriented_edges = _orient_edges(
            small_star, "IF(other = lowest, node, other)", "lowest"
        )
    return oriented_edges.withColumnRenamed("other", "component")


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Stage the distinct edges, directed from the larger ``node`` to the smaller ``other``."""
    oriented_edges = project(
        edges, node=f"greatest({src}, {dst})", other=f"least({src}, {dst})"
    )
    return stage_to_parquet(oriented_edges.filter("node > other").distinct())


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, "node", {"lowest": "min(other)"}, min_rows=MIN_HOT_DOCUMENTS
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_larger)"
    )
    node_status = summarize(
        endpoints, ["node"], unsettled="any(is_larger) AND count(*) > 1"
    )
    return node_status.filter("unsettled").count() == 0
