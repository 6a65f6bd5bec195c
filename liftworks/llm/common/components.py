"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014).

Each step is an aggregation and a join, so a high-degree node's edges are never collected together.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from liftworks.functions.expressions import to_aliased_columns
from liftworks.llm.common.groups import with_group_aggregates
from liftworks.sources.scratch import Store


def find_connected_components(input_edges: DataFrame, materialize: Store) -> DataFrame:
    """Given edges between ``node`` and ``other``, return each connected ``node`` with the smallest
    node in its component as ``root``. The roots themselves are omitted."""
    edges = materialize(_canonicalize_edges(input_edges, "node", "other"))
    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges))
    return edges.toDF("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min_df = with_group_aggregates(edges, "high", least="min(low)")
    return _canonicalize_edges(with_min_df, "if(low = least, high, low)", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    bidirectional_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    with_min_df = with_group_aggregates(
        bidirectional_df, "node", least="min(least(node, other))"
    )
    return _canonicalize_edges(with_min_df.filter("other > node"), "other", "least")


def _canonicalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented_df = edges.select(
        *to_aliased_columns(high=f"greatest({src}, {dst})", low=f"least({src}, {dst})")
    )
    return oriented_df.filter("high > low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    flagged_df = endpoints_df.groupBy("node").agg(
        *to_aliased_columns(is_tangled="any(points_down) AND count(*) > 1")
    )
    return flagged_df.filter("is_tangled").count() == 0
