"""Exact similarity verification for candidate groups of any size, using tasks of bounded size.

A candidate group is a leader plus the texts that share a bucket with it. Each group is split into
tiles, and the texts in a tile are compared with each other and with the leader. This pass is enough
for single-tile groups, and for large groups of near duplicates that all connect to the leader.

In a multi-tile group, only *outsiders* (nodes with no path to the leader) need to be checked for
edges to other tiles. Those with too many unique elements provably have none and are pruned; the
rest are compared with every other tile. Tasks emit one row per text with its local component root,
never the compared pairs.
"""

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftworks.functions.expressions import derive_columns, double, to_aliased_columns
from liftworks.llm.common import arrays
from liftworks.llm.common.tasks import (
    Chunks,
    Columns,
    iter_sorted_groups,
    map_chunks,
    map_stream,
)
from liftworks.llm.similarity.bags import Bags, pairwise_jaccard
from liftworks.sources.scratch import Store

# Upper bounds on the average number of texts and total elements per tile.
TILE_TEXTS = 512
TILE_ELEMENTS = 2**19


class SimilarityMeasure(Protocol):
    """Text comparison strategy. Two texts match if their bags' similarity reaches ``threshold``."""

    threshold: float

    def bags(self, texts: pa.Array) -> Bags:
        """Return the multiset representation of each text."""

    def buckets(self, bags: Bags) -> pa.ListArray:
        """Return 64-bit blocking keys for each bag. Matching texts share at least one key."""


def find_verified_edges(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure, materialize: Store
) -> DataFrame:
    """Return ``(node, other)`` edges that connect the matching texts in each candidate group.

    ``members`` is a materialized table of ``leader``, ``node`` and ``size``; ``texts`` is one of
    ``node`` and ``text``.
    """

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        partition_keys = ["leader", "tile", "rival_tile"]
        tile_texts = assignments.select(*partition_keys, "node").join(texts, "node")
        schema = "leader long, node long, size long, other long, is_outsider boolean"
        partitioned = tile_texts.repartition(*partition_keys).sortWithinPartitions(
            *partition_keys, "node"
        )
        return materialize(
            map_stream(partitioned, partial(_find_edges_in_tiles, measure), schema)
        )

    group_stats = materialize(
        members.groupBy("leader").agg(
            *to_aliased_columns(tiles=_tile_count_expr(), smallest="min(size)")
        )
    )
    non_leaders = members.filter("node != leader").join(group_stats, "leader")
    assignments = non_leaders.selectExpr(
        "leader", "node", "pmod(xxhash64(node), tiles) AS tile"
    ).union(
        group_stats.selectExpr("leader", "leader", "explode(sequence(0L, tiles - 1))")
    )
    intra_tile_edges = compare_tiles(derive_columns(assignments, rival_tile="tile"))

    large_groups = intra_tile_edges.filter("node != leader").join(
        group_stats.filter("tiles > 1"), "leader"
    )
    unresolved_leaders = large_groups.filter("is_outsider").select("leader").distinct()
    large_groups = materialize(large_groups.join(unresolved_leaders, "leader"))
    if large_groups.isEmpty():
        return intra_tile_edges.select("node", "other")
    candidates = materialize(_prune_by_overlap_bound(large_groups, texts, measure))
    return intra_tile_edges.union(
        compare_tiles(_assign_tile_pairs(candidates, materialize))
    ).select("node", "other")


def _tile_count_expr(condition: str = "true") -> str:
    tile_fraction = f"greatest(size / {TILE_ELEMENTS}, 1 / {TILE_TEXTS})"
    return f"ceil(sum(if({condition}, least({tile_fraction}, 1), 0)))"


def _assign_tile_pairs(members: DataFrame, materialize: Store) -> DataFrame:
    """Assign nodes to tile pairs, pairing each outsider tile (numbered first) with every tile."""
    tile_counts = members.groupBy("leader").agg(
        *to_aliased_columns(
            outer=_tile_count_expr("is_outsider"),
            inner=_tile_count_expr("NOT is_outsider"),
        )
    )
    assignments = derive_columns(
        members.join(materialize(tile_counts.filter("outer > 0")), "leader"),
        own="if(is_outsider, 0, outer) + pmod(xxhash64(node), if(is_outsider, outer, inner))",
    )
    tile_pairs = derive_columns(
        assignments, met="explode(sequence(0L, outer + if(is_outsider, inner, 0) - 1))"
    )
    return derive_columns(
        tile_pairs, tile="least(own, met)", rival_tile="greatest(own, met)"
    )


def _prune_by_overlap_bound(
    large_groups: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Drop members whose similarity upper bound within their group is below the threshold.

    A text's intersection with another is at most its number of shared elements. Their union is at
    least the text's own size, and at least the other's size plus the text's unique elements.
    """
    member_texts = large_groups.select("leader", "tiles", "node").join(texts, "node")
    schema = "leader long, lane long, elements array<long>, holders array<long>"
    element_batches = map_chunks(
        member_texts.sortWithinPartitions("leader"),
        partial(_partition_elements, measure),
        schema,
    )
    partitioned = element_batches.repartition("leader", "lane").sortWithinPartitions(
        "leader", "lane"
    )
    partial_counts = map_stream(
        partitioned, _count_unshared, "leader long, node long, unshared long"
    )
    unshared_counts = partial_counts.groupBy("leader", "node").agg(
        *to_aliased_columns(unshared="sum(unshared)")
    )
    upper_bound_expr = "(size - unshared) / greatest(size, smallest + unshared)"
    with_counts = large_groups.join(unshared_counts, ["leader", "node"], "left")
    return with_counts.filter(
        f"unshared IS NULL OR {upper_bound_expr} >= {double(measure.threshold)}"
    )


def _partition_elements(measure: SimilarityMeasure, chunk: pa.RecordBatch) -> Columns:
    """Group a chunk's distinct elements by leader and hash partition (``lane``).

    Each element is paired with the only node that contains it, or -1 if it is shared.
    """
    bags = measure.bags(chunk["text"])
    elements = (np.concatenate(bags.as_sets()) >> 1).view(np.int64)
    leaders, tile_counts, nodes = (
        np.repeat(chunk[name].to_numpy(), bags.sizes)
        for name in ("leader", "tiles", "node")
    )
    partition_ids = elements % tile_counts
    unique_indices, inverse = arrays.distinct_rows(leaders, partition_ids, elements)
    owners = np.where(np.bincount(inverse) == 1, nodes[unique_indices], -1)
    run_starts = arrays.find_run_starts(
        leaders[unique_indices], partition_ids[unique_indices]
    )
    offsets = np.append(run_starts, len(unique_indices))
    list_columns = (
        arrays.build_list_array(values, offsets)
        for values in (elements[unique_indices], owners)
    )
    return [
        leaders[unique_indices[run_starts]],
        partition_ids[unique_indices[run_starts]],
        *list_columns,
    ]


def _count_unshared(stream: Chunks) -> Iterator[Columns]:
    for (leader, _), batches in iter_sorted_groups(stream, "leader", "lane"):
        elements = owners = np.zeros(0, np.int64)
        for batch in batches:
            elements = np.append(elements, batch["elements"].flatten())
            owners = np.append(owners, batch["holders"].flatten())
            unique_indices, inverse = arrays.distinct_rows(elements)
            elements = elements[unique_indices]
            owners = np.where(np.bincount(inverse) == 1, owners[unique_indices], -1)
        nodes, counts = np.unique_counts(owners[owners >= 0])
        yield [np.full(len(nodes), leader), nodes, counts]


def _find_edges_in_tiles(
    measure: SimilarityMeasure, stream: Chunks
) -> Iterator[Columns]:
    def with_sets(chunk: pa.RecordBatch) -> pa.RecordBatch:
        bags = measure.bags(chunk["text"])
        sets = arrays.build_list_array(
            np.concatenate(bags.as_sets()), arrays.lengths_to_offsets(bags.sizes)
        )
        return chunk.drop_columns("text").append_column("set", sets)

    tile_pairs = iter_sorted_groups(
        map(with_sets, stream), "leader", "tile", "rival_tile"
    )
    for (leader, _, _), batches in tile_pairs:
        rows = pa.concat_batches(batches)
        nodes, (elements, offsets) = rows["node"].to_numpy(), arrays.flatten_list_array(
            rows["set"]
        )
        adjacency = (
            pairwise_jaccard(np.split(elements.to_numpy(), offsets[1:-1]))
            >= measure.threshold
        )
        roots = _find_component_roots(adjacency)
        is_outsider = ~np.isin(roots, roots[nodes == leader])
        yield [rows["leader"], nodes, np.diff(offsets), nodes[roots], is_outsider]


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component.

    ``adjacency`` must be a symmetric matrix with a true diagonal.
    """
    labels = np.arange(len(adjacency))
    while True:
        new_labels = labels[np.where(adjacency, labels, len(labels)).min(axis=1)]
        if (new_labels == labels).all():
            return labels
        labels = new_labels
