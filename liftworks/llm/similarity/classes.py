"""Cluster similar texts across a corpus as the connected components of a similarity graph.

Exact duplicates are first collapsed into one node. Nodes that share a bucket are candidates. Each
bucket is assigned to its most central node, so a group of near duplicates is compared once rather
than once per bucket.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftworks.functions.expressions import derive_columns, to_aliased_columns
from liftworks.llm.common.components import find_connected_components
from liftworks.llm.common.documents import filter_by_doc_keys, text_digest, select_texts
from liftworks.llm.common.groups import with_group_aggregates
from liftworks.llm.common.numbering import materialize_with_row_key
from liftworks.llm.common.tasks import Columns, map_chunks
from liftworks.llm.similarity.verification import SimilarityMeasure, find_verified_edges
from liftworks.sources.scratch import store, temporary_tables

CLUSTER_COLUMNS = ("doc_id", "class_id", "class_size", "kept")


def cluster_by_similarity(docs: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return a materialized table with each row's ``doc_id``, text ``digest`` and cluster.

    ``class_id`` is the cluster's smallest id and ``class_size`` is its row count. ``is_first``
    marks the rows with the cluster's first (id, digest) pair, and exactly one of them is ``kept``.
    """
    texts = select_texts(docs)
    hashed_texts = texts.withColumn("digest", text_digest(col("text")))
    with temporary_tables(docs.sparkSession) as materialize:
        schema = "doc_id long, digest binary, size long, buckets array<long>"
        sketches = materialize_with_row_key(
            map_chunks(hashed_texts, partial(_sketch, measure), schema), materialize
        )
        sketch_aggs = {name: f"any_value({name})" for name in ("size", "buckets")}
        first_row_expr = "min_by(row_key, struct(doc_id IS NULL, doc_id, row_key))"
        node_aggs = to_aliased_columns(
            node=first_row_expr, doc_id="min(doc_id)", copies="count(*)", **sketch_aggs
        )
        nodes = materialize(sketches.groupBy("digest").agg(*node_aggs))

        candidates = materialize(_find_candidate_nodes(nodes))
        distinct_texts = filter_by_doc_keys(
            hashed_texts, candidates, "semi"
        ).dropDuplicates(["digest"])
        candidate_texts = materialize(
            distinct_texts.join(candidates, "digest").select("node", "text")
        )

        edges = find_verified_edges(
            materialize(_assign_bucket_leaders(candidates)),
            candidate_texts,
            measure,
            materialize,
        )
        clusters = _label_clusters(
            nodes.join(find_connected_components(edges, materialize), "node", "left")
        )
        return store(
            sketches.join(clusters, "digest").selectExpr(
                "doc_id",
                "digest",
                "class_id",
                "class_size",
                "has_first AND doc_id <=> class_id AS is_first",
                "has_first AND row_key = node AS kept",
            )
        )


def _sketch(measure: SimilarityMeasure, chunk: pa.RecordBatch) -> Columns:
    bags = measure.bags(chunk["text"])
    return [chunk["doc_id"], chunk["digest"], bags.sizes, measure.buckets(bags)]


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node.

    ``buckets`` lists only the shared buckets, and ``company`` is the sum of their sizes.
    """
    bucket_entries = nodes.selectExpr("node", "explode(buckets) AS bucket")
    collisions = with_group_aggregates(
        bucket_entries, "bucket", having="members > 1", members="count(*)"
    )
    candidates = collisions.groupBy("node").agg(
        *to_aliased_columns(buckets="collect_list(bucket)", company="sum(members)")
    )
    return candidates.join(nodes.drop("buckets"), "node")


def _assign_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair nodes with each of their buckets' ``leader``, the member with the highest ``company``."""
    bucket_entries = candidates.selectExpr("*", "explode(buckets) AS bucket")
    with_leaders = with_group_aggregates(
        bucket_entries, "bucket", leader="max_by(node, struct(company, digest))"
    )
    return with_leaders.select("leader", "node", "size").distinct()


def _label_clusters(nodes: DataFrame) -> DataFrame:
    first_doc_expr = "min(struct(doc_id IS NULL AS has_no_id, doc_id, digest))"
    with_roots = derive_columns(nodes, root="coalesce(root, node)")
    return with_group_aggregates(
        with_roots, "root", first=first_doc_expr, class_size="sum(copies)"
    ).selectExpr(
        "digest",
        "node",
        "first.doc_id AS class_id",
        "class_size",
        "digest = first.digest AS has_first",
    )
