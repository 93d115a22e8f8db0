"""Skew-resistant group aggregation and connected components."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.session import get_shuffle_partitions
from holdfast.shipping import ship_package
from holdfast.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
    output_column: str,
) -> DataFrame:
    """Add the ``min``, ``max`` or ``sum`` of a value over all rows with the same non-null keys.

    A plain window would send an entire group to one task. To avoid skew, groups are salted by
    ``doc_id``, the window runs over the partial aggregates, and the result is joined back on the
    keys and salt.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64("doc_id"), n_salts))
    partial_agg_df = salted_df.groupBy(*keys, "salt").agg(
        agg_func(value).alias(output_column)
    )
    group_agg_df = partial_agg_df.withColumn(
        output_column, agg_func(output_column).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_agg_df, [*keys, "salt"]).drop("salt")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of a graph of (``doc_id``, ``other_id``) edges.

    Each ``doc_id`` gets the smallest id in its component as ``component_id``; that root id has no
    row of its own. In each iteration, every task contracts its local edges, then the large-star
    and small-star operations (Kiveris et al., 2014) redirect edges towards smaller ids. This
    converges in a logarithmic number of iterations.
    """
    ship_package()
    while True:
        edges = materialize(
            edges.select("doc_id", "other_id").filter("doc_id != other_id")
        )
        n_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
        edges = materialize(
            edges.repartition(n_partitions).mapInArrow(_contract_edges, edges.schema)
        )
        if n_partitions == 1 or _is_star_forest(edges):
            return edges.withColumnRenamed("other_id", "component_id")
        edges = _small_star(_large_star(edges))


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges and return the smallest node in each node's component."""
    roots = roots.copy()
    while len(left):
        left, right = roots[left], roots[right]
        left, right = np.sort([left, right], axis=0)[:, left != right]
        np.minimum.at(roots, right, left)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        ids, nodes = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        root_ids = ids[union_components(np.arange(len(ids)), *nodes.reshape(2, -1))]
        yield pa.record_batch(
            {"doc_id": ids[ids != root_ids], "other_id": root_ids[ids != root_ids]}
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other_id", "doc_id"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("doc_id")
    node_stats_df = edges_by_node.agg(
        F.count("*").alias("n_links"), F.min("other_id").alias("least")
    )
    return node_stats_df.filter("least < doc_id and n_links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = with_group_aggregate(
        _symmetrize_edges(edges).toDF("hub", "doc_id"), ["hub"], F.min, "doc_id", "to"
    )
    return neighbours_df.filter("doc_id > hub").select(
        "doc_id", F.least("hub", "to").alias("other_id")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours_df = with_group_aggregate(
        edges.toDF("hub", "doc_id"), ["hub"], F.min, "doc_id", "other_id"
    )
    source_id = F.when(F.col("doc_id") == F.col("other_id"), F.col("hub")).otherwise(
        F.col("doc_id")
    )
    return neighbours_df.select(source_id.alias("doc_id"), "other_id").distinct()
