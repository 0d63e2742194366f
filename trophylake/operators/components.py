"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
converges in few iterations even on long chains and never increases the link count. Between
iterations each task also contracts its own links locally, which avoids most iterations.

A link is a directed edge, stored as a row ``(node, parent)`` with ``parent < node``.
"""

import math
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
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

from trophylake.operators.skew import salted_join, get_rows_per_task
from trophylake.sources.storage import materialize, delete_materialized

# Bounds task memory: a million links per chunk at the default Arrow batch size.
_BATCHES_PER_CHUNK = 100

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_connected_component(
    nodes_df: DataFrame, key: str, edges_df: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node in its component. ``edges_df`` has two columns; edges with nulls are ignored."""
    links = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("parent"),
    )
    previous_links = materialize(links.filter(col("node") != col("parent")).distinct())
    # Larger partitions allow more local contraction, so size them by row count regardless of the session's partitioning.
    num_partitions = max(
        1, math.ceil(previous_links.count() / get_rows_per_task(nodes_df.sparkSession))
    )
    links = _contract_partitions(previous_links, num_partitions)
    delete_materialized(previous_links)
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous_links = links
            links = _contract_partitions(step(links).distinct(), num_partitions)
            delete_materialized(previous_links)
    return nodes_df.join(links.toDF(key, output_col), key, "left").withColumn(
        output_col, coalesce(output_col, key)
    )


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link from its parent to that parent's smallest parent, if it has one."""
    grandparents_df = _get_min_parents(links).withColumnRenamed("node", "parent")
    return salted_join(links, grandparents_df, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and link its other parents to that one."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        salted_join(links, _get_min_parents(links), ["node"])
        .select(child, "lowest")
        .toDF("node", "parent")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = links.select(
        posexplode(array("parent", "node")).alias("as_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("as_child").alias("as_child"), count("*").alias("links")
    )
    return degrees_df.filter((col("as_child") == 1) & (col("links") > 1)).isEmpty()


def _contract_partitions(links: DataFrame, num_partitions: int) -> DataFrame:
    return materialize(
        links.coalesce(num_partitions).mapInArrow(_contract_batches, links.schema)
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node reachable within its chunk of batches."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("node", "parent") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        root = _roots(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(children), nodes.take(root[children])], schema=chunk[0].schema
        )


def _roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    root = np.arange(num_nodes)
    while not np.array_equal(root[endpoints[0]], root[endpoints[1]]):
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
