"""Distributed connected components for graphs of any size.

Each task first computes the components of its own partition, which resolves most of a spatially
partitioned graph. The remaining cross-partition edges form a smaller graph, which is solved by
randomised contraction, following Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). The number of iterations is logarithmic in its size, regardless of its diameter.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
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
    min_by,
    xxhash64,
)

from hourlake.operators.joins import join_aggregate
from hourlake.session import checkpoint, stored

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges a task buffers in memory (about 32 MB).
EDGES_IN_MEMORY = 2_000_000


def with_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, a ``node`` id shared by all rows connected by the edges (``a``, ``b``)."""
    local_components = checkpoint(_find_local_components(edges))
    leaders = local_components.groupBy("node").agg(F.min("component").alias("leader"))
    cross_partition_edges = local_components.join(leaders, "node").select(
        col("component").alias("a"), col("leader").alias("b")
    )
    components = _propagate_components(
        leaders, _contract_and_find_components(cross_partition_edges, seed=0)
    ).toDF(node, "component")
    return rows.join(components, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def _contract_and_find_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each non-isolated ``node``'s ``component``, contracting the graph to fit in memory."""
    edges = stored(edges.where(col("a") != col("b")).distinct())
    if edges.count() <= EDGES_IN_MEMORY:
        return _find_local_components(edges.coalesce(1))

    endpoints = explode(array("a", "b"))
    leaders = checkpoint(
        edges.withColumn("node", endpoints)
        .withColumn("other", endpoints)
        .groupBy("node")
        .agg(min_by("other", xxhash64(lit(seed), "other")).alias("leader"))
    )
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
    contracted_edges = edges.select(
        least("leader_a", "leader_b").alias("a"),
        greatest("leader_a", "leader_b").alias("b"),
    )
    return checkpoint(
        _propagate_components(
            leaders, _contract_and_find_components(contracted_edges, seed + 1)
        )
    )


def _propagate_components(leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each node its leader's component, falling back to the leader's id."""
    joined = join_aggregate(
        leaders, components.withColumnRenamed("node", "leader"), ["leader"]
    )
    return joined.select("node", coalesce("component", "leader").alias("component"))


def _find_local_components(edges: DataFrame) -> DataFrame:
    """Compute connected components within each partition, in chunks that fit in memory."""
    max_edges = EDGES_IN_MEMORY

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            num_edges += batch.num_rows
            if num_edges > max_edges:
                yield _label(np.concatenate(buffer, axis=1))
                buffer, num_edges = [], 0
        if num_edges:
            yield _label(np.concatenate(buffer, axis=1))

    return edges.select("a", "b").mapInArrow(
        label_partition, "node bigint, component bigint"
    )


def _label(edges: np.ndarray) -> pa.RecordBatch:
    """Label connected components using a vectorised union-find.

    Attach each root to its lowest adjacent root and compress paths until no edges remain.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "component": nodes[parent]})
