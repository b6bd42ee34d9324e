"""Connected components by iterative contraction, for graphs of any size and shape.

Each pass range-partitions the edges by node. Each task contracts its local components into their smallest
node. When tasks assign a node to different components, those components are linked by new edges, which
form the much smaller graph for the next pass. With pseudorandom node ids, each pass removes a constant
fraction of the nodes, so even a long chain needs only O(log n) passes.
Once the remaining edges fit in one chunk, they are merged in a single task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    sha2,
    sort_array,
    substring,
    to_json,
    unhex,
)

from lendscope.functions.columns import ColumnOrName
from lendscope.operators.joins import join_lookup
from lendscope.sources.scratch import materialize

# A task merges at most this many edges at a time, which bounds memory use regardless of partition size.
EDGES_PER_CHUNK = 2_000_000

_Batches = Iterator[pa.RecordBatch]


def node_id(*columns: ColumnOrName) -> Column:
    """Hash the columns into a compact, pseudorandom id. At 128 bits, the collision risk is negligible."""
    return unhex(substring(sha2(to_json(array(*columns)), 256), 1, 32))


def edges_by_shared_key(memberships: DataFrame) -> DataFrame:
    """Connect nodes that share a ``key``, with an edge from each ``node`` to the smallest node for that key."""
    key_bounds = memberships.groupBy("key").agg(
        F.min("node").alias("dst"), F.max("node").alias("largest")
    )
    shared_keys = materialize(
        key_bounds.filter("dst != largest").drop("largest"), "shared-keys"
    )
    return join_lookup(
        memberships, shared_keys, ["key"], spread_by=["node"]
    ).selectExpr("node AS src", "dst")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` in the (``src``, ``dst``) edges with its ``component``, identified by its smallest node.

    Nodes with no edge to another node are omitted.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    merge = _make_partition_merger(edges_per_chunk)
    schema = f"node {node_type}, component {node_type}"
    edges = edges.select("src", "dst").filter("src != dst")
    levels = []
    while edges.count() > edges_per_chunk:
        # Range-partition on both endpoints to keep low-degree nodes in one task and split high-degree ones.
        merged = (
            edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
            .distinct()
            .repartitionByRange("src", "dst")
            .sortWithinPartitions("src", "dst")
            .mapInArrow(merge, schema)
        )
        # The collected set is bounded: a node gets at most one component per chunk.
        candidates = merged.groupBy("node").agg(
            sort_array(collect_set("component")).alias("choices")
        )
        level = materialize(
            candidates.selectExpr(
                "node",
                "choices[0] AS component",
                "slice(choices, 2, size(choices)) AS tied",
            ),
            "components",
        )
        levels.append(level.drop("tied"))
        edges = level.selectExpr("explode(tied) AS src", "component AS dst")

    components = materialize(
        edges.repartition(1).mapInArrow(merge, schema), "components"
    )
    for level in reversed(levels):
        final_labels = components.toDF("component", "final")
        relabelled = join_lookup(
            level, final_labels, ["component"], spread_by=["node"], how="left"
        )
        components = materialize(
            relabelled.selectExpr("node", "coalesce(final, component) AS component"),
            "components",
        )
    return components


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to rows that are unique by ``node``. An isolated node is its own component."""
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _make_partition_merger(edges_per_chunk: int) -> Callable[[_Batches], _Batches]:
    """Build the per-partition merge function. Closures are pickled by value, so executors need only NumPy and Arrow."""

    def merge(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("src", "dst") for batch in batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary.sort()
        rank = pc.index_in(endpoints.dictionary, nodes).to_numpy()
        left, right = rank[endpoints.indices.to_numpy()].reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        return pa.record_batch({"node": nodes, "component": nodes.take(parent)})

    def merge_chunks(batches: _Batches) -> _Batches:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_per_chunk:
                yield merge(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield merge(chunk)

    return merge_chunks
