"""Compute connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the nearby node with the lowest random priority. The graph shrinks
by a constant factor in expectation regardless of topology, so long chains need only a few more
iterations. Each task contracts a bounded number of edges, and iteration stops once the remaining
edges fit in a single task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.workspace import materialize

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges between nodes ``a`` and ``b``.

    A component's id is its smallest node. Join inputs are materialized so that AQE can split the
    edges of a high-degree node across many tasks.
    """
    parent_maps: list[DataFrame] = []
    while True:
        edges = materialize(edges.select("a", "b"))
        num_partitions = math.ceil(edges.count() / _EDGES_PER_TASK) or 1
        roots = _find_local_roots(
            edges.repartition(num_partitions),
            seed=len(parent_maps) if num_partitions > 1 else None,
        )
        if num_partitions == 1:
            break
        best_parent = F.min(F.struct("priority", "parent"))["parent"]
        parent_maps.append(
            materialize(roots.groupBy("node").agg(best_parent.alias("parent")))
        )
        edges = _contract_edges(edges, parent_maps[-1])

    ancestors = materialize(roots.drop("priority"))
    for parents in reversed(parent_maps):
        ancestors = materialize(_replace_with_parent(parents, "parent", ancestors))
    if parent_maps:
        component_ids = (
            ancestors.groupBy("parent").agg(F.min("node")).toDF("node", "parent")
        )
        ancestors = _replace_with_parent(
            ancestors, "parent", materialize(component_ids)
        )
    return ancestors.select("node", F.col("parent").alias("component"))


def _find_local_roots(edges: DataFrame, seed: int | None) -> DataFrame:
    """Find each node's root per partition, by seeded random priority or, without a seed, node order.

    The helper is nested so that it is pickled by value and executors need not import this package.
    """

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each node to the lowest-priority node connected to it within this partition."""
        if not (batches := list(batches)):
            return
        batch = pa.concat_batches(batches)
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate([batch["a_priority"], batch["b_priority"]])
        sort_order = pc.sort_indices(
            endpoints.dictionary if seed is None else priority
        ).to_numpy()
        a, b = np.split(np.argsort(sort_order)[codes], 2)

        root = np.arange(len(priority))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]

        nodes = endpoints.dictionary.take(sort_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "parent": nodes.take(root),
                "priority": priority[sort_order][root],
            }
        )

    priorities = {
        f"{column}_priority": F.xxhash64(column, F.lit(seed)) for column in ("a", "b")
    }
    node_type = edges.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, parent {node_type}, priority long"
    return edges.withColumns(priorities).mapInArrow(find_roots, schema)


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    contracted = _replace_with_parent(
        _replace_with_parent(edges, "a", parents), "b", parents
    ).where(F.col("a") != F.col("b"))
    return contracted.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _replace_with_parent(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_parent")
    )
    remapped = rows.join(lookup, column, "left").withColumn(
        column, F.coalesce("_parent", column)
    )
    return remapped.drop("_parent")
