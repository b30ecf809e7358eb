"""Connected components of a graph of any size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorgrid.sources.scratch import materialize, materialize_with_metrics

# Approximate maximum number of edges a task holds in memory at once.
BATCH_EDGES = 250_000


def connected_components(
    edges: DataFrame, scope: Sequence[str] = (), batch_edges: int = BATCH_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges ``a, b`` with its ``component``, the lowest node in it.

    Sorting co-locates the edges of a node, and of neighboring tile keys, in one bounded batch. Each
    batch is contracted independently; nodes seen in several batches then link the local components
    into a smaller graph, which is solved recursively. Long chains therefore need few passes, and
    no task has to hold a whole component.
    """
    normalized = edges.selectExpr(
        *scope, "least(a, b) AS node", "greatest(a, b) AS component"
    )
    normalized, metrics = materialize_with_metrics(normalized, edges="count(*)")
    num_batches = math.ceil(metrics["edges"] / batch_edges)
    contract = partial(_contract_edge_batches, batch_edges)
    if num_batches <= 1:
        return materialize(
            normalized.coalesce(1).mapInArrow(contract, normalized.schema)
        )

    partitioned = normalized.repartitionByRange(num_batches, *normalized.columns)
    sorted_edges = partitioned.sortWithinPartitions(*normalized.columns)
    labels = materialize(sorted_edges.mapInArrow(contract, normalized.schema))
    node_key = [*scope, "node"]
    min_labels = labels.groupBy(*node_key).agg(F.expr("min(component) AS a"))
    component_edges = labels.join(min_labels, node_key).where("component != a")
    component_edges = component_edges.selectExpr(
        *scope, "a", "component AS b"
    ).distinct()
    merged = connected_components(
        component_edges, scope, batch_edges
    ).withColumnRenamed("node", "a")
    joined = min_labels.join(merged, [*scope, "a"], "left")
    return materialize(
        joined.selectExpr(*node_key, "coalesce(component, a) AS component")
    )


def _contract_edge_batches(
    batch_edges: int, parts: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in parts:
        if sum(map(len, buffer)) >= batch_edges:
            yield _contract_edges(pa.concat_batches(buffer))
            buffer = []
        buffer.append(batch)
    if buffer:
        yield _contract_edges(pa.concat_batches(buffer))


def _contract_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Convert ``(*scope, a, b)`` edges to ``(*scope, node, lowest node in its component)`` rows."""
    *key_cols, dst_col = edges.schema.names
    dst_nodes = edges.select([*key_cols[:-1], dst_col]).rename_columns(key_cols)
    endpoints = pa.concat_batches([edges.select(key_cols), dst_nodes])
    node_ids = endpoints.to_pandas().groupby(key_cols, dropna=False).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])

    # Union-find: link each root to its lowest adjacent root, then apply path compression.
    root = np.arange(len(nodes))
    pairs = node_ids.reshape(2, -1)
    while (pairs := root[pairs[:, root[pairs[0]] != root[pairs[1]]]]).size:
        np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch(
        [*nodes.columns, nodes[key_cols[-1]].take(root)], schema=edges.schema
    )
