"""Connected components of many graphs at once."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shotwise.operators.kernels import Arrays, map_groups
from shotwise.operators.skew import join_lookup, transform_by_group_size
from shotwise.session import (
    GROUP_ROWS,
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)


def _local_components(edges: Arrays) -> Arrays:
    nodes, endpoints = np.unique(
        np.stack([edges["a"], edges["b"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return {"node": nodes, "component": nodes[root]}


def _components_by_contraction(
    edges: DataFrame, keys: Sequence[str], level: int
) -> DataFrame:
    """Contract nodes that share a minimum-hash neighbour, shrinking the graph by a constant factor per level."""
    incident_edges = edges.selectExpr(*keys, "a", "b", "explode(array(a, b)) AS node")
    min_endpoint = f"least(struct(xxhash64(a, {level}) AS lot, a AS id), struct(xxhash64(b, {level}) AS lot, b AS id))"
    parents = materialize(
        incident_edges.groupBy(*keys, "node").agg(
            expr(f"min({min_endpoint}).id AS parent")
        )
    )
    joined = edges
    for endpoint in "ab":
        joined = join_lookup(
            joined,
            parents.selectExpr(
                *keys, f"node AS {endpoint}", f"parent AS {endpoint}_parent"
            ),
            [*keys, endpoint],
        )
    contracted = joined.selectExpr(
        *keys, "least(a_parent, b_parent) AS a", "greatest(a_parent, b_parent) AS b"
    )
    parent_components = connected_components(
        materialize_as_parquet(contracted.distinct()), keys, level + 1
    ).withColumnRenamed("node", "parent")
    node_roots = materialize(
        join_lookup(parents, parent_components, [*keys, "parent"], "left").selectExpr(
            *keys, "node", "nvl(component, parent) AS root"
        )
    )
    component_ids = node_roots.groupBy(*keys, "root").agg(
        F.min("node").alias("component")
    )
    return join_lookup(node_roots, component_ids, [*keys, "root"]).drop("root")


def connected_components(
    edges: DataFrame, keys: Sequence[str], level: int = 0
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in it.

    Edges connect ``a`` to ``b``, and self-loops are dropped. Each group of ``keys`` is a separate graph.
    Large graphs are contracted until they fit in a single task.
    """
    edges, (n_edges,) = materialize_with_metrics(
        edges.filter("a != b").select(*keys, "a", "b"), count("*")
    )
    limit = GROUP_ROWS.of(edges)
    find_local_components = partial(
        map_groups,
        keys=keys,
        kernel=_local_components,
        schema="node bigint, component bigint",
    )
    if n_edges <= limit:
        return find_local_components(edges)
    return transform_by_group_size(
        edges,
        keys,
        limit,
        find_local_components,
        partial(_components_by_contraction, keys=keys, level=level),
    )
