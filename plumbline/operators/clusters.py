"""Cluster members that are transitively connected by shared values.

Connected components are computed by randomized contraction (Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each iteration replaces every node with the
nearby node that has the smallest hash. This shrinks the graph by a constant factor, so the number
of iterations grows logarithmically with the graph's size rather than with its diameter.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    xxhash64,
)

from plumbline.operators.skew import lookup_join
from plumbline.sources.scratch import materialize, passing_results

# Maximum number of edges a task processes in one in-memory union-find.
EDGES_IN_MEMORY = 1_000_000


def cluster_members(df: DataFrame, member_col: str, keys: Sequence[str]) -> DataFrame:
    """Return each non-null member with its `cluster`, the smallest member in its component.

    Members are linked if they have rows that match on all `keys`; nulls never match. Each member
    gets an edge only to the smallest member with that key, so n members produce n - 1 edges
    instead of all pairs. `df` is read several times and should be materialized.
    """
    df = df.where(isnotnull(member_col))
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(member_col).alias("_hub"), F.max(member_col).alias("_last"))
        .where(col("_hub") != col("_last"))
    )
    edges = lookup_join(df, hubs, keys, "inner").select(member_col, "_hub")
    components = connected_components(edges).toDF(member_col, "cluster")
    members = df.select(member_col).distinct().join(components, member_col, "left")
    return members.withColumn("cluster", coalesce("cluster", member_col))


def connected_components(
    edges: DataFrame, *, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Return each `node` linked to another node, with the smallest node in its `component`.

    `edges` must have two columns of the same type. Each iteration is materialized to truncate the
    lineage, and the intermediate results are deleted once the components are known.
    """
    with passing_results() as retained:
        retained.append(labels := _contract_graph(edges, edges_in_memory))
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["leader"], "inner").select(
        "node", "component"
    )


def _contract_graph(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Return a materialized mapping from each `node` to its component's final `leader`."""
    remaining_edges = _simplify_edges(edges.toDF("a", "b"))
    leader_mappings = []
    for seed in count():
        leaders = materialize(_assign_leaders(remaining_edges, seed, edges_in_memory))
        leader_mappings.append(leaders)
        remaining_edges = _simplify_edges(
            _replace(_replace(remaining_edges, "a", leaders), "b", leaders)
        )
        if remaining_edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        labels = materialize(_replace(leaders, "leader", labels))
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate the undirected edges and materialize the result."""
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.where(col("a") != col("b")).distinct())


def _replace(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined_df = lookup_join(df, leaders.toDF(column, "_leader"), [column])
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _assign_leaders(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Assign each `node` a `leader`: the lowest-hash node reachable from it within any one task.

    The candidates always include the node's neighbors, and extend further as the graph shrinks
    toward the size of one partition. This avoids a long tail of iterations with little progress.
    """
    node_type = edges.schema["a"].dataType.simpleString()

    # Nested functions are pickled by value, so executors don't need this package.
    def union_find(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        hash_order = np.argsort(
            np.concatenate([chunk["hash_a"], chunk["hash_b"]]), kind="stable"
        )
        codes = np.empty(len(endpoints), dtype=np.int64)
        codes[hash_order], nodes = pd.factorize(endpoints[hash_order])
        a, b = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame({"node": nodes, "leader": nodes[root]})

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = []
        for batch in batches:
            pending.append(batch)
            while sum(map(len, pending)) > edges_in_memory:
                combined = pd.concat(pending)
                yield union_find(combined.iloc[:edges_in_memory])
                pending = [combined.iloc[edges_in_memory:]]
        if pending:
            yield union_find(pd.concat(pending))

    hashed_edges = edges.withColumns(
        {f"hash_{end}": xxhash64(lit(seed), end) for end in "ab"}
    )
    candidates = hashed_edges.mapInPandas(
        find_local_leaders, f"node {node_type}, leader {node_type}"
    )
    min_hash_leader = min_by("leader", xxhash64(lit(seed), "leader"))
    return candidates.groupBy("node").agg(min_hash_leader.alias("leader"))
