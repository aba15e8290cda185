"""Resolve each node's root and depth in parent-child hierarchies of any size.

Both implementations use pointer jumping: each iteration replaces a node's ancestor with that ancestor's
ancestor, so depth d takes about log2(d) iterations. Trees that fit in one task are shuffled once and
resolved in batches with Arrow. Oversized trees use iterative joins to distribute the work across the cluster.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hearthbook.operators.lookup import lookup_join
from hearthbook.operators.oversized import ROWS_PER_TASK, split_by_group_size
from hearthbook.sources.scratch import materialize


class HierarchyColumns(NamedTuple):
    """Column names for the tree ID, the node ID within that tree, and the parent ID."""

    tree: str
    node: str
    parent: str


def resolve_hierarchy(
    nodes: DataFrame,
    hierarchy: HierarchyColumns,
    root_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate nodes and add ``child_count``, ``depth`` and a ``top_<column>`` for each of ``root_cols``.

    The ``top_`` columns come from the root: the first ancestor whose parent is null or missing. A node whose
    parent chain reaches a cycle has no root, so its ``depth`` and ``top_`` columns are null.
    """
    regular_df, oversized_df, row_count = split_by_group_size(
        nodes, [hierarchy.tree], rows_per_task, spread_by=hierarchy.node
    )
    num_batches = (
        math.ceil(row_count / rows_per_task)
        + nodes.sparkSession.sparkContext.defaultParallelism
    )
    resolved_df = _resolve_with_arrow(regular_df, hierarchy, root_cols, num_batches)
    return (
        resolved_df
        if oversized_df is None
        else resolved_df.unionByName(
            _resolve_with_joins(oversized_df, hierarchy, root_cols)
        )
    )


def _resolve_with_arrow(
    nodes: DataFrame,
    hierarchy: HierarchyColumns,
    root_cols: Sequence[str],
    num_batches: int,
) -> DataFrame:
    tree, node, parent = hierarchy

    def resolve_batch(batch: pa.Table) -> pa.Table:
        node_ids = pc.unique(batch[node])
        tree_indices = (
            pc.index_in(batch[tree], pc.unique(batch[tree])).to_numpy().astype(np.int64)
        )
        node_keys, parent_keys = (
            tree_indices * (len(node_ids) + 1)
            + pc.index_in(batch[column], node_ids).fill_null(len(node_ids)).to_numpy()
            for column in (node, parent)
        )
        keys, first_indices = np.unique(node_keys, return_index=True)
        batch, parent_keys = batch.take(first_indices), parent_keys[first_indices]

        ancestor = np.searchsorted(keys, parent_keys).clip(max=len(keys) - 1)
        has_parent = keys[ancestor] == parent_keys
        child_counts = np.bincount(ancestor[has_parent], minlength=len(keys))
        ancestor = np.where(has_parent, ancestor, np.arange(len(keys)))
        depth = has_parent.astype(np.int32)
        for _ in range(len(keys).bit_length()):
            depth = depth + depth[ancestor]
            ancestor = ancestor[ancestor]

        reaches_cycle = has_parent[ancestor]
        roots = batch.select(list(root_cols)).take(
            pa.array(ancestor, mask=reaches_cycle)
        )
        return pa.table(
            [
                *batch.columns,
                pa.array(child_counts),
                pa.array(depth, mask=reaches_cycle),
                *roots.columns,
            ],
            [
                *batch.column_names,
                "child_count",
                "depth",
                *[f"top_{column}" for column in root_cols],
            ],
        )

    added_fields = [
        StructField("child_count", LongType()),
        StructField("depth", IntegerType()),
    ]
    added_fields += [
        StructField(f"top_{column}", nodes.schema[column].dataType)
        for column in root_cols
    ]
    batch_id = F.pmod(F.xxhash64(tree), F.lit(num_batches))
    return nodes.groupBy(batch_id).applyInArrow(
        resolve_batch, StructType([*nodes.schema, *added_fields])
    )


def _resolve_with_joins(
    nodes: DataFrame, hierarchy: HierarchyColumns, root_cols: Sequence[str]
) -> DataFrame:
    tree, node, parent = hierarchy
    nodes = materialize(nodes.dropDuplicates([tree, node]), "nodes")
    child_counts_df = nodes.groupBy(tree, F.col(parent).alias(node)).agg(
        F.count("*").alias("child_count")
    )
    root_values_df = nodes.select(
        tree,
        F.col(node).alias("ancestor"),
        *[F.col(c).alias(f"top_{c}") for c in root_cols],
    )
    resolved_df = lookup_join(
        _find_roots(nodes, hierarchy),
        root_values_df,
        [tree, "ancestor"],
        spread_by=node,
    )
    return (
        nodes.join(child_counts_df, [tree, node], "left")
        .fillna(0, "child_count")
        .join(resolved_df.drop("ancestor"), [tree, node], "left")
        .withColumn("depth", F.col("depth").cast("int"))
    )


def _find_roots(nodes: DataFrame, hierarchy: HierarchyColumns) -> DataFrame:
    """Return the root (``ancestor``) and ``depth`` of every node that has a root."""
    tree, node, parent = hierarchy
    parent_lookup_df = nodes.select(
        tree, F.col(node).alias(parent), F.col(node).alias("found")
    )
    pointers_df = lookup_join(
        nodes, parent_lookup_df, [tree, parent], spread_by=node, how="left"
    ).select(
        tree,
        node,
        F.coalesce("found", node).alias("ancestor"),
        F.isnotnull("found").cast("bigint").alias("depth"),
        F.isnull("found").alias("arrived"),
    )
    prev_unresolved_count = None
    while True:
        pointers_df = materialize(pointers_df, "pointers")
        resolved_df = pointers_df.filter("arrived")
        unresolved_df = pointers_df.filter("NOT arrived")
        unresolved_count = unresolved_df.count()
        # Each iteration resolves at least one node, until only nodes in or below a cycle remain.
        if unresolved_count in (0, prev_unresolved_count):
            return resolved_df.drop("arrived")
        prev_unresolved_count = unresolved_count
        next_pointers_df = pointers_df.toDF(
            tree, "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        joined_df = lookup_join(
            unresolved_df, next_pointers_df, [tree, "ancestor"], spread_by=node
        )
        pointers_df = resolved_df.union(
            joined_df.select(
                tree,
                node,
                "next_ancestor",
                F.col("depth") + F.col("next_depth"),
                "next_arrived",
            )
        )
