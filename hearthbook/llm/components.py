"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.workers import map_batches
from hearthbook.operators.lookup import lookup_join
from hearthbook.sources.scratch import materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``node, component`` for the nodes linked by edges ``a, b``. A component's id is its smallest node.

    Uses randomized contraction: each node merges into its neighbour of lowest random rank, which shrinks any
    graph by a constant factor (Bögeholz, Brand and Todor, 2020). This repeats until at most ``edges_per_task``
    edges remain, which a single task finishes with union-find.
    """
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(normalized.filter("a < b").distinct(), "edges")
    if edges.count() <= edges_per_task:
        return materialize(
            map_batches(
                edges.coalesce(1), _run_local_union_find, "node long, component long"
            ),
            "components",
        )

    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    neighbours = endpoints.select(
        "node", F.explode(F.array("a", "b")).alias("neighbour")
    )
    rank = F.xxhash64("neighbour", F.lit(level))
    merges = materialize(
        neighbours.groupBy("node").agg(F.min_by("neighbour", rank).alias("merged")),
        "merges",
    )
    contracted = lookup_join(edges, merges.toDF("a", "merged_a"), ["a"], spread_by="b")
    contracted = lookup_join(
        contracted,
        merges.toDF("b", "merged_b"),
        ["b"],
        spread_by="a",
        skewed_like=edges,
    )
    contracted_components = connected_components(
        contracted.selectExpr("merged_a AS a", "merged_b AS b"),
        edges_per_task,
        level + 1,
    )

    members = lookup_join(
        merges,
        contracted_components.toDF("merged", "group"),
        ["merged"],
        spread_by="node",
        how="left",
    )
    members = materialize(
        members.select("node", F.coalesce("group", "merged").alias("group")), "members"
    )
    component_ids = materialize(
        members.groupBy("group").agg(F.min("node").alias("component")),
        "component-names",
    )
    return materialize(
        lookup_join(members, component_ids, ["group"], spread_by="node").drop("group"),
        "components",
    )


def _run_local_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Attach the larger of two linked roots to the smaller and compress paths, until no edge joins two trees."""
    pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not pairs:
        return
    nodes, edges = np.unique(np.concatenate(pairs), return_inverse=True)
    roots = np.arange(len(nodes))
    edges = edges.reshape(-1, 2)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield nodes, nodes[roots]
