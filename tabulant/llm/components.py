"""Connected components for graphs of any size, using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tabulant.llm.kernels.forests import find_component_roots
from tabulant.operators.joins import lookup_join
from tabulant.workspace import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized (node, component) table for ``edges`` (left, right) of long node ids.

    Each component is labelled with one of its node ids. In each iteration, every node takes the
    label of its neighbour with the smallest hash, which shrinks the graph by a constant factor
    regardless of its diameter. Once at most ``edges_per_task`` edges remain, a single task
    resolves them with union-find.
    """
    edges = materialize(edges.select("left", "right").distinct())
    label_mappings = []
    while edges.count() > edges_per_task:
        label_mappings.append(
            materialize(_select_leaders(edges, seed=len(label_mappings)))
        )
        for endpoint in ("left", "right"):
            edges = _relabel_nodes(edges, endpoint, label_mappings[-1])
        endpoints = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges = materialize(
            edges.filter(col("left") != col("right")).select(*endpoints).distinct()
        )

    components = materialize(
        edges.coalesce(1).mapInArrow(_local_components, "node long, component long")
    )
    for label_mapping in reversed(label_mappings):
        components = materialize(_relabel_nodes(label_mapping, "component", components))
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    left, right = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("left", "right")
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"),
        least(left, right).alias("leader"),
    )
    return candidates.groupBy("node").agg(
        min_by("leader.node", "leader.hash").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_mapping.toDF(column, "new_name"), column)
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = find_component_roots(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
