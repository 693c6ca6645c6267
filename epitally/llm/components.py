"""Connected components using aggregations and joins, without collecting any component."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.frames import (
    Materializer,
    chunk_by_size,
    map_batches,
    aggregate_per_key,
)

MAX_EDGES_PER_BATCH = 500_000


def find_connected_components(
    input_edges: DataFrame,
    materialize: Materializer,
    batch_size: int = MAX_EDGES_PER_BATCH,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` must be materialized and have two columns of the same orderable type. Tasks
    first contract batches of ``batch_size`` edges into star graphs. In each iteration, every node
    then takes its smallest neighbour as parent and shortcuts to its grandparent, while its other
    edges are rewired to their endpoints' parents (based on Liu and Tarjan, 2019). This shrinks long
    paths geometrically.
    """

    def contract_edges(batches):
        return (
            _build_star_edges(pa.concat_batches(chunk))
            for chunk in chunk_by_size(batches, batch_size)
        )

    _, node_type = input_edges.dtypes[0]
    input_edges = input_edges.coalesce(input_edges.count() // batch_size + 1)
    edges = materialize(
        map_batches(input_edges, f"node {node_type}, root {node_type}", contract_edges)
    )
    while True:
        edges = edges.where(F.col("node") != F.col("root"))
        parents = aggregate_per_key(edges, ["node"], F.min("root").alias("parent"))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        endpoints = _orient_edge(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
        )
        is_changed = ~is_parent_edge | F.col("above").isNotNull()
        updated_edges = materialize(
            joined.select(*endpoints, is_changed.alias("moved")).distinct()
        )
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges


def _orient_edge(src, dst):
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")


def _build_star_edges(edges: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Link each non-root node to the smallest node in its component, using only this batch."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    src, dst = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes.take(non_roots), nodes.take(roots[non_roots])
