"""Compute connected components of an edge list iteratively, with bounded task sizes."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from idlewatch.operators.joins import sized_join
from idlewatch.session import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    Component roots have no output row. In each iteration, every task contracts its partition's
    edges to stars, then pointer jumping halves all path lengths. Edges are partitioned by their
    larger endpoint to avoid skew: the root of a huge component is never a shuffle key.
    """
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    edges = materialize(edges.select(*endpoints).where("root < node"))
    n_partitions = max(math.ceil(edges.count() / links_per_task), 1)
    partitioned = edges.repartition(n_partitions, "node", "root")
    while True:
        stars = materialize(
            partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA)
        ).coalesce(n_partitions)
        as_node = stars.select(col("node").alias("id"), col("root").alias("parent"))
        as_root = stars.select(col("root").alias("id"), lit(None).alias("parent"))
        unresolved = materialize(
            as_node.unionByName(as_root)
            .groupBy(col("id").alias("root"))
            .agg(F.min("parent").alias("parent"), count("*").alias("links"))
            .where("parent IS NOT NULL AND links > 1")
            .drop("links")
            .coalesce(n_partitions)
        )
        if unresolved.isEmpty():
            return stars
        with_parents = sized_join(stars, unresolved, ["root"], col("node"), "left")
        compressed = with_parents.select(
            "node", coalesce("parent", "root").alias("root")
        )
        partitioned = compressed.repartition(n_partitions, "node")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    has_parent = parents < np.arange(len(ids))
    yield pa.record_batch({"node": ids[has_parent], "root": ids[parents[has_parent]]})
