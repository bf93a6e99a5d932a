"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.session import get_group_rows_per_task
from trialsync.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge to another node with its ``component``.

    ``edges`` must have two columns of the same type. Each iteration hashes the nodes with a new
    seed and contracts every node into the lowest-hashed node in its neighbourhood. This shrinks
    any graph, including long chains, by a constant factor. High-degree nodes do not cause skew,
    as their neighbours are partially aggregated before the shuffle. Once the remaining edges fit
    in a single task, they are resolved with union-find.
    """
    max_edges_per_task = get_group_rows_per_task(edges.sparkSession)
    edges = _normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while edges.count() > max_edges_per_task:
        representatives = materialize(
            _select_representatives(edges, seed=len(contractions))
        )
        for endpoint in ("a", "b"):
            edges = join_lookup(
                edges, representatives.toDF(endpoint, "leader"), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = _normalize_edges(edges)
        contractions.append(representatives)

    labels = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "component").schema
    )
    for representatives in reversed(contractions):
        labelled = join_lookup(
            representatives, labels.toDF("leader", "component"), ["leader"]
        )
        labels = labelled.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    no_self_loops = edges.filter(F.col("a") != F.col("b"))
    ordered = no_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            # Keep the smallest node as the root so labels are deterministic across task retries.
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        labels = {
            "node": list(parents),
            "component": [find_root(node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(ids, node_type) for name, ids in labels.items()}
        )
