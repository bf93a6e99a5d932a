"""List ranking: compute each node's position in linked lists of any length."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.session import get_group_rows_per_task
from trialsync.storage.workspace import materialize


def rank_chains(nodes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from a head, each with its 1-based ``position``.

    ``nodes`` has a unique ``node``, a ``next_node`` in the same group or null, and ``is_head`` set
    for at most one node per group. Traversal stops before revisiting a node. Groups within the
    per-task row limit are traversed in a single task; larger ones are ranked by pointer jumping.
    """
    nodes = materialize(nodes)
    max_rows = get_group_rows_per_task(nodes.sparkSession)
    large_groups = (
        nodes.groupBy(*group_keys)
        .count()
        .filter(F.col("count") > max_rows)
        .select(*group_keys)
    )
    if large_groups.isEmpty():
        return _rank_locally(nodes, group_keys)
    small_chains = _rank_locally(
        join_lookup(nodes, large_groups, group_keys, "left_anti"), group_keys
    )
    return small_chains.unionByName(
        _rank_by_pointer_jumping(
            materialize(join_lookup(nodes, large_groups, group_keys, "left_semi"))
        )
    )


def _rank_locally(nodes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    members = F.collect_list(
        F.struct(*(name for name in nodes.columns if name not in group_keys))
    )
    head = F.max(F.when(F.col("is_head"), F.col("node")))
    traverse_udf = F.arrow_udf(_traversal_orders, "array<int>")
    traversal_order = traverse_udf(
        "head", F.col("members.node"), F.col("members.next_node")
    )
    return (
        nodes.groupBy(*group_keys)
        .agg(members.alias("members"), head.alias("head"))
        .withColumn("visits", traversal_order)
        .select(
            *group_keys,
            F.posexplode(F.transform("visits", lambda i: F.get("members", i)))
        )
        .select(
            *group_keys, "col.*", (F.col("pos") + 1).cast("bigint").alias("position")
        )
    )


def _traversal_orders(heads: pa.Array, nodes: pa.Array, links: pa.Array) -> pa.Array:
    orders = []
    for node, members, next_nodes in zip(
        heads.to_pylist(), nodes.to_pylist(), links.to_pylist()
    ):
        unvisited = {member: index for index, member in enumerate(members)}
        order = []
        while node in unvisited:
            order.append(unvisited.pop(node))
            node = next_nodes[order[-1]]
        orders.append(order)
    return pa.array(orders, pa.list_(pa.int32()))


def _rank_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Double the ranked prefix and link stride each iteration until every chain is fully ranked."""
    ranked = nodes.filter("is_head").select(
        "node", F.lit(1).cast("bigint").alias("position")
    )
    links = nodes.filter(F.col("next_node").isNotNull()).select("node", "next_node")
    stride = 1
    while True:
        successors = ranked.join(links, "node").select(
            "next_node", F.col("position") + stride
        )
        min_positions = (
            ranked.union(successors)
            .groupBy("node")
            .agg(F.min("position").alias("position"))
        )
        ranked = materialize(min_positions)
        stride *= 2
        if ranked.filter(F.col("position") == stride).isEmpty():
            return nodes.join(ranked, "node")
        first_hop = links.toDF("node", "via")
        second_hop = links.toDF("via", "next_node")
        links = materialize(
            join_lookup(first_hop, second_hop, ["via"], "inner").select(
                "node", "next_node"
            )
        )
