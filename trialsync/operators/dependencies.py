"""Schedule work in waves so that items sharing a key are processed in order.

Each item is identified by its ``position``, an integer or string that defines a total order.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.operators.running import GroupOrder, last_non_null
from trialsync.session import get_group_rows_per_task
from trialsync.storage.workspace import materialize, stage


def assign_waves(item_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``predecessors`` and ``wave`` of each item that has dependencies.

    Items without predecessors are omitted and belong to wave 1.

    ``item_keys`` has one row per item and key. An item depends on the immediately preceding item
    for each of its keys, so a key with n items produces n - 1 edges rather than all pairs. Its
    wave is the maximum wave of its predecessors plus one, which gives the fewest waves that
    preserve the order.
    """
    order = GroupOrder.of(item_keys, key, "position")
    previous = last_non_null(F.col("position")).exclusive()
    linked = order.scan(
        item_keys.select(*key, "position").distinct(), predecessor=previous
    )
    links = materialize(linked.select("position", "predecessor").dropna().distinct())
    waves = _longest_paths(links).select("position", (F.col("steps") + 1).alias("wave"))
    predecessors = F.collect_list("predecessor").alias("predecessors")
    return links.groupBy("position").agg(predecessors).join(waves, "position")


def _longest_paths(links: DataFrame) -> DataFrame:
    """Compute the longest path length (``steps``) to each item using policy iteration.

    Links are range-partitioned by position into blocks of bounded size. Using the current length
    estimates, each task selects every item's best path back to an ``entry`` into its block.
    Pointer jumping then computes path lengths across blocks in a logarithmic number of joins. The
    iteration count therefore depends on how often the selected paths improve, not on chain length.
    Sort-merge joins are used because a broadcast would send all paths through the driver each time.
    """
    n_blocks = math.ceil(links.count() / get_group_rows_per_task(links.sparkSession))
    position_type = links.schema["position"].dataType.simpleString()

    def select_best_paths(blocks: DataFrame) -> DataFrame:
        schema = f"position {position_type}, entry {position_type}, steps int"
        return blocks.groupBy("block").applyInArrow(_longest_paths_in_block, schema)

    if n_blocks <= 1:
        return select_best_paths(
            links.withColumns({"block": F.lit(0), "known": F.lit(0)})
        )
    partitioned = links.repartitionByRange(n_blocks, "position")
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    estimates = blocks.withColumn("known", F.lit(0))
    total = None
    while True:
        paths = _resolve_paths_to_roots(select_best_paths(estimates))
        previous_total, (total,) = total, paths.agg(F.sum("steps")).first()
        if total == previous_total:
            return paths
        # A checkpoint retains its size estimate, which every pointer jump squares. Staging to a
        # table resets it to the actual size, so the planner never multiplies million-digit numbers.
        lengths = stage(paths.select("position", "steps").toDF("predecessor", "known"))
        estimates = join_lookup(blocks, lengths.hint("merge"), ["predecessor"]).fillna(
            {"known": 0}
        )


def _longest_paths_in_block(links: pa.Table) -> pa.Table:
    best_paths = {}
    columns = (
        links.sort_by("position").select(["position", "predecessor", "known"]).columns
    )
    for position, predecessor, known_length in zip(
        *(column.to_pylist() for column in columns)
    ):
        length, entry, steps = best_paths.get(
            predecessor, (known_length, predecessor, 0)
        )
        # Break ties by the latest entry, whose length estimate has the most room to grow.
        path = (length + 1, entry, steps + 1)
        best_paths[position] = max(path, best_paths.get(position, path))
    _, entries, steps = zip(*best_paths.values())
    dtype = links["position"].type
    arrays = (
        pa.array(list(best_paths), dtype),
        pa.array(entries, dtype),
        pa.array(steps, pa.int32()),
    )
    return pa.table(list(arrays), ["position", "entry", "steps"])


def _resolve_paths_to_roots(paths: DataFrame) -> DataFrame:
    paths = materialize(paths)
    while not paths.dropna(subset="entry").isEmpty():
        upstream_paths = paths.toDF("entry", "earlier_entry", "earlier_steps")
        joined = join_lookup(paths, upstream_paths.hint("merge"), ["entry"])
        steps = F.col("steps") + F.zeroifnull("earlier_steps")
        paths = materialize(
            joined.select("position", "earlier_entry", steps).toDF(*paths.columns)
        )
    return paths
