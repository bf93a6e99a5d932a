"""Skew-tolerant row numbers, running aggregates and lag/lead values.

A standard window processes each group in a single task. This module samples the input to detect
oversized groups and choose split points on their order column. The window then runs per block
between two split points, and one partial aggregate per block carries the running value into
subsequent blocks. Sampling only affects partitioning: the results are exact. Groups that are not
split cost the same as a standard window.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trialsync.session import get_group_rows_per_task, get_shuffle_partitions
from trialsync.storage.workspace import materialize

# Number of sampled rows per block. The sample size is capped per shuffle partition, so on very
# large inputs blocks grow to at most a quarter of an evenly filled partition.
_SAMPLES_PER_BLOCK = 16
_SAMPLES_PER_PARTITION = 64
_MAX_SAMPLES = 500_000


@dataclass(frozen=True)
class Running:
    """An associative aggregate over the rows of a group up to the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    summarise: Callable[[Column, Column, bool], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    descending: bool = False

    def exclusive(self) -> "Running":
        """Return a copy of this aggregate that excludes the current row."""
        return replace(self, inclusive=False)

    def backwards(self) -> "Running":
        """Return a copy of this aggregate that runs in descending order."""
        return replace(self, descending=True)

    def window(self, group_cols: Sequence[str], order: str) -> WindowSpec:
        """Build the window specification for this aggregate."""
        spec = Window.partitionBy(*group_cols).orderBy(
            F.desc(order) if self.descending else order
        )
        return spec.rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)


def running_sum(value: Column) -> Running:
    """Return a cumulative sum, which is 0 for an empty window frame."""
    return Running(
        value,
        aggregate=F.sum,
        summarise=lambda value, _order, _descending: F.sum(value),
        combine=lambda prefix, local: F.zeroifnull(prefix) + F.zeroifnull(local),
    )


def running_count() -> Running:
    """Return the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Running:
    """Return a cumulative maximum."""
    return Running(
        value,
        aggregate=F.max,
        summarise=lambda value, _order, _descending: F.max(value),
        combine=F.greatest,
    )


def running_min(value: Column) -> Running:
    """Return a cumulative minimum."""
    return Running(
        value,
        aggregate=F.min,
        summarise=lambda value, _order, _descending: F.min(value),
        combine=F.least,
    )


def last_non_null(value: Column) -> Running:
    """Return the last non-null value. Acts as lag if exclusive, or lead if also run backwards."""

    def summarise(value: Column, order: Column, descending: bool) -> Column:
        return (F.min_by if descending else F.max_by)(
            value, F.when(value.isNotNull(), order)
        )

    return Running(
        value,
        aggregate=lambda value: F.last(value, ignorenulls=True),
        summarise=summarise,
        combine=lambda prefix, local: F.coalesce(local, prefix),
    )


@dataclass(frozen=True)
class GroupOrder:
    """A sort order within groups, with split points for oversized groups.

    The order column must hold non-null integers or strings that are unique within a group.
    """

    group: tuple[str, ...]
    order: str
    cuts: tuple[tuple[int, int | str], ...]

    @classmethod
    def of(cls, df: DataFrame, group_cols: Sequence[str], order: str) -> "GroupOrder":
        """Compute split points from a count and a bounded sample of the group and order columns.

        ``df`` may be any inexpensive DataFrame with the same distribution as those to be scanned.
        """
        spark, row_count = df.sparkSession, df.count()
        rows_per_task = get_group_rows_per_task(spark)
        if row_count <= rows_per_task:
            return cls(tuple(group_cols), order, ())
        step = _SAMPLES_PER_BLOCK
        sample_size = min(
            _SAMPLES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SAMPLES
        )
        fraction = min(step / rows_per_task, sample_size / row_count, 1.0)
        sample = (
            df.select(F.xxhash64(*group_cols), order).sample(fraction, seed=0).collect()
        )
        sampled_groups = groupby(sorted(set(map(tuple, sample))), key=itemgetter(0))
        splits = [
            split for _, points in sampled_groups for split in list(points)[step::step]
        ]
        return cls(tuple(group_cols), order, tuple(splits))

    def by(self, order: str) -> "GroupOrder":
        """Return a copy with the same split points and a different order column name."""
        return replace(self, order=order)

    def hold(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if :meth:`scan` would read it twice."""
        return materialize(df) if self.cuts else df

    def scan(self, df: DataFrame, **aggs: Running) -> DataFrame:
        """Add one column for each running aggregate."""
        input_cols = df.columns
        partition_cols = list(self.group)
        prefixes = dict.fromkeys(aggs, F.lit(None))
        if self.cuts:
            df = df.withColumn("_block", self._block(df))
            # Safe to broadcast: one row per block, and the sample size caps the block count.
            df = df.join(F.broadcast(self._carries(df, aggs)), "_block", "left")
            partition_cols.append("_block")
            prefixes = {name: F.col(f"_carried_{name}") for name in aggs}
        result_cols = []
        for name, agg in aggs.items():
            local = agg.aggregate(agg.value).over(
                agg.window(partition_cols, self.order)
            )
            result_cols.append(agg.combine(prefixes[name], local).alias(name))
        return df.select(*input_cols, *result_cols)

    def _block(self, df: DataFrame) -> Column:
        """Return the block key (group, split count up to the row), or null for unsplit groups."""
        order_type = df.schema[self.order].dataType.simpleString()
        splits = F.from_json(
            F.lit(
                json.dumps(
                    [{"group": group, "order": order} for group, order in self.cuts]
                )
            ),
            f"array<struct<group: bigint, order: {order_type}>>",
        )
        group_hash = F.xxhash64(*self.group)
        sort_key = F.struct(group_hash.alias("group"), F.col(self.order).alias("order"))
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]

        def bisect(index: Column, step: Column) -> Column:
            probe = index + step
            return F.when(F.try_element_at(splits, probe) <= sort_key, probe).otherwise(
                index
            )

        block_index = F.aggregate(F.lit(steps), F.lit(0), bisect)
        is_split = group_hash.isin(*{group for group, _ in self.cuts})
        return F.when(is_split, F.struct(*self.group, block_index.alias("_number")))

    def _carries(self, df: DataFrame, aggs: dict[str, Running]) -> DataFrame:
        """Compute each block's prefix aggregates over the preceding blocks in its group."""
        order = F.col(self.order)
        partial_aggs = (
            df.filter(F.col("_block").isNotNull())
            .groupBy(*self.group, "_block")
            .agg(
                *(
                    a.summarise(a.value, order, a.descending).alias(n)
                    for n, a in aggs.items()
                )
            )
        )
        prefix_cols = []
        for name, agg in aggs.items():
            preceding = agg.exclusive().window(self.group, "_block")
            prefix_cols.append(
                agg.aggregate(F.col(name)).over(preceding).alias(f"_carried_{name}")
            )
        return partial_aggs.select("_block", *prefix_cols)
