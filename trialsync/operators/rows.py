"""DataFrame helpers for deduplication, backfill splitting, repartitioning and expensive columns."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.session import get_shuffle_partitions


def latest(rows: DataFrame, key: Sequence[str], order: Column | str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``order`` value.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    values = F.struct(*(name for name in rows.columns if name not in key))
    # This is a sort-based aggregate. Ids share long prefixes, so sorting by a hash first is faster.
    groups = rows.groupBy(F.xxhash64(*key), *key)
    return groups.agg(F.max_by(values, order).alias("_row")).select(*key, "_row.*")


def split_loads(rows: DataFrame, seq_col: str, n_loads: int) -> list[DataFrame]:
    """Split a backfill into consecutive sequence number ranges that allow predicate pushdown.

    Every row belongs to exactly one load. Merging loads one at a time limits the work lost if the
    job is interrupted.
    """
    if n_loads < 1:
        raise ValueError("loads must be at least 1")
    if n_loads == 1:
        return [rows]
    min_seq, max_seq = rows.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        return [rows]
    bounds = [
        min_seq + (max_seq - min_seq + 1) * i // n_loads for i in range(n_loads + 1)
    ]
    return [
        rows.filter(F.col(seq_col).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]


def repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition rows round-robin across the configured number of shuffle partitions.

    Spark sizes partitions by bytes, which gives too few tasks for small but expensive rows.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    When Catalyst pushes a filter below a projection, it inlines the projected expression at every
    reference. The generator used here acts as a barrier to that pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))
