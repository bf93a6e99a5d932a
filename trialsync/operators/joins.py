"""Shared many-to-one lookup join for inputs with potentially skewed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it is not in ``existing_names``, ignoring case."""
    existing_names = {name.lower() for name in existing_names}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table with one row per key. Join keys must match in name and type.

    There is no broadcast hint because lookup tables grow with the data; Spark broadcasts one only
    if its measured size allows. Otherwise, adaptive query execution (AQE) splits skewed partitions
    across tasks, but only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. Grouping by the key just before the join breaks the first condition,
    and grouping by it afterwards breaks the second. Also joining on the key's hash satisfies both.
    """
    hash_col = make_unique_name("_key_hash", rows.columns + lookup.columns)
    key_hash = F.xxhash64(*on).alias(hash_col)
    return (
        rows.select("*", key_hash)
        .join(lookup.select("*", key_hash), [hash_col, *on], how)
        .drop(hash_col)
    )
