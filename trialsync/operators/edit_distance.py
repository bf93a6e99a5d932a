"""Exact similarity join for Levenshtein distance up to 2, using blocking to avoid a cross join.

Each edit affects one position in a string, so both sides generate blocking keys by deleting one
span (a gap) per edit. Only strings that share a key are compared. For short strings, each gap is a
single character. That would produce too many keys for long strings, so their gaps are chosen from
a fixed number of segments. When many long strings share a hot key, such as numbered copies of a
title, only that key's gaps are split into finer segments. The number of keys for such a string
therefore grows linearly with its length rather than quadratically.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import repartition_evenly
from trialsync.storage.workspace import materialize

_MAX_SHORT_TEXT_LENGTH = 32
_SEGMENTS = 16
_REFINEMENT_FACTOR = 4
_MAX_TARGETS_PER_SEGMENT_KEY = 100

_BYTES_PER_KEY = 32
_MAX_BROADCAST_BYTES = 32 * 2**20


def find_fuzzy_matches(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Match two single-column string DataFrames, returning (``query``, ``target``, ``distance``).

    Each query matches all targets within one edit, falling back to two edits if there are none.
    When many names are similar, two-edit matches far outnumber one-edit matches but are rarely
    needed.
    """
    queries, targets = (
        materialize(
            repartition_evenly(texts.toDF("text").distinct()).withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        for texts in (queries, targets)
    )
    has_long_targets = not targets.filter(
        F.length("text") > _MAX_SHORT_TEXT_LENGTH
    ).isEmpty()
    matches = materialize(_match_within_distance(1, queries, targets, has_long_targets))
    unmatched = queries.join(
        matches.select(F.col("query").alias("text")), "text", "left_anti"
    )
    return matches.union(
        _match_within_distance(
            2, materialize(repartition_evenly(unmatched)), targets, has_long_targets
        )
    )


def _match_within_distance(
    edits: int, queries: DataFrame, targets: DataFrame, has_long_targets: bool
) -> DataFrame:
    pairs = _short_text_candidates(edits, queries, targets)
    if has_long_targets:
        pairs = pairs.union(_long_text_candidates(edits, queries, targets))
    distance = F.levenshtein("query", "target", edits)
    return pairs.withColumn("distance", distance).filter("distance >= 0").distinct()


def _short_text_candidates(
    edits: int, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    length = F.length("text")
    query_keys = _deletion_keys(
        queries.filter(length <= _MAX_SHORT_TEXT_LENGTH + edits), edits
    )
    target_keys = _deletion_keys(
        targets.filter(length <= _MAX_SHORT_TEXT_LENGTH), edits
    )
    # Measure the size explicitly, as Spark's estimate ignores the rows added by exploding keys.
    size_bytes = (
        query_keys.agg(F.sum(F.octet_length("text") + _BYTES_PER_KEY)).first()[0] or 0
    )
    join_strategy = "broadcast" if size_bytes <= _MAX_BROADCAST_BYTES else "merge"
    return (
        target_keys.toDF("target", "key")
        .join(query_keys.toDF("query", "key").hint(join_strategy), "key")
        .select("query", "target")
    )


def _long_text_candidates(
    edits: int, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Generate candidate id pairs for long strings, then look up the text once per distinct pair."""
    key_matches = (
        query_keys.toDF("query_id", "key").join(
            target_keys.toDF("target_id", "key"), "key"
        )
        for query_keys, target_keys in _selective_keys(edits, queries, targets)
    )
    pairs = reduce(DataFrame.union, key_matches).drop("key").distinct()
    pairs = join_lookup(pairs, queries.toDF("query", "query_id"), ["query_id"], "inner")
    pairs = join_lookup(
        pairs, targets.toDF("target", "target_id"), ["target_id"], "inner"
    )
    return pairs.select("query", "target")


def _selective_keys(
    edits: int, queries: DataFrame, targets: DataFrame
) -> Iterator[list[DataFrame]]:
    """Yield query and target (id, key) DataFrames at each refinement level, excluding hot keys."""
    all_segments = F.lit(list(range(_SEGMENTS))).alias("choices")
    inputs = []
    # In a query, each gap may be one character shorter or longer than the target's segment.
    for texts, length_deltas in ((queries, (-1, 0, 1)), (targets, (0,))):
        variants = [
            F.lit(list(d)).alias("stretches")
            for d in product(length_deltas, repeat=edits)
        ]
        inputs.append(
            texts.withColumn(
                "ways", F.array(*(F.struct(v, all_segments) for v in variants))
            )
        )

    segments = _SEGMENTS
    while True:
        keys = [materialize(_segment_keys(texts, edits, segments)) for texts in inputs]
        key_counts = (
            keys[1].filter(F.col("target_length") > segments).groupBy("key").count()
        )
        hot_keys = materialize(
            key_counts.filter(F.col("count") > _MAX_TARGETS_PER_SEGMENT_KEY)
        )
        yield [
            join_lookup(side, hot_keys, ["key"], "left_anti").select("id", "key")
            for side in keys
        ]
        if hot_keys.isEmpty():
            return
        inputs = [
            repartition_evenly(
                texts.join(
                    _refine_hot_keys(join_lookup(side, hot_keys, ["key"], "left_semi")),
                    "id",
                )
            )
            for texts, side in zip((queries, targets), keys)
        ]
        segments *= _REFINEMENT_FACTOR


def _refine_hot_keys(hot_keys: DataFrame) -> DataFrame:
    def split_segment(segment: Column) -> Column:
        return F.sequence(
            segment * _REFINEMENT_FACTOR, (segment + 1) * _REFINEMENT_FACTOR - 1
        )

    variant = F.struct(
        "stretches", F.flatten(F.transform("gaps", split_segment)).alias("choices")
    )
    return hot_keys.groupBy("id").agg(F.collect_set(variant).alias("ways"))


def _key(gaps: list[tuple[Column, Column]]) -> Column:
    """Hash the text with ``gaps`` removed. Gaps are ascending, zero-based, half-open ranges."""
    substrings, offset = [], F.lit(0)
    for start, end in gaps:
        substrings.append(F.substr("text", offset + 1, start - offset))
        offset = end
    return F.xxhash64(F.concat(*substrings, F.substr("text", offset + 1))).alias("key")


def _deletion_keys(texts: DataFrame, edits: int) -> DataFrame:
    """Generate blocking keys by deleting up to ``edits`` characters from each string.

    Gaps past the end of the string delete nothing, which produces the keys with fewer deletions.
    """
    gaps, min_index = [], F.lit(0)
    for n in range(edits):
        index = F.col(f"at_{n}")
        texts = texts.withColumn(
            f"at_{n}", F.explode(F.sequence(min_index, F.length("text") + n))
        )
        # Deleting a later character in a run of identical characters would duplicate a key.
        starts_run = F.substring("text", index + 1, 1) != F.substring("text", index, 1)
        texts = texts.filter((index == min_index) | starts_run)
        min_index = index + 1
        gaps.append((index, min_index))
    return texts.select("text", _key(gaps))


def _segment_keys(texts: DataFrame, edits: int, segments: int) -> DataFrame:
    """Generate a blocking key for each combination of gaps allowed by the variants in ``ways``.

    Segment boundaries are based on the implied target length: the string's length minus the
    per-gap length deltas in ``stretches``.
    """
    length_deltas = [F.col("stretches")[n] for n in range(edits)]
    texts = (
        texts.select("id", "text", F.inline("ways"))
        .withColumn("target_length", F.length("text") - sum(length_deltas))
        .filter(F.col("target_length") > _MAX_SHORT_TEXT_LENGTH)
    )

    def get_offset(segment: Column) -> Column:
        return (segment.cast("bigint") * F.col("target_length") / segments).cast("int")

    gaps, min_index, shift = [], F.lit(0), F.lit(0)
    for n, delta in enumerate(length_deltas):
        index = F.col(f"at_{n}")
        texts = texts.withColumn(f"at_{n}", F.explode("choices")).filter(
            index >= min_index
        )
        start = get_offset(index) + shift
        min_index, shift = index + 1, shift + delta
        gaps.append((start, get_offset(min_index) + shift))
    gap_indices = F.array(*(f"at_{n}" for n in range(edits))).alias("gaps")
    key = F.xxhash64(_key(gaps), gap_indices, "target_length").alias("key")
    return texts.select("id", key, "stretches", gap_indices, "target_length")
