"""Collocations: frequent phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsync.llm.frequent_phrases import frequent_phrases
from trialsync.operators.joins import join_lookup
from trialsync.session import get_shuffle_partitions
from trialsync.storage.workspace import stage

# Number of partial top-k lists merged by one task.
_FAN_IN = 256


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    top: int = 2000,
    **partition_options: int,
) -> DataFrame:
    """Rank each language's ``top`` multi-word phrases by their minimum lift over all splits.

    Splitting a phrase that occurs ``a`` times gives two parts that occur ``l`` and ``r`` times
    among the language's ``n`` words. The ``score`` is the minimum of floor(1000 a n / (l r)) over
    all splits, in exact arithmetic, with ties resolved to the first split. A phrase is excluded if
    a longer frequent phrase containing it has at least ``absorbed_percent`` of its occurrences.

    Returns these columns plus ``lang``, ``phrase`` and ``rank``. Phrases are ranked by score and
    then ``a``, both descending, then by byte order. ``partition_options`` are forwarded to
    :func:`frequent_phrases`, which documents the handling of nulls, long texts, duplicate rows and
    extra columns.
    """
    counts_df = stage(
        frequent_phrases(
            docs, min_count=min_count, max_words=max_words, **partition_options
        )
    )
    n_words = F.size("words")
    candidates_df = counts_df.filter(n_words >= 2).withColumnRenamed("count", "a")

    # One-word extensions suffice: any subsuming phrase contains one that is at least as frequent.
    subphrases = F.explode(
        F.array(*(F.slice("words", start, n_words - 1) for start in (1, 2)))
    )
    extensions_df = candidates_df.filter(n_words > 2).select(
        "lang", subphrases.alias("words"), "a"
    )
    max_counts_df = extensions_df.groupBy("lang", "words").agg(
        F.max("a").alias("extended")
    )
    is_subsumed = (
        _cast_to_decimal("extended") * 100 >= _cast_to_decimal("a") * absorbed_percent
    )
    filtered_df = candidates_df.join(max_counts_df, ["lang", "words"], "left").filter(
        ~is_subsumed.eqNullSafe(True)
    )

    splits_df = filtered_df.withColumn(
        "k", F.explode(F.sequence(F.lit(1), n_words - 1))
    )
    slices = {"l": (1, F.col("k")), "r": (F.col("k") + 1, n_words), "n": (1, 0)}
    for name, (start, length) in slices.items():
        splits_df = splits_df.withColumn("part", F.slice("words", start, length))
        lookup_df = counts_df.filter(n_words == 0 if name == "n" else n_words > 0).toDF(
            "lang", "part", name
        )
        splits_df = join_lookup(splits_df, lookup_df, ["lang", "part"], "inner")
    score = F.call_function(
        "div",
        _cast_to_decimal("a") * _cast_to_decimal("n") * 1000,
        _cast_to_decimal("l") * _cast_to_decimal("r"),
    )
    scored_df = (
        splits_df.groupBy("lang", F.array_join("words", " ").alias("phrase"), "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "n", "weakest.*")
    )
    return _rank_top_phrases(scored_df, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _cast_to_decimal(count: str) -> Column:
    return F.col(count).cast("decimal(17, 0)")


def _rank_top_phrases(scored_df: DataFrame, top: int) -> DataFrame:
    """Rank over progressively fewer hash buckets, so no task sorts all phrases of a language."""
    n_buckets = get_shuffle_partitions(scored_df.sparkSession)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            window.orderBy(F.desc("score"), F.desc("a"), "phrase")
        )
        scored_df = scored_df.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top
        )
        if n_buckets == 1:
            return scored_df
        n_buckets = -(-n_buckets // _FAN_IN)
