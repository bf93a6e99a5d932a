"""Detect evaluation benchmark passages in a corpus so they can be excluded from training data."""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import distinct_pairs, concat_ranges, run_offsets, to_lists
from trialsync.llm.sharing import share
from trialsync.llm.texts import (
    Words,
    apply_to_text,
    filter_by_annotation,
    sanitize_utf8,
)
from trialsync.llm.wu_manber import WuManber
from trialsync.operators.joins import join_lookup, make_unique_name
from trialsync.storage.workspace import stage

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_TYPE = "array<struct<start:long, end:long>>"
_FINDINGS_SCHEMA = f"n_words:long, spans:{_SPANS_TYPE}, item_ids:array<string>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Annotate each ``text`` with the word spans that match an n-gram from a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. Every n-gram of ``window`` words in an
    item is a search pattern, and shorter items are matched in full.

    Adds these columns, replacing existing columns with the same names:

    - ``n_words`` and ``n_hit``: the total and matched word counts
    - ``spans``: runs of matched words as 0-based word indices, with ``end`` exclusive
    - ``item_ids``: the distinct IDs of matched items, as sorted strings
    - ``contaminated``: whether there is any match

    Each row is searched in full and independently, so duplicate rows get identical results and
    empty input produces empty output. Null or empty text has no words. Items without words match
    nothing, and items with a null ID contribute to ``spans`` but not to ``item_ids``.

    The benchmark's size is computed eagerly, and it is broadcast in chunks of about
    ``bytes_per_pass`` bytes of text. A single chunk needs no shuffle. Each additional chunk costs
    another scan; only its matches are materialized and then joined back on a digest of the text.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8()
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_passes = math.ceil(total_bytes / bytes_per_pass)

    def search_chunk(chunk_idx: int) -> Column:
        chunk = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_passes) == chunk_idx
        ).toArrow()
        index = share(docs.sparkSession, _build_index(chunk, window))
        return apply_to_text(partial(_search_texts, index), _FINDINGS_SCHEMA)

    matches = search_chunk(0)
    annotated_df = docs.withColumns(
        {name: matches[name] for name in ("n_words", "spans", "item_ids")}
    )
    if n_passes > 1:
        annotated_df = _merge_pass_matches(
            annotated_df,
            [_collect_pass_matches(docs, search_chunk(i)) for i in range(1, n_passes)],
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return annotated_df.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": F.size("spans") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_benchmark_passages`, leaving all columns unchanged."""
    annotate = partial(find_benchmark_passages, benchmark=benchmark, window=window)
    return filter_by_annotation(docs, annotate, ~F.col("contaminated"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def _collect_pass_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Materialize one pass's results, keyed by digest, for texts with at least one match."""
    results_df = docs.select(_text_digest().alias("digest"), matches.alias("found"))
    return stage(results_df.filter("size(found.spans) > 0").distinct())


def _merge_pass_matches(
    annotated_df: DataFrame, pass_dfs: list[DataFrame]
) -> DataFrame:
    """Merge the matches from additional passes into each row's ``spans`` and ``item_ids``."""
    join_key, matches_col = (
        make_unique_name(name, annotated_df.columns) for name in ("digest", "further")
    )
    matches_df = (
        reduce(DataFrame.union, pass_dfs).groupBy("digest").agg(F.collect_list("found"))
    )
    joined_df = join_lookup(
        annotated_df.withColumn(join_key, _text_digest()),
        matches_df.toDF(join_key, matches_col),
        [join_key],
    )
    spans, item_ids = (
        F.coalesce(F.concat(name, F.flatten(F.col(matches_col)[name])), name)
        for name in ("spans", "item_ids")
    )
    return joined_df.withColumns(
        {"spans": _merge_spans(spans), "item_ids": item_ids}
    ).drop(join_key, matches_col)


def _build_index(items: pa.Table, window: int) -> tuple[list[WuManber], pa.Array]:
    """Build one matcher per pattern length, so short items do not limit longer patterns' shifts."""
    words = Words.split(items["text"], _SEPARATORS)
    word_counts = words.counts()
    pattern_lengths = np.minimum(word_counts, window)
    matchers = []
    for length in np.unique(pattern_lengths[pattern_lengths > 0]).tolist():
        mask = pattern_lengths == length
        starts = concat_ranges(words.bounds[:-1][mask], word_counts[mask] - length + 1)
        matchers.append(WuManber(words, starts, length))
    return matchers, items["item_id"].combine_chunks()


def _search_texts(index: Broadcast, texts: pa.Array) -> dict:
    matchers, item_ids = index.value
    words = Words.split(texts, _SEPARATORS)
    hashes = words.hashes()
    is_hit = np.zeros(len(words), bool)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for matcher in matchers:
        starts, source_ids = matcher.find(words, hashes)
        for offset in range(matcher.length):
            is_hit[starts + offset] = True
        text_idx, source_ids = distinct_pairs(words.text_of(starts), source_ids)
        item_idx, counts = matcher.sources(source_ids)
        text_item_pairs.append(np.stack([np.repeat(text_idx, counts), item_idx]))
    text_idx, item_idx = distinct_pairs(*np.hstack(text_item_pairs))
    return {
        "n_words": words.counts(),
        "spans": _hits_to_spans(words, np.flatnonzero(is_hit)),
        "item_ids": to_lists(
            item_ids.take(item_idx), np.searchsorted(text_idx, range(len(texts) + 1))
        ),
    }


def _hits_to_spans(words: Words, hits: np.ndarray) -> pa.ListArray:
    text_idx = words.text_of(hits)
    run_bounds = run_offsets(text_idx, hits - np.arange(len(hits)))
    run_starts = run_bounds[:-1]
    starts = hits[run_starts] - words.bounds[text_idx[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_bounds)], ["start", "end"]
    )
    return to_lists(spans, np.searchsorted(hits[run_starts], words.bounds))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def add_span(acc: Column, span: Column) -> Column:
        last_span = F.try_element_at(acc, F.lit(-1))
        extended_span = last_span.withField(
            "end", F.greatest(last_span["end"], span["end"])
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["start"] <= last_span["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS_TYPE), add_span)
