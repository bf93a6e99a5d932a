"""Group rare spellings under the frequent words that are one edit away.

The vocabulary is too large for one sorted list, so it is partitioned by a blocking key. If two
words are one edit apart, the shorter has m characters, and they first differ between positions
``low`` and ``high``, then they share their first ``low`` and last m - ``high`` characters. This
prefix and suffix form the blocking key, and every matching pair belongs to exactly one block. The
ranges start as the two halves of a word and are bisected again wherever a block is oversized. Each
block is then sorted and scanned as described in :mod:`trialsync.llm.sorted_scan`. Tasks return a
neighbour count and the best neighbour per word, never the pairs themselves.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import run_offsets
from trialsync.llm.sorted_scan import SortedLists
from trialsync.operators.joins import join_lookup
from trialsync.session import get_shuffle_partitions
from trialsync.storage.workspace import stage

# Regex character class for the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"

# A scan's tables are as wide as its longest string, so ranges wider than this are also bisected.
_MAX_RANGE_SIZE = 64
_ROWS_PER_SCAN = 30_000


def group_spelling_variants(
    docs: DataFrame,
    *,
    letters: str = LATIN_LETTERS,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    block_words: int = 4096,
) -> DataFrame:
    """Map each word in the corpus to its more frequent spelling, if it has one.

    Words are runs of ``letters``, with A-Z lowercased, that have at least ``min_length`` code
    points and ``min_count`` occurrences (``n``). Two words are neighbours if they differ by one
    inserted, deleted or substituted code point. A word's ``form`` is its most frequent neighbour,
    with ties going to the first in sort order, provided that its count (``form_n``) is at least
    ``ratio`` times ``n``; otherwise both are null. ``root`` is the canonical spelling reached by
    following forms transitively. Returns these columns with ``word`` and ``n_near``, the number of
    neighbours.

    Only ``text`` is read, without truncation. Null and empty texts have no words, duplicate rows
    are each counted, and empty input gives empty output. ``block_words`` does not affect results.
    """
    if ratio < 2 or min_length < 1:
        raise ValueError("ratio must be at least 2, and min_length at least 1")
    words = stage(
        _build_vocabulary(docs, f"{letters}{{{min_length},}}+").filter(
            F.col("n") >= min_count
        )
    )
    best_neighbour = F.min(
        F.struct((-F.col("near_n")).alias("rarity"), "near_word", "near_n")
    )
    neighbours = (
        _blocks(words, min_length, block_words)
        .repartition(get_shuffle_partitions(docs.sparkSession), "block")
        .sortWithinPartitions("block", "middle")
        .mapInArrow(
            _scan_blocks, "word string, n_near long, near_word string, near_n long"
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbour.alias("best"))
    )
    form = F.when(F.col("best.near_n") >= ratio * F.col("n"), F.col("best"))
    forms = words.join(neighbours, "word", "left").select(
        "word",
        form["near_word"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["near_n"].alias("form_n"),
    )
    forms = stage(forms)
    resolved_df = forms.join(
        _resolve_canonical_forms(forms.select("word", "form").dropna()), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _build_vocabulary(docs: DataFrame, pattern: str) -> DataFrame:
    matches = F.regexp_extract_all(F.col("text").cast("string"), F.lit(pattern), 0)
    # Lowercasing each distinct match is much cheaper than lowercasing the full texts.
    spellings = docs.select(F.explode(matches).alias("run")).groupBy("run").count()
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return spellings.groupBy(word.alias("word")).agg(F.sum("count").alias("n"))


def _blocks(words: DataFrame, min_length: int, max_block_size: int) -> DataFrame:
    """Assign words to non-singleton blocks, with the ``middle`` substring that may differ."""
    low = F.col("low")
    high = F.col("high")
    m = F.col("m")
    shorter_length = F.explode(F.array(F.length("word"), F.length("word") - 1))
    entries = words.withColumn("m", shorter_length).filter(m >= min_length)
    entries = entries.withColumns({"low": F.lit(0), "high": m})
    completed_dfs = []

    midpoint = F.shiftright(low + high, 1)
    halves = F.array(
        F.struct(low, midpoint.alias("high")), F.struct(midpoint.alias("low"), high)
    )
    blocking_key = F.concat_ws(
        " ", m, low, F.left("word", low), F.right("word", m - high)
    )
    # A single-position range cannot be bisected, but the alphabet size bounds its block size.
    is_oversized = ((F.col("count") > max_block_size) & (high - low > 1)) | (
        high - low > _MAX_RANGE_SIZE
    )
    while not completed_dfs or not entries.isEmpty():
        entries = entries.select("word", "n", m, F.inline(halves)).filter(low < high)
        entries = entries.withColumn("block", blocking_key)
        block_sizes = entries.groupBy("block").count().filter("count > 1")
        entries = stage(join_lookup(entries, block_sizes, ["block"], "inner"))
        completed_dfs.append(entries.filter(~is_oversized))
        entries = entries.filter(is_oversized)
    return reduce(DataFrame.union, completed_dfs).select(
        "block",
        F.substr("word", low + 1, F.length("word") - low - (m - high)).alias("middle"),
        "word",
        "n",
        (F.length("word") == m).alias("is_shorter"),
        (high == m).alias("is_last_range"),
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer batches so that each scan covers many complete blocks."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_SCAN:
            rows = pa.concat_batches(buffer)
            last_block_start = _block_offsets(rows)[-2]
            yield _find_neighbours(rows[:last_block_start])
            buffer = [rows[last_block_start:]]
    if buffer:
        yield _find_neighbours(pa.concat_batches(buffer))


def _block_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return run_offsets(np.asarray(rows["block"].dictionary_encode().indices))


def _find_neighbours(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return the neighbour count and best neighbour of each row with a match in its block."""
    lists = SortedLists(rows["middle"], _block_offsets(rows))
    is_shorter = np.asarray(rows["is_shorter"])
    is_last_range = np.asarray(rows["is_last_range"])
    sort_order = np.asarray(
        pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")])
    )
    ranks = np.argsort(sort_order)
    n_neighbours = np.zeros(len(rows), np.int64)
    best_rank = np.full(len(rows), len(rows))
    for earlier, later in lists.one_edit_apart():
        # Another block counts pairs of two longer words, and pairs first differing after the range.
        in_block = is_shorter[earlier] | is_shorter[later]
        in_block &= is_last_range[earlier] | ~lists.is_prefix(earlier, later)
        for src, dst in ((earlier, later), (later, earlier)):
            np.add.at(n_neighbours, src[in_block], 1)
            np.minimum.at(best_rank, src[in_block], ranks[dst[in_block]])
    matched_idx = np.flatnonzero(n_neighbours)
    best_matches = rows.take(sort_order[best_rank[matched_idx]])
    columns = [
        rows["word"].take(matched_idx),
        n_neighbours[matched_idx],
        best_matches["word"],
        best_matches["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "near_word", "near_n"])


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Each form is much more frequent, so this converges fast."""
    links = forms.toDF("word", "root")
    while True:
        joined_df = stage(join_lookup(links, links.toDF("root", "further"), ["root"]))
        links = joined_df.select("word", F.coalesce("further", "root").alias("root"))
        if joined_df.dropna(subset="further").isEmpty():
            return links
