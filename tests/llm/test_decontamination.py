import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    create_df,
    generate_words,
    run_job_sql,
    extract_words,
)
from tests.support import assert_same_rows, collect_dicts
from trialsync.llm.decontamination import find_benchmark_passages
from trialsync.llm.jobs import benchmark_overlap
from trialsync.llm.texts import Words
from trialsync.llm.wu_manber import WuManber

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_matches_brute_force(text, items, window):
    words = extract_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item, WORD_PATTERN)
        size = min(window, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    starts, ends = (
        sorted(i + (step > 0) for i in hit_positions if i + step not in hit_positions)
        for step in (-1, 1)
    )
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": [{"start": start, "end": end} for start, end in zip(starts, ends)],
        "item_ids": sorted(str(item_id) for item_id in matched_ids - {None}),
        "contaminated": bool(hit_positions),
    }


@pytest.mark.parametrize(
    "window, bytes_per_pass", [(10, 1 << 20), (4, 1 << 20), (6, 500)]
)
def test_passage_search_matches_brute_force(spark, window, bytes_per_pass):
    rng = random.Random(window)
    items = [
        (i, " ".join(generate_words(i, rng.randint(3, 25), vocabulary=3)))
        for i in range(20)
    ]
    items += [
        (20, "Straße"),
        (21, None),
        (22, "?!"),
        (None, "12 34"),
        (100, items[9][1]),
        items[9],
    ]
    texts = [
        ", ".join(generate_words(-i, rng.randint(0, 200), vocabulary=4)).upper()
        for i in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        items[0][1],
        items[0][1],
        " ".join([*generate_words(1, 20_000), items[3][1]]),
    ]
    result_df = find_benchmark_passages(
        documents(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        window=window,
        bytes_per_pass=bytes_per_pass,
    )
    assert collect_sorted_by_id(result_df.drop("text")) == [
        {"doc_id": doc_id, **find_matches_brute_force(text, items, window)}
        for doc_id, text in enumerate(texts)
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, ["one two", "three", "one two three"], 1
    ).sortWithinPartitions("doc_id")
    result_df = find_benchmark_passages(
        docs_df, create_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    )
    assert [row["n_hit"] for row in collect_sorted_by_id(result_df)] == [0, 0, 3]


def test_shared_prompt_reports_each_benchmark_item_once():
    prompt = " ".join(generate_words(1, 40))
    items = Words.split(pa.array([f"{prompt} q{i} {prompt}" for i in range(50)]))
    starts = np.concatenate([offset + np.arange(72) for offset in items.bounds[:-1]])
    matcher = WuManber(items, starts, 10)
    words = Words.split(pa.array([prompt]))
    match_starts, matched_patterns = matcher.find(words, words.hashes())
    assert sorted(match_starts) == list(range(31))
    assert matcher.sources(np.unique(matched_patterns))[0].tolist() == list(range(50))


def test_overwrites_conflicting_columns_and_preserves_null_ids_and_duplicates(spark):
    docs_df = create_df(
        spark, [(None, "a b"), (1, "c"), (1, "c")], "doc_id long, text string"
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("own") for name in ("spans", "N_HIT", "item_id")}
    )
    rows = collect_sorted_by_id(
        find_benchmark_passages(
            docs_df, create_df(spark, [(7, "A-B")], BENCHMARK_SCHEMA)
        )
    )
    assert [(row["n_hit"], row["item_id"]) for row in rows] == [
        (0, "own"),
        (0, "own"),
        (2, "own"),
    ]


def test_empty_tables(spark):
    empty_benchmark_df = create_df(spark, [], BENCHMARK_SCHEMA)
    assert not collect_sorted_by_id(
        find_benchmark_passages(documents(spark, []), empty_benchmark_df)
    )
    (row,) = collect_sorted_by_id(
        find_benchmark_passages(documents(spark, ["a b"]), empty_benchmark_df)
    )
    assert (row["n_words"], row["contaminated"]) == (2, False)


def test_job_matches_reference_sql(spark, corpus):
    rows = collect_dicts(benchmark_overlap(spark, str(corpus)))
    assert any(row["contaminated"] for row in rows)
    assert_same_rows(rows, run_job_sql(corpus, "benchmark_overlap"))
