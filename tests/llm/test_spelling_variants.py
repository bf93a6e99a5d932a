import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    extract_words,
)
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from trialsync.llm import spelling_variants as variants
from trialsync.llm.arrays import lengths_to_offsets
from trialsync.llm.jobs import spelling_variants
from trialsync.llm.sorted_scan import SortedLists
from trialsync.llm.spelling_variants import group_spelling_variants

LETTER_RUN_PATTERN = "[A-Za-z\u00c0-\u00ff]+"


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def group_variants_reference(tokens, min_length=6, min_count=5):
    counts = {
        word: count
        for word, count in Counter(tokens).items()
        if len(word) >= min_length and count >= min_count
    }
    neighbours = defaultdict(set)
    deletion_index = defaultdict(set)
    for word in counts:
        for i in range(len(word) + 1):
            deletion_index[word[:i] + word[i + 1 :]].add(word)
    for a, b in (
        pair for words in deletion_index.values() for pair in combinations(words, 2)
    ):
        if one_edit_apart(a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    top_neighbour = {
        word: min(words, key=lambda w: (-counts[w], w))
        for word, words in neighbours.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        dict(
            word=word,
            form=form,
            root=find_root(word),
            n=count,
            n_near=len(neighbours[word]),
            form_n=form_count,
        )
        for word, count in counts.items()
        for form, form_count in [
            (preferred_forms.get(word), counts.get(preferred_forms.get(word)))
        ]
    ]


def extract_letter_runs(texts):
    return [run for text in texts for run in extract_words(text, LETTER_RUN_PATTERN)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.text("abé", max_size=6), min_size=1, max_size=40), max_size=4)
)
def test_scan_finds_each_single_edit_pair_once_per_list(word_sets):
    word_lists = [sorted(words) for words in word_sets]
    texts = [text for words in word_lists for text in words]
    scan = SortedLists(
        pa.array(texts, pa.string()),
        lengths_to_offsets([len(words) for words in word_lists]),
    )
    actual = [
        (texts[a], texts[b]) for pairs in scan.one_edit_apart() for a, b in zip(*pairs)
    ]
    pairs = (pair for words in word_lists for pair in combinations(words, 2))
    assert sorted(actual) == sorted(pair for pair in pairs if one_edit_apart(*pair))


def test_scan_prunes_ranges_instead_of_comparing_all_pairs():
    rng = random.Random(0)
    texts = sorted({"".join(rng.choices("abcd", k=12)) for _ in range(5000)})
    scan = SortedLists(pa.array(texts), np.array([0, len(texts)]))
    list(scan.one_edit_apart())
    assert scan.rows_computed < 200 * len(texts)


@pytest.mark.parametrize(("min_length", "block_words"), [(6, 4096), (1, 3)])
def test_variant_groups_match_reference(spark, configure, min_length, block_words):
    # Dense synthetic vocabulary: about a third of the words share a prefix, and a few are very long.
    rng = random.Random(1)
    words = ["".join(rng.choices("aBÉé", k=rng.randint(1, 8))) for _ in range(1500)]
    words += ["commonbeginning" + "".join(rng.choices("xyz", k=6)) for _ in range(700)]
    words += [
        "ab" * 200,
        "ab" * 200 + "a",
        "ab" * 77 + "b" + "ab" * 122,
        "z" * 9,
        "z" * 10,
    ]
    texts = [f"{word}-" * rng.choice([1, 5, 5, 25, 125]) for word in words]
    texts += [*EDGE_CASE_TEXTS[:-1] * 5, EDGE_CASE_TEXTS[-1]]
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    conflicting_cols = {
        name: F.lit("own") for name in ("word", "n", "run", "count", "block")
    }
    docs_df = documents(spark, texts).withColumns(conflicting_cols)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(variants, "_ROWS_PER_SCAN", 120)
        actual = collect_dicts(
            group_spelling_variants(
                docs_df, min_length=min_length, block_words=block_words
            )
        )
    assert_same_rows(
        actual, group_variants_reference(extract_letter_runs(texts), min_length)
    )


def test_ties_break_lexicographically_and_roots_resolve_transitively(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "colourss": 25,
        "colourssx": 5,
        "dolours": 124,
    }
    counts |= {"abcdef": 5, "abcdeg": 25, "abcdefg": 25, "abcdeh": 4}
    docs_df = documents(spark, [f"{word} " * count for word, count in counts.items()])
    assert collect_sorted_tuples(
        group_spelling_variants(docs_df), "word", "form", "root", "n_near"
    ) == [
        ("abcdef", "abcdefg", "abcdefg", 2),
        ("abcdefg", None, "abcdefg", 2),
        ("abcdeg", None, "abcdeg", 2),
        ("colour", None, "colour", 1),
        ("colours", "colour", "colour", 3),
        ("colourss", "colours", "colour", 2),
        ("colourssx", "colourss", "colour", 1),
        ("dolours", None, "dolours", 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert not group_spelling_variants(documents(spark, texts)).collect()


def test_job_matches_reference(spark, corpus):
    expected = group_variants_reference(
        extract_letter_runs(
            row["text"] for row in read_parquet_rows(corpus, "documents")
        )
    )
    assert any(row["form"] for row in expected)
    assert_same_rows(collect_dicts(spelling_variants(spark, str(corpus))), expected)
