import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, create_df, run_job_sql, extract_words
from tests.support import assert_same_rows, collect_dicts
from trialsync.llm import collocations
from trialsync.llm import frequent_phrases as son
from trialsync.llm.collocations import mine_collocations
from trialsync.llm.frequent_phrases import frequent_phrases, compute_local_support
from trialsync.llm.jobs import phrase_collocations

SCHEMA = "doc_id long, lang string, text string"


def build_corpus_rows():
    """Build synthetic rows with collocations, a hot bigram, duplicates and unusual language codes."""
    rng = random.Random(0)
    tokens = [
        *"abcdefg",
        "New York",
        "as a matter of fact",
        "É é",
        "😀\uffee",
        ",",
        "\t",
        "!\n",
    ]
    texts = [" ".join(rng.choices(tokens, k=60)) for _ in range(150)]
    texts += [
        " ".join(f"hot pair w{rng.randrange(50)}" for _ in range(40)) for _ in range(80)
    ]
    texts += ["one line in many copies again"] * 60 + [
        "la " * 30_000,
        *EDGE_CASE_TEXTS * 20,
    ]
    langs = ["en", "en", "EN", None, "und", "", "a b+%"]
    return [(i % 300 or None, rng.choice(langs), text) for i, text in enumerate(texts)]


def count_phrases_reference(rows):
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = extract_words(segment, r"[^\x20\x09]+")
            for start in range(len(words)):
                for end in range(start, min(start + 5, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def rank_phrases_reference(counts, min_count, absorbed_percent, top_k):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    rows = []
    for (lang, words), count in candidates.items():
        phrase, total_words = " ".join(words), counts[lang, ()]
        superphrase_counts = (
            other_count
            for (other_lang, other_words), other_count in candidates.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        )
        if not any(
            100 * other_count >= absorbed_percent * count
            for other_count in superphrase_counts
        ):
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            left_count, right_count = min(
                split_counts,
                key=lambda pair: 1000 * count * total_words // (pair[0] * pair[1]),
            )
            score = 1000 * count * total_words // (left_count * right_count)
            rows.append(
                dict(
                    lang=lang,
                    phrase=phrase,
                    a=count,
                    l=left_count,
                    r=right_count,
                    n=total_words,
                    score=score,
                )
            )
    ranks = Counter()
    for row in sorted(
        rows, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        ranks[row["lang"]] += 1
        row["rank"] = ranks[row["lang"]]
    return [row for row in rows if row["rank"] <= top_k]


@pytest.mark.parametrize(
    ("min_count", "spreading"),
    [(16, {}), (9, {"shards": 2, "shard_bytes": 3000}), (2, {}), (5, {"shards": 1})],
)
def test_phrase_counts_match_reference(spark, min_count, spreading):
    rows = build_corpus_rows()
    result_df = frequent_phrases(
        create_df(spark, rows, SCHEMA, 3), min_count=min_count, **spreading
    )
    expected = [
        (*key, count)
        for key, count in count_phrases_reference(rows).items()
        if count >= min_count
    ]
    assert sorted(
        (lang, tuple(words), count) for lang, words, count in result_df.collect()
    ) == sorted(expected)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("aB  .", max_size=60), max_size=4), st.integers(1, 9))
def test_text_is_partitioned_in_bounded_chunks_without_losing_phrases(
    texts, chunk_size
):
    def check_and_partition(windows):
        assert len(windows.words) <= chunk_size + 4
        return son._partition_windows(son._Layout(1, 1), windows)

    rows = [(0, "@en", text) for text in ["one piece of more than five words", *texts]]
    batch = pa.record_batch(list(map(list, zip(*rows))), ["draw", "lang", "text"])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(son, "_WORDS_PER_STRETCH", chunk_size)
        shard = pa.Table.from_batches(son._map_windows(check_and_partition, 5, [batch]))
    actual = son._grow_phrases(shard, lambda _, counts: counts > 0).to_pydict()
    expected = {
        " ".join([lang, *words]): count
        for (lang, words), count in count_phrases_reference(rows).items()
    }
    assert dict(zip(map(bytes.decode, actual["phrase"]), actual["count"])) == expected


@pytest.mark.parametrize(("percent", "top"), [(100, 2000), (60, 7)])
def test_collocation_ranks_match_reference(spark, percent, top):
    rows = build_corpus_rows()
    conflicting_cols = {
        name: F.lit("own") for name in ("words", "count", "draw", "shard", "a", "rank")
    }
    docs_df = create_df(spark, rows, SCHEMA).withColumns(conflicting_cols)
    result_df = mine_collocations(
        docs_df, min_count=9, absorbed_percent=percent, top=top, shards=3
    )
    assert_same_rows(
        collect_dicts(result_df),
        rank_phrases_reference(count_phrases_reference(rows), 9, percent, top),
    )


def test_finds_phrases_at_minimum_support_across_shards(spark):
    rows = [
        (i, "en", f"at{i % 40} support. below{i % 41} support") for i in range(40 * 16)
    ]
    bigrams_df = frequent_phrases(create_df(spark, rows, SCHEMA), min_count=16).filter(
        "size(words) = 2"
    )
    assert bigrams_df.filter("words[0] LIKE 'at%'").count() == 40
    assert bigrams_df.filter("words[0] LIKE 'below%'").count() == 640 - 41 * 15


def test_local_support_scales_down_with_shard_count():
    assert [compute_local_support(100, shards) for shards in (1, 3, 4, 10, 11)] == [
        100,
        34,
        25,
        10,
        1,
    ]


def test_only_skewed_slices_get_many_extra_shards(spark):
    rows = [(i, "@en", f"hot pair. {i}") for i in range(2000)]
    layout = son._choose_layout(
        create_df(spark, rows, "draw long, lang string, text string"), 2, 200
    )
    # Up to four hot keys: the bigram, each of its two words, and the language total.
    assert 1 <= sum(extra > 10 for extra in layout.extra) <= 4 < layout.slices


@pytest.mark.parametrize("lead", ["hot pair", "hot run of four"])
def test_prunes_rare_phrases_with_frequent_prefix(spark, monkeypatch, lead):
    num_counted = spark.sparkContext.accumulator(0)
    original_count = son._count

    def count_spy(*args):
        counts = original_count(*args)
        num_counted.add(len(counts))
        return counts

    monkeypatch.setattr(son, "_count", count_spy)
    texts = [". ".join(f"{lead} a{i}x{j} b{j}" for j in range(4)) for i in range(1000)]
    rows = [(i, "en", text) for i, text in enumerate(texts)]
    skewed_layout = son._Layout(2, 2, crowded=(0, 1), extra=(9, 9))
    monkeypatch.setattr(son, "_choose_layout", lambda *_: skewed_layout)
    actual = frequent_phrases(create_df(spark, rows, SCHEMA), shards=2).collect()
    expected = [
        (*key, count)
        for key, count in count_phrases_reference(rows).items()
        if count >= 100
    ]
    assert sorted(
        (lang, tuple(words), count) for lang, words, count in actual
    ) == sorted(expected)
    assert len(expected) <= num_counted.value <= 2 * len(expected)


def test_frequent_unigram_does_not_cause_skew(spark):
    rows = [(i, "@en", f"w{i} the. x{i} the") for i in range(4000)]
    layout = son._choose_layout(
        create_df(spark, rows, "draw long, lang string, text string"), 2, 2000
    )
    assert layout.slices > 10 and not layout.crowded


def test_both_passes_share_one_shuffle(spark, capsys):
    result_df = frequent_phrases(create_df(spark, build_corpus_rows(), SCHEMA))
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert re.search(r"ReusedExchange \[shard", plan) and "Broadcast" not in plan


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 10**16 + 1
    count = 10**15 + 7
    left_count = 3 * 10**15 + 1
    right_count = 10**15 + 9
    counts = [
        ("en", [], total_words),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], count),
    ]
    counts = create_df(spark, counts, "lang string, words array<string>, count long")
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_, **__: counts)
    assert mine_collocations(counts).first()["score"] == 1000 * count * total_words // (
        left_count * right_count
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "en", "")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert not mine_collocations(create_df(spark, rows, SCHEMA), min_count=1).collect()


def test_job_matches_reference_sql(spark, corpus):
    rows = collect_dicts(phrase_collocations(spark, str(corpus)))
    assert rows
    assert_same_rows(rows, run_job_sql(corpus, "phrase_collocations"))
