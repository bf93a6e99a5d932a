import random
from collections import Counter
from itertools import combinations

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
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from trialsync.llm import near_duplicates
from trialsync.llm.jobs import near_duplicate_groups
from trialsync.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from trialsync.llm.shingle_sets import Sets, Similarity


def build_shingles(text, width):
    words = extract_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def group_duplicates_brute_force(texts, width):
    sets, groups = [build_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if a and groups[i] != groups[j] and 100 * len(a & b) >= 80 * len(a | b):
            least, other = sorted((groups[i], groups[j]))
            groups = [least if group == other else group for group in groups]
    return [
        {
            "doc_id": n,
            "n_shingles": len(sets[n]),
            "component_id": group,
            "kept": n == group,
        }
        for n, group in enumerate(groups)
    ]


def apply_random_edits(words, changes, chance):
    words = list(words)
    for place in chance.sample(range(len(words)), changes):
        words[place] = f"new{chance.random()}"
    return words


def build_edge_case_corpus():
    """Made-up copies around the threshold, a long chain, and texts that are mostly boilerplate."""
    chance = random.Random(0)
    strip = generate_words(1, 700)
    passage = generate_words(2, 60)
    texts = [
        generate_words(3, 150),
        *(
            apply_random_edits(generate_words(3, 150), n % 7, chance)
            for n in range(120)
        ),
    ]
    texts += [strip[start : start + 100] for start in range(0, 600, 9)]
    texts += [passage + generate_words(100 + n, 4 + n % 40) for n in range(80)]
    texts += [
        generate_words(4, 43),
        generate_words(4, 53),
        generate_words(5, 42),
        generate_words(5, 53),
    ]
    texts += [
        generate_words(6, 20_000),
        apply_random_edits(generate_words(6, 20_000), 300, chance),
        generate_words(6, 9000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nc",
        "a b c",
        "a b",
        "a b c c",
    ]
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize("nodes_per_task", [512, 6])
def test_groups_equal_comparing_all_pairs(spark, nodes_per_task):
    texts = build_edge_case_corpus()
    docs = documents(spark, texts)
    result = group_near_duplicates(docs, shingle_words=4, nodes_per_task=nodes_per_task)
    assert collect_sorted_by_id(result) == group_duplicates_brute_force(texts, 4)


def test_the_work_on_a_template_family_grows_as_the_family_does(spark, monkeypatch):
    connect = near_duplicates._spanning_edges
    sent = []

    def counting(nodes, keys, similar):
        sent[-1][similar.__name__] += nodes.count()
        return connect(nodes, keys, similar)

    monkeypatch.setattr(near_duplicates, "_spanning_edges", counting)
    for size in (400, 800):
        # No two filled templates link, but each links with the bare one, which few blocks hold.
        texts = [
            " ".join(generate_words(0, 88) + generate_words(n, 15 * (n > 0)))
            for n in range(size)
        ]
        sent.append(Counter())
        groups = group_near_duplicates(
            documents(spark, texts), shingle_words=4, nodes_per_task=16
        )
        assert collect_sorted_tuples(groups, "component_id") == [(0,)] * size
        assert sent[-1]["plausible"] >= size
    for test in ("plausible", "confirmed"):
        assert sent[1][test] < 2.4 * sent[0][test] and sent[1][test] < 4 * 800


def test_only_pairs_that_pass_the_sketch_filter_are_verified(monkeypatch):
    similarity = Similarity(0.8, 64)
    sets = Sets.of_texts(pa.array(["a b c"] * 3), 1)
    assert similarity.confirmed(sets).sum() == 3
    monkeypatch.setattr(similarity, "plausible", lambda _: np.eye(3, k=2, dtype=bool))
    assert np.argwhere(similarity.confirmed(sets)).tolist() == [[0, 2]]


def test_dropping_copies_aggregates_no_whole_documents(spark, capsys):
    kept = drop_near_duplicates(documents(spark, ["a b", "A b", "c"]))
    kept.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert collect_sorted_tuples(kept) == [(0, "a b"), (2, "c")]


def test_overlaps_are_exact_for_rare_and_common_values():
    texts = [" ".join(generate_words(n, 40, vocabulary=3 + n // 8)) for n in range(200)]
    sets = [build_shingles(text, 2) for text in texts]
    expected = np.triu([[len(a & b) for a in sets] for b in sets], 1)
    assert (Sets.of_texts(pa.array(texts), 2).overlaps() == expected).all()


@pytest.mark.parametrize("shared, passing", [(800, 50), (200, 0)])
def test_sketches_pass_pairs_at_the_threshold_and_dismiss_distant_ones(shared, passing):
    similarity, passed = Similarity(0.8, 64), 0
    for seed in range(50):
        words = [f"{seed}-{n}" for n in range(1000)]
        own = (1000 - shared) // 2
        pair = pa.array([" ".join(words[own:]), " ".join(words[:-own])])
        passed += similarity.plausible(Sets.of_texts(pair, 1).bottom(64))[0, 1]
    assert passed == passing


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (5, "other"),
        (3, "OTHER"),
        (None, "alone"),
    ]
    docs = create_df(spark, rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: F.lit("own") for name in ("kept", "node", "identity", "values")}
    )
    assert collect_sorted_tuples(
        group_near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        (3, 3, True),
        (5, 3, False),
        (5, 5, True),
        (5, 5, True),
        (None, 5, False),
        (None, None, True),
    ]


def test_no_rows(spark):
    assert not group_near_duplicates(documents(spark, [])).collect()


def test_the_job_equals_its_sql(spark, corpus):
    rows = collect_dicts(near_duplicate_groups(spark, str(corpus)))
    assert not all(row["kept"] for row in rows)
    assert_same_rows(rows, run_job_sql(corpus, "near_duplicate_groups"))
