"""Tests comparing operators with reference implementations on small datasets with hot keys."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import is_within_edit_distance
from tests.support import collect_sorted_tuples
from trialsync.operators import edit_distance
from trialsync.operators.bloom import BloomFilter
from trialsync.operators.chains import rank_chains
from trialsync.operators.components import connected_components
from trialsync.operators.followers import with_min_follower, assign_time_slots
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import compute_once, split_loads
from trialsync.operators.running import (
    GroupOrder,
    last_non_null,
    running_count,
    running_max,
    running_sum,
)
from trialsync.session import GROUP_ROWS_SETTING


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_join_lookup_triggers_skew_join_unlike_plain_join(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = spark.range(5_000).groupBy(F.col("id").alias("key")).count()

    def aggregate(joined_df):
        return joined_df.groupBy("key").agg(F.max("text"), F.sum("count"))

    assert "skew=true" in get_final_plan(
        aggregate(join_lookup(skewed_df, lookup_df, ["key"])), capsys
    )
    assert "skew=true" not in get_final_plan(
        aggregate(skewed_df.join(lookup_df, "key", "left")), capsys
    )


def test_filter_does_not_duplicate_compute_once_expression(spark, capsys):
    df = compute_once(spark.range(3), costly=F.md5(F.col("id").cast("string")))
    assert (
        get_final_plan(df.filter("costly > 'a' AND costly < 'd'"), capsys).count("md5(")
        == 1
    )


@pytest.mark.parametrize("order", ["xxhash64(id)", "concat('é', id)"])
@pytest.mark.parametrize("rows_per_task", ["50", "100000"])
def test_scans_match_window_functions(spark, configure, order, rows_per_task):
    configure({GROUP_ROWS_SETTING: rows_per_task})
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 400 END AS key",
        f"{order} AS at",
        "if(id % 211 < 2, id * 7 % 100, NULL) AS value",
    )
    value = F.col("value")
    group_order = GroupOrder.of(df, ["key"], "at")
    assert bool(group_order.cuts) == (rows_per_task == "50")
    actual_df = group_order.scan(
        df,
        number=running_count(),
        sum_after=running_sum(value).exclusive().backwards(),
        greatest=running_max(value),
        before=last_non_null(value).exclusive(),
        ahead=last_non_null(value).backwards(),
    )
    window = Window.partitionBy("key").orderBy("at")
    end = Window.unboundedFollowing
    expected_df = df.select(
        "*",
        F.row_number().over(window),
        F.zeroifnull(F.sum(value).over(window.rowsBetween(1, end))),
        F.max(value).over(window),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.first(value, True).over(window.rowsBetween(0, end)),
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_scan_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            GROUP_ROWS_SETTING: "500",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    scanned_df = GroupOrder.of(df, ["key"], "id").scan(df, number=running_count())
    rows = scanned_df.select(
        "key", "number", F.spark_partition_id().alias("task")
    ).collect()
    hot_key_rows = [row for row in rows if row.key == 0]
    assert sorted(row.number for row in hot_key_rows) == list(range(1, 20_001))
    assert (
        max(Counter(row.task for row in hot_key_rows).values()) < len(hot_key_rows) / 2
    )


def test_range_boundary_count_does_not_grow_with_row_count(spark, as_if_large):
    for size in (10_000, 3_000_000):
        df = spark.range(size).withColumn("key", F.lit(0))
        assert 16 < len(GroupOrder.of(df, ["key"], "id").cuts) < 48


@pytest.mark.parametrize("rows_per_task", ["10", "100000"])
def test_chains_are_ranked_from_their_heads(spark, configure, rows_per_task):
    configure({GROUP_ROWS_SETTING: rows_per_task})
    ids = iter(random.Random(0).sample(range(10**6), 1000))
    nodes = [("headless", next(ids), None, False)]
    expected = []
    for name, length, cycle_start in [
        ("open", 33, None),
        ("ring", 16, 0),
        ("lasso", 21, 12),
        ("self", 1, 0),
    ]:
        chain = [next(ids) for _ in range(length)]
        links = [*chain[1:], None if cycle_start is None else chain[cycle_start]]
        nodes += [
            (name, node, link, node == chain[0]) for node, link in zip(chain, links)
        ]
        nodes += [(name, next(ids), chain[-1], False) for _ in range(3)]
        expected += [
            (name, node, position) for position, node in enumerate(chain, start=1)
        ]
    nodes_df = spark.createDataFrame(
        nodes, "name string, node long, next_node long, is_head boolean"
    )
    ranked_df = rank_chains(nodes_df, ["name"])
    assert collect_sorted_tuples(ranked_df, "name", "node", "position") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("rows_per_task", ["20", "100000"])
def test_connected_components_of_chains_stars_and_pairs(
    spark, configure, rows_per_task
):
    configure({GROUP_ROWS_SETTING: rows_per_task})
    chain = range(300)
    star = range(1000, 1300)
    pairs = [(n, n + 1) for n in range(2000, 2040, 2)]
    edges = [
        *pairwise(chain),
        *((leaf, 1150) for leaf in star),
        *pairs,
        *pairs,
        (-1, -1),
        (5, None),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "x long, y long"))
    members = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(row[1] for row in members) == sorted(map(list, [chain, star, *pairs]))


@pytest.mark.parametrize("crowded", [False, True])
def test_fuzzy_matches_equal_brute_force_comparison(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(edit_distance, "_MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(edit_distance, "_MAX_TARGETS_PER_SEGMENT_KEY", 2)
    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    lengths = (0, 1, 2, 5, 12, 30, 31, 32, 33, 34, 35, 47, 300)
    base_strings = [
        "a" * 32,
        *("".join(rng.choices("ab😀", k=length)) for length in lengths),
    ]
    queries, targets = (
        {add_typos(base) for base in base_strings * copies} for copies in (25, 6)
    )
    pairs = [
        (
            query,
            target,
            min(n for n in range(3) if is_within_edit_distance(query, target, n)),
        )
        for query in queries
        for target in targets
        if is_within_edit_distance(query, target, 2)
    ]
    within_one_edit = {query for query, _, distance in pairs if distance < 2}
    expected = [pair for pair in pairs if pair[2] < 2 or pair[0] not in within_one_edit]
    assert (
        sum(distance == 2 and len(query) > 32 for query, _, distance in expected) > 20
    )
    dfs = (
        spark.createDataFrame(list(zip(texts)), "t string")
        for texts in (queries, targets)
    )
    assert collect_sorted_tuples(edit_distance.find_fuzzy_matches(*dfs)) == sorted(
        expected, key=repr
    )


def test_segment_key_count_grows_linearly_with_length_of_similar_names(
    spark, monkeypatch
):
    key_counts = []
    segment_keys = edit_distance._segment_keys

    def spy_segment_keys(*args):
        keys_df = segment_keys(*args)
        key_counts[-1] += keys_df.count()
        return keys_df

    monkeypatch.setattr(edit_distance, "_segment_keys", spy_segment_keys)
    for length in (250, 1000):
        base = "".join(random.Random(0).choices("abcdefgh", k=length - 1))
        targets = [base[:90] + chr(0x4E00 + n) + base[90:] for n in range(200)]
        queries = [targets[7][1:], targets[8][2:], base[1:], base[2:]]
        key_counts.append(0)
        dfs = (
            spark.createDataFrame(list(zip(texts)), "t string")
            for texts in (queries, targets)
        )
        assert set(collect_sorted_tuples(edit_distance.find_fuzzy_matches(*dfs))) == {
            (queries[0], targets[7], 1),
            (queries[1], targets[8], 2),
            *((queries[2], target, 2) for target in targets),
        }
    assert key_counts[1] < 4.5 * key_counts[0] and key_counts[1] < 200 * 12 * 1000


@pytest.mark.parametrize(("seconds", "rows_per_task"), [(7, "100000"), (90, "8")])
def test_min_follower_matches_range_join(spark, configure, seconds, rows_per_task):
    configure({GROUP_ROWS_SETTING: rows_per_task})
    rng = random.Random(0)
    start = datetime(1969, 12, 31, 23, 58)
    events = [
        (
            n,
            rng.choice("aab"),
            rng.random() < 0.5,
            start + timedelta(seconds=rng.randint(0, 600) / 2),
        )
        for n in range(300)
    ]
    events_df = spark.createDataFrame(
        events, "n int, key string, follows boolean, at timestamp_ntz"
    )
    actual_df = with_min_follower(
        assign_time_slots(events_df, "at", F.col("follows"), seconds),
        ["key"],
        F.col("n"),
    )

    def find_followers(key, ts):
        return [
            e[0]
            for e in events
            if e[1:3] == (key, True) and 0 <= (e[3] - ts).total_seconds() <= seconds
        ]

    expected = [
        (n, min(find_followers(key, ts), default=None))
        for n, key, is_follower, ts in events
        if not is_follower
    ]
    assert collect_sorted_tuples(actual_df, "n", "follower") == sorted(
        expected, key=repr
    )


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, output
):
    texts_df = spark.range(60_000).selectExpr("id", "concat('user', id) AS text")
    BloomFilter.build(texts_df.filter("id < 20000"), "text").save(output)
    hits_df = (
        BloomFilter.load(spark, output).screen(texts_df, "text", "hit").filter("hit")
    )
    assert hits_df.filter("id < 20000").count() == 20_000
    assert hits_df.filter("id >= 20000").count() < 40_000 * 0.007


@pytest.mark.parametrize(("rows", "loads"), [(0, 2), (1, 3), (10, 1), (10, 3)])
def test_every_row_is_in_exactly_one_load(spark, rows, loads):
    load_dfs = split_loads(spark.range(-3, rows - 3), "id", loads)
    assert [row.id for load_df in load_dfs for row in load_df.collect()] == list(
        range(-3, rows - 3)
    )
