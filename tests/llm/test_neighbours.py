import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, read_parquet_rows
from tests.support import collect_sorted_tuples
from trialsync.llm import neighbours
from trialsync.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from trialsync.llm.jobs import embedding_neighbours
from trialsync.llm.neighbours import find_nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against an exact search."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(query_ids)
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        assert top_k == sorted(set(top_k)) and len(top_k) == k
        exact_ranking = np.argsort(
            -np.cumsum(vectors * vectors[query_id], axis=1)[:, -1], kind="stable"
        )
        hits += len(
            {*exact_ranking[exact_ranking != query_id][:k]}
            & {vec_id for _, vec_id in top_k}
        )
    return hits / (k * len(neighbours_by_query))


def test_transform_matches_orthonormal_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_start_at_query_bucket_and_visit_every_bucket_once():
    lsh = CrossPolytopeHash(7, 10, seed=1)
    vectors = np.random.default_rng(0).normal(size=(9, 7))
    probes = lsh.probes(vectors, 5000)
    assert (probes[:, 0] == lsh.buckets(vectors)).all()
    assert (np.sort(probes) == np.arange(1024)).all()
    assert (lsh.probes(vectors, 30) == probes[:, :30]).all()


def test_bucket_assignment_is_independent_of_batching():
    lsh = CrossPolytopeHash(600, 14, seed=1)
    vectors = np.random.default_rng(0).normal(size=(100, 600))
    assert lsh.buckets(vectors).tolist() == [
        lsh.buckets(row[None])[0] for row in vectors
    ]


def test_few_probes_find_nearby_vectors():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeHash(32, 12, seed=1)
    vectors = rng.normal(size=(300, 32))
    perturbed = vectors + 0.2 * rng.normal(size=vectors.shape)
    assert (lsh.probes(vectors, 16) == lsh.buckets(perturbed)[:, None]).any(
        axis=1
    ).mean() > 0.9


def test_job_meets_recall_target(spark, data_dir):
    rows = sorted(
        read_parquet_rows(data_dir / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = embedding_neighbours(spark, str(data_dir / "sf0.1"))
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, len(rows), 20), k=20)
        >= 0.9
    )


def test_recall_with_unequal_norms_many_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, size=(1500, 1))
    vectors[:500] = vectors[0]
    vectors[500:1000] = vectors[500] + 1e-3 * vectors[500:1000]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=5, tile_bytes=20_000
    )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 1500, 10), k=5) >= 0.9
    )


def test_large_norm_outlier_adds_few_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_rerank = neighbours._rerank
    pair_counts = []
    vectors = np.repeat(rng.normal(size=(60, 24)), 50, 0) + 0.3 * rng.normal(
        size=(3000, 24)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def rerank_spy(candidates, queries, *args):
        bucket_sizes = Counter(
            bucket for (bucket,) in candidates["buckets"].to_pylist()
        )
        pair_counts[-1].add(
            sum(
                bucket_sizes[bucket]
                for probes in queries["buckets"].to_pylist()
                for bucket in probes
            )
        )
        return original_rerank(candidates, queries, *args)

    monkeypatch.setattr(neighbours, "_rerank", rerank_spy)
    for scale in (1, 100):
        vectors[7] *= scale
        pair_counts.append(spark.sparkContext.accumulator(0))
        vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        result_df = find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0")
        )
        assert (
            validate_and_compute_recall(result_df, vectors, range(0, 3000, 20), k=20)
            >= 0.9
        )
    assert 0 < pair_counts[1].value < 1.1 * pair_counts[0].value < 0.25 * 3000 * 150


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 1.0]),
        (3, [0.0, 2.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 9.0]),
    ]
    vectors_df = create_df(
        spark,
        [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("own") for name in ("score", "rank", "cell", "copy")}
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


@pytest.mark.parametrize("tile_bytes", [16 << 20, 500])
def test_deduplicates_neighbours_by_id(spark, tile_bytes):
    rows = [(0, [1.0, 0.0]), *((1, [10.0 + i, 0.0]) for i in range(40))]
    vectors_df = create_df(
        spark, [*rows, *((i, [float(i), 0.0]) for i in (2, 3, 4))], VECTOR_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), k=3, tile_bytes=tile_bytes
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 49.0),
        (0, 2, 4, 4.0),
        (0, 3, 3, 3.0),
    ]


def test_no_candidates(spark):
    single_row_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert not find_nearest_neighbours(vectors_df, queries_df).collect()
