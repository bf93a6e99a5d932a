"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Vectors with similar norms form a band with its own hash tables (Yan et al., NeurIPS 2018). With one
global scale, a single vector with a large norm could force all the others into one bucket.

Each vector is hashed into every table of its band. Consecutive buckets form a cell, and each query
is shuffled to the cells of the buckets it probes, where its candidates are scored exactly. To
handle skew, cells with many vectors or queries are split into tiles, bounding each task's input.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialsync.llm.arrays import (
    from_lists,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    to_lists,
)
from trialsync.llm.cross_polytope import CrossPolytopeHash
from trialsync.operators.joins import join_lookup
from trialsync.storage.files import empty_dataframe
from trialsync.storage.workspace import stage

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_ROWS_PER_BUCKET = 48
_BANDS_PER_OCTAVE = 2
_VALUES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class _NormBand:
    """The hash functions for one norm range and the number of buckets to probe per table."""

    hashes: list[CrossPolytopeHash]
    max_norm: float
    n_buckets: int
    n_probes: int = 1

    def unit_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Map to unit vectors whose cosine ranking matches the inner product (Neyshabur, 2015)."""
        scaled = vectors / self.max_norm
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )


@dataclass(frozen=True)
class _Tables:
    """Norm bands keyed by band id. The range of a double limits them to a few thousand."""

    bands: dict[int, _NormBand]
    dimension: int
    buckets_per_cell: int

    def exhaustive(self) -> "_Tables":
        """Return a copy that uses one table per band and probes every bucket."""
        bands = (
            replace(b, hashes=b.hashes[:1], n_probes=b.n_buckets)
            for b in self.bands.values()
        )
        return replace(self, bands=dict(zip(self.bands, bands)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.96,
    n_tables: int = 4,
    sample_queries: int = 256,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties are broken by the
    smaller id.

    Each band uses the number of tables, up to ``n_tables``, that reaches ``recall`` with the fewest
    total probes. Recall is measured on up to ``sample_queries`` queries against a brute-force
    search of all vectors. A query with fewer than ``k`` results falls back to probing every bucket
    of a table. Unstructured vectors need many probes.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain null or
    non-finite values. Shorter vectors are zero-padded. Duplicate rows count once, and an id with
    several vectors gets its highest score. If either input is empty, no rows are returned.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = stage(_filter_valid_vectors(queries).distinct())
    # Ties are broken by id, so only the k + 1 smallest ids of identical vectors can be returned.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = vectors.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    band = F.round(
        _BANDS_PER_OCTAVE * F.log2(F.least("norm", F.lit(sys.float_info.max)))
    )
    with_norms = candidates.drop("copy").distinct().withColumn("norm", norm)
    with_norms = stage(with_norms.withColumn("band", band.cast("int")))
    vectors = with_norms.drop("norm")
    tables = _plan_tables(with_norms, n_tables, tile_bytes)
    sample = (
        queries.orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(sample_queries)
        .toArrow()
    )
    if tables is None or not len(sample):
        return _rank_top_k(empty_dataframe(vectors.sparkSession, _PAIR_SCHEMA), k)

    tables = _calibrate(vectors, sample, tables, k, recall)
    results = stage(_search_tables(vectors, queries, tables, k, tile_bytes))
    complete_ids = results.filter(F.col("rank") == k).select("query_id")
    fallback_queries = stage(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if fallback_queries.isEmpty():
        return results
    fallback_results = _search_tables(
        vectors, fallback_queries, tables.exhaustive(), k, tile_bytes
    )
    return results.join(complete_ids, "query_id", "semi").unionByName(fallback_results)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return rows.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _plan_tables(vectors: DataFrame, n_tables: int, tile_bytes: int) -> _Tables | None:
    stats = vectors.groupBy("band").agg(
        F.count("*"), F.max("norm"), F.max(F.size("embedding"))
    )
    stats = sorted(stats.collect())
    if not stats:
        return None
    dimension = max(row[-1] for row in stats)
    bands = {}
    for band_id, n_vectors, max_norm, _ in stats:
        bits = (n_vectors // _ROWS_PER_BUCKET).bit_length()
        hashes = [
            CrossPolytopeHash(dimension + 1, bits, seed) for seed in range(n_tables)
        ]
        bands[band_id] = _NormBand(hashes, max_norm, 1 << bits)
    return _Tables(
        bands, dimension, tile_bytes // (8 * dimension * _ROWS_PER_BUCKET) or 1
    )


def _calibrate(
    vectors: DataFrame, sample: pa.Table, tables: _Tables, k: int, recall: float
) -> _Tables:
    """Tune each band's table and probe counts to reach ``recall`` on the sampled queries."""
    ground_truth = _rank_top_k(
        vectors.mapInArrow(
            partial(_search_brute_force, sample, tables, k), _PAIR_SCHEMA
        ),
        k,
    )
    # Keep one vector per id so that at most k rows per sampled query are collected to the driver.
    ground_truth = vectors.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    ground_truth = ground_truth.agg(
        F.min(F.struct("embedding", "band")).alias("vector")
    )
    ground_truth = ground_truth.select("query_id", "vector.*").toArrow()
    queries = _to_unit_vectors(sample["embedding"], tables.dimension)
    bands = {}
    for band_id, band in tables.bands.items():
        band_truth = ground_truth.filter(np.asarray(ground_truth["band"]) == band_id)
        query_masks = (
            np.asarray(band_truth["query_id"]) == np.asarray(sample["vec_id"])[:, None]
        )
        neighbours = band.unit_rows(
            _to_matrix(band_truth["embedding"], tables.dimension)
        )
        bands[band_id] = _tune_band(band, queries, neighbours, query_masks, recall)
    return replace(tables, bands=bands)


def _tune_band(
    band: _NormBand,
    queries: np.ndarray,
    neighbours: np.ndarray,
    query_masks: np.ndarray,
    recall: float,
) -> _NormBand:
    if not len(neighbours):
        return replace(band, hashes=band.hashes[:1])
    neighbour_buckets = [table.buckets(neighbours) for table in band.hashes]
    max_probes = 64
    while True:
        min_probes = np.full(len(neighbours), np.inf)
        configs = []
        for n_tables, (table, buckets) in enumerate(
            zip(band.hashes, neighbour_buckets), start=1
        ):
            for chunk in _iter_chunk_slices(
                len(queries), max_probes + queries.shape[1]
            ):
                for probes, mask in zip(
                    table.probes(queries[chunk], max_probes), query_masks[chunk]
                ):
                    neighbour_idx, probe_idx = np.nonzero(buckets[mask, None] == probes)
                    np.minimum.at(
                        min_probes, np.flatnonzero(mask)[neighbour_idx], probe_idx + 1
                    )
            configs.append(
                (n_tables * np.quantile(min_probes, recall, method="higher"), n_tables)
            )
        total_probes, n_tables = min(configs)
        if total_probes < np.inf:
            return replace(
                band,
                hashes=band.hashes[:n_tables],
                n_probes=int(total_probes) // n_tables,
            )
        max_probes *= 4


def _search_tables(
    vectors: DataFrame, queries: DataFrame, tables: _Tables, k: int, tile_bytes: int
) -> DataFrame:
    def add_cells(rows: DataFrame, probing: bool) -> DataFrame:
        schema = f"cell long, buckets array<long>, {rows.drop('band').schema.toDDL()}"
        return rows.mapInArrow(partial(_assign_buckets, tables, probing), schema)

    sides = {
        "rows": add_cells(vectors, probing=False),
        "queries": add_cells(queries, probing=True),
    }
    n_splits = F.ceil(F.sum(8 * (F.size("buckets") + tables.dimension)) / tile_bytes)
    split_counts = [
        side.groupBy("cell").agg(n_splits.alias(name)) for name, side in sides.items()
    ]
    cells = stage(split_counts[0].join(split_counts[1], "cell"))

    def group_by_tile(axis: str, other_axis: str):
        rows = join_lookup(sides[axis], cells, ["cell"], "inner")
        rows = rows.withColumn(
            axis, F.pmod(F.xxhash64("vec_id", "embedding"), F.col(axis))
        )
        rows = rows.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        )
        return rows.groupBy("cell", "rows", "queries")

    tiles = group_by_tile("rows", "queries").cogroup(group_by_tile("queries", "rows"))
    pairs = tiles.applyInArrow(
        lambda rows, tile_queries: _rerank(rows, tile_queries, tables, k), _PAIR_SCHEMA
    )
    return _rank_top_k(pairs, k)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_buckets(
    tables: _Tables, probing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector and cell with its hash bucket or, for a query, its probed buckets."""
    hashes = [
        (band_id, b, table) for band_id, b in tables.bands.items() for table in b.hashes
    ]
    for batch in batches:
        for table_idx, (band_id, band, table) in enumerate(hashes):
            band_rows = (
                batch if probing else batch.filter(np.asarray(batch["band"]) == band_id)
            )
            for chunk in _iter_chunk_slices(
                len(band_rows), probing * band.n_probes + tables.dimension
            ):
                rows = band_rows[chunk].select(["vec_id", "embedding"])
                if probing:
                    unit_vectors = _to_unit_vectors(rows["embedding"], tables.dimension)
                    buckets = np.sort(table.probes(unit_vectors, band.n_probes))
                else:
                    vectors = _to_matrix(rows["embedding"], tables.dimension)
                    buckets = table.buckets(band.unit_rows(vectors))[:, None]
                row_idx = np.repeat(np.arange(len(rows)), buckets.shape[1])
                cells = (
                    buckets.ravel() // tables.buckets_per_cell * len(hashes) + table_idx
                )
                runs = run_offsets(row_idx, cells)
                cell_cols = {
                    "cell": cells[runs[:-1]],
                    "buckets": to_lists(buckets.ravel(), runs),
                }
                copies = rows.take(row_idx[runs[:-1]])
                yield pa.record_batch(
                    cell_cols | dict(zip(copies.column_names, copies.columns))
                )


def _rerank(rows: pa.Table, queries: pa.Table, tables: _Tables, k: int) -> pa.Table:
    """Score the vectors in each bucket of a tile against the queries that probe that bucket."""
    top_k = _TopKAccumulator(queries, rows, tables.dimension, k)
    row_buckets, _ = from_lists(rows["buckets"])
    row_idx = np.argsort(row_buckets)
    row_buckets = row_buckets[row_idx]
    probes, offsets = from_lists(queries["buckets"])
    order = np.argsort(probes)
    probes = probes[order]
    query_idx = lengths_to_row_indices(np.diff(offsets))[order]
    for start, end in pairwise(run_offsets(probes)):
        row_start, row_end = np.searchsorted(
            row_buckets, [probes[start], probes[start] + 1]
        )
        top_k.offer(query_idx[start:end], row_idx[row_start:row_end])
    return top_k.pairs()


def _search_brute_force(
    queries: pa.Table, tables: _Tables, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        top_k = _TopKAccumulator(queries, batch, tables.dimension, k)
        top_k.offer(np.arange(len(queries)), np.arange(len(batch)))
        yield from top_k.pairs().to_batches()


class _TopKAccumulator:
    """Track the top ``k`` ids per query, keeping the highest score for each id.

    Candidates are selected by matrix multiplication. Its rounding depends on the matrix shapes, so
    candidates are rescored with a left-to-right sum to make the scores deterministic.
    """

    def __init__(
        self, queries: pa.Table, rows: pa.Table | pa.RecordBatch, dimension: int, k: int
    ):
        self._query_ids = np.asarray(queries["vec_id"])
        self._ids = np.asarray(rows["vec_id"])
        self._queries = _to_matrix(queries["embedding"], dimension)
        self._rows = _to_matrix(rows["embedding"], dimension)
        self._rounding = (
            1e-12 * np.abs(self._queries).sum(1) * np.abs(self._rows).max(initial=0)
        )
        self._k = k
        # Count one row per id towards the top-k cutoff so a repeated id cannot displace other ids.
        self._first_of_id = np.zeros(len(rows), bool)
        self._first_of_id[np.unique(self._ids, return_index=True)[1]] = True
        self._leading = np.full((len(queries), k), -np.inf)
        self._contenders = [np.empty((2, 0), np.int64)]
        self._waiting = 0

    def offer(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score the given rows against the given queries and buffer the top-k candidates."""
        candidates = self._rows[rows].T
        for batch in (
            queries[chunk] for chunk in _iter_chunk_slices(len(queries), len(rows))
        ):
            scores = self._queries[batch] @ candidates
            not_self = self._query_ids[batch, None] != self._ids[rows]
            eligible_scores = np.where(
                not_self & self._first_of_id[rows], scores, -np.inf
            )
            merged = np.hstack([eligible_scores, self._leading[batch]])
            self._leading[batch] = top_scores = np.partition(merged, len(rows))[
                :, len(rows) :
            ]
            cutoff = top_scores[:, 0] - self._rounding[batch]
            query, row = np.nonzero(not_self & (scores >= cutoff[:, None]))
            self._contenders.append(np.stack([batch[query], rows[row]]))
            self._waiting += len(query)
            if self._waiting > _VALUES_PER_CHUNK:
                self.pairs()

    def pairs(self) -> pa.Table:
        """Return the current top-k pairs and discard the other buffered candidates."""
        query, row = candidates = np.hstack(self._contenders)
        scores = np.empty(len(query))
        for chunk in _iter_chunk_slices(len(query), self._rows.shape[1]):
            scores[chunk] = np.cumsum(
                self._queries[query[chunk]] * self._rows[row[chunk]], 1
            )[:, -1]
        ids = self._ids[row]
        by_id = np.lexsort((-scores, ids, query))
        best = by_id[run_offsets(query[by_id], ids[by_id])[:-1]]
        order = best[np.lexsort((ids[best], -scores[best], query[best]))]
        top_k = order[concat_ranges(0, np.diff(run_offsets(query[order]))) < self._k]
        self._contenders, self._waiting = [candidates[:, top_k]], 0
        return pa.table(
            {
                "query_id": self._query_ids[query[top_k]],
                "vec_id": ids[top_k],
                "score": scores[top_k],
            }
        )


def _iter_chunk_slices(rows: int, width: int) -> Iterator[slice]:
    chunk_size = _VALUES_PER_CHUNK // max(width, 1) or 1
    return (slice(start, start + chunk_size) for start in range(0, rows, chunk_size))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimension]


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = _to_matrix(vectors, dimension)
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
    return matrix / np.where(norms > 0, norms, 1)
