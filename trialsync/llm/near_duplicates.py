"""Near-duplicate detection using bottom-k sketches, verified by exact Jaccard similarity.

1. Hash each document's shingles with one hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets become one node.
2. Build an inverted index of the sketch values to find nodes whose sketches overlap.
3. Within each posting list, prune most pairs using the similarity estimated from the union of their
   sketches. The remaining pairs connect their nodes into candidate groups.
4. Within each candidate group, compare the full sets. Verified edges form the duplicate groups.

Tasks return spanning edges rather than all pairs, and each receives a bounded number of nodes, so
long posting lists and large candidate groups are split into blocks for steps 3 and 4. This can miss
edges between blocks. Exact prefix, length and positional filters (Xiao, Wang, Lin and Yu, WWW 2008)
find the few nodes that may have such edges, and those pairs go through the same two checks, so
every edge passes the sketch filter first.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import run_offsets, to_blobs, to_lists
from trialsync.llm.shingle_sets import Sets, Similarity, component_roots
from trialsync.llm.texts import apply_to_text
from trialsync.operators.components import connected_components
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import latest
from trialsync.session import get_shuffle_partitions
from trialsync.storage.workspace import stage

_SHINGLES_PER_NODE = 1024
_KEYS_PER_BATCH = 1000


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    nodes_per_task: int = 512,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by the 64-bit hashes of its distinct shingles of ``shingle_words``
    words. Text is split on ASCII whitespace with A-Z lowercased, and a text with fewer words forms
    one shingle. There are no false positive edges, and a pair exactly at the threshold is missed
    with a probability of about 1e-8.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its group) and ``kept`` (whether that is the row's own id). Texts are never truncated. A null
    text or one with no words forms its own group. Duplicate rows get identical results, null ids
    sort last, other columns are ignored, and empty input returns no rows. ``nodes_per_task`` bounds
    memory per task and does not affect the result.
    """
    labelled = _label_duplicate_groups(
        docs, shingle_words, Similarity(threshold, sketch_size), nodes_per_task
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    sketch_size: int = 64,
    nodes_per_task: int = 512,
) -> DataFrame:
    """Keep one row per group from :func:`group_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by the other
    columns, and identical rows are deduplicated. The rows to drop are selected without carrying
    their text, and full rows are aggregated only when they share both id and text.
    """
    labelled = _label_duplicate_groups(
        docs, shingle_words, Similarity(threshold, sketch_size), nodes_per_task
    )
    key_counts = labelled.groupBy(
        "identity", F.expr("identity = keeper").alias("kept")
    ).count()
    duplicate_keys = stage(key_counts.filter("NOT kept OR count > 1").drop("count"))
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("document"))
    deduplicated = join_lookup(keyed_docs, duplicate_keys, ["identity"], "left_anti")
    if not duplicate_keys.filter("kept").isEmpty():
        tied_docs = join_lookup(
            keyed_docs, duplicate_keys.filter("kept"), ["identity"], "left_semi"
        )
        canonical_doc = F.min_by(
            "document", F.to_json(F.col("document").dropFields("text"))
        )
        deduplicated = deduplicated.union(
            tied_docs.groupBy("identity").agg(canonical_doc)
        )
    return deduplicated.select("document.*")


def _row_key() -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.concat_ws(" ", "doc_id", F.xxhash64("text")).alias("identity")


def _label_duplicate_groups(
    docs: DataFrame, width: int, matcher: Similarity, max_nodes: int
) -> DataFrame:
    """Label each row with its group's smallest id and the key of the group's canonical row."""
    if width < 1 or not 0 < matcher.threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold is in (0, 1]"
        )
    sketch_col = apply_to_text(
        partial(_compute_sketches, width, matcher.sketch_size),
        "n_shingles:long, fingerprint:binary, values:array<long>",
    )
    rows = docs.select("doc_id", _row_key(), sketch_col.alias("set"))
    rows = stage(
        rows.select(
            "doc_id", "identity", "set.*", F.monotonically_increasing_id().alias("node")
        )
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "identity", "node")
    )
    nodes = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_row.alias("first"))
    )
    nodes = stage(nodes.select("fingerprint", "first", "first.node", "first.identity"))

    sketches = rows.select("node", "values").join(nodes, "node", "semi")
    postings = _listed(sketches, matcher, max_nodes)
    blocked_nodes = _assign_random_blocks(postings.join(sketches, "node"))
    candidate_edges = _spanning_edges(
        blocked_nodes, ["value", "block"], matcher.plausible
    )
    candidate_groups = connected_components(candidate_edges).toDF("node", "group")
    in_long_lists = postings.filter("blocks > 1").select(
        "node", F.lit(True).alias("in_long_list")
    )
    candidates = stage(candidate_groups.join(in_long_lists, "node", "full"))
    candidate_keys = nodes.select("identity", "node").join(candidates, "node")
    shingles_col = apply_to_text(
        partial(_compute_shingle_sets, width), "values:array<long>"
    )
    sets = stage(
        join_lookup(
            docs.select(_row_key(), "text"), candidate_keys, ["identity"], "inner"
        )
        .dropDuplicates(["identity"])
        .select(*candidates.columns, shingles_col["values"].alias("values"))
    )

    matched = nodes.join(_find_verified_components(sets, matcher, max_nodes), "node")
    canonical_rows = matched.groupBy("component").agg(F.min("first").alias("leader"))
    resolved = join_lookup(matched, canonical_rows, ["component"]).select(
        "fingerprint", "leader"
    )
    canonical_col = F.coalesce("leader", "first").alias("leader")
    labels = nodes.join(resolved, "fingerprint", "left").select(
        "fingerprint", canonical_col
    )
    return join_lookup(rows, labels, ["fingerprint"]).select(
        "doc_id",
        "identity",
        "n_shingles",
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        F.coalesce("leader.identity", "identity").alias("keeper"),
    )


def _listed(sketches: DataFrame, matcher: Similarity, max_nodes: int) -> DataFrame:
    """Return postings (``value``, ``node``) for overlapping sketches, with ``blocks`` per list.

    A node's long posting lists contain mostly the same nodes, so it is kept only in the longest.
    Any pairs missed by blocking are recovered later.
    """
    min_overlap = F.lit(matcher.least_shared.tolist())[F.size("values")]
    postings = _build_inverted_index(
        sketches.withColumn("side", F.col("node")), min_overlap
    )
    postings = stage(postings.select("node", "value"))
    member_hashes = [
        F.bit_xor(F.xxhash64("node", F.lit(salt))).alias(salt) for salt in ("x", "y")
    ]
    distinct_lists = stage(
        postings.groupBy("value")
        .agg(F.count("*").alias("length"), *member_hashes)
        .filter("length > 1")
        # Near-duplicates share most of their posting lists, so deduplicate lists by membership.
        .groupBy("length", "x", "y")
        .agg(F.min("value").alias("value"))
        .select("value", F.ceil(F.col("length") / max_nodes).alias("blocks"))
    )
    selected_postings = stage(join_lookup(postings, distinct_lists, ["value"], "inner"))
    longest = latest(
        selected_postings.filter("blocks > 1"), ["node"], F.struct("blocks", "value")
    )
    return selected_postings.filter("blocks = 1").unionByName(longest)


def _build_inverted_index(nodes: DataFrame, min_overlap: Column) -> DataFrame:
    """Build prefix-filtered postings (value, node) for matching nodes with a different ``side``.

    A node that shares ``min_overlap`` values with another can omit its ``min_overlap - 1`` most
    frequent values, because the pair's rarest shared value stays in both prefixes. This keeps
    boilerplate out of the index. If a posting holds that rarest value, its ``most_shared`` is an
    upper bound on the pair's overlap.
    """
    value = F.explode("values").alias("value")
    postings = nodes.select("node", "side", min_overlap.alias("needed"), value)
    shared_values = (
        postings.groupBy("value")
        .agg(
            F.count("*").alias("holders"),
            (F.min("side") < F.max("side")).alias("crosses"),
        )
        .filter("crosses")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "value")))["value"]
    ranked = (
        join_lookup(
            postings.drop("side"), shared_values.drop("crosses"), ["value"], "inner"
        )
        .groupBy("node", "needed")
        .agg(rarest_first.alias("values"), F.count("*").alias("n_shared"))
    )
    prefix = F.slice(
        "values", 1, F.greatest(F.size("values") - F.col("needed") + 1, F.lit(0))
    )
    exploded = ranked.select(
        "node", "n_shared", F.posexplode(prefix).alias("place", "value")
    )
    return exploded.selectExpr("node", "value", "n_shared - place AS most_shared")


def _find_verified_components(
    sets: DataFrame, matcher: Similarity, max_nodes: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified edge.

    Edges missed by splitting posting lists and groups into blocks matter only if they join
    different components. An inverted index of the full sets finds the nodes that may have one.
    """
    blocks = (
        sets.dropna(subset="group")
        .groupBy("group")
        .agg(_blocks(max_nodes).alias("blocks"))
    )
    with_block_counts = join_lookup(sets, stage(blocks), ["group"])
    blocked_nodes = _assign_random_blocks(with_block_counts.dropna(subset="group"))
    verified_edges = _spanning_edges(
        blocked_nodes, ["group", "block"], matcher.confirmed
    )
    components = stage(connected_components(verified_edges))
    split_nodes = with_block_counts.filter("blocks > 1 OR in_long_list")
    if split_nodes.isEmpty():
        return components

    side = F.coalesce("component", "node").alias("side")
    split_nodes = split_nodes.join(components, "node", "left").select(
        "node", side, "values"
    )
    postings = stage(_filter_candidate_postings(split_nodes, matcher))
    if postings.isEmpty():
        return components
    heads = postings.groupBy("value").agg(F.min("node").alias("head"))
    groups = connected_components(
        join_lookup(postings, heads, ["value"]).select("head", "node")
    )
    flags = postings.groupBy("node").agg(
        F.bool_or("may_be_smaller").alias("may_be_smaller")
    )
    candidates = stage(
        split_nodes.join(groups.toDF("node", "group"), "node").join(flags, "node")
    )
    return stage(
        connected_components(
            components.union(_find_minority_edges(candidates, matcher, max_nodes))
        )
    )


def _filter_candidate_postings(nodes: DataFrame, matcher: Similarity) -> DataFrame:
    """Return full-set postings whose list has a node of compatible size in another component.

    At threshold t, an edge requires an overlap of t / (1 + t) times the sum of the two set sizes.
    A posting's maximum overlap therefore determines its ``reach``, the largest set size it can
    match. Texts that mostly share a template but fall well short of the threshold are pruned by
    this bound, so they need no comparisons regardless of how many there are.
    """
    numer, denom = matcher.threshold.as_integer_ratio()
    size = F.size("values").cast("long")
    postings = stage(
        _build_inverted_index(nodes, F.ceil(size * numer / denom).cast("int"))
        .join(nodes.select("node", "side", size.alias("size")), "node")
        .withColumn(
            "reach", F.expr(f"most_shared * {numer + denom} div {numer} - size")
        )
    )
    flagged = _flag_minority_nodes(postings, "value")

    def agg_bounds(condition: Column) -> Column:
        return F.struct(
            F.min(F.when(condition, F.col("size"))).alias("size"),
            F.max(F.when(condition, F.col("reach"))).alias("reach"),
        )

    bounds = flagged.groupBy("value").agg(
        agg_bounds(F.lit(True)).alias("of_all"),
        agg_bounds(F.col("stray")).alias("of_strays"),
    )
    match_bounds = F.when(F.col("stray"), F.col("of_all")).otherwise(F.col("of_strays"))
    return (
        join_lookup(flagged, bounds, ["value"])
        .filter(
            (match_bounds["size"] <= F.col("reach"))
            & (F.col("size") <= match_bounds["reach"])
        )
        .selectExpr("value", "node", "size <= reach AS may_be_smaller")
    )


def _flag_minority_nodes(nodes: DataFrame, key: str) -> DataFrame:
    """Add a ``stray`` flag for nodes outside the largest component (``side``) for their key."""
    side_counts = nodes.groupBy(key, "side").count()
    majority = side_counts.groupBy(key).agg(
        F.max(F.struct("count", "side"))["side"].alias("core")
    )
    return join_lookup(nodes, stage(majority), [key]).withColumn(
        "stray", F.col("side") != F.col("core")
    )


def _find_minority_edges(
    candidates: DataFrame, matcher: Similarity, max_nodes: int
) -> DataFrame:
    """Verify each group's pairs that include a minority node and a ``may_be_smaller`` node.

    Comparisons are tiled over two grids. The first compares nodes with both flags against the whole
    group. The second compares the other minority nodes against the other ``may_be_smaller`` nodes.
    """
    minority = F.col("stray")
    smaller = F.col("may_be_smaller")
    grid_nodes = _flag_minority_nodes(candidates, "group").withColumn(
        "grid", F.explode(F.lit([0, 1]))
    )
    first_grid = F.col("grid") == 0
    in_rows = minority & (smaller == first_grid)
    in_columns = first_grid | (smaller & ~minority)
    grid_sizes = grid_nodes.groupBy("group", "grid").agg(
        _blocks(max_nodes, in_rows).alias("rows"),
        _blocks(max_nodes, in_columns).alias("columns"),
    )
    grid_nodes = join_lookup(
        grid_nodes, stage(grid_sizes.dropna()), ["group", "grid"], "inner"
    )

    def assign_tiles(nodes: DataFrame, axis: str, other_axis: str) -> DataFrame:
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(other_axis) - 1))
        return nodes.withColumn(axis, _block(axis)).withColumn(other_axis, all_blocks)

    tiles = assign_tiles(grid_nodes.filter(in_rows), "rows", "columns").union(
        assign_tiles(grid_nodes.filter(in_columns), "columns", "rows")
    )
    return _spanning_edges(
        tiles, ["group", "grid", "rows", "columns"], matcher.confirmed
    )


def _assign_random_blocks(nodes: DataFrame) -> DataFrame:
    """Hash each node into up to two ``blocks``, enough to connect a large group of duplicates."""
    block_ids = F.array_distinct(
        F.array(_block("blocks", draw=0), _block("blocks", draw=1))
    )
    return nodes.withColumn("block", F.explode(block_ids))


def _blocks(max_nodes: int, condition: Column | None = None) -> Column:
    """Compute the number of blocks needed, weighting each node by the size of its set."""
    weight = 1 + F.size("values") / _SHINGLES_PER_NODE
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight)) / max_nodes
    )


def _block(block_count_col: str, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(draw)), F.col(block_count_col))


def _spanning_edges(
    nodes: DataFrame, keys: list[str], similar: Callable[[Sets], np.ndarray]
) -> DataFrame:
    """Connect nodes with similar ``values`` within each key, using at most one edge per node."""

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [np.asarray(batch[key]) for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                yield tuple(column[start] for column in key_columns), batch[start:end]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = [np.empty((2, 0), np.int64)]
        for _, chunks in groupby(split_by_key(batches), itemgetter(0)):
            rows = pa.concat_batches([chunk for _, chunk in chunks])
            node_ids = np.asarray(rows["node"])
            roots = node_ids[component_roots(similar(Sets.of_lists(rows["values"])))]
            edges.append(np.stack([roots, node_ids])[:, roots != node_ids])
            if len(edges) > _KEYS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(edges)), ["head", "node"])
                del edges[1:]
        yield pa.record_batch(list(np.hstack(edges)), ["head", "node"])

    rows = nodes.select(*keys, "node", "values")
    partitioned = rows.repartition(get_shuffle_partitions(nodes.sparkSession), *keys)
    return partitioned.sortWithinPartitions(*keys).mapInArrow(
        build_edges, "head long, node long"
    )


def _compute_sketches(width: int, k: int, texts: pa.Array) -> dict:
    sets = Sets.of_texts(texts, width)
    sketches = sets.bottom(k)
    return {
        "n_shingles": sets.sizes,
        "fingerprint": to_blobs(
            sets.fingerprints().ravel(), 2 * np.arange(len(texts) + 1)
        ),
        "values": to_lists(sketches.values, sketches.offsets),
    }


def _compute_shingle_sets(width: int, texts: pa.Array) -> dict:
    sets = Sets.of_texts(texts, width)
    return {"values": to_lists(sets.values, sets.offsets)}
