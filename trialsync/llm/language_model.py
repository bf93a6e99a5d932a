"""Document scoring with an n-gram model smoothed by deleted interpolation.

See Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data"
(1980). A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimates of each order. The mixture weights are bucketed by context counts, in powers of two. They
are trained leave-one-out: each training document is removed from the counts and predicted from the
rest, and expectation-maximisation fits the weights to these held-out events.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsync.llm.arrays import combine_hashes, lengths_to_row_indices
from trialsync.llm.ngram_counts import Block, CountedCorpus
from trialsync.storage.workspace import resolve_output_folder

_MAX_ORDER = 3
_LOG2_BINS = 64
# Held-out events are grouped by their estimates, each quantised to one of 255 steps or to zero.
_STEPS_PER_OCTAVE, _ZERO_STEP = 3, 255
_MAX_ITERATIONS, _TOLERANCE = 200, 1e-4
# Pseudocount added to each available estimate, so that no weight becomes zero.
_PRIOR_EVENTS = 0.5


@dataclass(frozen=True)
class _CorpusStats:
    tokens: int
    docs: int
    vocabulary: int


def score_documents(
    docs: DataFrame, train: Column, *, order: int = 3, block_bytes: int = 6 << 20
) -> DataFrame:
    """Train on the rows where ``train`` is true, and score the full ``text`` of every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended.
    Returns for each row:

    - ``doc_id``, and ``held_out``: whether it was excluded from training (``train`` false or null)
    - ``n_tokens``, and ``n_known``: the number of in-vocabulary tokens
    - ``train_tokens``: the number of tokens in the training data
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing
    - ``score``: the model's log10 probability, and ``perplexity``

    A null or empty text has only the end token. Duplicate rows are each counted and scored, null
    ids are preserved, other columns are ignored, and empty input gives empty output. Without
    training rows, every token maps to the single unknown class and both scores are 0.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"the order is from 1 to {_MAX_ORDER}")
    flagged_docs = docs.select(
        "doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")
    )
    corpus = CountedCorpus(flagged_docs, order, block_bytes)
    score_fn = partial(
        _score_block, _get_corpus_stats(corpus), fit_mixture_weights(corpus)
    )
    schema = """
        doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double
    """
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    # The counts use a separate SparkSession, so write the scores and read them in the caller's.
    folder = resolve_output_folder(docs.sparkSession, None)
    corpus.map_blocks(score_fn, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder).withColumn("perplexity", perplexity)


def fit_mixture_weights(corpus: CountedCorpus) -> np.ndarray:
    """Fit the weights of the uniform estimate and each order (rows) for each bucket (columns).

    Quantisation bounds the number of distinct events per bucket, regardless of corpus size. For a
    context seen 2 ** b times, an estimate has about 3 * b steps, giving a few million at most.
    """
    order = corpus.order
    uniform_prob = 1 / (corpus.vocabulary + 1)

    def fit_bucket(events: pa.Table) -> pa.Table:
        bucket = events["bucket"][0].as_py()
        weights = _fit_bucket_weights(
            events.sort_by("steps"),
            _build_estimate_mask(order)[:, bucket],
            uniform_prob,
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    weights_df = (
        corpus.map_blocks(
            partial(_count_leave_one_out_events, _get_corpus_stats(corpus)),
            "bucket long, steps long, events long",
        )
        .groupBy("bucket", "steps")
        .agg(F.sum("events").alias("events"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    weights = _build_estimate_mask(order) / _build_estimate_mask(order).sum(axis=0)
    for bucket, bucket_weights in weights_df.collect():
        weights[:, bucket] = bucket_weights
    return weights


def _get_corpus_stats(corpus: CountedCorpus) -> _CorpusStats:
    return _CorpusStats(corpus.train_tokens, corpus.train_docs, corpus.vocabulary)


def _build_estimate_mask(order: int) -> np.ndarray:
    """Return a mask of the estimates available per bucket, excluding orders with unseen contexts."""
    buckets = np.arange(_LOG2_BINS ** (order - 1))
    context_seen = [
        buckets // _LOG2_BINS**level % _LOG2_BINS > 0 for level in range(order - 1)
    ]
    return np.vstack([np.ones((2, len(buckets)), bool), *context_seen])


def _compute_ngram_estimates(
    block: Block, counts: np.ndarray, n_tokens: int | np.ndarray, n_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's bucket and its maximum-likelihood estimates, unigrams first."""
    buckets = np.zeros(counts.shape[1], np.int64)
    estimates = counts.astype(np.float64)
    estimates[0] /= np.maximum(n_tokens, 1)
    for level in range(len(counts) - 1):
        # The context is the (n-1)-gram that ends at the previous position.
        context_counts = np.roll(counts[level], 1)
        context_counts[block.starts] = n_docs
        estimates[level + 1] /= np.maximum(context_counts, 1)
        buckets += np.frexp(context_counts)[1] * _LOG2_BINS**level
    return buckets, estimates


def _count_leave_one_out_events(
    sizes: _CorpusStats, block: Block, counts: np.ndarray
) -> pa.Table:
    """Count training positions by bucket and quantised estimates, leaving out their own document."""
    doc_indices = lengths_to_row_indices(block.lengths).view(np.uint64)
    for n, ngram_counts in enumerate(counts, start=1):
        doc_ngram_ids = np.asarray(
            pa.array(combine_hashes(block.ngrams(n), doc_indices))
            .dictionary_encode()
            .indices
        )
        ngram_counts -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
    other_tokens = np.repeat(sizes.tokens - block.lengths, block.lengths)
    keys, estimates = _compute_ngram_estimates(
        block, counts, other_tokens, sizes.docs - 1
    )
    train_mask = block.in_training
    keys = keys[train_mask]
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            steps = np.rint(-_STEPS_PER_OCTAVE * np.log2(estimate[train_mask]))
        keys = keys << 8 | np.minimum(steps, _ZERO_STEP).astype(np.int64)
    keys, event_counts = np.unique(keys, return_counts=True)
    buckets, steps = np.divmod(keys, 1 << 8 * len(counts))
    return pa.table({"bucket": buckets, "steps": steps, "events": event_counts})


def _fit_bucket_weights(
    events: pa.Table, estimate_mask: np.ndarray, uniform_prob: float
) -> np.ndarray:
    """Fit one bucket's mixture weights by expectation-maximisation."""
    shifts = 8 * np.arange(len(estimate_mask) - 1)[::-1, None]
    steps = np.asarray(events["steps"]) >> shifts & 0xFF
    event_counts = np.asarray(events["events"])
    estimates = np.where(steps < _ZERO_STEP, 2.0 ** (-steps / _STEPS_PER_OCTAVE), 0)
    estimates = np.vstack([np.full(len(event_counts), uniform_prob), estimates])
    weights = estimate_mask / estimate_mask.sum()
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (event_counts / (weights @ estimates)))
            + _PRIOR_EVENTS * estimate_mask
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _score_block(
    sizes: _CorpusStats, weights: np.ndarray, block: Block, counts: np.ndarray
) -> pa.Table:
    buckets, estimates = _compute_ngram_estimates(
        block, counts, sizes.tokens, sizes.docs
    )
    probabilities = weights[0, buckets] / (sizes.vocabulary + 1)
    for weight, estimate in zip(weights[1:], estimates):
        probabilities += weight[buckets] * estimate
    unigram_probs = (counts[0] + 0.5) / (sizes.tokens + 0.5 * (sizes.vocabulary + 1))
    sum_by_document = partial(np.add.reduceat, indices=block.starts)
    return pa.table(
        {
            "doc_id": block.docs.field("doc_id"),
            "held_out": ~np.asarray(block.docs.field("train")),
            "n_tokens": block.lengths,
            "n_known": sum_by_document(counts[0] > 0, dtype=np.int64),
            "train_tokens": np.full(len(block.docs), sizes.tokens),
            "base_score": sum_by_document(np.log10(unigram_probs)),
            "score": sum_by_document(
                np.log10(probabilities if sizes.tokens else unigram_probs)
            ),
        }
    )
