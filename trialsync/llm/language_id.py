"""Hierarchical language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams. Families are classified
one-vs-rest, so the number of SVMs grows only linearly with the labels. Languages within a family are
classified one-vs-one, so each SVM learns what distinguishes its pair rather than what they share.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialsync.llm.arrays import (
    from_blobs,
    lengths_to_row_indices,
    sliding_window_values,
    to_blobs,
)
from trialsync.llm.sharing import share
from trialsync.llm.texts import apply_to_text, filter_by_annotation

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
_FEATURES = 1 << _FEATURE_BITS
# Odd hash multipliers, one for each n-gram length from one to four bytes.
_GRAM_HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)
_SLICE_BYTES = 1 << 18
_BYTES_PER_COUNT = 1 << 19

# For each SVM trained on a language: the SVM id, the class label and the maximum number of texts.
_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct({"contest": pa.int64(), "sign": pa.float64(), "quota": pa.int64()})
)
_ERROR_COST = 10.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# A text exactly on the SVM margin gets a confidence of 98%.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageClassifier:
    """Languages grouped by family, and SVM weights: a row per family, then per within-family pair."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language of each row and a confidence from 0 to 1."""
        margins = self.weights @ features.T
        family_pred, confidence = _predict_one_vs_rest(margins[: len(self.families)])
        margins = iter(margins[len(self.families) :])
        labels = np.empty(len(features), object)
        for family_id, languages in enumerate(self.families):
            lang_pred, lang_confidence = _predict_one_vs_one(
                margins, len(languages), len(features)
            )
            in_family = family_pred == family_id
            labels[in_family] = np.array(languages, object)[lang_pred[in_family]]
            confidence[in_family] *= lang_confidence[in_family]
        return labels, confidence


def fit_language_classifier(
    labelled_docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_size: int = 1500,
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Each SVM is trained in a separate task, on at most ``sample_size`` distinct, untruncated texts
    per class. Texts are sampled by hash, so duplicate rows and row order do not affect their
    weight. A class with more than ``sample_size`` languages gets one text per language.

    The number of languages is unlimited. The model uses 32 kB per family and per pair within a
    family, regardless of corpus size.
    """
    valid_docs = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    counts_df = valid_docs.groupBy("lang").agg(F.approx_count_distinct("draw"))
    lang_counts = dict(counts_df.collect())
    family_groups = _group_by_family(sorted(lang_counts), families)
    if len(lang_counts) < 2:
        return LanguageClassifier(
            family_groups, np.zeros((len(family_groups), _FEATURES), np.float32)
        )

    features = apply_to_text(
        _extract_sparse_features,
        "columns:binary, values:binary",
        slice_bytes=_SLICE_BYTES,
    )
    examples = _sample_per_language(valid_docs, lang_counts, sample_size).select(
        "lang", "place", features.alias("x")
    )
    weights_df = (
        _assign_to_classifiers(examples, family_groups, sample_size)
        .select("contest", "sign", "lang", "place", "x.*")
        .groupBy("contest")
        .applyInArrow(_train_svm, "contest long, weights binary")
    )
    weights, _ = from_blobs(
        weights_df.toArrow().sort_by("contest")["weights"], np.float32
    )
    return LanguageClassifier(family_groups, weights.reshape(-1, _FEATURES))


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add or replace the columns ``lang_pred`` and ``score``, a confidence from 0 to 1.

    Only ``text`` is read, and it is never truncated. A text that is null or has no letters gets
    ``und`` and 0, as does every text if the classifier has no languages. Voting ties are broken by
    larger margin, then by label order. Duplicate rows get identical results, and empty input gives
    empty output.
    """
    broadcast_model = share(docs.sparkSession, classifier)
    prediction = apply_to_text(
        partial(_predict_languages, broadcast_model),
        "lang_pred:string, score:double",
        slice_bytes=_SLICE_BYTES,
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, classifier: LanguageClassifier, *, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, leaving columns unchanged.

    If the classifier has no languages, it cannot score rows and only texts without letters are
    dropped.
    """
    if not classifier.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return filter_by_annotation(
        docs, partial(identify_languages, classifier=classifier), is_identified
    )


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_lang = {
        code: ("family", name) for name, codes in families.items() for code in codes
    }
    groups = {}
    for language in languages:
        groups.setdefault(family_by_lang.get(language, language), []).append(language)
    return list(groups.values())


def _assign_to_classifiers(
    examples: DataFrame, families: list[list[str]], sample_size: int
) -> DataFrame:
    """Explode each example into one row per SVM (``contest``) it trains, with its label (``sign``)."""
    assignments = {
        language: [(family_id, 1.0, sample_size // len(languages) or 1)]
        for family_id, languages in enumerate(families)
        for language in languages
    }
    pairs = (pair for languages in families for pair in combinations(languages, 2))
    for svm_id, pair in enumerate(pairs, len(families)):
        for language, label in zip(pair, (1.0, -1.0)):
            assignments[language].append((svm_id, label, sample_size))
    table = pa.table(
        {
            "lang": list(assignments),
            "seats": pa.array(list(assignments.values()), _ASSIGNMENTS_TYPE),
        }
    )
    assignments_df = F.broadcast(examples.sparkSession.createDataFrame(table))

    # Each language also supplies negatives for every other family. Generate those only as needed.
    quotas = [
        sample_size // max(len(assignments) - len(languages), 1) or 1
        for languages in families
    ]
    negatives_sql = f"""
        transform(array({", ".join(map(str, quotas))}), (quota, family) -> named_struct(
            'contest', bigint(family), 'sign', -1D,
            'quota', if(family = seats[0].contest, 0L, quota)))
    """
    assignments_sql = (
        f"if(place <= {max(quotas)}, concat(seats, {negatives_sql}), seats)"
    )
    assigned = examples.join(assignments_df, "lang").selectExpr(
        *examples.columns, f"inline({assignments_sql})"
    )
    return assigned.filter(F.col("place") <= F.col("quota"))


def _sample_per_language(
    docs: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, pre-filtering to reduce the shuffle."""
    fractions = [(1.5 * sample_size + 50) / count for count in lang_counts.values()]
    fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    candidates = docs.filter(F.col("draw") / 2.0**63 <= fraction).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padding = " " * (len(_GRAM_HASHES) - 1)
    data, offsets = from_blobs(
        pc.binary_join_element_wise(padding, lowercased, padding, "")
    )
    windows = sliding_window_values(
        np.frombuffer(data.tobytes().translate(_LETTER_BYTES), np.uint8), np.uint32
    )
    counts = np.zeros((len(texts), _FEATURES), np.float32)
    for start in range(0, len(windows), _BYTES_PER_COUNT):
        chunk = windows[start : start + _BYTES_PER_COUNT].copy()
        row_starts = (
            lengths_to_row_indices(np.diff(np.clip(offsets - start, 0, len(chunk))))
            * _FEATURES
        )
        flat_indices = np.empty((len(_GRAM_HASHES), len(chunk)), np.int64)
        for size, multiplier in enumerate(_GRAM_HASHES, start=1):
            ngrams = chunk & ((1 << 8 * size) - 1)
            np.add(
                row_starts,
                ngrams * multiplier >> (32 - _FEATURE_BITS),
                out=flat_indices[size - 1],
            )
        counts += np.bincount(flat_indices.ravel(), minlength=counts.size).reshape(
            counts.shape
        )
    counts[:, 0] = 0  # N-grams without letters hash to bucket 0.
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_sparse_features(texts: pa.Array) -> dict:
    features = _extract_features(texts)
    rows, columns = np.nonzero(features)
    offsets = np.searchsorted(rows, range(len(texts) + 1))
    return {
        "columns": to_blobs(columns.astype(np.uint16), offsets),
        "values": to_blobs(features[rows, columns], offsets),
    }


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    examples = examples.sort_by([("place", "ascending"), ("lang", "ascending")])
    columns, offsets = from_blobs(examples["columns"], np.uint16)
    values, _ = from_blobs(examples["values"], np.float32)
    labels = examples["sign"].to_pylist()
    weights = np.zeros(_FEATURES, np.float32)
    duals = [0.0] * len(labels)
    ridge = 0.5 / _ERROR_COST
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            margin = labels[row] * float(
                weights.take(columns[row_slice]) @ values[row_slice]
            )
            step = max(-duals[row], (1 - margin - ridge * duals[row]) / (1 + ridge))
            if step:
                duals[row] += step
                weights[columns[row_slice]] += step * labels[row] * values[row_slice]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {
            "contest": examples["contest"][:1],
            "weights": to_blobs(weights, [0, _FEATURES]),
        }
    )


def _predict_one_vs_rest(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the highest margin, and a confidence from its gap to the second highest."""
    second, first = np.sort(
        np.vstack([np.full_like(margins[:1], -np.inf), margins]), axis=0
    )[-2:]
    return margins.argmax(axis=0), _margin_to_confidence((first - second) / 2)


def _margin_to_confidence(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * _MARGIN_SLOPE * margin)


def _predict_one_vs_one(
    margins: Iterator[np.ndarray], n_classes: int, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most pairwise votes, and a confidence from its minimum margin."""
    votes = np.zeros((n_classes, n_rows))
    min_margins = np.full((n_classes, n_rows), np.inf)
    for (first, second), margin in zip(combinations(range(n_classes), 2), margins):
        for class_id, signed_margin in ((first, margin), (second, -margin)):
            votes[class_id] += signed_margin > 0
            min_margins[class_id] = np.minimum(min_margins[class_id], signed_margin)
    confidence = _margin_to_confidence(min_margins)
    predictions = np.argmax(votes + 0.5 * confidence, axis=0)
    return predictions, confidence[predictions, np.arange(n_rows)]


def _predict_languages(shared: Broadcast, texts: pa.Array) -> dict:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL").fill_null(False))
    if shared.value.families and has_letters.any():
        features = _extract_features(texts.filter(has_letters)).astype(np.float64)
        labels[has_letters], scores[has_letters] = shared.value.predict(features)
    # Round off floating-point noise, which depends on the rows batched in the matrix product.
    return {"lang_pred": pa.array(labels, pa.string()), "score": scores.round(6)}
