"""Quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

A text is represented as the set of its hashed word and word-shape n-grams. Each binary feature is scaled by its
log-count ratio between the two classes, computed in Spark over all labelled documents. A linear model with hinge loss
is then fitted to a bounded sample by dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts its
margins into scores (Platt, 1999).
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.arrays import (
    changes,
    distinct,
    iter_ngram_hashes,
    iter_utf8_texts,
    hash_words,
)
from finishline.llm.documents import null_to_empty
from finishline.llm.examples import SampleLimits, get_consistent_labels
from finishline.llm.runs import staging

FEATURE_BITS = 18
# Broadcast up to this many labels to avoid shuffling the much larger texts; above it, fall back to a shuffle join.
MAX_BROADCAST_LABELS = 5_000_000
_FEATURES = 1 << FEATURE_BITS
_WORD_GRAMS, _SHAPE_GRAMS = 2, 3

# Word shapes map uppercase letters to A, other letters to a and digits to 0; punctuation is unchanged.
_CHAR_CLASSES = {
    b"A": string.ascii_uppercase.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
}
_CHAR_CLASSES[b"0"] = string.digits.encode()
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()),
)


def indicators(text: bytes) -> np.ndarray:
    """Return the distinct feature indices of a text.

    Word shapes collapse consecutive identical characters and encode whether the word repeats the previous word.
    """
    word_hashes = hash_words(text.split())
    shape_chars = np.frombuffer(text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shape_hashes = ~hash_words(
        shape_chars[changes(shape_chars)].tobytes().split()
    ) + changes(word_hashes)
    ngrams = np.concatenate(
        [
            *iter_ngram_hashes(word_hashes, _WORD_GRAMS),
            *iter_ngram_hashes(shape_hashes, _SHAPE_GRAMS),
        ]
    )
    return distinct((ngrams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def _normalize_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalised so that long texts do not outweigh short ones."""
    values = ratios[features]
    return values / (np.sqrt(values @ values) or 1.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios``, and the ``weights`` and ``bias`` of a calibrated linear model over them."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text has label 1. Null or empty texts are scored on the bias alone."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            feature_sets = map(indicators, iter_utf8_texts(texts))
            margins = np.array(
                [
                    self.weights[features] @ _normalize_features(self.ratios, features)
                    for features in feature_sets
                ]
            )
            return pa.array(_sigmoid(margins + self.bias), pa.float64())

        return quality_score(text.cast("string"))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency per label within a partition."""
    counts = np.zeros((2, _FEATURES), np.int64)
    for batch in batches:
        for text, label in zip(
            iter_utf8_texts(batch["text"]), batch["label"].to_pylist()
        ):
            counts[label][indicators(text)] += 1
    features = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": features, "bad": counts[0, features], "good": counts[1, features]}
    )


def log_count_ratios(examples: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Return the log ratio of each feature's smoothed relative frequency under label 1 to that under label 0."""
    partition_counts = examples.mapInArrow(
        _count_features, "feature bigint, bad bigint, good bigint"
    )
    totals = (
        partition_counts.groupBy("feature").agg(F.sum("bad"), F.sum("good")).toArrow()
    )
    features, neg_counts, pos_counts = (column.to_numpy() for column in totals.columns)
    neg_counts = neg_counts + smoothing
    pos_counts = pos_counts + smoothing
    ratios = np.zeros(_FEATURES)
    ratios[features] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    signs: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the total hinge loss.

    Uses shrinking: an example whose multiplier stays at a bound leaves the active set until the others converge.
    Stops when a pass over all examples finds no projected gradient above ``tolerance``.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = np.zeros(len(examples))
    all_indices = active = np.arange(len(examples))
    rng = np.random.default_rng(0)
    while True:
        max_gradient, next_active = 0.0, []
        for index in rng.permutation(active):
            features = examples[index]
            sign = signs[index]
            old_alpha = alphas[index]
            values = _normalize_features(ratios, features)
            gradient = sign * (weights[features] @ values + bias) - 1
            if (old_alpha == 0 and gradient >= 0) or (
                old_alpha == cost and gradient <= 0
            ):
                continue
            alphas[index] = min(
                max(old_alpha - gradient / (values @ values + 1), 0.0), cost
            )
            step = sign * (alphas[index] - old_alpha)
            weights[features] += step * values
            bias += step
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(index)
        if max_gradient <= tolerance and active is all_indices:
            return weights, bias
        active = all_indices if max_gradient <= tolerance else np.array(next_active)


def _fit_sigmoid(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds, using Newton's method on Platt's smoothed targets."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probabilities = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            sample_weights * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(
            hessian,
            inputs.T @ (sample_weights * (probabilities - targets)) + 1e-6 * coefs,
        )
    return coefs


def _fit_sample(
    ratios: np.ndarray, cost: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit and calibrate the model on the whole sample, in sampling order."""
    examples, labels, class_totals = [], [], []
    for batch in batches:
        examples += map(indicators, iter_utf8_texts(batch["text"]))
        labels += batch["label"].to_pylist()
        class_totals += batch["labelled"].to_pylist()
    if examples:
        labels = np.array(labels)
        weights, bias = dual_coordinate_descent(
            examples, 2.0 * labels - 1, ratios, cost
        )
        margins = np.array(
            [
                weights[features] @ _normalize_features(ratios, features) + bias
                for features in examples
            ]
        )
        slope, intercept = _fit_sigmoid(
            margins, labels == 1, np.array(class_totals) / np.bincount(labels)[labels]
        )
        yield pa.record_batch(
            {
                "weights": [(slope * weights).tobytes()],
                "bias": [slope * bias + intercept],
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on ``docs`` using ``labels``, which has ``doc_id`` and a ``label`` of 0 or 1.

    Feature counts cover every labelled row, including duplicates. The SVM is fitted on a single executor, using as
    many documents as ``sample`` allows. Null texts are treated as empty. Null ids, labels other than 0 and 1, and ids
    with conflicting labels are excluded. Other columns are ignored. With no training data, every score is 0.5.
    """
    with staging(docs.sparkSession) as stage:
        valid_labels = labels.select("doc_id", F.col("label").try_cast("int")).filter(
            "label IN (0, 1)"
        )
        labels = stage(get_consistent_labels(valid_labels))
        label_lookup = (
            F.broadcast(labels) if labels.count() <= MAX_BROADCAST_LABELS else labels
        )
        ratios = log_count_ratios(
            docs.select("doc_id", null_to_empty("text").alias("text")).join(
                label_lookup, "doc_id"
            )
        )
        examples = (
            sample.draw(docs, labels, stage)
            .repartition(1)
            .sortWithinPartitions("place")
        )
        model_rows = examples.mapInArrow(
            partial(_fit_sample, ratios, cost), "weights binary, bias double"
        ).collect()
    if not model_rows:
        return QualityModel(ratios, np.zeros(_FEATURES), 0.0)
    return QualityModel(
        ratios, np.frombuffer(model_rows[0].weights), model_rows[0].bias
    )
