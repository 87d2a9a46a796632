"""A text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

A few features are extracted from each text and bucketized. Spark counts the trusted (positive) and unlabelled
texts for each combination of buckets across the corpus. The risk depends only on this contingency table, whose
size is bounded by the number of combinations, so the model is fitted on every document without repeated passes
over the corpus.

The class prior, the fraction of unlabelled text that is good, is estimated first (best-bin estimation, Garg et
al. 2021). The non-negative risk of Kiryo et al. (2017) is then minimized under that prior.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, get, lit

from stocktide.functions.columns import as_column
from stocktide.llm.batches import character_classes, code_points, apply_text_kernel
from stocktide.llm.shingles import split_words

# Bucket boundaries per feature; each value starts a new bucket. There are 1,166,400 combinations in total.
BANDS = {
    "words": (8, 30, 200, 2000),
    "word_length": (2.5, 4.0, 6.5, 8.0, 12.0),
    "top_word_share": (0.1, 0.2, 0.3, 0.45, 0.7),
    "distinct_word_share": (0.1, 0.25, 0.4, 0.55, 0.8),
    "letter_share": (0.3, 0.5, 0.6, 0.68, 0.75),
    "capital_share": (0.002, 0.06, 0.12, 0.25, 0.45),
    "mark_share": (0.005, 0.05, 0.075, 0.12, 0.2),
    "digit_share": (0.01, 0.05, 0.15, 0.4),
}

_LETTER, _CAPITAL, _DIGIT, _MARK = 1, 2, 3, 4
_CLASSES = {
    "L": _LETTER,
    "M": _LETTER,
    "Lu": _CAPITAL,
    "N": _DIGIT,
    "P": _MARK,
    "S": _MARK,
}

_MAX_BANDS = 1 + max(map(len, BANDS.values()))
_STEPS, _STEP_SIZE = 400, 0.1

GradientFn = Callable[[np.ndarray], np.ndarray]


def extract_text_features(text: Column | str) -> Column:
    """Compute the ``BANDS`` features over the full text, as a struct. All are 0 for null or empty text."""
    return apply_text_kernel(
        _compute_features,
        f"struct<{', '.join(f'{name}: double' for name in BANDS)}>",
        text,
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per feature bucket, plus the class prior. Create it with ``QualityModel.fit``."""

    weights: list[list[float]]
    prior: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Column | str, is_trusted: Column | str
    ) -> Self:
        """Fit the model on the output of ``extract_text_features``, with ``is_trusted`` marking known good rows.

        Rows whose flag is false or null are unlabelled and may also be good. The trusted rows must be
        representative of all good rows. If there are no trusted rows, every text scores 0.5.
        """
        features = as_column(features)
        training_df = df.select(
            features.alias("traits"), as_column(is_trusted).alias("trusted")
        )
        cell_counts = (
            training_df.groupBy(
                *_bucketize_features(col("traits")),
                (F.hash("traits") > 0).alias("fold"),
            )
            .agg(count_if("trusted").alias("trusted"), count("*").alias("all"))
            .toArrow()
            .sort_by([(name, "ascending") for name in (*BANDS, "fold")])
        )
        buckets = np.column_stack(
            [cell_counts[name].to_numpy() for name in BANDS]
        ) + _MAX_BANDS * np.arange(len(BANDS))
        fold, positive, unlabelled = (
            cell_counts[name].to_numpy() for name in ("fold", "trusted", "all")
        )
        if not positive.any():
            return cls([[0.0] * _MAX_BANDS] * len(BANDS), 0.0)
        prior = _estimate_class_prior(buckets, fold, positive, unlabelled)
        weights = _minimize_with_adam(
            buckets, _non_negative_risk(positive, unlabelled, prior), positive.sum()
        )
        return cls(weights.reshape(-1, _MAX_BANDS).tolist(), prior)

    def score(self, features: Column | str) -> Column:
        """Score the output of ``extract_text_features`` from 0 to 1; higher means more similar to trusted text."""
        logit = sum(
            get(lit(weights), bucket)
            for weights, bucket in zip(
                self.weights, _bucketize_features(as_column(features))
            )
        )
        return 1 / (1 + exp(-logit))


def _bucketize_features(features: Column) -> list[Column]:
    return [
        sum((features[name] >= edge).cast("int") for edge in edges).alias(name)
        for name, edges in BANDS.items()
    ]


def _compute_features(texts: pa.Array) -> pa.Array:
    codepoints, offsets = code_points(texts)
    n_classes = _MARK + 1
    char_counts = np.diff(offsets)
    flat_indices = np.repeat(
        np.arange(len(texts)) * n_classes, char_counts
    ) + character_classes(codepoints, _CLASSES)
    class_counts = np.bincount(flat_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    class_ratios = class_counts / np.maximum(char_counts, 1)[:, None]

    words, text_indices = split_words(texts)
    text_word_keys, frequencies = np.unique(
        (text_indices << 32) + words.indices.to_numpy(), return_counts=True
    )
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, text_word_keys >> 32, frequencies)
    word_count = np.bincount(text_indices, minlength=len(texts))
    inv_word_count = 1 / np.maximum(word_count, 1)
    features = {
        "words": word_count.astype(float),
        "word_length": class_counts[:, _LETTER:].sum(axis=1) * inv_word_count,
        "top_word_share": max_frequency * inv_word_count,
        "distinct_word_share": np.bincount(text_word_keys >> 32, minlength=len(texts))
        * inv_word_count,
        "letter_share": class_ratios[:, _LETTER] + class_ratios[:, _CAPITAL],
        "capital_share": class_ratios[:, _CAPITAL],
        "mark_share": class_ratios[:, _MARK],
        "digit_share": class_ratios[:, _DIGIT],
    }
    return pa.StructArray.from_arrays(list(features.values()), list(features))


def _minimize_with_adam(
    buckets: np.ndarray, gradient_fn: GradientFn, n_positive: int
) -> np.ndarray:
    """Minimize a risk with Adam. ``gradient_fn`` maps the cell scores to the gradient with respect to their logits.

    L2 regularization is applied to the weights and gets stronger as ``n_positive`` decreases.
    """
    weights, first_moment, second_moment = np.zeros((3, _MAX_BANDS * len(BANDS)))
    for step in range(1, _STEPS + 1):
        logit_gradients = gradient_fn(1 / (1 + np.exp(-weights[buckets].sum(axis=1))))
        gradient = np.bincount(
            buckets.ravel(), np.repeat(logit_gradients, len(BANDS)), len(weights)
        )
        gradient = gradient + (1e-4 + 0.1 / max(n_positive, 1)) * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * first_moment / (
            np.sqrt(second_moment) + 1e-9
        )
    return weights


def _estimate_class_prior(
    buckets: np.ndarray, fold: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of good text as the ratio of unlabelled to positive mass among the top-scoring texts.

    Each of the two folds is scored by a model trained on the other, so overfitting cannot bias the ratio downward.
    """
    logits = np.zeros(len(buckets))
    for train_mask in (fold, ~fold):
        weights = _minimize_with_adam(
            buckets[train_mask],
            _logistic_risk(positive[train_mask], unlabelled[train_mask]),
            positive[train_mask].sum(),
        )
        logits[~train_mask] = weights[buckets[~train_mask]].sum(axis=1)
    _, rank = np.unique(-logits, return_inverse=True)
    positive_mass, unlabelled_mass = (
        np.cumsum(np.bincount(rank, counts)) / counts.sum()
        for counts in (positive, unlabelled)
    )
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * counts.sum()))
        for counts in (positive, unlabelled)
    )
    best_cutoff = np.argmax(positive_mass / (unlabelled_mass + error_bound))
    return min(1.0, float(unlabelled_mass[best_cutoff] / positive_mass[best_cutoff]))


def _logistic_risk(positive: np.ndarray, unlabelled: np.ndarray) -> GradientFn:
    """Return the gradient function of the class-balanced logistic loss for positive versus unlabelled text."""
    positive, unlabelled = (
        counts / max(counts.sum(), 1) for counts in (positive, unlabelled)
    )
    return lambda scores: unlabelled * scores - positive * (1 - scores)


def _non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> GradientFn:
    """Return the gradient function of the sigmoid loss on positives plus negatives (all text minus the positives).

    The true loss on negatives cannot be below zero. If its estimate is, the model is overfitting the trusted
    texts, so the step performs gradient ascent on that term instead.
    """
    positive_mass = prior * positive / positive.sum()
    negative_mass = unlabelled / unlabelled.sum() - positive_mass
    return (
        lambda scores: (
            negative_mass - positive_mass
            if negative_mass @ scores >= 0
            else -negative_mass
        )
        * scores
        * (1 - scores)
    )
