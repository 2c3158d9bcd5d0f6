"""Quality scoring with a regularised quadratic discriminant (Friedman, "Regularized Discriminant Analysis", 1989).

Each text is reduced to a small feature vector, transformed to be approximately normal. Spark aggregates the feature
moments per label. Each class is modelled as a Gaussian whose covariance is shrunk towards the pooled covariance, then
towards a spherical one, and stored as its inverse Cholesky factor. The score is the posterior probability of label 1,
computed from the difference of the two log densities.

Null and empty texts are scored like very short ones. Labels other than 0 and 1, and labels with no matching document,
are ignored; duplicate rows are counted each time. Unless both labels are present, every text gets the smoothed prior of
label 1, which is 0.5 when there are no labels. A score of exactly 0.5 predicts 1. Long texts are not truncated, empty
input yields empty output, and existing output columns are overwritten.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tickerfold.llm.shingles import shingle_hashes, hash_words, split_utf8_words
from tickerfold.llm.tasks import with_text_columns
from tickerfold.operators.keys import aggregate

# Size features are log-transformed; ratio features use the arcsine square root transform.
SIZES = ("words", "word_length", "line_words")
SHARES = (
    *("upper_case", "digits", "stops", "exclamations", "symbols"),
    *("repeated_words", "top_word", "stutters", "repeated_trigrams", "repeated_lines"),
)
BROADCAST_LABELS = 2_000_000

_N_STATISTICS = len(SIZES) + len(SHARES)
_PLAIN, _UPPER_CASE, _DIGIT, _STOP, _EXCLAMATION, _SYMBOL, _SPACE = range(7)
# Smooth features with pseudo-counts of plain prose so that very short texts cannot produce extreme values.
_PRIOR_WORDS, _PRIOR_CHARS = 20, 120
_LEAST_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log prior plus the log density for each row, up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        ).sum(axis=1)
        return self.log_prior + np.log(self.whitener.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary quality classifier with one Gaussian per class, a few kilobytes in total."""

    bad: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        sphering: float = 0.1,
    ) -> QualityModel:
        """Fit the model on all ``docs`` that have a ``quality`` label in ``labels``.

        ``pooling`` and ``sphering`` are the shrinkage weights, from 0 to 1, for the pooled and spherical covariance
        targets. The latter is isotropic after scaling each feature by its overall standard deviation.
        """
        if not (0 <= pooling <= 1 and 0 <= sphering <= 1):
            raise ValueError("pooling and sphering must be from 0 to 1")
        moments = _class_moments(docs, labels)
        n_total, overall_mean, overall_cov = _gaussian_from_moments(moments.sum(axis=0))
        class_stats = [
            _gaussian_from_moments(m) if m[0, 0] else (0, overall_mean, overall_cov)
            for m in moments
        ]
        pooled_cov = sum(n * covariance for n, _, covariance in class_stats) / max(
            n_total, 1
        )
        variances = overall_cov.diagonal() + _LEAST_VARIANCE

        def build_regularised_gaussian(
            n: float, mean: np.ndarray, covariance: np.ndarray
        ) -> Gaussian:
            blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
            spherical_target = variances * np.mean(blended_cov.diagonal() / variances)
            factor = np.linalg.cholesky(
                (1 - sphering) * blended_cov
                + np.diag(sphering * spherical_target + _LEAST_VARIANCE)
            )
            return Gaussian(
                mean, np.linalg.inv(factor), np.log((n + 1) / (n_total + 2))
            )

        return cls(*(build_regularised_gaussian(*stats) for stats in class_stats))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row produced by `extract_features`."""
        return (
            1
            + np.tanh(
                (self.good.log_density(features) - self.bad.log_density(features)) / 2
            )
        ) / 2

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and the ``predicted`` label to ``docs``, without a shuffle."""
        scored_df = with_text_columns(
            docs,
            lambda texts: [self.probabilities(extract_features(texts.to_pylist()))],
            "score double",
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def extract_features(texts: Sequence[str]) -> np.ndarray:
    """Return a matrix of the transformed `SIZES` and `SHARES` features, with one row per text."""
    raw_stats = np.array(list(map(_compute_text_stats, texts)), float).reshape(
        -1, _N_STATISTICS
    )
    return np.hstack(
        [
            np.log(raw_stats[:, : len(SIZES)]),
            np.arcsin(np.sqrt(raw_stats[:, len(SIZES) :])),
        ]
    )


def _compute_text_stats(text: str) -> list[float]:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    char_counts = np.bincount(
        _character_classes().take(code_points), minlength=_SPACE + 1
    )
    word_hashes = hash_words(split_utf8_words(text.encode()))
    _, frequencies = np.unique(word_hashes, return_counts=True)
    lines = [line for line in text.split("\n") if line.strip()]
    repeat_counts = (
        len(word_hashes) - len(frequencies),
        frequencies.max(initial=0),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
        max(0, len(word_hashes) - 2 - len(shingle_hashes(word_hashes, 3))),
    )
    return [
        len(word_hashes) + _PRIOR_WORDS,
        (len(text) + _PRIOR_CHARS) / (len(word_hashes) + _PRIOR_WORDS),
        (len(word_hashes) + _PRIOR_WORDS) / (len(lines) + 1),
        *(char_counts[_UPPER_CASE:_SPACE] / (len(text) + _PRIOR_CHARS)),
        *(n / (len(word_hashes) + _PRIOR_WORDS) for n in repeat_counts),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / (len(text) + _PRIOR_CHARS),
    ]


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, using Unicode categories with a few overrides."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )
    classes = np.full(len(categories), _PLAIN, np.uint8)
    for prefix, char_class in (
        ("Lu", _UPPER_CASE),
        ("N", _DIGIT),
        ("P", _STOP),
        ("S", _SYMBOL),
        ("C", _SYMBOL),
    ):
        classes[np.char.startswith(categories, prefix)] = char_class
    for chars, char_class in (
        ("!?", _EXCLAMATION),
        ("#%&*@\\{}", _SYMBOL),
        (" \t\n\v\f\r", _SPACE),
    ):
        classes[list(map(ord, chars))] = char_class
    return classes


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of the (1, features) vectors for each label.

    Texts are never shuffled. Labels are broadcast if their row count is small enough; otherwise, features are
    extracted and the text is dropped before the join.
    """

    def with_features(df: DataFrame) -> DataFrame:
        return with_text_columns(
            df,
            lambda texts: [extract_features(texts.to_pylist()).tolist()],
            "x array<double>",
        )

    texts_df = docs.select("doc_id", "text")
    labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    if labels.count() <= BROADCAST_LABELS:
        labelled_df = with_features(texts_df.join(broadcast(labels), "doc_id"))
    else:
        labelled_df = with_features(texts_df).drop("text").join(labels, "doc_id")
    terms = ["1D", *(f"x[{i}]" for i in range(_N_STATISTICS))]
    rows, columns = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[row]} * {terms[column]})" for row, column in zip(rows, columns)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    for label, values in aggregate(
        labelled_df, ["quality"], f"array({sums_sql}) AS sums"
    ).collect():
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _gaussian_from_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from one `_class_moments` matrix."""
    n = moments[0, 0]
    mean = moments[0, 1:] / max(n, 1)
    return n, mean, moments[1:, 1:] / max(n, 1) - np.outer(mean, mean)
