"""The discriminant matches the textbook formula and separates low-quality text from prose on held-out documents."""

import math
import re
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    physical_plan,
    random_text,
)
from tests.support.compare import read_table
from tests.support.frames import create_df
from tickerfold.llm import quality_classifier, queries
from tickerfold.llm.quality_classifier import QualityModel, extract_features

GOOD = [random_text(seed, 30 + 9 * seed) + "." for seed in range(12)]
LOW_QUALITY_TEXTS = [
    random_text(seed, 30 + 7 * seed).replace(" ", "$# ") for seed in range(4)
] + ["Buy! " * n for n in (40, 55, 90)]


def labels(spark, *qualities):
    return create_df(spark, "doc_id bigint, quality int", *enumerate(qualities))


def character_kind(char):
    for chars, kind in (
        ("!?", "exclamations"),
        ("#%&*@\\{}", "symbols"),
        (" \t\n\v\f\r", None),
    ):
        if char in chars:
            return kind
    category = unicodedata.category(char)
    kind_by_major_category = {
        "N": "digits",
        "P": "stops",
        "S": "symbols",
        "C": "symbols",
    }
    return "upper_case" if category == "Lu" else kind_by_major_category.get(category[0])


def plain_statistics(text):
    """Compute every feature directly from characters, words and lines, without lookup tables or hashes."""
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    trigrams = list(zip(words, words[1:], words[2:]))
    line_counts = Counter(line for line in text.split("\n") if line.strip())
    n_words = len(words) + 20
    n_chars = len(text) + 120
    sizes = {
        "words": n_words,
        "word_length": n_chars / n_words,
        "line_words": n_words / (line_counts.total() + 1),
    }
    ratios = {
        kind: n / n_chars for kind, n in Counter(map(character_kind, text)).items()
    } | {
        "repeated_words": (len(words) - len(set(words))) / n_words,
        "top_word": max(Counter(words).values(), default=0) / n_words,
        "stutters": sum(word == next_word for word, next_word in pairwise(words))
        / n_words,
        "repeated_trigrams": (len(trigrams) - len(set(trigrams))) / n_words,
        "repeated_lines": sum(len(line) * (n - 1) for line, n in line_counts.items())
        / n_chars,
    }
    return [
        *(math.log(sizes[name]) for name in quality_classifier.SIZES),
        *(
            math.asin(math.sqrt(ratios.get(name, 0)))
            for name in quality_classifier.SHARES
        ),
    ]


def test_features_match_reference(sample_dir):
    sample_texts = [row["text"] for row in read_table(sample_dir, "documents")]
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            *GOOD,
            *LOW_QUALITY_TEXTS,
            "a b\na b\n\nA B\na b",
            *sample_texts,
        )
    ]
    assert extract_features(texts) == pytest.approx(
        np.array(list(map(plain_statistics, texts)))
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_log_odds_match_textbook_formula(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quality_classifier, "BROADCAST_LABELS", broadcast_limit)
    labels_df = labels(
        spark, *[1] * len(GOOD), *[0] * len(LOW_QUALITY_TEXTS), None, 7, 1
    )
    model = QualityModel.fit(
        documents(spark, *GOOD, *LOW_QUALITY_TEXTS, "no label", "odd label"),
        labels_df,
        0.3,
        0.2,
    )

    eval_features = extract_features(
        [text or "" for text in EDGE_CASE_TEXTS] + GOOD + LOW_QUALITY_TEXTS
    )
    train_features = extract_features(GOOD + LOW_QUALITY_TEXTS)
    pooled_cov = sum(
        len(texts) * np.cov(extract_features(texts).T, ddof=0)
        for texts in (GOOD, LOW_QUALITY_TEXTS)
    ) / len(train_features)
    variances = train_features.var(axis=0) + 1e-6

    def log_density(texts):
        blended_cov = 0.7 * np.cov(extract_features(texts).T, ddof=0) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(
            0.2 * variances * np.mean(np.diag(blended_cov) / variances) + 1e-6
        )
        centered = eval_features - extract_features(texts).mean(axis=0)
        squared_distances = (centered @ np.linalg.inv(covariance) * centered).sum(
            axis=1
        )
        return (
            np.log(len(texts) + 1)
            - (np.linalg.slogdet(covariance)[1] + squared_distances) / 2
        )

    actual = model.good.log_density(eval_features) - model.bad.log_density(
        eval_features
    )
    assert actual == pytest.approx(
        log_density(GOOD) - log_density(LOW_QUALITY_TEXTS), rel=1e-5
    )


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    model = QualityModel.fit(
        documents(spark, *GOOD, *LOW_QUALITY_TEXTS),
        labels(spark, *[1] * len(GOOD), *[0] * len(LOW_QUALITY_TEXTS)),
    )
    scored = model.score(
        documents(
            spark,
            random_text(99, 80),
            random_text(99, 80) + " Buy!" * 5000,
            *EDGE_CASE_TEXTS
        )
    )
    actual = collect_by_id(scored, "score", "predicted")
    assert (actual[0][1], actual[1][1]) == (1, 0)
    assert actual[2] == actual[3]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in actual.values()
    )
    assert "Exchange" not in physical_plan(scored)


@pytest.mark.parametrize(
    ("qualities", "score"), [((), 0.5), ((1, 1), 0.75), ((0,), 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, qualities, score):
    docs = documents(spark, *GOOD[:2], LOW_QUALITY_TEXTS[0], None)
    actual = collect_by_id(
        QualityModel.fit(docs, labels(spark, *qualities)).score(docs),
        "score",
        "predicted",
    )
    assert list(actual.values()) == [(pytest.approx(score), int(score >= 0.5))] * 4


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, _) in predictions.items()
    )
    assert not any(
        predictions[doc_id][0]
        for doc_id in collect_by_id(
            queries.training_labels(spark, sample_dir), "quality"
        )
    )
    held_out_labels = [
        row for row in read_table(sample_dir, "labels") if predictions[row["doc_id"]][0]
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]][1] == quality
                    for row in held_out_labels
                    if row["quality"] == quality
                ]
            )
            > 0.98
        )
