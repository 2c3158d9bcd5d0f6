"""Tests that forward-backward matches summing over all segmentations, and of language ID on unseen documents."""

import math
import re
import tracemalloc

import numpy as np
import pytest

from tests.llm.support import collect_by_id, documents, random_text
from tests.support.compare import read_table
from tests.support.frames import create_df
from tickerfold.llm import language_id, queries
from tickerfold.llm.language_id import LanguageModel
from tickerfold.llm.vocabulary import read_ranks, resolve_vocabulary_path

PIECES = [" ", "a", "b", " a", "ab", "ba", "aba", " ab", "bb"]
WORDS = ["a", "abab", "bbabab", "ababababa", "aabaaabbaa"]


def segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture
def tiny():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    return (
        LanguageModel(PIECES, ["x", "y"], np.zeros(2), np.log(probabilities)),
        probabilities,
    )


def fit(spark, *rows):
    docs = documents(spark, *({"lang": lang, "text": text} for lang, text in rows))
    return LanguageModel.fit(
        docs, resolve_vocabulary_path(queries.MULTILINGUAL_RANKS), iterations=2
    )


@pytest.mark.parametrize("stretch_bytes", [1, 3, 128])
def test_likelihood_matches_sum_over_all_segmentations(
    tiny, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", stretch_bytes)
    model, probabilities = tiny
    expected = [
        sum(probabilities[seg].prod(axis=0) for seg in segmentations(f" {word}"))
        for word in WORDS
    ]
    assert model.log_likelihoods([word.encode() for word in WORDS]) == pytest.approx(
        np.log(expected)
    )


@pytest.mark.parametrize("word_bytes", [100_000, 20])
def test_memory_does_not_grow_with_bytes_times_languages(word_bytes):
    rng, n_languages = np.random.default_rng(1), 300
    weights = np.log(rng.dirichlet(np.ones(len(PIECES)), n_languages).T)
    model = LanguageModel(
        PIECES, list(map(str, range(n_languages))), np.zeros(n_languages), weights
    )
    words = [
        "".join(word)
        for word in rng.choice(["a", "b"], 100_000).reshape(-1, word_bytes)
    ]
    tracemalloc.start()
    actual = model.log_likelihoods([word.encode() for word in words])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 100_000 * n_languages * 8 / 3

    text, forward = f" {words[-1]}", [0.0]
    for end in range(1, len(text) + 1):
        paths = [
            forward[-len(piece)] + weights[n, 7]
            for n, piece in enumerate(PIECES)
            if text.endswith(piece, 0, end)
        ]
        forward.append(np.logaddexp.reduce(paths))
    assert actual[-1, 7] == pytest.approx(forward[-1], rel=1e-12)


def test_megabyte_long_word_is_chunked_without_changing_score(monkeypatch):
    rng = np.random.default_rng(2)
    pieces = list(read_ranks(resolve_vocabulary_path(queries.MULTILINGUAL_RANKS)))
    model = LanguageModel(
        pieces,
        ["x", "y"],
        np.zeros(2),
        np.log(rng.dirichlet(np.ones(len(pieces)), 2).T),
    )
    word = "".join(map(chr, rng.integers(0x4E00, 0x9FA5, 350_000))).encode()
    chunks, _ = model._stretches([word])
    assert (
        "".join(chunks).encode("latin-1") == b" " + word and max(map(len, chunks)) < 256
    )

    full_scores, prefix_scores = model.log_likelihoods([word, word[:30_000]])
    assert full_scores == pytest.approx(35 * prefix_scores, rel=0.02)
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", len(word))
    assert prefix_scores == pytest.approx(
        model.log_likelihoods([word[:30_000]])[0], rel=1e-12
    )


@pytest.mark.parametrize("stretch_bytes", [2, 128])
def test_expected_piece_counts_are_weighted_over_all_segmentations(
    spark, tiny, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", stretch_bytes)
    model, probabilities = tiny
    rows = [("xy"[n % 2], word.encode(), n + 1) for n, word in enumerate(WORDS)]
    expected = np.zeros_like(probabilities)
    for n, word in enumerate(WORDS):
        weighted_segs = [
            (seg, math.prod(probabilities[seg, n % 2]))
            for seg in segmentations(f" {word}")
        ]
        for seg, weight in weighted_segs:
            np.add.at(
                expected[:, n % 2],
                seg,
                (n + 1) * weight / sum(w for _, w in weighted_segs),
            )
    assert model.expected_pieces(
        create_df(spark, "lang string, word binary, n bigint", *rows)
    ) == pytest.approx(expected)


def test_fit_and_predict_match_brute_force_em(spark, monkeypatch):
    monkeypatch.setattr("tickerfold.llm.language_id.read_ranks", lambda _: PIECES)
    train = [
        ("x", "abab, ABA a"),
        ("y", "bb bba-b"),
        ("x", "ab ab"),
        ("y", "bbabb"),
        ("x", "ab ab"),
        (None, "aaa"),
    ]
    test_texts = ["ab", "b A", "bab!bb", "aa 7 ba"]

    def segment_words(text):
        return [
            list(segmentations(f" {word}"))
            for word in re.findall("[ab]+", text.lower())
        ]

    words = [
        ("xy".index(lang), segs)
        for lang, text in train
        if lang
        for segs in segment_words(text)
    ]
    probabilities = np.full((len(PIECES), 2), 1 / len(PIECES))
    for _ in range(3):
        counts = np.zeros_like(probabilities)
        for lang, segs in words:
            weights = [math.prod(probabilities[seg, lang]) for seg in segs]
            for seg, weight in zip(segs, weights):
                np.add.at(counts[:, lang], seg, weight / sum(weights))
        probabilities = 0.7 * counts / counts.sum(axis=0) + 0.3 / len(PIECES)

    def brute_force_predict(text):
        likelihoods = (
            sum(probabilities[seg].prod(axis=0) for seg in segs)
            for segs in segment_words(text)
        )
        joint = math.prod(likelihoods) * np.bincount([lang for lang, _ in words])
        return "xy"[joint.argmax()], pytest.approx(joint.max() / joint.sum(), rel=1e-5)

    docs = documents(spark, *({"lang": lang, "text": text} for lang, text in train))
    predictions_df = LanguageModel.fit(
        docs, "unread", iterations=3, smoothing=0.3
    ).predict(documents(spark, *test_texts))
    assert collect_by_id(predictions_df, "lang_pred", "score") == dict(
        enumerate(map(brute_force_predict, test_texts))
    )


def test_predicts_from_full_text_in_any_script_and_case(spark):
    latin, greek = "aeioklmn", "αεοκλμνπ"
    invalid_rows = [(None, "zzz"), ("no", "1"), ("la", None)]
    model = fit(
        spark,
        ("la", random_text(0, 300, latin)),
        ("el", random_text(0, 300, greek)),
        *invalid_rows,
    )
    texts = {
        random_text(1, 5, latin): "la",
        random_text(1, 5, greek).upper(): "el",
        f"{random_text(2, 3000, latin)} {random_text(3, 9000, greek)}": "el",
        random_text(4, 2000, greek).replace(" ", ""): "el",
    } | dict.fromkeys([None, "", " \n", "12 € ① 😀"], "und")
    actual = collect_by_id(
        model.predict(documents(spark, *texts, "数据")), "lang_pred", "score"
    )
    assert actual.pop(len(texts))[0] in ("la", "el")
    assert actual == {
        n: (lang, pytest.approx(float(lang != "und")))
        for n, lang in enumerate(texts.values())
    }


def test_ties_resolve_to_first_language(spark):
    model = fit(spark, ("b", "same"), ("a", "same"))
    assert collect_by_id(
        model.predict(documents(spark, "same")), "lang_pred", "score"
    ) == {0: ("a", 0.5)}


def test_predicts_undetermined_without_training_data(spark):
    assert collect_by_id(
        fit(spark).predict(documents(spark, "text")), "lang_pred", "score"
    ) == {0: ("und", 0)}


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions = collect_by_id(
        queries.languages(spark, corpus_dir), "held_out", "lang_pred"
    )
    held_out = [
        row
        for row in read_table(corpus_dir, "documents")
        if predictions[row["doc_id"]][0]
    ]
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out])
        > 0.97
    )
