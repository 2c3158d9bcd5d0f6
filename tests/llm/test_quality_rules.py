"""Base counts match brute force, and the template-line and depletion thresholds are applied exactly."""

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    physical_plan,
    random_text,
)
from tests.support.frames import CLUSTER_LIKE_CONF, collect_tuples
from tickerfold.llm import queries
from tickerfold.llm.quality_rules import (
    QualityThresholds,
    apply_rules,
    with_base_counts,
)
from tickerfold.session import settings


def brute_force_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "a ", "b ", "a\n", "é#\r\n", "\n", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        random_text(0, 60_000) + " " + random_text(0, 11),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(200)]
    counts_df = with_base_counts(documents(spark, *texts))
    actual = collect_by_id(
        counts_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert actual == {
        doc_id: brute_force_counts(text or "") for doc_id, text in enumerate(texts)
    }


def test_base_rules_at_thresholds(spark):
    def make_repetitive_text(n_filler_words):
        return " ".join(
            [random_text(0, 15), random_text(1, n_filler_words), random_text(0, 15)]
        )

    result = apply_rules(
        documents(
            spark,
            random_text(2, 19),
            random_text(3, 20),
            make_repetitive_text(70),
            make_repetitive_text(69),
            None,
        )
    )
    expected_failures = [True, False, False, True, True]
    assert collect_by_id(result, "base_failed", "kept") == {
        doc_id: (failed, not failed) for doc_id, failed in enumerate(expected_failures)
    }
    assert not any(
        node in physical_plan(result) for node in ("Python", "Arrow", "Pandas")
    )


def test_text_column_is_not_shuffled_when_only_verdicts_are_selected(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr("tickerfold.llm.documents.BROADCAST_ROWS", 0)
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = physical_plan(queries.rule_verdicts(spark, corpus_dir))
    assert (
        "text#" not in plan[: plan.index("\n", plan.index("Exchange hashpartitioning"))]
    )


def test_lines_are_counted_per_host_and_document(spark):
    def make_pages(source, line, n_with, n_without):
        texts = [
            f"{line.format(n)}\n{random_text(f'{source}{n}', 25)}"
            for n in range(n_with)
        ]
        return [
            {"source": source, "text": text}
            for text in texts + [random_text(n, 25) for n in range(n_without)]
        ]

    docs = documents(
        spark,
        *make_pages("over", "Page {}  of 9", 5, 20),
        *make_pages("at", "page {} of 9\npage 0 of 0", 4, 20),
        *make_pages("small", "PAGE {} OF 9", 3, 2),
        *make_pages("half", "page {} of 9", 3, 3),
        *make_pages(None, "page {} of 9", 3, 0),
        *make_pages("pair", "page {} of 9", 2, 0),
        *[{"doc_id": -1, "source": "repeated", "text": random_text(7, 25)}] * 6,
    )
    result = apply_rules(docs, QualityThresholds(max_line_docs=4))
    modified_rows = collect_tuples(
        result.where("n_lines_removed > 0"),
        "source",
        "n_words_removed",
        "text LIKE '%9%'",
        "kept",
    )
    assert Counter(modified_rows) == {
        ("over", 4, False, True): 5,
        ("small", 4, False, True): 3,
        (None, 4, False, True): 3,
    }


def test_depletion_at_thresholds(spark):
    cases = [
        ("short", 5, 19),
        ("short", 5, 20),
        ("short", 5, 0),
        ("long", 70, 30),
        ("long", 70, 29),
        ("long", 70, 99),
    ]
    rows = (
        {
            "source": host,
            "text": f"{random_text(host, n_shared)}\n{random_text(n_unique, n_unique)}",
        }
        for host, n_shared, n_unique in cases
    )
    actual = collect_by_id(apply_rules(documents(spark, *rows)), "depleted", "kept")
    assert actual == {
        doc_id: (depleted, not depleted)
        for doc_id, depleted in enumerate([True, False, True, False, True, False])
    }


def test_verdicts_on_random_hosts_match_reference(spark):
    def normalize_line(line):
        return tuple(WORD_PATTERN.findall(re.sub("[0-9]+", "0", line.lower())))

    def make_page(n):
        shared_lines = [
            f"{random_text(rng.randrange(12), 9)}  {n}" for _ in range(rng.randrange(7))
        ]
        return "\n".join(
            [
                random_text(f"own {n}", rng.randrange(40)),
                *map(rng.choice([str, str.upper]), shared_lines),
            ]
        )

    rng = random.Random(1)
    pages = [
        (rng.choice(["large"] * 9 + [None] * 3 + [f"small{n // 60}"]), make_page(n))
        for n in range(200)
    ]
    page_counts = Counter(host for host, _ in pages)
    doc_frequencies = Counter(
        (host, line)
        for host, text in pages
        for line in set(map(normalize_line, text.split("\n")))
    )
    templates = {
        key
        for key, n in doc_frequencies.items()
        if n > 10 or (n >= 3 and 2 * n > page_counts[key[0]])
    }
    expected = {}
    for doc_id, (host, text) in enumerate(pages):
        n_words, *_, n_repeated = brute_force_counts(text)
        n_removed = sum(
            len(line)
            for line in map(normalize_line, text.split("\n"))
            if (host, line) in templates
        )
        is_kept = (
            n_words - n_removed >= 20
            and 100 * n_repeated <= 30 * n_words
            and 100 * n_removed <= 70 * n_words
        )
        expected[doc_id] = (n_removed, is_kept)
    docs = documents(spark, *({"source": host, "text": text} for host, text in pages))
    assert collect_by_id(apply_rules(docs), "n_words_removed", "kept") == expected
    assert (
        len({(n_removed > 0, is_kept) for n_removed, is_kept in expected.values()}) == 4
    )
