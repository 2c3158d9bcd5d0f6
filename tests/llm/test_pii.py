"""Base rules match the reference regexes, and bootstrapping finds identifiers that share contexts with known ones.

All addresses and numbers here are synthetic test data.
"""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_by_id, documents, random_text
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df
from tickerfold.llm import queries
from tickerfold.llm.identifiers import PII_TYPES, mentions
from tickerfold.llm.pii import (
    BootstrapConfig,
    detect_pii,
    bootstrap_identifiers,
    redact,
)


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(digits(str(digit * (1 + index % 2))))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_pii(spark, texts, **options):
    spans_by_id = collect_by_id(
        detect_pii(documents(spark, *texts), **options),
        "filter(spans, span -> NOT span.is_base)",
    )
    return sorted(
        (texts[doc_id][span["start"] : span["end"]], span["kind"])
        for doc_id in spans_by_id
        for span in spans_by_id[doc_id]
    )


def embed_in_random_text(*phrases):
    return [
        f"{random_text(phrase, 6)} {phrase} {random_text(phrase[::-1], 6)}"
        for phrase in phrases
    ]


FRAGMENTS = [
    *"@.-+ \n(aé0",
    "x@y.z",
    "1.2.3",
    "256",
    "0255",
    "4111 1111-11111111",
    "+1 555 0100 ",
    "00000",
]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_rules_match_reference_regexes(text):
    assert [
        (mention.kind, mention.start, mention.end)
        for mention in mentions(text)
        if mention.kind
    ] == plain_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1 ", "a@", "+1"])
def test_long_repetitive_input_takes_linear_time(unit):
    text = unit * 150_000 + " = x@y.example"
    assert [mention.value for mention in mentions(text) if mention.kind] == [
        "x@y.example"
    ]


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    seeds = [f"call +1 555 010 {n:04}" for n in range(40)]
    local_numbers = [f"555-01{n:02}" for n in range(6)]
    texts = embed_in_random_text(
        *seeds,
        *(f"{verb} {number}" for verb in ("call", "fax") for number in local_numbers),
        "fax 020 7946 0000",
    )
    first_iteration = [(number, "phone") for number in local_numbers for _ in range(2)]
    assert (
        collect_detected_pii(spark, texts, rules=BootstrapConfig(max_turns=1))
        == first_iteration
    )
    assert collect_detected_pii(spark, texts) == [
        ("020 7946 0000", "phone"),
        *first_iteration,
    ]


def test_bootstrap_follows_long_pattern_chain_to_convergence(spark):
    # Synthetic addresses. Each verb is accepted only once the address it shares with the previous verb is known.
    seeds = [f"user{n}@mail.example" for n in range(4)]
    verbs = ["write", "mail", "contact", "reach", "notify", "invite"]
    chain = [
        "host@mail.example",
        *(f"guest{n}[at]mail[dot]example" for n in range(len(verbs))),
    ]
    texts = embed_in_random_text(
        *(
            f"{verb} {address}"
            for n, verb in enumerate(verbs)
            for address in [*seeds, *chain[n : n + 2]]
        )
    )
    assert set(collect_detected_pii(spark, texts)) == {
        (address, "email") for address in chain[1:]
    }


def test_low_confidence_patterns_are_ignored(spark):
    emails = [f"user{n}@mail.example" for n in range(8)]
    texts = [
        *embed_in_random_text(
            *(f"write {address}" for address in emails),
            "write ann[at]mail[dot]example",
            "write 20240101",
        ),
        *embed_in_random_text(
            *(f"the cat, the dog and the {address}" for address in emails),
            "the python3000",
        ),
        *embed_in_random_text(
            *(f"see {address}" for address in emails[:3]),
            *(f"see figure{n}" for n in range(3)),
        ),
        *embed_in_random_text(f"ask {emails[0]}") * 9,
        *embed_in_random_text("ask robot42"),
    ]
    assert collect_detected_pii(spark, texts) == [("ann[at]mail[dot]example", "email")]


def make_card_numbers(valid):
    return [
        number
        for n in range(100)
        if passes_luhn(number := f"40000000000000{n:02}") == valid
    ]


def test_number_adjacent_to_base_match_is_a_separate_mention():
    actual = [
        (mention.kind, mention.value)
        for mention in mentions("+1 (202) 555-0199 10.20.30.40 123456")
    ]
    assert actual == [
        (None, "+1 (202) 555-0199"),
        ("ip", "10.20.30.40"),
        (None, "123456"),
    ]


def test_learned_formats_detect_adjacent_numbers(spark):
    phones = [f"+1 (202) 555-01{n:02}" for n in range(10)]
    valid_cards = make_card_numbers(True)
    invalid_card = make_card_numbers(False)[0]
    adjacent_numbers = [
        f"{phones[0]} {valid_cards[0]}",
        f"{phones[1]} 10.20.30.40",
        f"{invalid_card} {valid_cards[1]}",
    ]
    assert [kind for text in adjacent_numbers for kind, _, _ in plain_spans(text)] == [
        "ip"
    ]
    assert collect_detected_pii(spark, embed_in_random_text(*adjacent_numbers)) == []
    actual = collect_detected_pii(
        spark, embed_in_random_text(*adjacent_numbers, *phones[2:], *valid_cards[2:])
    )
    assert actual == [
        (phones[0], "phone"),
        (phones[1], "phone"),
        (valid_cards[0], "card"),
        (valid_cards[1], "card"),
    ]


def test_seeds_support_custom_pii_types(spark):
    seeds = create_df(
        spark,
        "value string, kind string",
        *((f"PT-100{n}", "patient") for n in range(4)),
        (None, None),
    )
    actual = collect_detected_pii(
        spark,
        embed_in_random_text(
            *(f"patient: PT-100{n}" for n in range(5)), "model PT-9999"
        ),
        seeds=seeds,
    )
    assert actual == [(f"PT-100{n}", "patient") for n in range(5)]


def test_detects_seeds_of_any_format_and_min_length_is_configurable(spark):
    seeds = create_df(
        spark,
        "value string, kind string",
        *((f"PT-1{n}", "id") for n in range(4)),
        ("Åsa Exempel", "name"),
    )
    texts = embed_in_random_text(
        *(f"patient: PT-1{n}" for n in range(5)),
        "XPT-10 PT-10x",
        "😀 (Åsa Exempel)",
        "Åsa Exempelson",
    )
    seed_matches = [*((f"PT-1{n}", "id") for n in range(4)), ("Åsa Exempel", "name")]
    assert collect_detected_pii(spark, texts, seeds=seeds) == seed_matches
    assert collect_detected_pii(
        spark, texts, seeds=seeds, rules=BootstrapConfig(least_chars=5)
    ) == sorted([*seed_matches, ("PT-14", "id")])


def reference_bootstrap(graph, known):
    """Bootstrap identifiers in pure Python until convergence.

    ``graph`` maps each identifier to its shape and per-pattern share; ``known`` maps it to its confidence and kind.
    """
    while True:
        candidates = defaultdict(list)
        for pattern, kind in product(
            {
                pattern
                for _, pattern_shares in graph.values()
                for pattern in pattern_shares
            },
            PII_TYPES,
        ):
            matched_values = [
                value
                for value, (_, pattern_shares) in graph.items()
                if pattern in pattern_shares
            ]
            positives = [
                value
                for value in matched_values
                if value in known and known[value][1] == kind
            ]
            confidence = sum(
                graph[value][1][pattern] * known[value][0] for value in positives
            ) / (len(matched_values) + 1)
            for value in (
                matched_values if len(positives) >= 3 and confidence >= 0.41 else ()
            ):
                if value not in known and graph[value][0] in {
                    graph[positive][0] for positive in positives
                }:
                    candidates[value].append((confidence, kind))
        if not candidates:
            return known
        known = known | {value: max(scores) for value, scores in candidates.items()}


def test_random_graph_scores_match_reference_bootstrap(spark):
    rng, graph = random.Random(2), {}
    for n in range(300):
        pattern_shares = {
            f"p{n // 8 + rng.randrange(3)}": rng.uniform(0.8, 1) for _ in range(2)
        }
        graph[f"v{n}"] = (rng.choice(["name"] * 9 + ["code"]), pattern_shares)
    seeds = {f"v{n}": (1, PII_TYPES[n // 75]) for n in range(300) if rng.random() < 0.5}
    rows = ((value, *entry) for value, entry in graph.items())
    candidates_df = create_df(
        spark, "value string, shape string, patterns map<string,double>", *rows
    )
    seeds_df = create_df(
        spark,
        "value string, kind string",
        *((value, kind) for value, (_, kind) in seeds.items()),
    )
    expected = [
        dict(zip(("confidence", "kind"), best), value=v)
        for v, best in reference_bootstrap(graph, seeds).items()
    ]
    assert len(seeds) < len(expected) < len(graph)
    assert_same_rows(
        bootstrap_identifiers(
            candidates_df, seeds_df, BootstrapConfig(min_confidence=0.41)
        ),
        expected,
        tolerance=1e-6,
    )


def test_redaction_replaces_only_detected_spans(spark):
    texts = [
        "😀 a@b.example, 10.0.0.1",
        "+4 2222 2222 2222 7 or 1.2.3.4@x.example",
        "version 1.2.3.400",
        "",
        None,
    ]
    redacted = collect_by_id(redact(detect_pii(documents(spark, *texts))), "text")
    assert redacted == dict(
        enumerate(["😀 [EMAIL], [IP]", "[PHONE] or [EMAIL]", *texts[2:]])
    )


def test_corpus_spans_match_reference(spark, corpus_dir, corpus_texts):
    count_columns = [f"n_{kind}" for kind in PII_TYPES]
    actual = collect_by_id(
        queries.personal_data_spans(spark, corpus_dir),
        "spans",
        "base_sha256",
        *count_columns,
    )
    assert actual.keys() == corpus_texts.keys()
    for doc_id, (spans, digest, *n_by_kind) in actual.items():
        base_spans = [
            ":".join(map(str, span)) for span in plain_spans(corpus_texts[doc_id])
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert n_by_kind == [
            sum(span.startswith(kind) for span in base_spans) for kind in PII_TYPES
        ]
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
