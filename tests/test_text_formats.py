"""Fuzz tests comparing the JSON and CSV parsing expressions with pure-Python reference parsers."""

import json
import random

from tests.support import brute_force
from tests.support.frames import evaluate, create_df, collect_tuples
from tickerfold.functions import json_text
from tickerfold.operators import records
from tickerfold.plans import peer_lists
from tickerfold.sources import staged
from tickerfold.sources.landing import RESPONSE_COLUMNS
from tickerfold.tables import to_ddl

VALID_BODIES = [
    '[{"a": "x", "b": 12}, {"a": null}]',
    '{"a": "say \\"hi\\" \\u00e9", "b": true}',
    '[1, {"a": "y"}, "{\\"a\\": 1}", null, [{"a": 2}], {}]',
    '[1,{"symbol":"X","a":1,"a":2},{"symbol":"Y"}]',
    "[]",
    "null",
    '"text"',
]
CORRUPTION_FRAGMENTS = [
    *"[]{}\",:\\' \t\n01-.eax",
    "NaN",
    "null",
    "//",
    ',[{"end":0}]]',
    "\x00",
    "﻿",
]


def corrupted_bodies():
    rng = random.Random(3)
    for _ in range(6000):
        body = rng.choice(VALID_BODIES)
        for _ in range(rng.randint(0, 2)):
            start = rng.randint(0, len(body))
            body = (
                body[:start]
                + rng.choice([*CORRUPTION_FRAGMENTS, ""])
                + body[start + rng.choice([0, 0, 1, 3, 99]) :]
            )
        yield body


def test_json_validation_matches_strict_parser(spark):
    bodies = [None, *corrupted_bodies()]
    results = evaluate(spark, json_text.is_json("x"), "string", bodies)
    for body, is_valid in zip(bodies, results):
        assert is_valid == (
            brute_force.parse_json(body) is not brute_force.INVALID
        ), body


def test_json_object_extraction_matches_strict_parser(spark):
    bodies = [None, *corrupted_bodies()]
    for body, actual in zip(
        bodies, evaluate(spark, json_text.objects("x"), "string", bodies)
    ):
        expected = brute_force.parse_json(body)
        if expected is brute_force.INVALID:
            assert actual is None, body
            continue
        elements = (
            expected
            if isinstance(expected, list)
            else [expected] * isinstance(expected, dict)
        )
        assert [
            set(element) if isinstance(element, dict) else None for element in elements
        ] == [None if fields is None else set(dict(fields)) for fields in actual], body


def test_duplicate_field_keeps_last_value(spark):
    record_expr = json_text.deduplicate_fields(f"{json_text.objects('x')}[0]")
    assert evaluate(spark, record_expr, "string", ['{"a": 1, "b": 2, "a": 3}']) == [
        [("b", "2"), ("a", "3")]
    ]


def test_peer_list_parsing_tolerates_non_object_elements_and_duplicate_fields(spark):
    body = '[1,{"symbol":"W","symbol":"X","a":1,"a":2},"{}",{"symbol":"Y"}]'
    response = {
        "data_source": "stock_peers",
        "symbol": "A",
        "response_id": 1,
        "status": 200,
        "body": body,
    }
    responses_df = create_df(spark, to_ddl(RESPONSE_COLUMNS), response)
    assert collect_tuples(
        records.identify_records(records.explode_records(responses_df)),
        "position",
        "symbol",
    ) == [(1, "X"), (3, "Y")]
    assert sorted(
        collect_tuples(
            peer_lists.edges(peer_lists.parse_peer_lists(responses_df)), "peer_symbol"
        )
    ) == [("X",), ("Y",)]


def parsed_files(spark, contents):
    files_df = create_df(
        spark,
        "file_name string, content string",
        *((f"{n}.csv", text) for n, text in enumerate(contents)),
    )
    results = collect_tuples(
        staged.parse_files(files_df),
        "int(replace(file_name, '.csv'))",
        "problem",
        "header",
        "rows",
    )
    return [
        (error, [header, *rows] if header else [])
        for _, error, header, rows in sorted(results)
    ]


def test_csv_parsing_matches_reference_parser(spark):
    rng = random.Random(5)
    tokens = [
        ",",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "a",
        "b c",
        "\\",
        "\U0001f600",
    ]
    contents = [
        rng.choice(["", "a,b,c\n"]) + "".join(rng.choices(tokens, k=n % 14))
        for n in range(6000)
    ]
    for content, actual in zip(contents, parsed_files(spark, contents), strict=True):
        assert actual == brute_force.split_csv(content), repr(content)


def test_long_text_fields_are_not_truncated(spark):
    long_text = 'He said "yes", then\r\nleft. ' * 100_000
    escaped_text = long_text.replace('"', '""')
    assert parsed_files(spark, [f'symbol,content\nA,"{escaped_text}"\n']) == [
        (None, [["symbol", "content"], ["A", long_text]])
    ]
    body = json.dumps([{"content": long_text}])
    assert evaluate(spark, json_text.objects("x"), "string", [body]) == [
        [[("content", long_text)]]
    ]
