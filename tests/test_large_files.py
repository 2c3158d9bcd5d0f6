"""Tests that chunked and whole-file reads produce the same rows, row numbers and parse errors."""

import csv
import random
from collections import defaultdict
from datetime import date

import pytest

from tests.support import brute_force
from tests.support.frames import collect_tuples
from tickerfold.datasets import TRANSCRIPTS
from tickerfold.session import settings
from tickerfold.sources import large_csv, staged


@pytest.mark.parametrize(("piece_bytes", "split_bytes"), [(1, 4096), (12, 19)])
def test_chunked_csv_parsing_matches_reference_parser(
    spark, tmp_path, monkeypatch, piece_bytes, split_bytes
):
    monkeypatch.setattr(staged, "WHOLE_FILE_BYTES", 3)
    monkeypatch.setattr(large_csv, "PIECE_BYTES", piece_bytes)
    # Generate synthetic CSV files, most of them intentionally malformed.
    rng = random.Random(piece_bytes)
    tokens = [
        ",",
        ',"',
        '"',
        '""',
        '"\n',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "a",
        "b c",
        "\U0001f600",
    ]
    headers = ["", "a,b,c,d\n", "﻿a,b,c\r\n", '\n"a\nb",c,d,e\n']
    contents = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=n % 30)) for n in range(400)
    ]
    contents += ["\n\r\n\n\n", "a,b\nc\r", "﻿a\nb\r", "﻿\n"]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content.encode())

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
    }
    with settings(spark, small_split_conf):
        parsed_df = staged.parse_files(staged.read_csv_folder(spark, str(tmp_path)))
        chunks = collect_tuples(
            parsed_df,
            "int(replace(file_name, '.csv'))",
            "rows_before",
            "problem",
            "header",
            "rows",
        )
    chunks_by_file = defaultdict(list)
    for file_index, *chunk in sorted(
        chunks, key=lambda row: (row[:2], len(row[4] or ()))
    ):
        chunks_by_file[file_index].append(chunk)
    assert len(chunks) > len(contents)
    for file_index, content in enumerate(contents):
        expected_error, expected_rows = brute_force.split_csv(content.removeprefix("﻿"))
        if expected_error:
            assert [chunk[1] for chunk in chunks_by_file[file_index]] == [
                expected_error
            ], repr(content)
            continue
        assert [
            row for chunk in chunks_by_file[file_index] for row in chunk[3]
        ] == expected_rows[1:], repr(content)
        for row_offset, _, header, chunk_rows in chunks_by_file[file_index]:
            assert (header, chunk_rows) == (
                expected_rows[0],
                expected_rows[1 + row_offset :][: len(chunk_rows)],
            ), repr(content)
