"""Tests for staged CSV files on disk."""

import json
from pathlib import Path
from tests.support.frames import collect_tuples
from tickerfold.sources import staged


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "income_A.csv").write_text(
        '"symbol",date\nA,2024-01-01\n', encoding="utf-8-sig"
    )
    (tmp_path / "income_B.csv").write_text("", encoding="utf-8-sig")
    parsed_df = staged.parse_files(staged.read_csv_folder(spark, str(tmp_path)))
    assert sorted(collect_tuples(parsed_df, "problem", "header"), key=str) == [
        ("empty", None),
        (None, ["symbol", "date"]),
    ]
    assert "LocalRelation" not in parsed_df._jdf.queryExecution().analyzed().toString()
