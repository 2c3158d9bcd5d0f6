"""Tests for deduplicating and merging rows by key."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.frames import create_df, collect_tuples
from tickerfold.operators.keys import first_per_key, match, get_new_rows, replace_groups

ROW_SCHEMA = "k string, seq int, v string"
KEYS = st.sampled_from(["a", "A", "a ", "", None])


def test_get_new_rows_skips_existing_keys_and_later_duplicates(spark):
    existing_df = create_df(spark, ROW_SCHEMA, ("d1", 0, "stored"), (None, 0, "stored"))
    batch_df = create_df(
        spark,
        ROW_SCHEMA,
        ("d1", 1, "restated"),
        ("d2", 3, "later"),
        ("d2", 2, "first"),
        (None, 4, "again"),
    )
    assert collect_tuples(get_new_rows(batch_df, existing_df, ["k"], ["seq"])) == [
        ("d2", 2, "first")
    ]


@pytest.mark.parametrize(("small_batch_rows", "narrowed"), [(2, True), (1, False)])
def test_batch_is_broadcast_only_within_row_threshold(
    spark, monkeypatch, small_batch_rows, narrowed
):
    monkeypatch.setattr("tickerfold.operators.keys.LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr("tickerfold.operators.keys.SMALL_BATCH_ROWS", small_batch_rows)
    existing_df = create_df(
        spark, ROW_SCHEMA, (None, 0, "stored"), ("other", 0, "stored")
    )
    new_df = get_new_rows(
        create_df(spark, ROW_SCHEMA, ("", 1, "again"), ("new", 2, "first")),
        existing_df,
        ["coalesce(k, '')"],
        ["seq"],
    )
    assert collect_tuples(new_df, "k") == [("new",)]
    assert (
        "strategy=broadcast" in new_df._jdf.queryExecution().analyzed().toString()
    ) == narrowed


def test_keys_can_be_expressions(spark):
    targets_df = create_df(
        spark, ROW_SCHEMA, (None, 1, "x"), ("", 2, "x"), ("Lee", 3, "x")
    )
    assert sorted(
        collect_tuples(first_per_key(targets_df, ["coalesce(k, '')"], ["seq"]), "seq")
    ) == [(1,), (3,)]
    assert collect_tuples(
        match(
            targets_df, targets_df.filter("seq = 2"), ["coalesce(k, '')"], "left_anti"
        ),
        "seq",
    ) == [(3,)]


def test_replace_groups_clears_groups_without_replacement_rows(spark):
    existing_df = create_df(
        spark,
        "k string, v string",
        ("replaced", "B"),
        ("replaced", "C"),
        ("cleared", "B"),
        ("left", "B"),
    )
    group_keys_df = create_df(spark, "k string", ("replaced",), ("cleared",))
    replacement_df = create_df(spark, "k string, v string", ("replaced", "D"))
    assert set(
        collect_tuples(
            replace_groups(existing_df, group_keys_df, replacement_df, ["k"])
        )
    ) == {("left", "B"), ("replaced", "D")}


@settings(max_examples=8, deadline=None, database=None)
@given(
    keys=st.lists(KEYS, max_size=20),
    split_index=st.integers(0, 20),
    partitions=st.integers(1, 5),
)
def test_incremental_load_matches_full_load(spark, keys, split_index, partitions):
    df = create_df(spark, "seq int, k string", *enumerate(keys)).repartition(partitions)
    first_batch_df = get_new_rows(
        df.filter(f"seq < {split_index}"), None, ["k"], ["seq"]
    )
    loaded_df = first_batch_df.union(get_new_rows(df, first_batch_df, ["k"], ["seq"]))
    assert sorted(collect_tuples(loaded_df)) == sorted(
        (keys.index(key), key) for key in set(keys)
    )
