"""Tests that the store rewrites only changed partitions, tolerates interrupted writes and never deletes files."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support.compare import local_path, list_data_files
from tests.support.frames import CLUSTER_LIKE_CONF, create_df, collect_tuples
from tickerfold.operators.keys import with_upsert_actions
from tickerfold.session import materialize, settings, get_shared_folder
from tickerfold.sources.store import Store
from tickerfold.tables import Table, columns, to_ddl

TABLE = Table("things", columns(string="k", bigint="ingest_seq"), key=("k",))
KEY_PARTITIONED_TABLE = replace(TABLE, partition_by=("k",))
DATED_TABLE = Table(
    "dated",
    columns(string="k", date="day", bigint="ingest_seq"),
    ("k", "day"),
    sort_by=("k",),
    day="day",
)


def things(spark, *rows):
    return create_df(spark, to_ddl(TABLE.columns), *rows)


def content(store, table=TABLE):
    return sorted(collect_tuples(store.read(table)), key=str)


def create_date_skewed_df(spark, n_rows, n_partitions):
    """Create a DataFrame spanning three years, with nearly all rows in the last year."""
    year_expr = "IF(id % 500 < 2, 2020 + id % 2, 2022)"
    df = spark.range(0, n_rows, numPartitions=n_partitions)
    return df.selectExpr(
        "md5(string(id)) AS k",
        f"make_date({year_expr}, 1, 1) AS day",
        "id AS ingest_seq",
    )


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(TABLE).dtypes == list(TABLE.columns.items())
    assert content(store) == []


def test_append_new_is_idempotent(spark, store):
    store.append_new(TABLE, things(spark, ("a", 2), ("a", 1)))
    assert collect_tuples(
        store.append_new(TABLE, things(spark, ("a", 0), ("b", 3)))
    ) == [("b", 3)]
    assert (
        collect_tuples(store.append_new(TABLE, things(spark, ("a", 0), ("b", 3)))) == []
    )
    assert content(store) == [("a", 1), ("b", 3)]


def test_replace_can_read_from_target_table_and_retains_superseded_files(spark, store):
    store.append(TABLE, things(spark, ("a", 1), ("b", 2)))
    (original_path,) = store.current(TABLE)
    store.replace(TABLE, store.read(TABLE).filter("k = 'b'"))
    store.append(TABLE, things(spark, ("c", 3)))

    assert content(Store(spark, store.root)) == [("b", 2), ("c", 3)]
    assert store.superseded(TABLE) == [original_path]
    assert spark.read.parquet(original_path).count() == 2


def test_replaced_partition_can_be_emptied_and_repopulated(spark, store):
    store.append(KEY_PARTITIONED_TABLE, things(spark, ("a", 1), ("b", 2), ("c", 3)))
    store.replace(KEY_PARTITIONED_TABLE, things(spark, ("a", 4)), within={"a", "b"})
    assert content(store, KEY_PARTITIONED_TABLE) == [("a", 4), ("c", 3)]
    store.fill(KEY_PARTITIONED_TABLE, things(spark, ("b", 5), ("c", 5), ("d", 5)))
    assert content(store, KEY_PARTITIONED_TABLE) == [("a", 4), ("c", 3), ("d", 5)]
    store.append(KEY_PARTITIONED_TABLE, things(spark, *((k, 6) for k in "abcde")))
    assert len(content(store, KEY_PARTITIONED_TABLE)) == 8
    assert (
        collect_tuples(store.replace(KEY_PARTITIONED_TABLE, things(spark)))
        == content(store, KEY_PARTITIONED_TABLE)
        == []
    )


def test_upsert_replaces_entire_rows_for_any_partition_value(spark, store):
    special_key = "é/%2F *{x}='$"
    store.upsert(
        KEY_PARTITIONED_TABLE, things(spark, ("left", 1), (None, 1), (special_key, 1))
    )
    unchanged_paths = store.current(KEY_PARTITIONED_TABLE, {"left"})
    upserted_df = store.upsert(
        KEY_PARTITIONED_TABLE, things(spark, (None, None), (special_key, 2), ("new", 2))
    )
    assert set(
        collect_tuples(
            with_upsert_actions(
                store.read(KEY_PARTITIONED_TABLE), upserted_df, ["k"], "updated"
            )
        )
    ) == {
        ("left", 1, "kept"),
        (None, None, "updated"),
        (special_key, 2, "updated"),
        ("new", 2, "inserted"),
    }
    assert (
        store.current(KEY_PARTITIONED_TABLE, {"left"}) == unchanged_paths
        and len(store.superseded(KEY_PARTITIONED_TABLE)) == 2
    )


@pytest.mark.parametrize("write", [Store.append, Store.replace])
def test_write_is_not_visible_when_last_task_fails(spark, store, write):
    store.append(TABLE, things(spark, ("a", 1)))
    failing_expr = "IF(id = 19, raise_error('stopped'), id) AS ingest_seq"
    with pytest.raises(Exception, match="stopped"):
        write(
            store,
            TABLE,
            spark.range(0, 20, numPartitions=20).selectExpr(
                "'half' AS k", failing_expr
            ),
        )
    assert content(store) == [("a", 1)]


def test_upsert_interrupted_between_partition_commits_loses_no_data(
    spark, store, tmp_path
):
    updates_df = things(spark, ("a", 2), ("b", 2))
    store.upsert(KEY_PARTITIONED_TABLE, things(spark, ("a", 1), ("b", 1)))
    store.upsert(KEY_PARTITIONED_TABLE, updates_df)
    # Recreate the store's state just before the second partition was committed.
    shutil.copytree(
        local_path(store.root),
        tmp_path / "killed",
        ignore=lambda path, _: ["generation=1"] * ("k=b" in path),
    )
    interrupted_store = Store(spark, str(tmp_path / "killed"))
    assert content(interrupted_store, KEY_PARTITIONED_TABLE) == [("a", 2), ("b", 1)]
    interrupted_store.upsert(KEY_PARTITIONED_TABLE, updates_df)
    assert content(interrupted_store, KEY_PARTITIONED_TABLE) == [("a", 2), ("b", 2)]


def test_append_does_not_commit_orphaned_task_output(spark, store):
    things(spark, ("a", 1)).write.parquet(
        f"{store.root}/things/_temporary/0/task_2024_0001_m_000000/generation=0"
    )
    store.append_new(TABLE, things(spark, ("a", 1)))
    assert content(store) == [("a", 1)]


def test_export_is_published_atomically(spark, store):
    def export(key, interrupt=False):
        with store.publishing("export") as output_dir:
            things(spark, (key, 1)).write.parquet(output_dir)
            if interrupt:
                raise InterruptedError

    assert store.published("export") is None
    export("first")
    with pytest.raises(InterruptedError):
        export("half", interrupt=True)
    assert collect_tuples(spark.read.parquet(store.published("export")), "k") == [
        ("first",)
    ]
    export("second")
    assert collect_tuples(spark.read.parquet(store.published("export")), "k") == [
        ("second",)
    ]


@pytest.mark.parametrize("n_tasks", [2, 23])
def test_small_load_writes_one_sorted_file_per_year_regardless_of_task_count(
    spark, store, n_tasks
):
    with settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": str(n_tasks)}
    ):
        store.append_new(DATED_TABLE, create_date_skewed_df(spark, 20_000, n_tasks))
    keys_per_file = [
        pq.ParquetFile(path).read()["k"].to_pylist()
        for path in list_data_files(store, DATED_TABLE)
    ]
    assert len(keys_per_file) == 3 and keys_per_file == list(map(sorted, keys_per_file))


def test_large_year_partition_is_split_into_files_by_size(spark, store):
    def write_and_count_files(n_rows):
        store.replace(DATED_TABLE, create_date_skewed_df(spark, n_rows, 24))
        return [
            len(list(local_path(partition_dir).glob("*.parquet")))
            for partition_dir in store.current(DATED_TABLE)
        ]

    small_files_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "600k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, CLUSTER_LIKE_CONF | small_files_conf):
        (*base_small, base_large), (*scaled_small, scaled_large) = (
            write_and_count_files(50_000),
            write_and_count_files(150_000),
        )
    assert (
        base_small == scaled_small == [1, 1]
        and 2 <= base_large
        and 2 * base_large <= scaled_large < 24
    )


def test_table_retains_its_original_bucket_count(spark, tmp_path):
    table = replace(TABLE, bucket_by="k")
    rows = [(str(n), n) for n in range(40)]
    Store(spark, str(tmp_path), n_buckets=3).upsert(table, things(spark, *rows))
    reopened_store = Store(spark, str(tmp_path), n_buckets=7)
    reopened_store.upsert(table, things(spark, ("0", 99)))
    assert content(reopened_store, table) == sorted([("0", 99), *rows[1:]], key=str)
    assert (
        len(reopened_store.current(table)),
        len(reopened_store.superseded(table)),
    ) == (3, 1)


def test_read_returns_highest_version_per_key(spark, store):
    table = replace(TABLE, version="ingest_seq")
    store.append(table, things(spark, ("a", 5), ("b", 5)))
    store.append(table, things(spark, ("a", 1), ("b", 6), ("b", 6)))
    assert (
        content(store, table)
        == sorted(collect_tuples(store.replace(table, store.read(table))))
        == [("a", 5), ("b", 6)]
    )


def test_store_rejects_snapshot_directory_layout(spark, tmp_path):
    (tmp_path / "things" / "snapshot=1").mkdir(parents=True)
    with pytest.raises(ValueError, match="snapshot folders"):
        Store(spark, str(tmp_path))


def test_materialize_supports_any_partition_value(spark):
    rows = [
        ("", 1),
        (None, 2),
        ("../up", 3),
        ("_hidden", 4),
        ("é %2F +*", 5),
        ("007", 6),
    ]
    assert set(
        collect_tuples(materialize(things(spark, *rows), "k"), "k", "ingest_seq")
    ) == set(rows)


def test_scratch_store_is_created_under_checkpoint_directory(spark):
    root = Path(Store.scratch(spark).root.removeprefix("file:"))
    assert root.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
