"""Tests for published tables, upsert tables, logs and scratch folders."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.support import at, final_plan, collect_rows, create_df
from tillhouse.session import new_scratch_path
from tillhouse.sources.folders import Folder
from tillhouse.sources.logs import Log
from tillhouse.sources.tables import (
    Transaction,
    PublishConflictError,
    Snapshot,
    publish_table,
)
from tillhouse.sources.upserts import AppendTable, UpsertTable


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "a store")


def create_numbers_df(spark, *values):
    return create_df(spark, "n int", zip(values))


def create_failing_df(spark):
    return spark.range(0, 4, 1, 4).select(
        F.when(F.col("id") == 3, F.raise_error("stop")).otherwise(1).alias("n")
    )


def test_table_can_be_overwritten_while_being_read(spark, root):
    before_df = publish_table(create_numbers_df(spark, 1, 2), "t", root)
    after_df = publish_table(before_df.withColumn("n", F.col("n") * 10), "t", root)
    assert (collect_rows(before_df), collect_rows(after_df)) == (
        [(1,), (2,)],
        [(10,), (20,)],
    )


def test_direct_parquet_read_fails_instead_of_combining_versions(spark, root):
    for value in range(2):
        publish_table(create_numbers_df(spark, value), "t", root)
    for folder in (root, f"{root}/t"):
        with pytest.raises(PySparkException):
            spark.read.parquet(folder)


def test_failed_write_leaves_all_tables_unchanged(spark, root):
    publish_table(create_numbers_df(spark, 1), "t", root)
    txn = Transaction.begin(spark, root)
    txn.replace("t", create_numbers_df(spark, 2))
    with pytest.raises(PySparkException):
        txn.replace("u", create_failing_df(spark))
    snapshot = Snapshot.latest(spark, root)
    assert collect_rows(snapshot.read("t")) == [(1,)]
    assert not snapshot.has("u")


def test_second_concurrent_writer_raises_publish_conflict(spark, root):
    txns = [Transaction.begin(spark, root) for _ in range(2)]
    for value, txn in enumerate(txns):
        txn.replace("t", create_numbers_df(spark, value))
    txns[0].publish()
    with pytest.raises(PublishConflictError):
        txns[1].publish()
    assert collect_rows(Snapshot.latest(spark, root).read("t")) == [(0,)]


def test_add_once_succeeds_for_exactly_one_concurrent_writer(spark, root):
    write_barrier = Barrier(6, timeout=60)

    def try_add_folder(writer_id: int) -> bool:
        def write(path: str) -> None:
            Folder(spark, path).write_text("writer", str(writer_id))
            write_barrier.wait()

        return Folder(spark, root).add_once("prize", write)

    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(try_add_folder, range(6)))
    assert results.count(True) == 1
    assert Folder(spark, root).read_text("prize/writer") == str(results.index(True))


def test_transaction_rejects_existing_tables_without_manifests(spark, root):
    create_numbers_df(spark, 1).write.parquet(f"{root}/t")
    with pytest.raises(RuntimeError, match="no _manifests"):
        Transaction.begin(spark, root)


def test_empty_partitioned_table_preserves_schema(spark, root):
    published_df = publish_table(
        create_df(spark, "year int, n string", []), "t", root, partition_by=["year"]
    )
    assert (published_df.dtypes, published_df.count()) == (
        [("year", "int"), ("n", "string")],
        0,
    )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, root):
    schema = "year int, n int"
    before_df = publish_table(
        create_df(spark, schema, [(1, 1), (2, 2), (3, 3), (None, 4)]),
        "t",
        root,
        partition_by=["year"],
    )
    for rows, years in [([(2, 20), (5, 50)], [2, 3, 5]), ([(None, 40)], [None])]:
        txn = Transaction.begin(spark, root)
        txn.replace_partitions(
            "t",
            create_df(spark, schema, rows),
            ["year"],
            [Row(year=year) for year in years],
        )
        after_df = txn.publish().read("t")
    assert collect_rows(after_df) == [(1, 1), (2, 20), (5, 50), (None, 40)]
    assert [
        Path(file).parent.name
        for file in set(before_df.inputFiles()) & set(after_df.inputFiles())
    ] == ["year=1"]


def test_unused_folders_exclude_retained_versions_and_uncommitted_writes(spark, root):
    for value in range(3):
        publish_table(create_numbers_df(spark, value), "t", root)
    Transaction.begin(spark, root).replace("t", create_numbers_df(spark, 3))
    assert Snapshot.latest(spark, root).unused_folders(keep_versions=2) == Snapshot.at(
        spark, root, 1
    ).paths("t")


def test_compaction_preserves_upserts_and_deletes(spark, root):
    table, expected = (
        UpsertTable("t", ("key",), "key string, n int", compact_after=2),
        {},
    )
    assert collect_rows(table.read(Snapshot.latest(spark, root))) == []
    for changes in [
        {"a": 1, "b": 1},
        {"a": 0, "c": 2},
        {"b": None},
        {"c": 0},
        {"a": 5, "d": 0},
        {},
    ]:
        txn = Transaction.begin(spark, root)
        table.upsert(
            txn,
            create_df(spark, table.schema, changes.items()),
            delete_if=F.col("n") == 0,
        )
        snapshot = txn.publish()
        expected = {key: n for key, n in (expected | changes).items() if n != 0}
        assert collect_rows(table.read(snapshot)) == sorted(expected.items())
        assert len(snapshot.paths("t")) <= 3
    assert collect_rows(
        table.read(snapshot, matching=create_df(spark, "key string", zip("ac")))
    ) == [("a", 5)]


def test_compaction_skips_large_base_folder_and_retains_tombstones(spark, root):
    table = UpsertTable("t", ("id",), compact_after=2)
    txn = Transaction.begin(spark, root)
    table.upsert(txn, spark.range(50_000))
    (base_path,) = txn.publish().paths("t")
    for key in range(4):
        txn = Transaction.begin(spark, root)
        table.upsert(txn, spark.range(key, key + 1), delete_if=F.lit(True))
        snapshot = txn.publish()
    assert base_path in snapshot.paths("t") and len(snapshot.paths("t")) <= 4
    assert collect_rows(table.read(snapshot).agg(F.min("id"), F.count("*"))) == [
        (4, 49_996)
    ]


def test_append_table_retains_all_rows_and_pushes_down_key_filter(spark, root):
    table = AppendTable("t", ("key",), "key string, n int", compact_after=2)
    for n in range(5):
        txn = Transaction.begin(spark, root)
        table.append(txn, create_df(spark, table.schema, [(key, n) for key in "dcba"]))
        snapshot = txn.publish()
    matched_df = table.read(
        snapshot, matching=create_df(spark, "key string", zip("bd"))
    )
    assert collect_rows(matched_df) == [(key, n) for key in "bd" for n in range(5)]
    assert "GreaterThanOrEqual(key,b), LessThanOrEqual(key,d)" in final_plan(matched_df)
    assert len(snapshot.paths("t")) <= 3


def test_log_append_is_atomic_and_idempotent(spark, root):
    log = Log(spark, root, "n int")
    assert collect_rows(log.read()) == []
    with pytest.raises(PySparkException):
        log.append("one", create_failing_df(spark))
    assert collect_rows(log.read()) == []
    for batch_id, value in [("one", 1), ("one", 9), ("two", 2)]:
        log.append(batch_id, create_numbers_df(spark, value))
    assert collect_rows(log.read()) == [(1,), (2,)]
    assert collect_rows(log.read("two")) == [(2,)]


def test_json_log_preserves_nulls_special_characters_and_microseconds(spark, root):
    log = Log(spark, root, "text string, time timestamp")
    rows = [(' "a\\b", \U0001f600\t', at("2025-01-01T01:02:03.000004")), (None, None)]
    log.append("one", create_df(spark, log.schema, rows))
    assert collect_rows(log.read()) == rows
    assert any(
        '{"text":null,"time":null}' in file.read_text()
        for file in Path(root).rglob("part-*.json")
    )


def test_temporary_folder_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with Folder.temporary(spark, "step") as folder:
        assert folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        folder.write_text("note", "text")
    assert not folder.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")
