"""Tests for transactional table writes, keyed upserts and scratch storage."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    assert_same_rows,
    failing_write,
    get_physical_plan,
    session_settings,
)
from twinledger.operators import sketches
from twinledger.operators.frames import create_literal_df
from twinledger.sources import catalog, scratch
from twinledger.sources.database import Database
from twinledger.sources.keyed import KeyedTable


def test_transaction_commits_atomically(spark, warehouse):
    writer = warehouse.core
    reader = Database(spark, warehouse.core.folder.path)
    original_df = writer.replace("numbers", spark.range(1))
    with writer.transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
        transaction.append("more", spark.range(3))
        transaction.record("job", 1)
        assert (reader.tables(), reader.progress("job")) == (["numbers"], None)
        assert reader.read("numbers").count() == 1
    assert (reader.read("numbers").count(), reader.read("more").count()) == (2, 3)
    assert reader.progress("job") == 1 and original_df.count() == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.core.replace("numbers", spark.range(3))
    failing_df = spark.range(8).select(
        when(col("id") < 7, 1).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.core.replace("numbers", failing_df.toDF("id"))
    assert warehouse.core.read("numbers").count() == 3


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(
        FileExistsError
    ), warehouse.core.transaction() as slow_transaction:
        slow_transaction.record("writer", "slower")
        with Database(
            spark, warehouse.core.folder.path
        ).transaction() as fast_transaction:
            fast_transaction.record("writer", "faster")
    assert warehouse.core.progress("writer") == "faster"


def test_new_reader_sees_latest_commit(spark, warehouse):
    for i in range(20):
        with warehouse.core.transaction() as transaction:
            transaction.record("job", i)
        assert Database(spark, warehouse.core.folder.path).progress("job") == i


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.raw.replace(
        "users", create_literal_df(spark, [("a", 1)], "id string, seats int")
    )
    with warehouse.raw.transaction() as transaction:
        transaction.append(
            "users", create_literal_df(spark, [("web", "b")], "via string, id string")
        )
        with pytest.raises(TypeError, match="seats"):
            transaction.append(
                "users", create_literal_df(spark, [("many",)], "seats string")
            )
    assert_same_rows(
        warehouse.raw.read("users").collect(), [("a", 1, None), ("b", None, "web")]
    )


def test_extend_keeps_commit_size_constant_and_hides_failed_writes(
    spark, tmp_path, warehouse
):
    def append_event(event_id):
        with warehouse.raw.transaction() as transaction:
            df = create_literal_df(spark, [(event_id, event_id % 2)], "id int, day int")
            transaction.extend("events", df, partition_by=["day"])

    for event_id in range(8):
        append_event(event_id)
    commits = (tmp_path / "warehouse" / "raw" / "_commits").glob("*.json")
    assert len({commit.stat().st_size for commit in commits}) == 1
    assert len(warehouse.raw.locations("events")) == 1

    previous_snapshot = warehouse.raw.snapshot()
    with failing_write("events"):
        append_event(99)
    append_event(9)
    odd_ids_df = warehouse.raw.snapshot().read_partitions("events", "day", [1, 5])
    assert sorted(row.id for row in odd_ids_df.collect()) == [1, 3, 5, 7, 9]
    assert previous_snapshot.read("events").count() == 8
    (view,) = catalog.register_views(warehouse, "growing")
    assert sorted(row.id for row in spark.table(view).collect()) == [*range(8), 9]


def test_keyed_table_views_return_only_current_rows(spark, warehouse):
    database = warehouse.database("some job")
    table = KeyedTable(
        database, "rows", ["id"], max_updates=3, unique=False, remembers_removals=True
    )
    for step, ids in enumerate(["aabcd", "bb", "c", "e", "a"]):
        df = create_literal_df(
            spark, [(key, step) for key in [*ids, None]], "id string, step int"
        )
        with database.transaction() as transaction:
            table.upsert(transaction, df, remove_where=col("step") == 2)
    expected = [("a", 4), ("b", 1), ("b", 1), ("d", 0), ("e", 3)]
    expected += [(None, step) for step in (0, 1, 3, 4)]
    views = [*catalog.create_temporary_views(warehouse).values()]
    views += catalog.register_views(warehouse, "a")
    assert views == ["some_job_rows", "a_some_job.rows"]
    for view in views:
        assert_same_rows(spark.table(view).collect(), expected)
    assert ("c", 2) in table.read(with_removed=True).collect()


@pytest.mark.parametrize(
    "base_size", [5, 500], ids=["base rewritten", "updates merged"]
)
def test_keyed_table_upserts_and_deletes_match_dict_semantics(
    spark, warehouse, base_size
):
    table = KeyedTable(warehouse.core, "users", ["id"], max_updates=2)
    rng, expected = Random(base_size), {}
    for step in range(6):
        keys = rng.sample(range(-3, 6), 5) if step else range(base_size)
        updates = {key: None if rng.random() < 0.3 else step for key in keys}
        updates_df = spark.createDataFrame(
            list(updates.items()), "id int, step int"
        ).coalesce(1)
        with warehouse.core.transaction() as transaction:
            table.upsert(transaction, updates_df, remove_where=col("step").isNull())
        expected = {
            key: value
            for key, value in (expected | updates).items()
            if value is not None
        }
        assert_same_rows(table.read().collect(), expected.items())
        assert len(warehouse.core.locations("users")) <= 2


@pytest.mark.parametrize("fits", [True, False], ids=["keys broadcast", "too many keys"])
def test_key_lookup_filters_before_shuffle(spark, warehouse, monkeypatch, fits):
    monkeypatch.setattr(sketches, "fits_broadcast", lambda df: fits)
    table = KeyedTable(warehouse.core, "users", ["id"])
    for step, num_rows in enumerate((100, 10)):
        with warehouse.core.transaction() as transaction:
            table.upsert(
                transaction, spark.range(num_rows).withColumn("step", lit(step))
            )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = table.read_for(spark.range(9, 11))
        shuffle_inputs = get_physical_plan(result_df).split(
            "Exchange hashpartitioning(id"
        )[1:]
        assert shuffle_inputs
        assert all("LeftSemi" in plan.split("FileScan")[0] for plan in shuffle_inputs)
        assert_same_rows(result_df.collect(), [(9, 1), (10, 0)])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_file = get_file_path(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope():
        scoped_file = get_file_path(scratch.materialize(spark.range(1)))
        assert scoped_file.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
