"""Test that commits are atomic, appends never rewrite existing data, and filters prune partitions."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fieldledger import Store, compact_log, files
from fieldledger.operators.staging import stage
from fieldledger.session import disposable_scratch, new_scratch_path
from fieldledger.sinks.layouts import PartitionLayout
from fieldledger.sinks.run import Run
from fieldledger.sinks.store import Commit, ConcurrentModificationError
from fieldledger.sources.tables import create_literal_df
from tests.building import collect_sorted_rows


@pytest.fixture
def pairs(spark):
    """Return a factory that builds a key-value DataFrame from keyword arguments."""
    columns = {"key": "string", "value": "int"}
    return lambda **values: create_literal_df(
        spark, columns, [{"key": k, "value": v} for k, v in values.items()]
    )


def test_failed_write_publishes_nothing(store, pairs):
    with Commit(store()) as commit:
        commit.replace("table", pairs(a=1))
    with pytest.raises(Exception, match="made to fail"), Commit(store()) as commit:
        orphaned_write = commit.replace("table", pairs(a=2)).result()
        commit.remember("progress", 2)
        commit.append(
            "log",
            pairs(a=2).filter(
                F.isnull(F.assert_true(F.col("value") < 0, "made to fail"))
            ),
        )
    assert collect_sorted_rows(store().read("table"), "value") == [1]
    assert (store().tables(), store().progress()) == (["table"], {})
    assert store().unused_folders() == [orphaned_write.path]


def test_stale_commit_cannot_overwrite_concurrent_commit(store, pairs):
    with pytest.raises(ConcurrentModificationError), Commit(store()) as stale_commit:
        stale_commit.replace("table", pairs(a=2))
        with Commit(store()) as concurrent_commit:
            concurrent_commit.replace("table", pairs(a=1))
    assert collect_sorted_rows(store().read("table"), "value") == [1]


def test_concurrent_writers_of_different_tables_share_store_and_logs(store, pairs):
    with Commit(store()) as commit_a, Commit(store()) as commit_b:
        for name, commit in {"one": commit_a, "other": commit_b}.items():
            commit.replace(name, pairs(a=1))
            commit.append("log", pairs(**{name: 1}))
    assert store().tables() == ["log", "one", "other"]
    assert collect_sorted_rows(store().read("log"), "key") == ["one", "other"]


def test_partition_overwrite_preserves_other_partitions_and_detects_conflicts(
    store, pairs
):
    with Commit(store()) as commit:
        commit.append("table", pairs(a=1, b=1, c=2), layout=PartitionLayout("value"))
    (replaced_partition,), (untouched_partition,) = (
        store().partitions("table", [value]) for value in (1, 2)
    )
    with pytest.raises(ConcurrentModificationError), Commit(store()) as stale_commit:
        stale_commit.append("table", pairs(x=1), instead_of=[replaced_partition])
        with Commit(store()) as concurrent_commit:
            concurrent_commit.append(
                "table", pairs(a=1, d=3), instead_of=[replaced_partition]
            )
    assert collect_sorted_rows(store().read("table"), "key", "value") == [
        ("a", 1),
        ("c", 2),
        ("d", 3),
    ]
    assert (
        untouched_partition in store().folders("table")
        and replaced_partition in store().unused_folders()
    )


def test_deferred_commits_are_published_atomically(store, pairs):
    def commit_two_steps(writer: Store) -> None:
        with Commit(writer) as first_commit:
            first_commit.replace("table", pairs(a=1))
        with Commit(writer) as second_commit:
            second_commit.append("table", writer.read("table"))
        assert store().tables() == []

    writer = store()
    with pytest.raises(RuntimeError), writer.as_one_commit():
        commit_two_steps(writer)
        raise RuntimeError
    with writer.as_one_commit():
        commit_two_steps(writer)
    assert store().read("table").count() == 2 and store().refresh()["version"] == 1


def test_long_log_is_not_rewritten_on_append_and_accepts_appends_during_compaction(
    spark, make_input, output, store, pairs
):
    schema = pairs().schema
    with Commit(store()) as commit:
        for line_number in range(600):
            commit.log_line("log", {"key": "old", "value": line_number}, schema)
    folders_before = store().folders("log")
    with Commit(store()) as commit_a, Commit(store()) as commit_b:
        commit_a.log_line("log", {"key": "one"}, schema)
        commit_b.append("log", pairs(other=1))
    assert store().folders("log")[:600] == folders_before

    with Commit(store()) as pending_commit:
        pending_commit.append("log", pairs(slow=1))
        assert compact_log(spark, make_input(), "log", output).count() == 602
    assert len(store().folders("log")) == 2 and store().read("log").count() == 603


def test_hidden_partition_column_is_filterable_and_survives_compaction(
    spark, make_input, output, store, pairs
):
    for values in ({"a": 1, "b": 2}, {}, {"c": 2, "d": None}):
        with Commit(store()) as commit:
            commit.append(
                "history",
                pairs(**values).withColumnRenamed("value", "_day"),
                layout=PartitionLayout("_day"),
            )
    assert compact_log(spark, make_input(), "history", output).columns == ["key"]
    assert len(store().folders("history")) == 3
    assert collect_sorted_rows(store().read("history", F.col("_day") >= 2), "key") == [
        "b",
        "c",
    ]


def test_table_is_initialized_from_input_without_copying(spark, make_input, output):
    input_dir = make_input(master_list=[{"job_number": "NW-1"}])
    store = Store(spark, output, input_dir)
    with Commit(store) as commit:
        commit.append("master_list", store.read("master_list"))
    assert collect_sorted_rows(
        Store(spark, output).read("master_list"), "job_number"
    ) == ["NW-1", "NW-1"]
    assert store.folders("master_list")[0].endswith(f"{input_dir}/master_list.parquet")


def test_failed_step_publishes_only_its_run_log_entry(
    spark, make_input, output, store, pairs
):
    with pytest.raises(RuntimeError), Run(spark, make_input(), output).sync_step(
        "invoices"
    ) as step:
        step.replace("table", pairs(a=1)).result()
        raise RuntimeError
    assert store().tables() == ["run_log"]
    assert collect_sorted_rows(
        store().read("run_log"), "step_name", "success", "total"
    ) == [("invoices", False, None)]


def test_disposable_scratch_removes_only_data_staged_inside_context(
    spark, store, pairs
):
    staged_before = stage(pairs(a=1))
    with disposable_scratch(spark), Commit(store()) as commit:
        staged_inside = commit.in_background(stage, pairs(a=2)).result()
        commit.replace("table", staged_inside.rows)
    staged_after = stage(pairs(a=3))
    assert [
        files.exists(spark, staged.path)
        for staged in (staged_before, staged_inside, staged_after)
    ] == [True, False, True]
    assert collect_sorted_rows(store().read("table"), "value") == [2]


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(conf: dict) -> SimpleNamespace:
        stub_getters = dict.fromkeys(
            ("getCheckpointDir", "getLocalProperty"), lambda *_: None
        )
        context = SimpleNamespace(master="yarn", applicationId="app", **stub_getters)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_fake_session({"spark.checkpoint.dir": "hdfs://name/shared"})
    ).startswith("hdfs://name/shared/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session({}))
