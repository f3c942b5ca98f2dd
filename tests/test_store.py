"""Test that store writes are atomic and scratch tables stay in the shared checkpoint directory."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablegate.errors import SizeLimitError, StoreError
from tablegate.session import collect_bounded, run_concurrently
from tablegate.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from tablegate.sources.store import Store
from tests.support import SimulatedJobFailure, stop


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reads_are_isolated_from_later_commits(spark, store):
    store.append("numbers", spark.range(2))
    snapshot_df = store.read("numbers")
    store.append("numbers", spark.range(2, 3))
    store.replace("numbers", spark.range(7, 8))
    assert ids(snapshot_df) == [0, 1]
    assert ids(Store(spark, store.root, version=2).read("numbers")) == [0, 1, 2]
    assert ids(Store(spark, store.root).read("numbers")) == [7]


def test_failed_transaction_rolls_back(spark, store):
    store.replace("numbers", spark.range(1))
    with pytest.raises(SimulatedJobFailure), store.transaction():
        store.replace("numbers", spark.range(5))
        store.set_note("done", True)
        stop()
    for reader in (store, Store(spark, store.root)):
        assert ids(reader.read("numbers")) == [0]
        assert reader.note("done") is None


def test_second_concurrent_writer_fails(spark, store):
    second_writer = Store(spark, store.root)
    store.set_note("owner", "first")
    with pytest.raises(StoreError):
        second_writer.set_note("owner", "second")
    assert Store(spark, store.root).note("owner") == "first"


def test_distribute_creates_tables_for_empty_partitions(spark, store):
    store.distribute(
        spark.range(3).selectExpr("id", "'left' AS side"), "side", ["left", "right"]
    )
    assert (ids(store.read("left")), ids(store.read("right"))) == ([0, 1, 2], [])


def test_staged_partitions_attach_incrementally_and_survive_compaction(spark, store):
    staged = store.stage(spark.range(4).selectExpr("id", "id DIV 2 AS half"), "half")
    store.attach("numbers", staged, 1)
    assert ids(store.read("numbers")) == [2, 3]
    store.attach("numbers", staged, 0)
    store.compact("numbers")
    assert (
        ids(store.read("numbers")) == [0, 1, 2, 3]
        and len(store.folders("numbers")) == 1
    )


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.read("absent", "id bigint").collect() == []
    with pytest.raises(StoreError):
        store.read("absent")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope():
        (inner_path,) = run_concurrently(
            spark, lambda: get_file_path(materialize(spark.range(1)))
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            spark.conf.get(CHECKPOINT_SETTING)
        )
    assert outer_path.exists() and not inner_path.exists()


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError):
        collect_bounded(spark.range(4), 3, "numbers")


def test_incremental_compaction_preserves_rows_and_limits_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tablegate.sources.store.FOLDERS_PER_MERGE", 3)
    for i in range(11):
        store.append("numbers", spark.range(i, i + 1, numPartitions=1))
        store.tidy()
    reopened = Store(spark, store.root)
    assert reopened.version == store.version and len(reopened.folders("numbers")) == 3
    assert sorted(row.id for row in reopened.read("numbers").collect()) == list(
        range(11)
    )
