"""Test that task count scales with input size while task size stays bounded."""

from collections import Counter

import pytest

from tablegate import CUSTOMERS
from tablegate.operators import metrics, skew
from tablegate.operators.curation import curate_versions
from tablegate.operators.running import rows_before, with_running_aggregates
from tablegate.operators.skew import hot_group_threshold
from tablegate.sources.scratch import materialize
from tablegate.sources.task_sizes import TASK_BYTES_SETTING, bounded_tasks
from tests.builders import Delivery, customers, make_delivery_tables, make_customers_df
from tests.support import SimulatedJobFailure, configured

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def keys(spark):
    """Yield a DataFrame several times larger than the per-task byte limit."""
    df = materialize(spark.range(0, 20_000, 1, 1).selectExpr("xxhash64(id) AS key"))
    min_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with configured(spark, {TASK_BYTES_SETTING: "32768", **min_partition_conf}):
        yield df


def get_max_rows_per_file(df):
    return df.groupBy("_metadata.file_path").count().agg({"count": "max"}).first()[0]


def get_max_rows_per_task(df):
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    return max(Counter(row.task for row in rows).values())


def test_high_cardinality_group_by_uses_small_tasks(keys):
    counts_df = materialize(keys.groupBy("key").count())
    assert counts_df.count() == 20_000 and get_max_rows_per_file(counts_df) < 4000


def test_last_overlapping_write_restores_config_even_on_failure(spark, keys):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        original_conf = spark.conf.getAll
        with pytest.raises(SimulatedJobFailure), bounded_tasks(keys):
            materialize(keys)
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "32768"
            raise SimulatedJobFailure
        assert spark.conf.getAll == original_conf
    with configured(spark, {MAX_PARTITION_BYTES_KEY: "1k"}), bounded_tasks(keys):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1k"


def test_store_writes_use_small_tasks(store, keys):
    counts_df = store.append("counts", keys.groupBy("key").count())
    assert counts_df.count() == 20_000 and get_max_rows_per_file(counts_df) < 4000


def test_multi_model_scores_are_materialized_before_aggregation(
    keys, as_if_large, monkeypatch
):
    original_aggregate = metrics.aggregate
    input_files = []

    def spy_aggregate(df, by, **aggregates):
        input_files.append(set(df.inputFiles()))
        return original_aggregate(df, by, **aggregates)

    monkeypatch.setattr(metrics, "aggregate", spy_aggregate)
    scored_df = keys.selectExpr(
        "bigint(key > 0) AS label", "key", "explode(array(1, -1)) AS model"
    )
    scored_df = scored_df.selectExpr("*", "0.5 + model * key / 2e19 AS probability")
    metrics_df = metrics.evaluate(
        scored_df.selectExpr("*", metrics.PREDICTED_CLASS), ["model"]
    )
    rows = metrics_df.select("model", "row_count", "roc_auc", "f1").collect()
    assert sorted(rows) == [(-1, 20_000, 0, 0), (1, 20_000, 1, 1)]
    assert input_files[0] and input_files[0].isdisjoint(keys.inputFiles())


def test_hot_group_threshold_is_capped_below_one_million_rows(spark):
    assert (
        hot_group_threshold(spark, 10**7) == hot_group_threshold(spark, 10**12) < 10**6
    )


@pytest.mark.parametrize("parts", [2, 9])
def test_store_uses_bounded_concurrent_writers_to_avoid_sorting(
    spark, store, keys, monkeypatch, parts
):
    original_save = type(keys.write).save
    writer_limits = []
    original_conf = spark.conf.getAll

    def spy_save(*args, **kwargs):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(*args, **kwargs)

    monkeypatch.setattr(type(keys.write), "save", spy_save)
    df = keys.selectExpr("key", f"pmod(key, {parts}) AS part")
    assert sorted(store.stage(df, "part").rows.collect()) == sorted(df.collect())
    assert 2 < writer_limits[0] < 9 and spark.conf.getAll == original_conf


def test_curate_versions_task_size_stays_bounded_as_input_grows(spark, keys):
    deliveries_df, rows_df = make_delivery_tables(
        spark, Delivery(1, "a.csv", customers(0))
    )
    batches = {"before": deliveries_df.limit(0), "after": deliveries_df}
    for size in (10_000, 40_000):
        baseline_df = make_customers_df(spark, customers(0, size))
        versions_df = materialize(
            curate_versions(baseline_df, batches, rows_df, CUSTOMERS)
        )
        assert versions_df.count() == size and get_max_rows_per_file(versions_df) < 4000


@pytest.mark.parametrize("size", [2000, 12_000])
def test_larger_group_is_split_across_more_tasks(spark, as_if_large, monkeypatch, size):
    monkeypatch.setattr(skew, "MOST_ROWS_OF_A_GROUP", 500)
    indexed_df = with_running_aggregates(
        materialize(spark.range(size)), [], ["id"], place=rows_before()
    )
    assert sorted(indexed_df.collect()) == [(n, n) for n in range(size)]
    assert get_max_rows_per_task(indexed_df) < 1000


def test_partitions_with_few_rows_still_respect_byte_limit(keys, as_if_large):
    assert (
        get_max_rows_per_task(
            with_running_aggregates(keys, [], ["key"], place=rows_before())
        )
        < 2500
    )


def test_single_partition_scores_are_aggregated_by_multiple_tasks(
    spark, keys, as_if_large, monkeypatch
):
    original_evaluated = metrics._evaluated
    max_task_rows = []

    def spy_evaluated(scores_df, group_cols):
        with bounded_tasks(scores_df):
            max_task_rows.append(get_max_rows_per_task(scores_df))
        return original_evaluated(scores_df, group_cols)

    monkeypatch.setattr(metrics, "_evaluated", spy_evaluated)
    scored_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "bigint(id >= 10000) AS label",
        "sqrt(id / 30000) AS probability",
        "id % 3 AS model",
    )
    metrics_df = metrics.evaluate(
        scored_df.selectExpr("*", metrics.PREDICTED_CLASS), ["model"]
    )
    assert metrics_df.select("row_count", "roc_auc").collect() == [(10_000, 1)] * 3
    assert max_task_rows[0] < 10_000
