"""Test that jobs are idempotent when a task fails after processing its input and is retried."""

import pytest
from pyspark import TaskContext

from tablegate.llm import plans, tasks
from tests.llm.corpus import assert_multiset_equal


def inject_first_attempt_failures(monkeypatch):
    original_map_batches = tasks._map_batches

    def flaky_map_batches(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")

        return original_map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(tasks, "_map_batches", flaky_map_batches)


@pytest.mark.parametrize("job", [plans.line_dedup, plans.substring_dedup])
def test_task_retry_does_not_create_false_duplicates(spark, data_dir, monkeypatch, job):
    expected = job(spark, data_dir).collect()
    inject_first_attempt_failures(monkeypatch)
    assert_multiset_equal(job(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("job", [plans.phrase_collocations, plans.sequence_packing])
def test_task_retry_does_not_double_count_documents(spark, data_dir, monkeypatch, job):
    expected = job(spark, data_dir).collect()
    inject_first_attempt_failures(monkeypatch)
    assert_multiset_equal(job(spark, data_dir).collect(), expected)


def test_ignores_files_from_failed_attempts(spark, data_dir, monkeypatch, tmp_path):
    expected = plans.token_id_files(spark, data_dir).collect()
    inject_first_attempt_failures(monkeypatch)
    assert_multiset_equal(
        plans.token_id_files(spark, data_dir, str(tmp_path)).collect(), expected
    )
    num_files_in_manifest = (
        spark.read.parquet(str(tmp_path / "manifest")).select("file").distinct().count()
    )
    assert len(list(tmp_path.glob("*.s8b"))) == 2 * num_files_in_manifest
