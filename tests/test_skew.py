"""Test that windows and joins return the same rows whether or not hot keys are split across tasks."""

from collections import Counter
from random import Random

import pytest

from tablegate.operators.running import (
    group_sum,
    max_before,
    min_before,
    with_running_aggregates,
    sum_before,
)
from tablegate.operators.skew import join_salted
from tests.builders import materialize_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(0)
    groups = ["hot"] * 300 + [None] * 120 + ["a", "b", "b", "z"]
    rows = [
        (group, position, rng.randint(-50, 50)) for position, group in enumerate(groups)
    ]
    return rows, materialize_rows(
        spark, rng.sample(rows, len(rows)), "name string, place int, size bigint"
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_python_reference(skewed, at_any_size, descending):
    rows, df = skewed
    aggregates = {
        "total": sum_before,
        "low": min_before,
        "high": max_before,
        "whole": group_sum,
    }
    aggregates = {name: agg_fn("size") for name, agg_fn in aggregates.items()}
    actual = with_running_aggregates(
        df, ["name"], ["place"], descending, **aggregates
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        group = [(position, size) for name, position, size in rows if name == row.name]
        group.sort(reverse=descending)
        preceding = [size for _, size in group[: group.index((row.place, row.size))]]
        assert row.total == sum(preceding)
        assert (row.low, row.high) == (
            min(preceding, default=None),
            max(preceding, default=None),
        )
        assert row.whole == sum(size for _, size in group)


def test_hot_key_is_split_across_partitions(skewed, as_if_large):
    totals_df = with_running_aggregates(
        skewed[1], ["name"], ["place"], total=sum_before("size")
    )
    actual = totals_df.selectExpr(
        "name", "total", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in actual if row.name == "hot"}) > 1


def test_salted_join_preserves_matching_rows_and_splits_hot_key(spark, as_if_large):
    row_counts = {"hot": 900, "cold": 20, "unlisted": 9}
    rows = [(name, n) for name, count in row_counts.items() for n in range(count)]
    labels = {"hot": "H", "cold": "C", "empty": "E"}
    joined_df = join_salted(
        materialize_rows(spark, rows, "name string, row_no bigint"),
        materialize_rows(spark, labels.items(), "name string, label string"),
        ["name"],
    )
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    expected = [(name, n, labels[name]) for name, n in rows if name in labels]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(Counter(row.task for row in actual).values()) < 0.8 * row_counts["hot"]


def test_hot_key_is_salted_even_if_missing_from_lookup(spark, as_if_large, capsys):
    df = materialize_rows(
        spark, [(min(n, 1), n) for n in range(99)], "id bigint, row_no bigint"
    )
    joined_df = join_salted(df, materialize_rows(spark, [(0,)], "id bigint"), ["id"])
    joined_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert joined_df.collect() == [(0, 0)]
