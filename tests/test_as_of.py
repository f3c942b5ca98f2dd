"""Test the as-of join against a brute-force scan of the event log for each row."""

from random import Random

import pytest

from tablegate.operators import as_of
from tablegate.operators.as_of import MOST_GATHERED_EVENTS, join_as_of
from tablegate.plans import scoring, scoring_sql
from tests.builders import materialize_rows
from tests.support import assert_matches_sql, assert_same_rows


def joined(spark, rows, events):
    left_df = materialize_rows(spark, rows, "name string, at int")
    events_df = materialize_rows(
        spark, events, "name string, set_at int, event_id int, version int"
    )
    return join_as_of(
        left_df, events_df, ["name"], "at", ["set_at", "event_id"], "version"
    )


def compute_expected_as_of_join(rows, events):
    valid_events = [event for event in events if None not in event[:2]]
    for name, ts in rows:
        matches = [
            e for e in valid_events if e[0] == name and ts is not None and e[1] <= ts
        ]
        yield name, ts, (
            max(matches, key=lambda event: event[1:3])[3] if matches else None
        )


@pytest.mark.parametrize("history", [0, 20, 10 * MOST_GATHERED_EVENTS])
def test_matches_brute_force_with_ties_nulls_and_duplicates(
    spark, at_any_size, history
):
    rng = Random(history)
    events = [
        ("hot", rng.randrange(5, 40), n, n if n % 7 else None) for n in range(history)
    ]
    events += [
        *events[:3],
        ("cold", 10, -1, 1),
        ("cold", None, -2, 2),
        (None, 0, -3, 3),
    ]
    names = ["hot"] * 6 + ["cold", "unlisted", None]
    rows = [(name, ts) for name in names for ts in [None, *range(45)]]
    assert_same_rows(
        joined(spark, rows, events).collect(), compute_expected_as_of_join(rows, events)
    )


def test_handles_empty_inputs(spark):
    assert joined(spark, [("a", 1)], []).collect() == [("a", 1, None)]
    assert joined(spark, [], [("a", 1, 1, 1)]).isEmpty()


def test_long_history_avoids_collect_list_and_distributes_skewed_timestamp(
    spark, as_if_large, capsys
):
    events = [("hot", n, n, n) for n in range(MOST_GATHERED_EVENTS + 1)]
    joined_df = joined(spark, [("hot", 9)] * 2000, events)
    joined_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    actual = joined_df.selectExpr("version", "spark_partition_id() AS task").collect()
    assert [row.version for row in actual] == [9] * 2000
    assert len({row.task for row in actual}) > 1


def test_audit_matches_sql_with_timeline_join(spark, data_dir, monkeypatch):
    monkeypatch.setattr(as_of, "MOST_GATHERED_EVENTS", 0)
    audit_df = scoring.score_as_of_request_time(spark, data_dir)
    assert assert_matches_sql(audit_df, scoring_sql.SCORE_AS_OF_REQUEST_TIME, data_dir)
