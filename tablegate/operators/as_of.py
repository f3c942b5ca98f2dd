"""As-of (point-in-time) joins against an event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablegate.functions.sql import all_of, column_list, quoted, struct
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.running import max_before, with_running_aggregates
from tablegate.operators.skew import join_salted
from tablegate.sources.scratch import materialize, materialize_if_large

# Join each key's events to its rows as an array only if no key has more events than this.
MOST_GATHERED_EVENTS = 64


def join_as_of(
    rows: DataFrame,
    events: DataFrame,
    keys: list[str],
    time: str,
    order_by: Sequence[str],
    value: str,
) -> DataFrame:
    """Add the ``value`` column from the latest matching event at or before each row's ``time``.

    ``order_by`` lists the event timestamp, then any tiebreakers. Every row is returned once, with
    a null value if no event matches. A null key or timestamp on either side never matches.

    Short histories use an array lookup, which avoids shuffling the rows if the log is small.
    Otherwise rows and events are sorted into one timeline per key, with hot keys split across tasks.
    """
    event_time = quoted(order_by[0])
    event_expr = struct(
        {
            "since": event_time,
            "place": f"struct({column_list(order_by)})",
            "value": quoted(value),
        }
    )
    valid_events = events.where(
        all_of(f"{quoted(name)} IS NOT NULL" for name in [*keys, order_by[0]])
    )
    log = materialize_if_large(
        valid_events.selectExpr(*map(quoted, keys), f"{event_expr} AS _event")
    )
    hot_keys = aggregate(log, keys, _events="count(*)").where(
        f"_events > {MOST_GATHERED_EVENTS}"
    )
    joined = (_join_by_lookup if hot_keys.isEmpty() else _join_by_timeline)(
        rows, log, keys, quoted(time)
    )
    return joined.selectExpr(
        *map(quoted, rows.columns), f"_last.value AS {quoted(value)}"
    )


def _join_by_lookup(
    rows: DataFrame, log: DataFrame, keys: list[str], time: str
) -> DataFrame:
    histories = aggregate(log, keys, _events="collect_list(_event)")
    latest_expr = (
        f"array_max(filter(_events, _event -> _event.since <= {time})) AS _last"
    )
    return join_salted(rows, histories, keys, how="left", salt=time).selectExpr(
        "*", latest_expr
    )


def _join_by_timeline(
    rows: DataFrame, log: DataFrame, keys: list[str], time: str
) -> DataFrame:
    # Events have a null _serial, so they sort before rows with the same timestamp.
    indexed_rows = rows.selectExpr(
        "*", f"{time} AS _time", "monotonically_increasing_id() AS _serial"
    )
    timeline = materialize(
        union_all([indexed_rows, log.selectExpr("*", "_event.since AS _time")])
    )
    forward_filled = with_running_aggregates(
        timeline, keys, ["_time", "_serial", "_event"], _last=max_before("_event")
    )
    return forward_filled.where("_event IS NULL")
