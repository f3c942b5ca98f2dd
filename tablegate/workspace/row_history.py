"""Row version history (SCD Type 2) of the training table, used to restore any past state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.operators.history import History, in_arrival_steps
from tablegate.sources.store import Store

ROW_HISTORY = "row_history"
STATES = "history_states"


def publish_row_history(
    store: Store,
    baseline: DataFrame,
    validation_results: DataFrame,
    rows: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Atomically overwrite the row history and the state-to-delivery mapping.

    State 0 is the baseline. Each delivery in the stored ``validation_results``, valid or not,
    produces the next state.
    """
    steps = in_arrival_steps(validation_results)
    history = History.of(baseline, steps, rows, contract, steps.count())
    state_deliveries = steps.selectExpr(
        "step AS state", "delivery_id", "batch_name", "is_valid"
    )
    with store.transaction():
        store.replace(STATES, state_deliveries)
        return store.replace(ROW_HISTORY, history.row_versions())


def restore_state(store: Store, state: int) -> DataFrame:
    """Return the training table as of ``state``, using predicate pushdown on the stored history."""
    as_of_filter = f"from_state <= {state} AND (to_state IS NULL OR to_state > {state})"
    return (
        store.read(ROW_HISTORY)
        .where(as_of_filter)
        .drop("delivery_id", "from_state", "to_state")
    )
