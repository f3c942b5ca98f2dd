"""Record each delivery's lifecycle status in the status ledger, without fitting any model.

The result matches processing the deliveries sequentially, but all statuses are computed together
from the curated dataset's history, so a year of deliveries costs about one curation run. The curated
dataset is persisted as a table, so the cost of a new delivery is roughly proportional to its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.operators import retraining
from tablegate.operators.drift_reports import Baseline
from tablegate.operators.history import in_arrival_steps, with_curated_state
from tablegate.session import run_concurrently
from tablegate.settings import DriftPolicy
from tablegate.sources.scratch import materialize
from tablegate.workspace.intake import DRIFT_REPORTS, Intake
from tablegate.workspace.upserts import CuratedTable

STATUSES = "statuses"

STATUS_SCHEMA = """
    delivery_id bigint, status string, curated_rows bigint, registration_no bigint,
    data_version string"""


def decide_statuses(
    intake: Intake,
    baseline: Baseline,
    force: bool = False,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Append a status for each ingested delivery not yet in the ledger, and return the full ledger.

    The curated dataset does not depend on drift, so missing drift reports are written concurrently
    with the merge. The reports, merge and statuses are committed in one transaction.
    """
    store = intake.store
    ledger = store.read(STATUSES, STATUS_SCHEMA)
    with store.transaction():
        states, _ = run_concurrently(
            store.spark,
            lambda: _merge_pending_deliveries(intake, baseline, ledger),
            lambda: intake.check_drift(baseline, policy),
        )
        if states is not None:
            store.append(
                STATUSES, _entries(states, store.read(DRIFT_REPORTS), ledger, force)
            )
    return store.read(STATUSES, STATUS_SCHEMA)


def _merge_pending_deliveries(
    intake: Intake, baseline: Baseline, ledger: DataFrame
) -> DataFrame | None:
    """Merge deliveries that are not yet in the ledger into the curated table.

    Return each delivery with its ``step`` and resulting state, or ``None`` if none are pending.
    """
    store, contract = intake.store, intake.contract
    validation_results = intake.verdicts()
    rows = intake.valid_rows()
    pending = store.pending(STATUSES, validation_results, ["delivery_id"])
    if pending is None or not (last_step := pending.count()):
        return None
    steps, curated_table = run_concurrently(
        store.spark,
        lambda: in_arrival_steps(pending).select(
            "delivery_id", "step", "is_valid", "force_retrain"
        ),
        lambda: CuratedTable(
            store, baseline.table, contract, "decided", baseline.data_version
        ),
    )
    if curated_table.is_new and STATUSES in store:
        curated_table.merge(
            validation_results.join(ledger, "delivery_id", "left_semi"), rows
        )
    initial_totals = curated_table.totals
    changes = curated_table.merge_in_steps(steps, last_step, validation_results, rows)
    return materialize(with_curated_state(steps, changes, initial_totals, contract))


def _entries(
    states: DataFrame, reports: DataFrame, ledger: DataFrame, force: bool
) -> DataFrame:
    """Build the new ledger rows, continuing from the ledger's last registration number."""
    drift = reports.select("delivery_id", "report.feature_drift.is_significant")
    triggers = states.join(drift, "delivery_id", "left").where(
        retraining.calls_for_training(force)
    )
    last_registration = ledger.selectExpr(
        "count(registration_no)", "max_by(data_version, registration_no)"
    )
    state_columns = ["curated_rows", "data_version"]
    triggered_steps = materialize(triggers.select("step", *state_columns))
    registrations = retraining.with_registrations(
        triggered_steps, *last_registration.first()
    )
    joined_df = states.drop(*state_columns).join(registrations, "step", "left")
    return joined_df.selectExpr("*", f"{retraining.STATUS} AS status").select(
        ledger.columns
    )
