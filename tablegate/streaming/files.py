"""Trigger the lifecycle from raw CSV files as they arrive in a folder.

The folder is never modified. A file is checked when it is new or its size or modification time has
changed, however old that time is, and is reprocessed if its content differs. Senders should write
to a name that does not end in ``.csv`` and then rename it; a file that is read while partially
written is reprocessed once complete.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablegate.functions.sql import first_matching_label
from tablegate.operators.relational import keep_last, with_columns
from tablegate.operators.retraining import (
    NO_DRIFT,
    REJECTED,
    UNCHANGED,
    calls_for_training,
)
from tablegate.operators.running import with_running_aggregates, sum_before
from tablegate.session import run_concurrently
from tablegate.sources.csv_reader import CsvFolder
from tablegate.sources.file_tasks import LISTING_SCHEMA
from tablegate.sources.files import watch_files
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize, scratch_scope
from tablegate.sources.store import Store
from tablegate.streaming.runner import batch_bytes, start
from tablegate.workspace.file_reports import (
    DRIFT_FILE_INDEX,
    UNPARSABLE_FILES,
    file_receipts,
)
from tablegate.workspace.lifecycle import Lifecycle, Outcome

SEEN_FILES = "seen_files"
FILE_OUTCOMES = "file_outcomes"

_OUTCOME_SCHEMA = f"""
    batch_name string, turn bigint, delivery_id bigint, file_sha256 string, status string,
    exit_code int, error string, row_count bigint, report_folder string, json_report string,
    markdown_report string, drift_folder string, drift_file string, drift_share double,
    decision string, {Outcome.RESULT_SCHEMA}"""


def file_outcomes(store: Store) -> DataFrame:
    """Return the latest outcome for each file that the stream has processed.

    In addition to its receipt and drift report location, a parsable file has the training
    ``decision``. If it triggered training, it also has the model version and its holdout metrics.
    """
    return keep_last(
        store.read(FILE_OUTCOMES, _OUTCOME_SCHEMA), ["batch_name"], ["turn"]
    )


@dataclass(frozen=True)
class FileStream:
    """Streams the ``*.csv`` files directly in ``folder``. ``force`` retrains even without drift."""

    lifecycle: Lifecycle
    folder: str
    force: bool = False

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Process files that arrived since the last run and stop, or poll at ``trigger_interval``.

        Files that arrive together are validated, routed and reported on together, and trigger one
        training run if any of them has drifted. Their outcomes are committed with the model
        version, so an interruption never loses or duplicates a file or a version. An unparsable
        file is recorded, and data previously ingested under its name is left in place. All files
        are reprocessed if the contract, baseline or drift policy changes.
        """
        store = self.lifecycle.store
        settings = self.lifecycle.settings
        baseline_version = self.lifecycle.baseline.data_version
        config = asdict(settings.contract), baseline_version, asdict(settings.drift)
        store.adopt(FILE_OUTCOMES, config, [SEEN_FILES, FILE_OUTCOMES])
        listings_df = watch_files(Location(store.spark, self.folder), "*.csv")
        return start(
            listings_df, store, "files", self._handle, trigger_interval, in_steps=True
        )

    def _handle(self, batch_df: DataFrame) -> None:
        """Process new or modified files in size-limited groups, oldest first."""
        store = self.lifecycle.store
        listing_df = materialize(batch_df, reader=store.spark)
        seen_df = keep_last(
            store.read(SEEN_FILES, f"{LISTING_SCHEMA}, turn bigint"), ["name"], ["turn"]
        )
        pending_df = materialize(
            listing_df.join(seen_df, listing_df.columns, "left_anti")
        )
        cumulative_df = with_running_aggregates(
            pending_df, [], ["modified_ns", "name"], ahead=sum_before("size_bytes")
        )
        group_expr = f"ahead DIV {batch_bytes(store.spark)} AS group"
        grouped_df = materialize(cumulative_df.selectExpr("*", group_expr))
        for (group,) in (
            grouped_df.select("group").distinct().orderBy("group").toLocalIterator()
        ):
            with scratch_scope():
                self._take(
                    grouped_df.where(f"group = {group}").select(listing_df.columns)
                )

    def _take(self, pending_df: DataFrame) -> None:
        store = self.lifecycle.store
        intake = self.lifecycle.intake
        csv_deliveries = intake.read_files(
            CsvFolder(store.spark, self.folder, listed=pending_df)
        )
        self.lifecycle.take_in(
            csv_deliveries.deliveries, materialize(csv_deliveries.rows)
        )

        receipts_df = file_receipts(intake, csv_deliveries)
        changed_df = receipts_df.join(
            file_outcomes(store), ["batch_name", "file_sha256"], "left_anti"
        )
        retrain_signals_df = intake.standings()[
            "delivery_id", "force_retrain", "is_significant", "drift_share"
        ]
        drift_df = retrain_signals_df.join(store.read(DRIFT_FILE_INDEX), "delivery_id")
        ingested_df = materialize(changed_df.join(drift_df, "delivery_id", "left"))
        # A file whose bytes could not be read is not marked as seen, so it is retried.
        hashed_df = csv_deliveries.files.where("file_sha256 IS NOT NULL").selectExpr(
            "batch_name AS name"
        )
        record_outcome = partial(
            self._record, ingested_df, pending_df.join(hashed_df, "name", "left_semi")
        )
        self.lifecycle.respond(
            ingested_df, intake.verdicts(), self.force, record_outcome, by_merging=True
        )

    def _record(
        self, ingested_df: DataFrame, seen_df: DataFrame, outcome: Outcome
    ) -> None:
        store = self.lifecycle.store
        triggers_training = calls_for_training(self.force)
        if outcome.status == UNCHANGED:
            outcome = self.lifecycle.with_latest_version(outcome)
        commit_version_col = {"turn": f"{store.version + 1}L"}
        decision_rules = {
            REJECTED: "NOT is_valid",
            outcome.status: triggers_training,
            NO_DRIFT: "is_valid",
        }
        result_cols = {
            key: f"IF({triggers_training}, {sql}, NULL)"
            for key, sql in outcome.results().items()
        }
        outcomes_df = with_columns(
            ingested_df,
            {
                **commit_version_col,
                "decision": first_matching_label(decision_rules),
                **result_cols,
            },
        )
        columns = store.read(FILE_OUTCOMES, _OUTCOME_SCHEMA).columns
        run_concurrently(
            store.spark,
            lambda: store.append(FILE_OUTCOMES, outcomes_df.select(columns)),
            lambda: store.append(SEEN_FILES, with_columns(seen_df, commit_version_col)),
        )
        unparsable_df = file_outcomes(store).where("error IS NOT NULL")
        errors_df = unparsable_df.select("delivery_id", "batch_name", "error")
        store.replace(UNPARSABLE_FILES, errors_df, "json")
