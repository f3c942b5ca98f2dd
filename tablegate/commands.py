"""CLI commands that operate on a workspace. Results are printed as JSON Lines."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.errors import ExitCode, ModelError
from tablegate.functions.sql import literal
from tablegate.models import promotion
from tablegate.models.promotion import Holdout
from tablegate.operators import rehearsal
from tablegate.operators.drift_reports import Baseline
from tablegate.operators.validation import require_valid_table
from tablegate.plans.rehearsal import SYNTHETIC_CUSTOMER_SPEC, DRIFT_PERCENTS
from tablegate.settings import Settings
from tablegate.sources.csv_deliveries import CsvDeliveries
from tablegate.sources.csv_writer import write_csv
from tablegate.sources.files import hash_files
from tablegate.sources.filesystem import Location
from tablegate.sources.paths import (
    csv_files_at,
    has_delivery_tables,
    read_delivery_tables,
    read_typed,
)
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.sources.tables import SCHEMAS
from tablegate.streaming.deliveries import DeliveryStream
from tablegate.streaming.files import FileStream, file_outcomes
from tablegate.streaming.runner import read_inbox_stream
from tablegate.workspace.experiments import SELECTION
from tablegate.workspace.file_profiles import profile_files
from tablegate.workspace.file_reports import (
    DRIFT_FILE_INDEX,
    FILE_REPORTS,
    FILE_VERDICTS,
    SENDER_REPORTS,
    ingest_files,
    publish_drift_files,
    publish_sender_reports,
    receipts,
    validate_files,
)
from tablegate.workspace.intake import DRIFT_REPORTS, Intake
from tablegate.workspace.ledger import Ledger
from tablegate.workspace.lifecycle import Lifecycle, register_training
from tablegate.workspace.predictions import score_new_requests
from tablegate.workspace.stages import Stages
from tablegate.workspace.statuses import decide_statuses
from tablegate.workspace.training_set import (
    CURATED_CSV,
    CURATION_SUMMARY,
    PROFILE,
    publish_csv,
)

log = logging.getLogger(__name__)

SCENARIOS = ("normal", "drifted", "invalid")


@dataclass(frozen=True)
class Commands:
    """CLI command handlers, one method per command. Each returns an exit code."""

    store: Store
    settings: Settings

    def validate(self, source: str) -> ExitCode:
        """Validate CSV files against the contract and write reports, without ingesting the data."""
        files = CsvDeliveries.from_folder(
            csv_files_at(self.store.spark, source), self._contract
        )
        verdicts_df = validate_files(self.store, files, self._contract)
        _print_rows(verdicts_df.drop("delivery_id"))
        [reports_path], [verdicts_path] = map(
            self.store.folders, (FILE_REPORTS, FILE_VERDICTS)
        )
        _print_result({"reports": reports_path, "verdicts": verdicts_path})
        return _get_max_exit_code(verdicts_df)

    def ingest(self, source: str) -> ExitCode:
        """Ingest each delivery into the accepted or rejected zone and write its sender report."""
        _, _, receipts_df = self._take_in(source)
        report_folder = F.concat(F.lit(f"{self.store.root}/"), "report_folder")
        _print_rows(
            receipts_df.withColumn("report_folder", report_folder).drop("delivery_id")
        )
        return _get_max_exit_code(receipts_df)

    def drift(self, baseline: str) -> ExitCode:
        """Check accepted deliveries for drift from the baseline and write a report file for each."""
        self._intake.revise()
        self._intake.check_drift(self._baseline(baseline), self.settings.drift)
        publish_drift_files(self._intake)
        reports_df = self.store.read(DRIFT_REPORTS).join(
            self._intake.accepted(), "delivery_id"
        )
        path = F.concat_ws("/", F.lit(self.store.root), "drift_folder", "drift_file")
        reports_with_paths_df = reports_df.join(
            self.store.read(DRIFT_FILE_INDEX), "delivery_id"
        )
        return _print_rows(
            reports_with_paths_df.select("report.*", path.alias("drift_file"))
        )

    def curate(self, baseline: str) -> ExitCode:
        """Rebuild the training table if the baseline or the accepted deliveries have changed."""
        baseline_df = require_valid_table(
            self._typed(baseline), self._contract, "baseline"
        )
        self._intake.revise()
        action = self._stages.curate(
            baseline_df, self._intake.accepted(), self._intake.valid_rows()
        )
        return _print_result(
            {"action": action, **self.store.document(CURATION_SUMMARY)}
        )

    def export(self, records_per_file: int) -> ExitCode:
        """Export the training table as deterministic CSV files and print the manifest."""
        manifest_df = publish_csv(
            self.store, self._stages.curated(), self._contract, records_per_file
        )
        _print_rows(manifest_df.orderBy("name"))
        return _print_result({"folder": self.store.folders(CURATED_CSV)[0]})

    def profile(self, files: str | None, reports: str | None) -> ExitCode:
        """Profile the given CSV files if valid, or the training table if no files are given."""
        if files is None:
            return _print_result(
                {"action": self._stages.profile(), **self.store.document(PROFILE)}
            )
        parsed_files = CsvDeliveries.from_folder(
            csv_files_at(self.store.spark, files), self._contract
        )
        outcomes_df = profile_files(self.store, parsed_files, self._contract, reports)
        _print_rows(outcomes_df.drop("delivery_id"))
        return _get_max_exit_code(outcomes_df)

    def digest(self, source: str) -> ExitCode:
        """Print the data version (SHA-256 checksum) of a file, or of each file in a directory."""
        digests_df = materialize(hash_files(Location(self.store.spark, source)))
        _print_rows(digests_df.orderBy("name"))
        all_readable = digests_df.selectExpr("every(sha256 IS NOT NULL)").first()[0]
        return ExitCode.OK if all_readable else ExitCode.ERROR

    def train(self) -> ExitCode:
        """Train candidate models and select one, if the training table or the plan has changed."""
        return _print_result(
            {"action": self._stages.train(), **self.store.document(SELECTION)}
        )

    def register(self) -> ExitCode:
        """Log the last training run's candidates and register the selected one as a new version."""
        return _print_rows(register_training(self._ledger, self.settings))

    def compare(self, holdout: str, version: int | None) -> ExitCode:
        """Evaluate a model version against the promotion gates without promoting it."""
        candidate_df = self._version(version)
        policy = self.settings.promotion
        decision_df = self._ledger.compare(self._holdout(holdout), candidate_df, policy)
        _print_rows(decision_df)
        return ExitCode.OK if decision_df.first().passed else ExitCode.REJECTED

    def promote(self, holdout: str, version: int | None) -> ExitCode:
        """Promote a model version to champion if it passes the promotion gates."""
        candidate_df = self._version(version)
        policy = self.settings.promotion
        decision_df = self._ledger.promote_now(
            self._holdout(holdout), candidate_df, policy
        )
        _print_rows(decision_df)
        exit_codes = {
            promotion.PROMOTED: ExitCode.OK,
            promotion.REJECTED: ExitCode.REJECTED,
        }
        return exit_codes.get(decision_df.first().outcome, ExitCode.ERROR)

    def models(self) -> ExitCode:
        """Show the model version each alias points to and the data it was trained on."""
        return _print_rows(self._ledger.registry().aliases())

    def score(self, source: str) -> ExitCode:
        """Score a Parquet log of prediction requests with the champion models."""
        requests_df = self.store.spark.read.schema(SCHEMAS["scoring_requests"]).parquet(
            source
        )
        champions = self._ledger.registry().load_champions()
        if not champions.size:
            raise ModelError("no champion can be loaded; promote a version first")
        responses_df = score_new_requests(self.store, requests_df, champions)
        return _print_rows(responses_df.groupBy("status").count())

    def decide(self, source: str, baseline: str, force: bool) -> ExitCode:
        """Ingest deliveries and report which ones require retraining, without training a model."""
        prepared_baseline = self._baseline(baseline)
        deliveries_df, _, receipts_df = self._take_in(source)
        statuses_df = decide_statuses(
            self._intake, prepared_baseline, force, self.settings.drift
        )
        _print_rows(
            deliveries_df.select("delivery_id", "batch_name").join(
                statuses_df, "delivery_id"
            )
        )
        return _get_max_exit_code(receipts_df)

    def run(self, source: str, baseline: str, holdout: str, force: bool) -> ExitCode:
        """Ingest deliveries and, on drift, curate, train, register and compare. Never promotes."""
        lifecycle = self._lifecycle(baseline, holdout)
        deliveries_df, rows_df, receipts_df = self._take_in(source)
        outcome = lifecycle.run(deliveries_df, rows_df, force)
        _print_result(
            {**asdict(outcome), "reports": self.store.folders(SENDER_REPORTS)[0]}
        )
        return _get_max_exit_code(receipts_df)

    def watch(
        self,
        source: str,
        rows: str | None,
        baseline: str,
        holdout: str,
        force: bool,
        every: str | None,
    ) -> ExitCode:
        """Watch a directory and process new or modified CSV files as the run command does.

        With --rows, watch for Parquet files of delivery notifications instead.
        """
        store = self.store
        lifecycle = self._lifecycle(baseline, holdout)
        if rows is None:
            start_version = store.version
            FileStream(lifecycle, source, force).start(every).awaitTermination()
            outcomes_df = file_outcomes(store).where(f"turn > {start_version}")
            _print_rows(outcomes_df.drop("turn", "delivery_id"))
            return _get_max_exit_code(outcomes_df)
        notifications_df = read_inbox_stream(store.spark, source, SCHEMAS["deliveries"])
        stream = DeliveryStream(
            notifications_df, lambda: store.spark.read.parquet(rows), every
        )
        stream.retrain(lifecycle, force).awaitTermination()
        return ExitCode.OK

    def compact(self, table: str) -> ExitCode:
        """Compact a workspace table fragmented across directories by many small deliveries."""
        self.store.compact(table)
        return _print_result({"folder": self.store.folders(table)[0]})

    def generate(self, scenario: str, size: int, seed: int) -> ExitCode:
        """Generate synthetic customer data as CSV for testing the other commands."""
        contract = self._contract
        df = rehearsal.generate(
            self.store.spark, contract, SYNTHETIC_CUSTOMER_SPEC, size, seed
        )
        if scenario == "drifted":
            df = rehearsal.shift_features(df, contract, DRIFT_PERCENTS)
        if scenario == "invalid":
            delivery_rows_df = df.selectExpr(
                "*", "0 AS delivery_id", "customer_id AS row_no"
            )
            df = rehearsal.plant_violations(delivery_rows_df, contract, "region", "age")
        with self.store.folder(f"{scenario}_{seed}") as folder:
            write_csv(df, contract, folder)
        return _print_result({"folder": folder})

    @property
    def _contract(self) -> Contract:
        return self.settings.contract

    @property
    def _intake(self) -> Intake:
        return Intake(self.store, self._contract)

    @property
    def _stages(self) -> Stages:
        return Stages(self.store, self.settings)

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.store, self._contract)

    def _typed(self, path: str) -> DataFrame:
        return read_typed(self.store.spark, path, self._contract)

    def _baseline(self, path: str) -> Baseline:
        return Baseline.prepare(self._typed(path), self._contract)

    def _holdout(self, path: str) -> Holdout:
        return Holdout.prepare(self._typed(path), self._contract)

    def _lifecycle(self, baseline: str, holdout: str) -> Lifecycle:
        return Lifecycle.prepare(
            self.store, *map(self._typed, (baseline, holdout)), self.settings
        )

    def _take_in(self, source: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Ingest delivery tables or CSV files and return the deliveries, rows and receipts."""
        spark, intake = self.store.spark, self._intake
        if has_delivery_tables(spark, source):
            deliveries_df, rows_df = read_delivery_tables(spark, source)
            intake.ingest(deliveries_df, rows_df)
            publish_sender_reports(intake)
            return deliveries_df, rows_df, receipts(intake, deliveries_df)
        files = intake.read_files(csv_files_at(spark, source))
        for failure in files.unparsable.toLocalIterator():
            log.error("%s cannot be parsed: %s", failure.batch_name, failure.error)
        return files.deliveries, files.rows, ingest_files(intake, files)

    def _version(self, version: int | None) -> DataFrame:
        name = self.settings.model_name
        versions_df = self._ledger.registry().versions.where(
            f"model_name = {literal(name)}"
        )
        if version is None:
            version = versions_df.selectExpr("max(version)").first()[0]
        selected_df = versions_df.where(f"version = {literal(version)}")
        if selected_df.isEmpty():
            raise ModelError(f"{name} has no such version")
        return selected_df


def _get_max_exit_code(outcomes_df: DataFrame) -> ExitCode:
    return ExitCode(outcomes_df.selectExpr("coalesce(max(exit_code), 0)").first()[0])


def _print_result(result: dict) -> ExitCode:
    print(json.dumps(result, default=str))
    return ExitCode.OK


def _print_rows(df: DataFrame) -> ExitCode:
    for row in df.toLocalIterator():
        _print_result(row.asDict(recursive=True))
    return ExitCode.OK
