"""Read access to the model registry: versions, aliases and model loading."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.errors import ModelError
from tablegate.functions.sql import is_finite, is_true
from tablegate.models.artifacts import load_model
from tablegate.models.scoring import LoadedModel, Scorer, weight_count
from tablegate.operators.relational import keep_last, with_columns
from tablegate.settings import METRICS

log = logging.getLogger(__name__)

CHAMPION = "champion"
VERSION_KEY = ["model_name", "version"]
EVENT_ORDER = ["set_at", "event_id"]

# Above this many versions, linear models are joined as a table instead of collected to the driver.
MAX_FETCHED_VERSIONS = 10_000

_OPTIONAL_COLUMNS = {
    "intercept": "double",
    "weights": "array<double>",
    "model_path": "string",
    "validation_metrics": f"struct<{', '.join(f'{name}: double' for name in sorted(METRICS))}>",
}


class Registry:
    """Model versions and the event log of alias assignments.

    A version is either linear, with ``intercept`` and ``weights``, or a saved pipeline at
    ``model_path``. A model's champion is the version in its latest ``champion`` event.
    """

    def __init__(
        self, versions: DataFrame, alias_events: DataFrame, contract: Contract
    ) -> None:
        missing_cols = {
            name: f"CAST(NULL AS {data_type})"
            for name, data_type in _OPTIONAL_COLUMNS.items()
            if name not in versions.columns
        }
        self.versions = with_columns(versions, missing_cols)
        self.alias_events = alias_events
        self.contract = contract

    def aliases(self) -> DataFrame:
        """Return the current and previous version, assignment count and lineage per model alias.

        ``is_loadable`` only checks the registry entry; saved pipelines are not read until ``load``.
        """
        alias_window = Window.partitionBy("model_name", "alias").orderBy(*EVENT_ORDER)
        history_df = (
            self.alias_events.distinct()
            .withColumn("previous_version", F.lag("version").over(alias_window))
            .withColumn("move_count", F.count("*").over(alias_window))
        )
        latest_df = keep_last(history_df, ["model_name", "alias"], EVENT_ORDER)
        return latest_df.join(self.versions, VERSION_KEY, "left").select(
            "model_name",
            "alias",
            "version",
            "previous_version",
            "move_count",
            "data_version",
            "git_commit",
            F.expr(self._is_complete()).alias("is_loadable"),
        )

    def champions(self) -> DataFrame:
        """Return the ``VERSION_KEY`` of each model's champion, whether or not it can be loaded."""
        return keep_last(self.champion_events(), ["model_name"], EVENT_ORDER).select(
            VERSION_KEY
        )

    def champion_events(self) -> DataFrame:
        """Return the champion alias events. Each is effective until the model's next one."""
        return self.alias_events.where(F.col("alias") == CHAMPION)

    def load(self, requested_versions: DataFrame | None = None) -> Scorer:
        """Load the requested versions (all by default), skipping any that cannot be loaded."""
        versions_df = self.versions.where(self._is_complete())
        if requested_versions is not None:
            versions_df = versions_df.join(requested_versions, VERSION_KEY, "left_semi")
        entries_df = versions_df.select(
            *VERSION_KEY, "intercept", "weights", "model_path"
        )
        entries, linear_df = entries_df.take(MAX_FETCHED_VERSIONS + 1), None
        if len(entries) > MAX_FETCHED_VERSIONS:
            entries = entries_df.where("model_path IS NOT NULL").toLocalIterator()
            linear_df = entries_df.where("model_path IS NULL")
        loaded_models = [model for model in map(_try_load_version, entries) if model]
        return Scorer(versions_df.sparkSession, loaded_models, self.contract, linear_df)

    def load_champions(self) -> Scorer:
        return self.load(self.champions())

    def _is_complete(self) -> str:
        is_linear = f"""{is_finite("intercept")}
            AND array_size(weights) = {weight_count(self.contract)}
            AND forall(weights, weight -> {is_finite("weight")})"""
        return f"({is_true(is_linear)} OR model_path IS NOT NULL)"


def _try_load_version(entry: Row) -> LoadedModel | None:
    if entry.model_path is None:
        return LoadedModel(
            entry.model_name, entry.version, entry.intercept, entry.weights
        )
    try:
        return LoadedModel(
            entry.model_name, entry.version, pipeline=load_model(entry.model_path)
        )
    except ModelError as error:
        log.warning("%s version %d: %s", entry.model_name, entry.version, error)
        return None
