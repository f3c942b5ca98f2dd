"""Score records with loaded model versions. With few versions, scoring needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablegate.contract import Contract
from tablegate.functions.sql import column_list, literal, quoted
from tablegate.models.artifacts import with_probability
from tablegate.operators.metrics import PREDICTED_CLASS
from tablegate.operators.running import rows_before, with_running_aggregates
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.session import create_local_df
from tablegate.sources.scratch import materialize, materialize_if_large

MODEL_KEY = ["model_name", "model_version"]


@dataclass(frozen=True)
class LoadedModel:
    """A model version ready for scoring: either linear coefficients or a fitted pipeline."""

    name: str
    version: int
    intercept: float | None = None
    weights: Sequence[float] | None = None
    pipeline: PipelineModel | None = None


def weight_count(contract: Contract) -> int:
    """Count a linear model's weights: one per unscaled numeric, then one per allowed category."""
    num_categories = sum(
        len(contract[name].allowed)
        for name in _categoricals_with_allowed_values(contract)
    )
    return len(contract.numerics) + num_categories


class Scorer:
    """Scores any number of batch or streaming DataFrames with model versions loaded once.

    ``linear_df`` holds additional linear versions and their coefficients. The coefficients of all
    ``size`` versions are broadcast if small enough; otherwise a shuffle join is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        models: Sequence[LoadedModel],
        contract: Contract,
        linear_df: DataFrame | None = None,
    ) -> None:
        self.models = list(models)
        self.contract = contract
        self._table = create_local_df(
            spark,
            [
                (m.name, m.version, model_index, m.intercept, m.weights)
                for model_index, m in enumerate(models)
            ],
            """model_name string, model_version bigint,
            _slot int, _intercept double, _weights array<double>""",
        )
        self.size = len(models)
        if linear_df is not None:
            indexed_df = with_running_aggregates(
                materialize_if_large(linear_df),
                [],
                ["model_name", "version"],
                n=rows_before(),
            )
            select_exprs = (
                "model_name",
                "version",
                f"int(n + {self.size})",
                "intercept",
                "weights",
            )
            self._table = materialize(
                self._table.union(indexed_df.selectExpr(*select_exprs))
            )
            self.size = self._table.count()

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Return one scored row per record and model, identifying the model by ``MODEL_KEY``."""
        model_index_expr = (
            f"explode(slice(sequence(0, {self.size}), 1, {self.size})) AS _slot"
        )
        return self.score(df.selectExpr("*", model_index_expr), ["_slot"])

    def score(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Score each record with the models matching its ``join_keys``, a subset of ``MODEL_KEY``.

        Adds the remaining ``MODEL_KEY`` columns, ``probability`` and ``predicted_class``. These are
        null for records that match no loaded model.
        """
        if df.isStreaming:
            joined_df = df.join(with_join_hint(self._table), list(join_keys), "left")
        else:
            features = column_list(self.contract.features)
            joined_df = join_salted(
                df, self._table, list(join_keys), how="left", salt=features
            )
        output_cols = [
            name
            for name in joined_df.columns
            if name not in ("_slot", "_intercept", "_weights")
        ]
        probability_expr = _linear_probability(self.contract)
        for model_index, model in enumerate(self.models):
            if model.pipeline:
                joined_df = with_probability(
                    joined_df, model.pipeline, f"_probability_{model_index}"
                )
                probability_expr = f"IF(_slot = {model_index}, _probability_{model_index}, {probability_expr})"
        scored_df = joined_df.selectExpr(
            *map(quoted, output_cols), f"{probability_expr} AS probability"
        )
        return scored_df.selectExpr("*", PREDICTED_CLASS)


def _categoricals_with_allowed_values(contract: Contract) -> list[str]:
    return [name for name in contract.categoricals if contract[name].allowed]


def _linear_probability(contract: Contract) -> str:
    weights = (f"_weights[{i}]" for i in count())
    terms = [
        "_intercept",
        *(f"{quoted(name)} * {next(weights)}" for name in contract.numerics),
    ]
    for name in _categoricals_with_allowed_values(contract):
        cases = [
            f"WHEN {literal(value)} THEN {next(weights)}"
            for value in contract[name].allowed
        ]
        terms.append(f"CASE {quoted(name)} {' '.join(cases)} ELSE 0 END")
    return f"1 / (1 + exp(-({' + '.join(terms)})))"
