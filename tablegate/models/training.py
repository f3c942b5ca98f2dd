"""Fit candidates with MLlib, evaluate them on a shared validation split and select the best."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.errors import PlanError, TrainingError
from tablegate.functions.sql import literal
from tablegate.models.artifacts import (
    CLASS_PROBABILITIES_COLUMN,
    SPARK_ERRORS,
    summarize_error,
    with_probability,
)
from tablegate.models.catalog import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
    validate_plan,
)
from tablegate.models.forest import can_fit_forest, fit_forest
from tablegate.models.logistic import MAX_INPUTS, solve_logistic
from tablegate.models.preprocessing import FEATURE_VECTOR_COLUMN, Preprocessing
from tablegate.operators import metrics
from tablegate.operators.records import select_features_and_label
from tablegate.operators.relational import melt, spread
from tablegate.operators.split import (
    VALIDATION,
    class_weight,
    require_trainable,
    with_split,
)
from tablegate.session import collect_bounded, run_concurrently
from tablegate.settings import TrainingPolicy
from tablegate.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

Fit = Callable[[Candidate], PipelineModel]

_MAX_MLLIB_TREE_DEPTH = 30

# Random forests sample per partition, so the partition count depends only on the row count.
_FOREST_PARTITION_ROWS = range(2_000, 500_000)
_PREFERRED_FOREST_PARTITIONS = 8

# MLlib caches 12 bytes per (row, tree) pair. Above this many pairs, fit the forest from counts.
_MOST_CACHED_SAMPLES = 40_000_000

# MLlib caches a vector per row. Above this many rows, fit logistic regression by Newton's method.
_MOST_CACHED_VECTORS = 250_000

# Tight enough for probabilities to be within about 1e-5 of the exact minimiser's.
_LOGISTIC_TOLERANCE = 1e-10

# Declaring the two classes saves MLlib a pass over the data to count them.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_COLUMN_PARAMS = {
    "featuresCol": FEATURE_VECTOR_COLUMN,
    "labelCol": "_label",
    "weightCol": "_weight",
    "probabilityCol": CLASS_PROBABILITIES_COLUMN,
    "rawPredictionCol": "",
    "predictionCol": "_prediction",
}


class ModelTrainer:
    """Fits class-balanced models on all rows of a table, with shared preprocessing."""

    def __init__(self, training: DataFrame, contract: Contract, seed: int) -> None:
        self.preprocessing = Preprocessing.fit(training, contract)
        self._seed = seed
        self._weighted = training.select(
            *contract.features,
            F.col(contract.target).alias("_label", metadata=_BINARY_LABEL_METADATA),
            F.expr(
                class_weight(contract.target, self.preprocessing.label_counts)
            ).alias("_weight"),
        )

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit the candidate and return a pipeline model that accepts raw, typed features."""
        candidate = candidate.resolved()
        fit_methods = {
            LOGISTIC_REGRESSION: self._fit_logistic,
            RANDOM_FOREST: self._fit_forest,
        }
        stages = self.preprocessing.stages(
            described=candidate.algorithm == RANDOM_FOREST
        )
        return PipelineModel(
            [*stages, fit_methods[candidate.algorithm](candidate.parameters)]
        )

    def _fit_logistic(self, parameters: Mapping[str, float]) -> Model:
        # MLlib minimises the mean loss plus regParam * L2 / 2. As the weights sum to n, this
        # regParam makes that equivalent to minimising C * summed loss + L2 / 2.
        regression = LogisticRegression(
            regParam=1 / (parameters["C"] * self.preprocessing.row_count),
            maxIter=parameters["max_iter"],
            tol=_LOGISTIC_TOLERANCE,
            standardization=False,
            **_COLUMN_PARAMS,
        )
        row_count = self.preprocessing.row_count
        label_counts = self.preprocessing.label_counts
        if (
            row_count > _MOST_CACHED_VECTORS
            and all(label_counts.values())
            and not self.preprocessing.unlisted
        ):
            feature_exprs = [sql for _, sql in self.preprocessing.inputs()]
            if len(feature_exprs) <= MAX_INPUTS:
                return solve_logistic(
                    regression, self._weighted, feature_exprs, row_count
                )
        encoded = self._encoded(self._weighted, described=False)
        with scratch_scope():
            if self.preprocessing.unlisted:
                # Materialize to avoid resending the categories with every iteration's tasks.
                encoded = materialize(
                    encoded.select(FEATURE_VECTOR_COLUMN, "_label", "_weight")
                )
            return regression.fit(encoded)

    def _fit_forest(self, parameters: Mapping[str, float]) -> Model:
        """Fit a seeded random forest reproducibly, regardless of partitioning or core count."""
        if parameters["max_depth"] > _MAX_MLLIB_TREE_DEPTH:
            raise TrainingError(
                f"MLlib cannot grow trees of over {_MAX_MLLIB_TREE_DEPTH} levels"
            )
        row_count = self.preprocessing.row_count
        scaling = self.preprocessing.scaling
        max_partitions = row_count // _FOREST_PARTITION_ROWS.start
        min_partitions = row_count // _FOREST_PARTITION_ROWS.stop + 1
        num_partitions = max(
            min(_PREFERRED_FOREST_PARTITIONS, max_partitions), min_partitions
        )
        # Similar rows update the same tree nodes, so sorting improves CPU cache locality.
        numerics_by_scale = sorted(scaling, key=lambda name: scaling[name][1])
        sort_columns = [*numerics_by_scale, *self.preprocessing.vocabulary, "_label"]
        ordered = self._weighted.repartition(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        forest = RandomForestClassifier(
            numTrees=parameters["n_estimators"],
            maxDepth=parameters["max_depth"],
            minInstancesPerNode=parameters["min_samples_leaf"],
            seed=self._seed,
            cacheNodeIds=True,
            **_COLUMN_PARAMS,
        )
        if (
            row_count * forest.getNumTrees() > _MOST_CACHED_SAMPLES
            and not self.preprocessing.unlisted
        ):
            feature_exprs = [sql for _, sql in self.preprocessing.inputs()]
            if can_fit_forest(forest, len(feature_exprs)):
                label_counts = [
                    self.preprocessing.label_counts[label] for label in (0, 1)
                ]
                return fit_forest(
                    forest, ordered.drop("_weight"), feature_exprs, label_counts
                )
        return forest.fit(self._encoded(ordered))

    def _encoded(self, df: DataFrame, described: bool = True) -> DataFrame:
        # Each stage registers a view under its id, so concurrent fits need separate stages.
        return PipelineModel(self.preprocessing.stages(described)).transform(df)


@dataclass(frozen=True)
class TrainingRun:
    """The result of fitting several candidates on one split."""

    candidates: dict[str, Candidate]
    models: dict[str, PipelineModel]
    failures: dict[str, str]
    training_rows: int
    validation: DataFrame
    primary_metric: str

    @cached_property
    def metrics(self) -> DataFrame:
        """One row per fitted ``candidate``, with its validation metrics and ``rank``.

        Computed lazily on first access, so the models can be saved in the meantime.
        """
        validation_metrics = evaluate_models(self.models, self.validation)
        ranked = metrics.with_rank(
            validation_metrics, [], self.primary_metric, ["candidate"]
        )
        row_counts = {
            "training_rows": F.lit(self.training_rows).cast("bigint"),
            "validation_rows": F.col("row_count"),
        }
        return materialize(ranked.withColumns(row_counts))

    def ranking(self) -> list[Row]:
        """Collect ``metrics`` in rank order, with the selected candidate first."""
        return collect_bounded(
            self.metrics.orderBy("rank"), len(self.models), "candidates"
        )


class Experiment:
    """Splits a table once, before any fitting, so candidates are compared on the same data."""

    def __init__(
        self, table: DataFrame, contract: Contract, policy: TrainingPolicy
    ) -> None:
        require_trainable(table, contract, "the training table")
        split = with_split(
            table, contract, policy.validation_fraction, policy.seed, "_split"
        )
        is_validation = F.col("_split") == VALIDATION
        self._policy = policy
        self._fitter = ModelTrainer(split.where(~is_validation), contract, policy.seed)
        self._validation = spread(
            select_features_and_label(split.where(is_validation), contract)
        )

    def run_plan(
        self, plan: Sequence[Candidate], fit: Fit | None = None
    ) -> TrainingRun:
        """Run an experiment plan; raise ``PlanError`` before any fitting if it is invalid."""
        return self.run(validate_plan(plan, self._policy.maximum_candidates), fit)

    def run(
        self, candidates: Sequence[Candidate], fit: Fit | None = None
    ) -> TrainingRun:
        """Fit the candidates concurrently, recording failures without stopping the other fits.

        If given, ``fit`` overrides this experiment's ``fit`` method.
        """
        by_name = {
            candidate.name: candidate
            for candidate in map(Candidate.resolved, candidates)
        }
        if len(by_name) < len(candidates):
            raise PlanError("candidates need different names")
        fit_tasks = [
            partial(_try_fit, fit or self.fit, candidate)
            for candidate in by_name.values()
        ]
        results = run_concurrently(self._validation.sparkSession, *fit_tasks)
        outcomes = dict(zip(by_name, results, strict=True))
        failures = {
            name: reason for name, reason in outcomes.items() if isinstance(reason, str)
        }
        models = {
            name: model for name, model in outcomes.items() if name not in failures
        }
        if len(models) < self._policy.minimum_successes:
            raise TrainingError(
                f"only {len(models)} candidates could be fitted: {failures}"
            )
        row_count = self._fitter.preprocessing.row_count
        metric = self._policy.primary_metric
        return TrainingRun(
            by_name, models, failures, row_count, self._validation, metric
        )

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit the candidate on the training split."""
        return self._fitter.fit(candidate)


def evaluate_models(
    models: Mapping[str, PipelineModel], records: DataFrame
) -> DataFrame:
    """Compute metrics per ``candidate`` in one scan of ``select_features_and_label`` output."""
    projections = []
    for index, (name, model) in enumerate(models.items()):
        records = with_probability(records, model, f"_probability_{index}")
        projections.append(
            {"candidate": literal(name), "probability": f"_probability_{index}"}
        )
    predictions = melt(records, ["label"], projections).selectExpr(
        "*", metrics.PREDICTED_CLASS
    )
    return metrics.evaluate(predictions, ["candidate"])


def _try_fit(fit: Fit, candidate: Candidate) -> PipelineModel | str:
    """Return the fitted model, or an error summary if fitting fails."""
    try:
        return fit(candidate)
    except (TrainingError, *SPARK_ERRORS) as error:
        log.warning("candidate %s failed: %s", candidate.name, summarize_error(error))
        return summarize_error(error)
