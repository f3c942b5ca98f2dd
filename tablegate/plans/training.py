"""Churn model training jobs. Only ``retraining_gain`` and single-model fits use the holdout set."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegate.customers import CUSTOMERS
from tablegate.errors import PlanError, TrainingError
from tablegate.models.artifacts import load_model, with_probability
from tablegate.models.catalog import (
    DEFAULT_PLAN,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
)
from tablegate.models.training import Experiment, ModelTrainer, evaluate_models
from tablegate.operators.curation import curate_versions
from tablegate.operators.deliveries import accepted, received_before
from tablegate.operators.metrics import PREDICTED_CLASS
from tablegate.operators.records import select_features_and_label
from tablegate.operators.relational import spread, union_all
from tablegate.plans.inputs import Inputs
from tablegate.session import run_concurrently, create_local_df
from tablegate.settings import TrainingPolicy
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.workspace.experiments import publish_training

ROUNDTRIP_MODELS = "roundtrip_models"
PLAN_OUTCOMES = "plan_outcomes"

POLICY = TrainingPolicy()

SMALL_FOREST = Candidate(RANDOM_FOREST, {"n_estimators": 20, "max_depth": 5})

SEARCH_GRID = (
    *(
        Candidate(LOGISTIC_REGRESSION, {"C": c}, f"logistic_c{c}")
        for c in (0.01, 0.1, 1, 10)
    ),
    *(
        Candidate(
            RANDOM_FOREST,
            {"n_estimators": 30, "max_depth": depth},
            f"forest_depth{depth}",
        )
        for depth in (4, 8)
    ),
)

RETRAINING_DAYS = (
    date(2025, 1, 1),
    date(2025, 5, 1),
    date(2025, 9, 1),
    date(2026, 1, 1),
)


def train_and_select_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train both default candidates on the same split, select the best and save both models."""
    curated_df = materialize(Inputs(spark, data_dir).curated().select(CUSTOMERS.names))
    run = Experiment(curated_df, CUSTOMERS, POLICY).run_plan(DEFAULT_PLAN)
    candidates_df = publish_training(Store(spark, workspace), run)
    return candidates_df.where("failure IS NULL").selectExpr(
        "algorithm",
        *("training_rows", "validation_rows"),
        *("tn", "fp", "fn", "tp"),
        *("precision", "recall", "f1", "roc_auc", "pr_auc"),
        "rank = 1 AS is_selected",
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised, class-balanced logistic regression and score the holdout set."""
    return _predict_holdout(Inputs(spark, data_dir), LOGISTIC_REGRESSION).drop(
        "churned"
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seeded, class-balanced random forest and score the holdout set."""
    return _predict_holdout(Inputs(spark, data_dir), RANDOM_FOREST)


def train_from_plan(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Exercise training error handling with a valid plan, a failing fit and an out-of-bounds plan.

    A failed fit must not affect the other candidate, and the out-of-bounds plan must be rejected
    before training starts. Outcomes are written along with any failure reasons.
    """
    experiment = Experiment(Inputs(spark, data_dir).baseline, CUSTOMERS, POLICY)

    def fit_with_forest_failure(candidate: Candidate) -> PipelineModel:
        if candidate.algorithm == RANDOM_FOREST:
            raise TrainingError("the drill makes this fit fail")
        return experiment.fit(candidate)

    scenarios = {
        "regular": (0.1, experiment.fit),
        "one_failing": (0.1, fit_with_forest_failure),
        "out_of_bounds": (50.0, experiment.fit),
    }
    outcomes = []
    for name, (c, fit) in scenarios.items():
        plan = [Candidate(LOGISTIC_REGRESSION, {"C": c}), SMALL_FOREST]
        try:
            run = experiment.run_plan(plan, fit)
        except PlanError as error:
            outcomes += [
                _unfitted_outcome_row(name, candidate.algorithm, "refused", str(error))
                for candidate in plan
            ]
            continue
        outcomes += [
            _unfitted_outcome_row(name, algorithm, "failed", reason)
            for algorithm, reason in run.failures.items()
        ]
        outcomes += [
            (
                name,
                row.candidate,
                "trained",
                row.validation_rows,
                row.roc_auc,
                row.rank == 1,
                None,
            )
            for row in run.ranking()
        ]
    schema = """plan string, algorithm string, status string, validation_rows bigint,
        roc_auc double, is_selected boolean, reason string"""
    outcomes_df = create_local_df(spark, outcomes, schema)
    return (
        Store(spark, workspace)
        .replace(PLAN_OUTCOMES, outcomes_df, "json")
        .drop("reason")
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Save and reload each model type, comparing predictions before and after the round trip."""
    inputs = Inputs(spark, data_dir)
    trainer = ModelTrainer(inputs.baseline, CUSTOMERS, POLICY.seed)
    features_df = inputs.holdout.select("customer_id", *CUSTOMERS.features)

    def check_roundtrip(candidate: Candidate, model_dir: str) -> DataFrame:
        model = trainer.fit(candidate)
        path = f"{model_dir}/{candidate.algorithm}"
        model.save(path)
        scored_df = with_probability(features_df, model, "probability_before")
        return with_probability(
            scored_df, load_model(path), "probability_after"
        ).selectExpr(
            f"'{candidate.algorithm}' AS algorithm",
            "customer_id",
            "probability_before",
            "probability_after",
            "abs(probability_before - probability_after) <= 1e-12 AS is_same",
        )

    with Store(spark, workspace).folder(ROUNDTRIP_MODELS) as model_dir:
        candidates = (Candidate(LOGISTIC_REGRESSION), SMALL_FOREST)
        return union_all(
            run_concurrently(
                spark, *(partial(check_roundtrip, c, model_dir) for c in candidates)
            )
        )


def parameter_search(
    spark: SparkSession, data_dir: str, grid: Sequence[Candidate] = SEARCH_GRID
) -> DataFrame:
    """Rank the hyperparameter grid on a single validation split of the baseline."""
    run = Experiment(Inputs(spark, data_dir).baseline, CUSTOMERS, POLICY).run(grid)
    return run.metrics.select(
        "candidate", "validation_rows", "roc_auc", "f1", "recall", "rank"
    )


def retraining_gain(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = RETRAINING_DAYS
) -> DataFrame:
    """Retrain on the training data as of each date and report the change in holdout ROC AUC."""
    inputs = Inputs(spark, data_dir)
    validation_df = inputs.verdicts()
    batches = {
        f"as_of_{as_of:%Y%m%d}": accepted(received_before(validation_df, as_of))
        for as_of in as_of_dates
    }
    versions_df = materialize(
        curate_versions(inputs.baseline, batches, inputs.rows, CUSTOMERS)
    )

    def retrain(version: str, as_of: date) -> tuple[PipelineModel, tuple]:
        snapshot_df = versions_df.where(F.isnotnull(version)).select(f"{version}.*")
        trainer = ModelTrainer(snapshot_df, CUSTOMERS, POLICY.seed)
        row_counts = (
            trainer.preprocessing.row_count,
            trainer.preprocessing.label_counts[1],
        )
        return trainer.fit(Candidate(LOGISTIC_REGRESSION)), (
            version,
            as_of,
            *row_counts,
        )

    training_jobs = [
        partial(retrain, version, as_of)
        for version, as_of in zip(batches, as_of_dates, strict=True)
    ]
    models, snapshot_stats = zip(*run_concurrently(spark, *training_jobs), strict=True)
    metrics_df = evaluate_models(
        dict(zip(batches, models, strict=True)),
        select_features_and_label(inputs.holdout, CUSTOMERS),
    )
    schema = "candidate string, as_of date, training_rows bigint, churned_rows bigint"
    gain = F.col("roc_auc") - F.lag("roc_auc").over(Window.orderBy("as_of"))
    return (
        create_local_df(spark, snapshot_stats, schema)
        .join(metrics_df, "candidate")
        .select(
            "as_of",
            "training_rows",
            "churned_rows",
            "roc_auc",
            gain.alias("roc_auc_gain"),
        )
    )


def _predict_holdout(inputs: Inputs, algorithm: str) -> DataFrame:
    model = ModelTrainer(inputs.baseline, CUSTOMERS, POLICY.seed).fit(
        Candidate(algorithm)
    )
    return with_probability(spread(inputs.holdout), model, "probability").selectExpr(
        "customer_id", "churned", "probability AS churn_probability", PREDICTED_CLASS
    )


def _unfitted_outcome_row(plan: str, algorithm: str, status: str, reason: str) -> tuple:
    return plan, algorithm, status, None, None, False, reason
