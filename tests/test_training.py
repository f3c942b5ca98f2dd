"""Tests for splits, training and model persistence. Models are checked against a NumPy reference or holdout metrics."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tablegate import CUSTOMERS, TrainingPolicy
from tablegate.errors import InvalidDataError, ModelError, TrainingError
from tablegate.models.artifacts import load_model, with_probability
from tablegate.models.catalog import (
    DEFAULT_PLAN,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
)
from tablegate.models.training import Experiment, ModelTrainer
from tablegate.operators.split import validation_quotas, with_split
from tablegate.plans import curation_sql, features, training
from tablegate.sources.store import Store
from tests.builders import make_customer, customers, make_customers_df
from tests.support import index_rows_by_key, compute_pairwise_auc, run_sql, stop


def compute_expected_probabilities(train_pdf, test_pdf):
    """Return reference probabilities from class-balanced L2 logistic regression fitted by Newton's method."""

    def build_design_matrix(pdf):
        train_numerics = train_pdf[CUSTOMERS.numerics]
        scaled = (pdf[CUSTOMERS.numerics] - train_numerics.mean()) / train_numerics.std(
            ddof=0
        )
        one_hot = [
            pdf[name] == value
            for name in CUSTOMERS.categoricals
            for value in train_pdf[name].unique()
        ]
        return np.column_stack([np.ones(len(pdf)), scaled, *one_hot]).astype(float)

    x = build_design_matrix(train_pdf)
    y = train_pdf.churned.to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0] + [1] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = x.T * (weights * p * (1 - p)) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ beta)
    return 1 / (1 + np.exp(-build_design_matrix(test_pdf) @ beta))


@pytest.fixture(scope="module")
def baseline(data_dir):
    return pd.read_parquet(f"{data_dir}/baseline_customers.parquet")


@pytest.fixture(scope="module")
def holdout(data_dir):
    return pd.read_parquet(f"{data_dir}/holdout_customers.parquet")


@pytest.fixture(scope="module")
def curated(data_dir):
    columns, rows = run_sql(curation_sql.CURATE_TRAINING_SET, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.mark.parametrize(
    ("counts", "quotas"),
    [((50, 50), (10, 10)), ((7, 7), (2, 1)), ((90, 11), (19, 2)), ((3, 1), (1, 0))],
)
def test_validation_quotas_use_largest_remainder_method(counts, quotas):
    assert validation_quotas(dict(enumerate(counts)), 0.2) == dict(enumerate(quotas))


def test_split_depends_on_seed_but_not_partitioning(spark):
    customers_df = make_customers_df(spark, customers(0, 203))

    def get_validation_rows(df, seed):
        return set(
            with_split(df, CUSTOMERS, 0.2, seed).where("split = 'validation'").collect()
        )

    rows = get_validation_rows(customers_df, 42)
    other_seed_rows = get_validation_rows(customers_df, 43)
    assert rows == get_validation_rows(customers_df.repartition(7), 42)
    assert len(rows) == len(other_seed_rows) == 41 and len(rows & other_seed_rows) < 20


def test_stratified_split_of_baseline_matches_quotas(spark, data_dir, baseline):
    rows = index_rows_by_key(
        features.stratified_split(spark, data_dir), "customer_id"
    ).values()
    validation_counts = Counter(
        row.churned for row in rows if row.split == "validation"
    )
    assert len(rows) == len(baseline) and validation_counts.total() == math.ceil(
        len(rows) / 5
    )
    assert validation_counts == validation_quotas(Counter(baseline.churned), 0.2)


def test_logistic_regression_matches_numpy_reference(
    spark, data_dir, baseline, holdout
):
    predictions = index_rows_by_key(
        training.train_logistic(spark, data_dir), "customer_id"
    )
    probabilities = [predictions[key].churn_probability for key in holdout.customer_id]
    assert probabilities == pytest.approx(
        compute_expected_probabilities(baseline, holdout), abs=1e-4
    )
    assert all(
        row.predicted_class == (row.churn_probability > 0.5)
        for row in predictions.values()
    )


def test_random_forest_meets_holdout_auc_and_recall_thresholds(
    spark, data_dir, holdout
):
    predictions_pdf = training.train_forest(spark, data_dir).toPandas()
    assert sorted(predictions_pdf.customer_id) == sorted(holdout.customer_id)
    assert (
        compute_pairwise_auc(predictions_pdf.churned, predictions_pdf.churn_probability)
        >= 0.85
    )
    assert predictions_pdf.predicted_class[predictions_pdf.churned == 1].mean() >= 0.5


def test_training_plan_tolerates_failed_fit_but_rejects_unsafe_parameter(
    spark, data_dir, store
):
    outcomes = index_rows_by_key(
        training.train_from_plan(spark, data_dir, store.root), "plan", "algorithm"
    )
    assert Counter(row.status for row in outcomes.values()) == dict(
        trained=3, failed=1, refused=2
    )
    assert outcomes["one_failing", RANDOM_FOREST][2:] == ("failed", None, None, False)
    logistic_outcome = outcomes["one_failing", LOGISTIC_REGRESSION]
    assert logistic_outcome.is_selected and logistic_outcome.roc_auc >= 0.8
    assert logistic_outcome.roc_auc == outcomes["regular", LOGISTIC_REGRESSION].roc_auc
    written_df = Store(spark, store.root).read(training.PLAN_OUTCOMES)
    assert written_df.where("reason IS NOT NULL").count() == 3


def test_training_fails_without_both_labels_or_any_fitted_candidate(spark):
    with pytest.raises(InvalidDataError, match="bad_labels"):
        Experiment(
            make_customers_df(spark, customers(churned=0)), CUSTOMERS, TrainingPolicy()
        )

    def raise_training_error(candidate):
        raise TrainingError(f"no {candidate.name} today")

    experiment = Experiment(
        make_customers_df(spark, customers()), CUSTOMERS, TrainingPolicy()
    )
    with pytest.raises(
        TrainingError, match="only 0 candidates.*no random_forest today"
    ):
        experiment.run_plan(DEFAULT_PLAN, raise_training_error)


def test_model_roundtrip_preserves_scores(spark, data_dir, holdout):
    scores_pdf = training.model_roundtrip(spark, data_dir).toPandas().merge(holdout)
    assert len(scores_pdf) == 2 * len(holdout) and scores_pdf.is_same.all()
    for _, algorithm_pdf in scores_pdf.groupby("algorithm"):
        assert (
            compute_pairwise_auc(algorithm_pdf.churned, algorithm_pdf.probability_after)
            >= 0.8
        )


def test_model_ignores_unseen_categories_and_fails_to_load_with_missing_files(
    spark, tmp_path
):
    train_df = make_customers_df(spark, customers(0, 100, plan_type="basic", age=40))
    model = ModelTrainer(train_df, CUSTOMERS, seed=1).fit(
        Candidate(LOGISTIC_REGRESSION)
    )
    unseen_df = make_customers_df(
        spark, [make_customer(0, plan_type=plan) for plan in ("premium", "standard")]
    )
    first, second = with_probability(unseen_df, model, "probability").collect()
    assert 0 < first.probability == second.probability < 1

    model.save(str(tmp_path / "model"))
    for part_file in tmp_path.glob("model/stages/*/data/*.parquet"):
        part_file.unlink()
    for path in ("model", "absent"):
        with pytest.raises(ModelError, match="not loadable"):
            load_model(str(tmp_path / path))


def test_parameter_search_ranks_candidates_by_roc_auc(spark, data_dir, baseline):
    rows = sorted(
        training.parameter_search(spark, data_dir).collect(), key=lambda row: row.rank
    )
    auc_scores = [row.roc_auc for row in rows]
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5, 6]
    assert (
        auc_scores == sorted(auc_scores, reverse=True)
        and auc_scores[0] >= 0.85
        and auc_scores[-1] >= 0.8
    )
    assert {row.validation_rows for row in rows} == {math.ceil(len(baseline) / 5)}


def test_retraining_reports_auc_gains_from_baseline_to_full_curated_set(
    spark, data_dir, baseline, holdout, curated
):
    rows = sorted(training.retraining_gain(spark, data_dir).collect())
    for row, train_pdf in ((rows[0], baseline), (rows[-1], curated)):
        assert (row.training_rows, row.churned_rows) == (
            len(train_pdf),
            train_pdf.churned.sum(),
        )
        expected_auc = compute_pairwise_auc(
            holdout.churned, compute_expected_probabilities(train_pdf, holdout)
        )
        assert row.roc_auc == pytest.approx(expected_auc, abs=1e-4)
    gains = np.diff([row.roc_auc for row in rows])
    assert [row.roc_auc_gain for row in rows] == [None, *gains]


def test_seeded_random_forest_is_independent_of_row_order_and_partitioning(spark):
    records = customers(0, 4500)
    original_df = make_customers_df(spark, records)
    reversed_df = make_customers_df(spark, records[::-1])
    forest = Candidate(RANDOM_FOREST, {"n_estimators": 10, "max_depth": 4})
    tree_dumps = [
        ModelTrainer(df, CUSTOMERS, seed=42)
        .fit(forest)
        .stages[-1]
        .toDebugString.partition("\n")[2]
        for df in (original_df.coalesce(1), reversed_df.repartition(7))
    ]
    assert tree_dumps[0] == tree_dumps[1]


def test_random_forest_exceeding_mllib_max_depth_fails_before_fitting(
    spark, monkeypatch
):
    monkeypatch.setattr("tablegate.models.training.RandomForestClassifier", stop)
    trainer = ModelTrainer(make_customers_df(spark, customers()), CUSTOMERS, seed=42)
    with pytest.raises(TrainingError, match="30 levels"):
        trainer.fit(Candidate(RANDOM_FOREST, {"max_depth": 31}))
