"""Test histogram-based random forests against a brute-force split search and MLlib."""

import numpy as np
import pyarrow as pa
import pytest

from tablegate import CUSTOMERS
from tablegate.models import forest, forest_tasks
from tablegate.models.artifacts import load_model, with_probability
from tablegate.models.catalog import RANDOM_FOREST, Candidate
from tablegate.models.forest_tasks import BINS, NO_SPLIT, ForestSpec
from tablegate.models.training import ModelTrainer
from tests.builders import customers, make_customers_df
from tests.support import configured, compute_pairwise_auc, stop

SMALL_FOREST_CANDIDATE = Candidate(RANDOM_FOREST, {"n_estimators": 40, "max_depth": 3})


@pytest.fixture
def grown_from_counts(monkeypatch):
    def force_histogram_training():
        monkeypatch.setattr("tablegate.models.training._MOST_CACHED_SAMPLES", 0)
        monkeypatch.setattr(
            "pyspark.ml.classification.RandomForestClassifier.fit", stop
        )

    return force_histogram_training


def test_split_gains_match_brute_force_search():
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(size=(903, 3)), rng.integers(0, 3, 903), np.ones(903)]
    )
    y = (x[:, 0] + x[:, 3] + rng.normal(size=903) > 1.5).astype(int)
    row_seeds = rng.integers(-(2**63), 2**63, 903)
    spec = ForestSpec(
        3, 5, 42, np.array([0.7, 1.75]), list(map(forest._compute_bin_thresholds, x.T))
    )
    rows = pa.record_batch([*x.T, y, row_seeds], list("abcdeyz"))

    def compute_gini_loss(sample):
        weights = np.bincount(y[sample], minlength=2) * spec.label_weights
        return weights.sum() - (weights**2).sum() / weights.sum()

    def apply_split(sample, split):
        is_left = (
            x[sample, split // BINS] <= spec.thresholds[split // BINS][split % BINS]
        )
        return sample[is_left], sample[~is_left]

    levels = []
    samples = [
        [np.repeat(np.arange(903), spec.copies(tree, row_seeds))] for tree in range(3)
    ]
    for level in range(4):
        tasks = (
            forest_tasks.count_rows(spec, levels, [batch])
            for batch in (rows[:11], rows[11:])
        )
        best_splits = forest_tasks.choose_cuts(
            spec, level, [b for task in tasks for b in task]
        )
        best_splits = pa.Table.from_batches(best_splits).to_pylist()
        levels.append(np.array([tree["cuts"] for tree in best_splits]))
        for tree, splits in enumerate(levels[-1]):
            child_pairs, feature_subsets = [], spec.tried(tree, level)
            for sample, split, features in zip(
                samples[tree], splits, feature_subsets, strict=True
            ):
                gains = {
                    candidate: compute_gini_loss(sample)
                    - sum(map(compute_gini_loss, apply_split(sample, candidate)))
                    for feature in features
                    for candidate in range(
                        feature * BINS, feature * BINS + len(spec.thresholds[feature])
                    )
                    if min(map(len, apply_split(sample, candidate))) >= 5
                } | {NO_SPLIT: 0}
                assert gains[split] == pytest.approx(max(gains.values()), abs=1e-9)
                child_pairs.append(
                    (sample, sample[:0])
                    if split == NO_SPLIT
                    else apply_split(sample, split)
                )
            samples[tree] = [pair[side] for side in (0, 1) for pair in child_pairs]
            for node in np.flatnonzero(np.tile(splits, 2) != NO_SPLIT):
                label_counts = np.bincount(y[samples[tree][node]], minlength=2)
                assert best_splits[tree]["children"][node] == label_counts.tolist()


def test_trees_use_independent_poisson_bootstrap_samples():
    row_seeds = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    bootstrap_counts = np.array(
        [ForestSpec(20, 1, 42, None, []).copies(tree, row_seeds) for tree in range(20)]
    )
    assert bootstrap_counts.mean(1) == pytest.approx(1, abs=0.03)
    assert np.cov(bootstrap_counts) == pytest.approx(np.eye(20), abs=0.04)


@pytest.mark.parametrize("common", [0, 50, 101])
def test_skewed_feature_uses_all_bins(common):
    thresholds = forest._compute_bin_thresholds(
        np.array([common] * 9000 + list(range(1, 101)), float)
    )
    assert len(thresholds) == BINS - 1 and (np.diff(thresholds) > 0).all()


def test_rejects_null_feature_values():
    spec = ForestSpec(1, 1, 42, np.ones(2), [np.array([0.5])])
    rows = pa.record_batch({"x": [0.0, None], "label": [0, 1], "draw": [1, 2]})
    with pytest.raises(ValueError, match="finite"):
        list(forest_tasks.count_rows(spec, [], [rows]))


def test_uncached_histogram_training_matches_mllib_quality(
    spark, tmp_path, grown_from_counts
):
    trainer = ModelTrainer(
        make_customers_df(spark, customers(0, 3000)), CUSTOMERS, seed=42
    )
    scored_df = with_probability(
        make_customers_df(spark, customers(5000, 1000)),
        trainer.fit(SMALL_FOREST_CANDIDATE),
        "mllib",
    )
    grown_from_counts()
    model = trainer.fit(SMALL_FOREST_CANDIDATE)
    model.save(str(tmp_path / "model"))
    scored_df = with_probability(scored_df, model, "grown")
    scores = with_probability(
        scored_df, load_model(str(tmp_path / "model")), "loaded"
    ).toPandas()
    assert (scores.grown == scores.loaded).all() and (
        scores.grown - scores.mllib
    ).abs().mean() < 0.08
    histogram_auc, mllib_auc = (
        compute_pairwise_auc(scores.churned, scores[name])
        for name in ("grown", "mllib")
    )
    assert histogram_auc >= max(0.9, mllib_auc - 0.01)
    trees = model.stages[-1].trees
    assert len(trees) == 40 and max(tree.depth for tree in trees) == 3


def test_histogram_forest_is_independent_of_row_order_and_partitioning(
    spark, grown_from_counts
):
    grown_from_counts()

    def fit_and_dump_trees(df):
        model = ModelTrainer(df, CUSTOMERS, seed=42).fit(SMALL_FOREST_CANDIDATE)
        return model.stages[-1].toDebugString.partition("\n")[2]

    records = customers(0, 4500)
    expected = fit_and_dump_trees(make_customers_df(spark, records).coalesce(1))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "77"}):
        assert (
            fit_and_dump_trees(make_customers_df(spark, records[::-1]).repartition(7))
            == expected
        )


def test_counts_only_smaller_child_of_split():
    spec = ForestSpec(1, 1, 42, np.ones(2), [np.array([9.5, 89.5])])
    row_seeds = np.random.default_rng(1).integers(-(2**63), 2**63, 100)
    rows = pa.record_batch(
        {"x": np.arange(100.0), "label": np.arange(100) % 2, "draw": row_seeds}
    )
    for split, left_is_smaller, child_slice in [
        (0, True, slice(10)),
        (1, False, slice(90, 100)),
    ]:
        left_smaller_mask = np.array([[left_is_smaller]])
        [histogram] = forest_tasks.count_smaller_children(
            spec, [np.array([[split]])], left_smaller_mask, [rows]
        )
        total = np.frombuffer(histogram["counts"][0].as_py()).sum()
        assert total == spec.copies(0, row_seeds)[child_slice].sum()


def test_histogram_subtraction_builds_same_forest_as_counting_all_rows(
    spark, grown_from_counts, monkeypatch
):
    grown_from_counts()
    trainer = ModelTrainer(
        make_customers_df(spark, customers(0, 4503)), CUSTOMERS, seed=42
    )
    deep_candidate = Candidate(RANDOM_FOREST, {"n_estimators": 20, "max_depth": 6})

    def fit_and_dump_trees():
        return trainer.fit(deep_candidate).stages[-1].toDebugString.partition("\n")[2]

    expected = fit_and_dump_trees()
    monkeypatch.setattr(forest, "_LEAST_CENSUS_ROWS", 0)
    monkeypatch.setattr(forest, "_levels_by_tries", stop)
    assert fit_and_dump_trees() == expected


@pytest.mark.parametrize("depth", [1, 9])
def test_histogram_forest_vectorized_scoring_matches_mllib(
    spark, tmp_path, grown_from_counts, capsys, depth
):
    grown_from_counts()
    trainer = ModelTrainer(
        make_customers_df(spark, customers(0, 1500)), CUSTOMERS, seed=42
    )
    model = trainer.fit(
        Candidate(RANDOM_FOREST, {"n_estimators": 10, "max_depth": depth})
    )
    model.save(str(tmp_path / "model"))
    edge_cases = [
        *customers(0, 20, support_tickets_90d=None, region="moon"),
        *customers(0, 20, monthly_spend=float("nan"), late_payments_12m=-5),
    ]
    scored_df = with_probability(
        make_customers_df(spark, customers(5000, 503) + edge_cases), model, "grown"
    )
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "UDF(" not in plan
    scores = with_probability(
        scored_df, load_model(str(tmp_path / "model")), "loaded"
    ).toPandas()
    assert len(scores) == 543 and (scores.grown == scores.loaded).all()


def test_counts_accumulate_in_place_without_per_block_histograms(monkeypatch):
    monkeypatch.setattr(forest_tasks, "_BLOCK_ROWS", 30)
    spec = ForestSpec(1, 1, 42, np.ones(2), [np.array([49.5])])
    row_seeds = np.random.default_rng(1).integers(-(2**63), 2**63, 100)
    rows = pa.record_batch(
        {"x": np.arange(100.0), "label": np.arange(100) % 2, "draw": row_seeds}
    )
    batches = [rows[:30], rows[30:70], rows[70:]]
    expected = spec.copies(0, row_seeds).reshape(2, 25, 2).sum(1).ravel()
    monkeypatch.setattr(np, "bincount", stop)
    all_row_counts = forest_tasks.count_rows(spec, [], batches)
    for [histogram] in (
        all_row_counts,
        forest_tasks.count_smaller_children(spec, [], None, batches),
    ):
        counts = np.frombuffer(histogram["counts"][0].as_py())
        assert (counts[:4] == expected).all() and not counts[4:].any()
