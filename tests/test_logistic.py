"""Test logistic regression without per-row feature vectors against MLlib."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.ml.functions import vector_to_array

from tablegate import CUSTOMERS
from tablegate.models.artifacts import (
    CLASS_PROBABILITIES_COLUMN,
    load_model,
    with_probability,
)
from tablegate.models.catalog import LOGISTIC_REGRESSION, Candidate
from tablegate.models.training import ModelTrainer
from tests.builders import customers, make_customers_df
from tests.support import stop


@pytest.fixture
def as_if_long(monkeypatch):
    def force_large_table_solver():
        monkeypatch.setattr("tablegate.models.training._MOST_CACHED_VECTORS", 0)
        monkeypatch.setattr("tablegate.models.logistic._GUESS_ROWS", 20)
        monkeypatch.setattr("pyspark.ml.classification.LogisticRegression.fit", stop)

    return force_large_table_solver


@pytest.mark.parametrize("c, order", [(0.01, "churned"), (10.0, "customer_id")])
def test_uncached_large_table_solver_matches_mllib(
    spark, tmp_path, as_if_long, c, order
):
    records = sorted(customers(0, 1000, age=40), key=lambda record: record[order])
    df = make_customers_df(spark, records)
    candidate = Candidate(LOGISTIC_REGRESSION, {"C": c})
    trainer = ModelTrainer(df, CUSTOMERS, seed=42)
    scored_df = with_probability(df, trainer.fit(candidate), "mllib")
    as_if_long()
    model = trainer.fit(candidate)
    model.save(str(tmp_path / "model"))
    scored_df = with_probability(scored_df, model, "solved")
    actual = with_probability(
        scored_df, load_model(str(tmp_path / "model")), "loaded"
    ).toPandas()
    assert (actual.solved == actual.loaded).all()
    np.testing.assert_allclose(actual.solved, actual.mllib, rtol=0, atol=5e-5)


def test_large_table_solver_rejects_null_feature(spark, as_if_long):
    as_if_long()
    df = make_customers_df(spark, [*customers(0, 1, age=None), *customers(1)])
    with pytest.raises(PythonException, match="finite"):
        ModelTrainer(df, CUSTOMERS, seed=42).fit(Candidate(LOGISTIC_REGRESSION))


def test_sql_scoring_matches_mllib_without_udfs(spark, capsys):
    trainer = ModelTrainer(
        make_customers_df(spark, customers(0, 300)), CUSTOMERS, seed=42
    )
    model = trainer.fit(Candidate(LOGISTIC_REGRESSION))
    edge_cases = [
        {"age": None},
        {"region": "moon"},
        {"monthly_spend": 1e9},
        {"monthly_spend": -1e9},
    ]
    df = make_customers_df(
        spark,
        [r for overrides in [{}, *edge_cases] for r in customers(500, **overrides)],
    )
    with_probability(df, model, "own").explain()
    assert "UDF(" not in capsys.readouterr().out
    mllib_col = vector_to_array(CLASS_PROBABILITIES_COLUMN)[1].alias("mllib")
    actual = (
        with_probability(df, model, "own", mllib_col).select("own", "mllib").collect()
    )
    np.testing.assert_allclose(*np.array(actual).T, rtol=0, atol=1e-14)
