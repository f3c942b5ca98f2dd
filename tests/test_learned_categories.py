"""Test categories learned from the training data, with an exact NumPy reference solution."""

from datetime import datetime
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector

from tablegate import Contract, Field, Kind, Role
from tablegate.models import preprocessing
from tablegate.models.artifacts import load_model
from tablegate.models.catalog import LOGISTIC_REGRESSION, Candidate
from tablegate.models.preprocessing import FEATURE_VECTOR_COLUMN, category_index
from tablegate.models.training import ModelTrainer
from tests.builders import materialize_rows
from tests.support import index_rows_by_key

SHOPS_CONTRACT = Contract(
    (
        Field("sale", Kind.INTEGER, Role.KEY),
        Field("shop", Kind.TEXT),
        Field("returned", Kind.INTEGER, Role.TARGET, allowed=(0, 1)),
    )
)

ORDERS_SCHEMA = """
    o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
    o_orderdate timestamp_ntz, o_orderpriority string"""
EARLY = datetime(1997, 12, 31, 23)
LATE = datetime(1998, 1, 1)


def compute_expected_scores(orders):
    valid_orders = [
        o for o in orders if None not in (o[1], *o[3:]) and np.isfinite(o[3])
    ]
    train_orders = [o for o in valid_orders if o[4] < LATE and o[2] is not None]
    customers, priorities = (
        sorted({order[n] for order in train_orders}) for n in (1, 5)
    )
    prices = np.array([order[3] for order in train_orders])

    def build_features(order):
        one_hot = [order[1] == c for c in customers] + [
            order[5] == p for p in priorities
        ]
        return [1, (order[3] - prices.mean()) / prices.std(), *one_hot]

    x = np.array(list(map(build_features, train_orders)))
    y = np.array([order[2] == "F" for order in train_orders])
    weights = len(y) / 2 / np.where(y, y.sum(), (~y).sum())
    penalty = np.arange(x.shape[1]) > 0
    coefficients = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ coefficients))
        hessian = x.T * (weights * p * (1 - p)) @ x + np.diag(penalty)
        coefficients -= np.linalg.solve(
            hessian, x.T @ (weights * (p - y)) + penalty * coefficients
        )
    for order in (order for order in valid_orders if order[4] >= LATE):
        lookups = (customers, order[1]), (priorities, order[5])
        indices = tuple(
            vocab.index(value) if value in vocab else None for vocab, value in lookups
        )
        yield order[0], indices, 1 / (
            1 + np.exp(-np.dot(build_features(order), coefficients))
        )


def test_high_cardinality_encoding_is_sparse_after_save_and_load(spark, tmp_path):
    sales = [
        (n, f"shop {n % 10_000:05d}", int(n % 10_000 % 3 == 0)) for n in range(20_000)
    ]
    trainer = ModelTrainer(
        materialize_rows(spark, sales, SHOPS_CONTRACT.schema), SHOPS_CONTRACT, seed=1
    )
    trainer.fit(Candidate(LOGISTIC_REGRESSION)).save(str(tmp_path / "model"))
    model = load_model(str(tmp_path / "model"))
    test_df = materialize_rows(
        spark, zip(["shop 09999", "shop 00001", "Shop 00001", None]), "shop string"
    )
    columns = (
        "shop",
        category_index(model, "shop"),
        FEATURE_VECTOR_COLUMN,
        "_prediction",
    )
    actual = index_rows_by_key(model.transform(test_df).select(*columns), "shop")
    assert actual["shop 09999"][1:] == (9999, SparseVector(10_000, {9999: 1}), 1)
    assert actual["shop 00001"][1:] == (1, SparseVector(10_000, {1: 1}), 0)
    assert (
        actual["Shop 00001"][1:3]
        == actual[None][1:3]
        == (None, SparseVector(10_000, {}))
    )


def test_training_schema_excludes_category_metadata(spark, monkeypatch):
    original_fit, schemas = LogisticRegression.fit, []

    def spy_fit(estimator, df):
        schemas.append(df.schema.json())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    sales_df = materialize_rows(
        spark, [(n, f"shop {n}", n % 2) for n in range(2000)], SHOPS_CONTRACT.schema
    )
    model = ModelTrainer(sales_df, SHOPS_CONTRACT, seed=1).fit(
        Candidate(LOGISTIC_REGRESSION)
    )
    assert len(schemas[0]) < 2000
    assert not model.transform(sales_df).schema[FEATURE_VECTOR_COLUMN].metadata
