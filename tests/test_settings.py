"""Test that contracts, policies and experiment plans are validated before any data is read."""

import pytest

from tablegate import CUSTOMERS, Contract, Field, Kind, Role, Settings
from tablegate.errors import ConfigurationError, PlanError
from tablegate.models.catalog import (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    Candidate,
    validate_plan,
)

KEY = Field("id", Kind.TEXT, Role.KEY)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Field("two words", Kind.TEXT),
        lambda: Field("size", Kind.INTEGER, bounds=(2, 1)),
        lambda: Field("name", Kind.TEXT, bounds=(1, 2)),
        lambda: Field("name", Kind.TEXT, allowed=("a", "a")),
        lambda: Contract((Field("size", Kind.INTEGER),)),
        lambda: Contract((KEY, Field("ID", Kind.TEXT))),
        lambda: Contract((KEY,), minimum_rows=0),
        lambda: Contract((KEY,)).target,
    ],
)
def test_rejects_invalid_contract(build):
    with pytest.raises(ConfigurationError):
        build()


def test_overrides_change_only_specified_settings():
    settings = Settings.from_overrides(
        {
            "contract": {"bounds": {"age": [21, 90]}, "minimum_rows": 10},
            "promotion": {"minimum_f1": 0.5},
            "plan": [{"algorithm": RANDOM_FOREST, "parameters": {"max_depth": 3}}],
        }
    )
    assert settings.contract["age"].bounds == (21, 90)
    assert settings.contract["region"] == CUSTOMERS["region"]
    assert settings.promotion.minimums == {"roc_auc": 0.8, "f1": 0.5, "recall": 0.65}
    assert settings.plan == (Candidate(RANDOM_FOREST, {"max_depth": 3}),)


@pytest.mark.parametrize(
    "overrides",
    [
        {"unknown": 1},
        {"drift": {"significant_share": 2}},
        {"training": {"primary_metric": "accuracy"}},
        {"training": {"validation_fraction": 1}},
        {"contract": {"bounds": {"height": [0, 1]}}},
    ],
)
def test_rejects_invalid_overrides(overrides):
    with pytest.raises(ConfigurationError):
        Settings.from_overrides(overrides)


def test_validate_plan_applies_defaults():
    (forest,) = validate_plan([Candidate(RANDOM_FOREST, {"max_depth": 50})], 3)
    assert forest.name == RANDOM_FOREST
    assert forest.parameters == {
        "n_estimators": 200,
        "max_depth": 50,
        "min_samples_leaf": 2,
    }


@pytest.mark.parametrize(
    "plan",
    [
        [],
        [Candidate("boosting")],
        [Candidate(RANDOM_FOREST)] * 2,
        [Candidate(RANDOM_FOREST), Candidate(LOGISTIC_REGRESSION)] * 2,
        [Candidate(LOGISTIC_REGRESSION, {"penalty": 1})],
        [Candidate(LOGISTIC_REGRESSION, {"C": 10.01})],
        [Candidate(LOGISTIC_REGRESSION, {"C": float("nan")})],
        [Candidate(LOGISTIC_REGRESSION, {"max_iter": 99})],
        [Candidate(RANDOM_FOREST, {"n_estimators": 20.5})],
        [Candidate(RANDOM_FOREST, {"max_depth": True})],
    ],
)
def test_rejects_invalid_plan(plan):
    with pytest.raises(PlanError):
        validate_plan(plan, 3)
