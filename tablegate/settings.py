"""Configuration for drift detection, training and model promotion."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tablegate.contract import Contract
from tablegate.customers import CUSTOMERS
from tablegate.errors import ConfigurationError
from tablegate.functions.sql import literal
from tablegate.models.catalog import DEFAULT_PLAN, Candidate

METRICS = ("roc_auc", "pr_auc", "f1", "precision", "recall")

DRIFT_TESTS = ("ks", "chi_square", "z_test")
DRIFT_DISTANCES = ("wasserstein", "jensen_shannon")


def _validate_fractions(policy: object, *field_names: str) -> None:
    for name in field_names:
        if not 0 <= getattr(policy, name) <= 1:
            raise ConfigurationError(f"{name} must lie between 0 and 1")


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds and methods for detecting column-level and table-level drift.

    Significance tests flag negligible shifts against a large baseline, so they are used up to
    ``largest_tested_baseline`` rows, and distance metrics above that. A numeric column with at
    most ``few_values`` distinct values is treated as categorical. ``methods`` overrides the
    method for individual columns.
    """

    significant_share: float = 0.25
    p_value_threshold: float = 0.05
    distance_threshold: float = 0.1
    largest_tested_baseline: int = 1000
    few_values: int = 5
    methods: Mapping[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self) -> None:
        _validate_fractions(self, "significant_share", "p_value_threshold")
        if unknown_methods := set(self.methods.values()) - {
            *DRIFT_TESTS,
            *DRIFT_DISTANCES,
        }:
            raise ConfigurationError(
                f"unknown drift methods: {', '.join(sorted(unknown_methods))}"
            )

    def is_unlikely(self, p_value: str) -> str:
        """Return a SQL predicate that is true when the p-value indicates drift."""
        return f"{p_value} < {literal(self.p_value_threshold)}"

    def is_far(self, distance: str) -> str:
        """Return a SQL predicate that is true when the distance indicates drift."""
        return f"{distance} >= {literal(self.distance_threshold)}"


@dataclass(frozen=True)
class TrainingPolicy:
    """Candidate limits, validation split and model selection settings."""

    seed: int = 42
    validation_fraction: float = 0.2
    primary_metric: str = "roc_auc"
    maximum_candidates: int = 3
    minimum_successes: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.validation_fraction < 1:
            raise ConfigurationError(
                "validation_fraction must lie strictly between 0 and 1"
            )
        if self.primary_metric not in METRICS:
            raise ConfigurationError(
                f"primary_metric must be one of {', '.join(METRICS)}"
            )
        if not 1 <= self.minimum_successes <= self.maximum_candidates:
            raise ConfigurationError(
                "minimum_successes must lie in 1..maximum_candidates"
            )


@dataclass(frozen=True)
class PromotionPolicy:
    """Holdout metric thresholds that a model version must meet to be promoted to champion."""

    minimum_roc_auc: float = 0.80
    minimum_f1: float = 0.70
    minimum_recall: float = 0.65
    minimum_roc_auc_improvement: float = 0.005

    def __post_init__(self) -> None:
        _validate_fractions(self, *vars(self))

    @property
    def minimums(self) -> dict[str, float]:
        """The minimum threshold for each metric, in evaluation order."""
        return {
            "roc_auc": self.minimum_roc_auc,
            "f1": self.minimum_f1,
            "recall": self.minimum_recall,
        }


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for the model lifecycle."""

    contract: Contract = CUSTOMERS
    drift: DriftPolicy = DriftPolicy()
    training: TrainingPolicy = TrainingPolicy()
    promotion: PromotionPolicy = PromotionPolicy()
    plan: tuple[Candidate, ...] = DEFAULT_PLAN
    model_name: str = "retention"
    git_commit: str | None = None

    @classmethod
    def from_overrides(cls, overrides: Mapping[str, Any]) -> Settings:
        """Build settings by applying nested overrides, such as parsed JSON, to the defaults."""
        parsers = {
            "contract": lambda values: CUSTOMERS.amended(**values),
            "drift": lambda values: DriftPolicy(**values),
            "training": lambda values: TrainingPolicy(**values),
            "promotion": lambda values: PromotionPolicy(**values),
            "plan": lambda entries: tuple(Candidate(**entry) for entry in entries),
        }
        try:
            return cls(
                **{
                    key: parsers.get(key, str)(value)
                    for key, value in overrides.items()
                }
            )
        except TypeError as error:
            raise ConfigurationError(f"unusable settings: {error}") from error
