"""The catalog of supported algorithms, and validation of experiment plans against it.

A plan may come from a person or a tool, so it is treated as untrusted and fully validated
before any cluster time is spent on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from tablegate.errors import PlanError

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"


@dataclass(frozen=True)
class Hyperparameter:
    """A bounded numeric hyperparameter. An ``int`` default restricts it to integers."""

    lowest: float
    highest: float
    default: float

    def admits(self, value: object) -> bool:
        return (
            type(value) in (int, type(self.default))
            and self.lowest <= value <= self.highest
        )


# Each algorithm's hyperparameters, with their inclusive bounds and defaults.
CATALOG = {
    LOGISTIC_REGRESSION: {
        "C": Hyperparameter(0.01, 10.0, default=1.0),
        "max_iter": Hyperparameter(100, 5000, default=1000),
    },
    RANDOM_FOREST: {
        "n_estimators": Hyperparameter(10, 500, default=200),
        "max_depth": Hyperparameter(1, 50, default=8),
        "min_samples_leaf": Hyperparameter(1, 100, default=2),
    },
}


@dataclass(frozen=True)
class Candidate:
    """An algorithm and its hyperparameters. ``name`` defaults to the algorithm name."""

    algorithm: str
    parameters: Mapping[str, float] = field(default_factory=dict, hash=False)
    name: str = ""

    def resolved(self) -> Candidate:
        """Validate the candidate against the catalog and return a copy with defaults filled in."""
        if self.algorithm not in CATALOG:
            raise PlanError(f"unknown algorithm {self.algorithm!r}")
        param_specs = CATALOG[self.algorithm]
        for name, value in self.parameters.items():
            if name not in param_specs:
                raise PlanError(f"{self.algorithm} has no parameter {name!r}")
            if not param_specs[name].admits(value):
                bounds = f"{param_specs[name].lowest}..{param_specs[name].highest}"
                raise PlanError(
                    f"{self.algorithm}: {name}={value!r} is not a value in {bounds}"
                )
        resolved_params = {
            name: type(spec.default)(self.parameters.get(name, spec.default))
            for name, spec in param_specs.items()
        }
        return replace(
            self, parameters=resolved_params, name=self.name or self.algorithm
        )


DEFAULT_PLAN = (Candidate(LOGISTIC_REGRESSION), Candidate(RANDOM_FOREST))


def validate_plan(plan: Sequence[Candidate], max_candidates: int) -> list[Candidate]:
    """Return the plan's resolved candidates, named by algorithm, or raise ``PlanError``."""
    if not 1 <= len(plan) <= max_candidates:
        raise PlanError(f"a plan has 1 to {max_candidates} candidates, not {len(plan)}")
    if len({candidate.algorithm for candidate in plan}) < len(plan):
        raise PlanError("a plan names each algorithm at most once")
    return [replace(candidate, name="").resolved() for candidate in plan]
