"""Validate incoming tabular data and decide whether a model needs retraining."""

from tablegate.contract import Contract, Field, Kind, Role, RowRule
from tablegate.customers import CUSTOMERS
from tablegate.settings import DriftPolicy, PromotionPolicy, Settings, TrainingPolicy

__all__ = [
    "CUSTOMERS",
    "Contract",
    "DriftPolicy",
    "Field",
    "Kind",
    "PromotionPolicy",
    "Role",
    "RowRule",
    "Settings",
    "TrainingPolicy",
]
