"""Operational errors. Rejected data is reported as a validation result rather than raised."""

from enum import IntEnum


class ExitCode(IntEnum):
    """Job exit codes. A scheduler should retry an error, but never a rejection."""

    OK = 0
    REJECTED = 1
    ERROR = 2


class TablegateError(Exception):
    """Base class for errors that prevent a job from completing."""


class ConfigurationError(TablegateError):
    """A contract, policy or session setting is invalid."""


class UnreadableInputError(TablegateError):
    """An input file is missing or cannot be parsed."""


class InvalidDataError(TablegateError):
    """A table that must be valid, such as the baseline, violates its contract."""


class PlanError(TablegateError):
    """An experiment plan specifies an option that the model catalog does not allow."""


class TrainingError(TablegateError):
    """A candidate model failed to train, or too few candidates trained successfully."""


class ModelError(TablegateError):
    """A model is unknown or cannot be loaded."""


class StoreError(TablegateError):
    """An output is missing from the store, or a concurrent writer committed first."""


class SizeLimitError(TablegateError):
    """A table exceeds its size limit."""
