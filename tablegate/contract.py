"""Data contract defining a table's schema, column roles and value constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from tablegate.errors import ConfigurationError

# These names, and any starting with "_", are reserved for columns that jobs add to the data.
RESERVED_NAMES = frozenset(
    """delivery_id row_no source_batch from_state to_state label probability predicted_class
    model_name model_version request_id requested_at body errors is_good""".split()
)


class Kind(StrEnum):
    """A column's data type. Each value is the Spark type that its cells are parsed as."""

    TEXT = "string"
    INTEGER = "bigint"
    DECIMAL = "double"
    TIME = "timestamp_ntz"


class Role(StrEnum):
    """What a column is used for."""

    KEY = "key"
    FEATURE = "feature"
    TARGET = "target"
    OTHER = "other"


@dataclass(frozen=True)
class Field:
    """A required column. ``bounds`` are inclusive and ``allowed`` values must match exactly.

    ``is_code`` marks a numeric column as categorical, such as a shop ID.
    """

    name: str
    kind: Kind
    role: Role = Role.FEATURE
    bounds: tuple[float, float] | None = None
    allowed: tuple[str | int, ...] | None = None
    is_code: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ConfigurationError(
                f"column name {self.name!r} is not a plain identifier"
            )
        is_reserved = self.name.startswith("_") or self.name.lower() in RESERVED_NAMES
        if is_reserved and (self.name, self.role) != ("label", Role.TARGET):
            raise ConfigurationError(f"the column name {self.name!r} is reserved")
        if self.bounds and not (self.is_number and self.bounds[0] <= self.bounds[1]):
            raise ConfigurationError(
                f"{self.name} cannot have the bounds {self.bounds}"
            )
        if self.allowed is not None and not 0 < len(self.allowed) == len(
            set(self.allowed)
        ):
            raise ConfigurationError(
                f"{self.name} must allow some values, each listed once"
            )

    @property
    def is_number(self) -> bool:
        return self.kind in (Kind.INTEGER, Kind.DECIMAL)


@dataclass(frozen=True)
class RowRule:
    """A cross-column validation rule for a single row.

    ``holds`` is a SQL predicate over the typed values. A row violates the rule only if the
    predicate is false, not null, so a null value is reported once, as a cell-level error.
    """

    code: str
    holds: str
    message: str


@dataclass(frozen=True)
class Contract:
    """The schema and validation rules that an entire batch must satisfy.

    ``strict`` rejects extra columns and ``ordered`` enforces column order.
    ``missing_tokens`` are the strings treated as missing values, in addition to null.
    """

    fields: tuple[Field, ...]
    row_rules: tuple[RowRule, ...] = ()
    minimum_rows: int = 50
    strict: bool = True
    ordered: bool = True
    missing_tokens: tuple[str, ...] = ()
    maximum_examples: int = 10
    schema_version: str = "1.0"

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.names}) != len(self.fields):
            raise ConfigurationError("a contract cannot name a column twice")
        if not self.key:
            raise ConfigurationError("a contract needs at least one key column")
        if self.minimum_rows < 1 or self.maximum_examples < 1:
            raise ConfigurationError(
                "minimum_rows and maximum_examples must be positive"
            )

    def __getitem__(self, name: str) -> Field:
        for field in self.fields:
            if field.name == name:
                return field
        raise ConfigurationError(f"the contract has no column {name!r}")

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self._with_role(Role.KEY)

    @property
    def features(self) -> list[str]:
        return self._with_role(Role.FEATURE)

    @property
    def numerics(self) -> list[str]:
        return [
            name
            for name in self.features
            if self[name].is_number and not self[name].is_code
        ]

    @property
    def categoricals(self) -> list[str]:
        return [name for name in self.features if name not in self.numerics]

    @property
    def attributes(self) -> list[str]:
        """The names of all non-key columns."""
        return [field.name for field in self.fields if field.role is not Role.KEY]

    @property
    def target(self) -> str:
        targets = self._with_role(Role.TARGET)
        if len(targets) != 1:
            raise ConfigurationError(
                "this job needs a contract with exactly one target column"
            )
        return targets[0]

    @property
    def schema(self) -> str:
        """The typed table's schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.kind}" for field in self.fields)

    def amended(
        self,
        bounds: Mapping[str, Sequence[float]] | None = None,
        allowed: Mapping[str, Sequence[str | int]] | None = None,
        **table_rules: object,
    ) -> Contract:
        """Return a copy with the given bounds, allowed values or table-level rules overridden."""
        fields = {field.name: field for field in self.fields}
        for setting, overrides in (("bounds", bounds), ("allowed", allowed)):
            for name, value in (overrides or {}).items():
                if name not in fields:
                    raise ConfigurationError(f"the contract has no column {name!r}")
                fields[name] = replace(fields[name], **{setting: tuple(value)})
        return replace(self, fields=tuple(fields.values()), **table_rules)

    def _with_role(self, role: Role) -> list[str]:
        return [field.name for field in self.fields if field.role is role]
