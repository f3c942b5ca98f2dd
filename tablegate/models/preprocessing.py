"""Feature scaling and categorical encoding, fitted on training rows only."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from uuid import uuid4

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.contract import Contract
from tablegate.errors import InvalidDataError
from tablegate.functions.sql import literal, quoted, struct
from tablegate.operators.relational import aggregate
from tablegate.session import collect_bounded

FEATURE_VECTOR_COLUMN = "_features"

# The vocabulary is sent to every executor with the model. A feature over this limit is rejected
# rather than truncated.
MAX_CATEGORIES = 2_000_000

# Further digits of a mean depend on summation order and would make models non-reproducible.
_SCALING_DIGITS = 12


@dataclass(frozen=True)
class Preprocessing:
    """Preprocessing statistics computed in one pass over the training data.

    ``scaling`` holds each numeric feature's mean and population standard deviation (1 for a
    constant). ``vocabulary`` holds the observed categories, sorted numerically or by code point.
    ``unlisted`` names the categorical features with no allowed-value list; they are sparse-encoded.
    """

    scaling: dict[str, tuple[float, float]]
    vocabulary: dict[str, list[str]]
    label_counts: dict[int, int]
    unlisted: tuple[str, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame, contract: Contract) -> Preprocessing:
        """Fit on a typed DataFrame. Each ``unlisted`` feature needs an extra scan of its column."""
        unlisted = tuple(
            name for name in contract.categoricals if not contract[name].allowed
        )
        listed = [name for name in contract.categoricals if name not in unlisted]
        label = quoted(contract.target)
        agg_exprs = {
            contract.target: f"array(count_if({label} = 0), count_if({label} = 1))"
        }
        for name in contract.numerics:
            agg_exprs[name] = f"array(avg({quoted(name)}), stddev_pop({quoted(name)}))"
        for name in listed:
            presence_exprs = [
                f"any({quoted(name)} = {literal(c)})" for c in contract[name].allowed
            ]
            agg_exprs[name] = f"array({', '.join(presence_exprs)})"
        stats = aggregate(train_df, [], **agg_exprs).first()
        if not any(stats[contract.target]):
            raise InvalidDataError("there are no labelled rows to fit on")
        vocabulary = {
            n: sorted(compress(contract[n].allowed, stats[n])) for n in listed
        }
        return cls(
            {name: _round_scaling(*stats[name]) for name in contract.numerics},
            vocabulary
            | {name: _collect_categories(train_df, name) for name in unlisted},
            dict(enumerate(stats[contract.target])),
            unlisted,
        )

    @property
    def row_count(self) -> int:
        return sum(self.label_counts.values())

    def columns(self, contract: Contract) -> list[Column]:
        """Return the scaled numerics, then a one-hot ``<column>_<category>`` per allowed category.

        Categories not seen in training are always 0.
        """
        feature_exprs = dict(self.inputs())
        one_hot_cols = [
            f"{n}_{c}" for n in self._listed for c in sorted(contract[n].allowed)
        ]
        return [
            F.expr(feature_exprs.get(name, "0")).alias(name)
            for name in [*self.scaling, *one_hot_cols]
        ]

    def bits(self, name: str) -> Column:
        """One-hot encode a column as a string such as ``010``. Unseen categories give all zeros."""
        indicators = [_indicator(name, category) for category in self.vocabulary[name]]
        return F.concat_ws("", *map(F.expr, indicators))

    def stages(self, described: bool = True) -> list[Transformer]:
        """Return the preprocessing as built-in MLlib stages, so a saved model needs no custom code.

        ``described`` keeps per-indicator metadata in the schema, which tree models require. It is
        serialized with every task, and with many categories it costs far more than the data.
        """
        if self.unlisted and not described:
            statement = f"SELECT *, {self._sparse_vector()} AS {FEATURE_VECTOR_COLUMN} FROM __THIS__"
            return [*self._indexers, SQLTransformer(statement=statement)]
        feature_exprs = {f"_input_{i}": sql for i, (_, sql) in enumerate(self.inputs())}
        projection = "".join(
            f", {sql} AS {name}" for name, sql in feature_exprs.items()
        )
        input_cols = [
            *feature_exprs,
            *(f"_indicators_{name}" for name in self.unlisted),
        ]
        return [
            SQLTransformer(statement=f"SELECT *{projection} FROM __THIS__"),
            *self._sparse_encoders,
            VectorAssembler(
                inputCols=input_cols,
                outputCol=FEATURE_VECTOR_COLUMN,
                handleInvalid="keep",
            ),
        ]

    def inputs(self) -> list[tuple[str, str]]:
        """Return (name, SQL) pairs for the model inputs that precede the ``unlisted`` features."""
        scaled = [
            (name, f"({quoted(name)} - {literal(mean)}) / {literal(stddev)}")
            for name, (mean, stddev) in self.scaling.items()
        ]
        encoded = [
            (f"{name}_{category}", _indicator(name, category))
            for name, categories in self._listed.items()
            for category in categories
        ]
        return scaled + encoded

    @property
    def _listed(self) -> dict[str, list[str]]:
        return {
            name: categories
            for name, categories in self.vocabulary.items()
            if name not in self.unlisted
        }

    @cached_property
    def _indexers(self) -> list[StringIndexerModel]:
        return [_build_indexer(name, self.vocabulary[name]) for name in self.unlisted]

    @cached_property
    def _sparse_encoders(self) -> list[Transformer]:
        """Indexer and encoder stages. Unseen and null values get a last index that is dropped."""
        stages = []
        for name, indexer in zip(self.unlisted, self._indexers, strict=True):
            index_col = indexer.getOutputCol()
            categories = self.vocabulary[name]
            # With the cardinality in the metadata, the encoder is fitted without reading any rows.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": len(categories) + 1}}
            empty_df = (
                SparkSession.active()
                .range(0)
                .select(F.col("id").alias(index_col, metadata=metadata))
            )
            stages += [
                indexer,
                OneHotEncoder(inputCol=index_col, outputCol=f"_indicators_{name}").fit(
                    empty_df
                ),
            ]
        return stages

    def _sparse_vector(self) -> str:
        """Build SQL for the sparse feature vector. SQL can only create a vector by parsing JSON."""
        elements = [
            (str(position), sql) for position, (_, sql) in enumerate(self.inputs())
        ]
        size = len(elements)
        for name, indexer in zip(self.unlisted, self._indexers, strict=True):
            index_col = quoted(indexer.getOutputCol())
            num_categories = len(self.vocabulary[name])
            elements.append(
                (f"int({size} + {index_col})", f"{index_col} < {num_categories}")
            )
            size += num_categories
        entries = ", ".join(
            struct(
                {
                    "place": position,
                    "value": f"coalesce(double({sql}), {literal(math.nan)})",
                }
            )
            for position, sql in elements
        )
        fields = {
            "type": "0",
            "size": str(size),
            "indices": "own.place",
            "values": "own.value",
        }
        nonzero_entries = f"filter(array({entries}), entry -> entry.value != 0)"
        vector_struct = f"transform(array({nonzero_entries}), own -> {struct({'vector': struct(fields)})})[0]"
        schema = StructType().add("vector", VectorUDT()).json()
        return f"from_json(to_json({vector_struct}), {literal(schema)}).vector"


def category_index(model: PipelineModel, name: str) -> Column:
    """Return an ``unlisted`` feature's vocabulary index in the model output, or null if unseen."""
    [indexer] = (
        stage
        for stage in model.stages
        if isinstance(stage, StringIndexerModel) and stage.getInputCol() == name
    )
    return F.nullif(
        F.col(indexer.getOutputCol()).cast("bigint"), F.lit(len(indexer.labels))
    )


def _build_indexer(name: str, categories: list[str]) -> StringIndexerModel:
    """Build an indexer like ``StringIndexerModel.from_labels``, without a JVM call per category."""
    if not categories:
        return StringIndexerModel.from_labels(
            [], name, f"_index_{name}", handleInvalid="keep"
        )
    jvm = SparkSession.active()._jvm
    separator = f"<{uuid4().hex}>"
    labels = jvm.java.util.regex.Pattern.compile(separator).split(
        separator.join(categories), -1
    )
    indexer = StringIndexerModel(
        jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    return (
        indexer.setInputCol(name)
        .setOutputCol(f"_index_{name}")
        .setHandleInvalid("keep")
    )


def _collect_categories(train_df: DataFrame, name: str) -> list[str]:
    distinct_df = train_df.select(name).dropna().distinct().orderBy(name)
    categories_df = distinct_df.select(F.col(name).cast("string"))
    return [
        row[0]
        for row in collect_bounded(
            categories_df, MAX_CATEGORIES, f"categories of {name}"
        )
    ]


def _round_scaling(mean: float, stddev: float) -> tuple[float, float]:
    if not stddev:
        return mean, 1.0
    decimal_places = _SCALING_DIGITS - math.ceil(math.log10(stddev))
    return round(mean, decimal_places), round(stddev, decimal_places)


def _indicator(name: str, category: str) -> str:
    return f"int({quoted(name)} <=> {literal(category)})"
