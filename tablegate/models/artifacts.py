"""Load and apply model artifacts that bundle preprocessing and a classifier in one pipeline."""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.errors import ModelError
from tablegate.functions.sql import literal, quoted
from tablegate.models.forest import BatchScoringForestModel

CLASS_PROBABILITIES_COLUMN = "_class_probabilities"

SPARK_ERRORS = (Py4JError, PySparkException)

# Summing more terms makes the expression tree too deep.
_MAX_INLINE_TERMS = 50


def summarize_error(error: BaseException) -> str:
    """Return a one-line error summary without the JVM stack trace."""
    cause = getattr(error, "java_exception", error)
    return f"{type(error).__name__}: {cause}".splitlines()[0]


def load_model(path: str) -> PipelineModel:
    """Load a saved model directly from storage; raise ``ModelError`` if any part fails to load."""
    try:
        return PipelineModel.load(path)
    except (*SPARK_ERRORS, ValueError, LookupError, TypeError) as error:
        raise ModelError(
            f"the model at {path} is not loadable: {summarize_error(error)}"
        ) from error


def with_probability(
    df: DataFrame, model: PipelineModel, output_col: str, *extra_cols: Column
) -> DataFrame:
    """Add the class 1 probability and any ``extra_cols`` from the model output to typed records."""
    probability = _probability_column(model)
    return model.transform(df).select(
        *df.columns, probability.alias(output_col), *extra_cols
    )


def _probability_column(model: PipelineModel) -> Column:
    """Compute the probability directly from features where possible, avoiding per-row vectors."""
    match model.stages:
        case [
            SQLTransformer(),
            VectorAssembler() as assembler,
            BatchScoringForestModel() as forest,
        ]:
            return forest.probability(
                [F.col(name).cast("double") for name in assembler.getInputCols()]
            )
        case [
            SQLTransformer(),
            VectorAssembler() as assembler,
            LogisticRegressionModel() as lr_model,
        ]:
            feature_cols = assembler.getInputCols()
            coefficients = lr_model.coefficientMatrix.toArray()
            if (
                coefficients.shape == (1, len(feature_cols))
                and len(feature_cols) <= _MAX_INLINE_TERMS
            ):
                return _logistic_probability(
                    dict(zip(feature_cols, coefficients[0].tolist(), strict=True)),
                    lr_model.intercept,
                )
    return vector_to_array(CLASS_PROBABILITIES_COLUMN)[1]


def _logistic_probability(coefficients: dict[str, float], intercept: float) -> Column:
    """Build MLlib's logistic formula as a SQL expression. A missing feature value yields NaN."""
    terms = [f"{quoted(name)} * {literal(coef)}" for name, coef in coefficients.items()]
    margin = " + ".join([*terms, literal(intercept)])
    return F.expr(f"coalesce(1D - 1D / (1D + exp({margin})), double('nan'))")
