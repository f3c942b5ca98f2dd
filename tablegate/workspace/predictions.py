"""Persist predictions from the champion models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.models.registry import CHAMPION
from tablegate.models.scoring import MODEL_KEY, Scorer
from tablegate.models.serving import SCORED, score_requests
from tablegate.operators.requests import distinct_requests
from tablegate.session import runtime_defaults
from tablegate.sources.store import Store

PREDICTIONS = "predictions"
QUARANTINE = "set_aside"
RECORD_SCORES = "record_scores"


def publish_answers(store: Store, answers: DataFrame) -> None:
    """Append scored requests to the predictions table and quarantine the rest with a reason."""
    target_table = F.when(F.col("status") == SCORED, PREDICTIONS).otherwise(QUARANTINE)
    store.distribute(
        answers.withColumn("answers", target_table),
        "answers",
        [PREDICTIONS, QUARANTINE],
    )


def score_new_requests(
    store: Store, request_log: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score the logged requests that have no stored response, and return all stored responses."""
    for table in (PREDICTIONS, QUARANTINE):
        request_log = store.unseen(table, request_log, ["request_id"])
    extra_columns = [
        name for name in request_log.columns if name not in ("request_id", "body")
    ]
    responses = score_requests(
        distinct_requests(request_log, scorer.contract, *extra_columns), scorer
    )
    # When fused into one generated method, the request body checks are too large for the JVM to compile.
    with runtime_defaults(store.spark):
        publish_answers(store, responses)
    return store.read(PREDICTIONS).unionByName(store.read(QUARANTINE))


def publish_record_scores(
    store: Store, records: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score every record with every champion model, overwriting any previous scores."""
    scores = scorer.score_with_each(records).select(
        *MODEL_KEY,
        F.lit(CHAMPION).alias("model_alias"),
        *scorer.contract.key,
        "probability",
        "predicted_class",
    )
    return store.replace(RECORD_SCORES, scores)
