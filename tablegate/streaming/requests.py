"""Streaming jobs that score and monitor prediction requests.

Spark's state store keeps every request id, without a watermark, so duplicates are detected however
late they arrive and late records are never dropped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegate.models.scoring import Scorer
from tablegate.models.serving import REFUSED, SCORED, score_requests
from tablegate.operators.requests import parse_requests
from tablegate.sources.store import Store
from tablegate.streaming.runner import start
from tablegate.workspace.predictions import publish_answers

DAILY_METRICS = "daily_figures"

_DAY_KEY = ["day", "model_name"]


def score(
    requests_df: DataFrame,
    champions: Scorer,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish one response per request, using champion models loaded before the stream started."""
    publish = partial(publish_answers, store)
    return start(
        _score_and_deduplicate(requests_df, champions),
        store,
        "score",
        publish,
        trigger_interval,
    )


def monitor(
    requests_df: DataFrame,
    champions: Scorer,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain metrics per day and model. A late record updates the day it was requested on."""

    def update_metrics(responses_df: DataFrame) -> None:
        metrics_df = responses_df.groupBy(
            F.to_date("requested_at").alias("day"), "model_name"
        ).agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("status") == REFUSED).alias("refused_count"),
            F.count_if(F.col("status") == SCORED).alias("scored_count"),
            F.count_if(F.col("predicted_class") == 1).alias("flagged_count"),
            F.sum("probability").alias("probability_sum"),
        )
        if DAILY_METRICS in store:
            sums = [
                F.sum(name).alias(name)
                for name in metrics_df.columns
                if name not in _DAY_KEY
            ]
            metrics_df = (
                metrics_df.unionByName(store.read(DAILY_METRICS))
                .groupBy(_DAY_KEY)
                .agg(*sums)
            )
        store.replace(DAILY_METRICS, metrics_df)

    return start(
        _score_and_deduplicate(requests_df, champions),
        store,
        "monitor",
        update_metrics,
        trigger_interval,
    )


def daily_figures(store: Store) -> DataFrame:
    """Return the daily metrics from ``monitor``, with the scored requests' ``mean_probability``."""
    mean = F.try_divide("probability_sum", "scored_count")
    return (
        store.read(DAILY_METRICS)
        .withColumn("mean_probability", mean)
        .drop("probability_sum")
    )


def _score_and_deduplicate(requests_df: DataFrame, champions: Scorer) -> DataFrame:
    """Score requests before deduplicating them, to avoid shuffling request bodies."""
    responses_df = score_requests(
        parse_requests(requests_df, champions.contract), champions
    )
    return responses_df.dropDuplicates(["request_id"])
