"""Score prediction requests and monitor the predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tablegate.functions.sql import first_matching_label, column_list, literal, quoted
from tablegate.models.registry import CHAMPION, EVENT_ORDER, Registry
from tablegate.models.scoring import MODEL_KEY, Scorer
from tablegate.operators.as_of import join_as_of
from tablegate.operators.deliveries import ARRIVAL_ORDER
from tablegate.operators.metrics import IS_VALID_PROBABILITY, evaluate
from tablegate.operators.relational import (
    aggregate,
    melt,
    spread,
    union_all,
    with_columns,
)
from tablegate.operators.running import min_before, with_running_aggregates
from tablegate.session import run_concurrently
from tablegate.sources.scratch import materialize

SCORED = "scored"
REFUSED = "refused"
UNAVAILABLE = "unavailable"
ALL_SEGMENTS = "all"


def score_requests(requests: DataFrame, champions: Scorer) -> DataFrame:
    """Score parsed batch or streaming requests with each model's champion version.

    Replaces the features with a ``status`` and, on scored rows only, ``probability``,
    ``predicted_class``, ``model_version`` and ``model_alias``. A class other than 0 or 1, or a
    probability outside 0..1, fails the job so that it never reaches a caller.
    """
    status = first_matching_label(
        {REFUSED: "NOT is_good", UNAVAILABLE: "model_version IS NULL"}, SCORED
    )
    is_valid = f"{IS_VALID_PROBABILITY} AND predicted_class IN (0, 1)"
    error_expr = (
        "raise_error('the champion gave an illegal prediction: ' || model_name)"
    )
    prediction_exprs = {
        "probability": f"IF({is_valid}, probability, {error_expr})",
        "predicted_class": "predicted_class",
        "model_version": "model_version",
        "model_alias": literal(CHAMPION),
    }
    scored = champions.score(requests, ["model_name"]).drop(
        *champions.contract.features
    )
    output_exprs = {
        name: f"IF(status = '{SCORED}', {sql}, NULL)"
        for name, sql in prediction_exprs.items()
    }
    return with_columns(
        scored.selectExpr("*", f"{status} AS status"), output_exprs
    ).drop("is_good")


def score_requests_as_of(valid_requests: DataFrame, registry: Registry) -> DataFrame:
    """Score valid requests with the champion as of their ``requested_at``.

    There is no fallback: if a champion cannot be loaded, its rows get a version but no prediction.
    """
    events = registry.champion_events()
    champion_history = events.withColumnRenamed("version", "model_version")
    assigned = join_as_of(
        valid_requests,
        champion_history,
        ["model_name"],
        "requested_at",
        EVENT_ORDER,
        "model_version",
    )
    return registry.load(events).score(assigned, MODEL_KEY)


def shadow_differences(valid_requests: DataFrame, registry: Registry) -> DataFrame:
    """Compare each loadable version's predictions with the champion's on the valid requests."""
    champions, versions = run_concurrently(
        valid_requests.sparkSession, registry.load_champions, registry.load
    )
    champion_predictions = champions.score(
        valid_requests, ["model_name"]
    ).withColumnsRenamed(
        {
            "model_version": "champion_version",
            "probability": "champion_probability",
            "predicted_class": "champion_class",
        }
    )
    return aggregate(
        versions.score(champion_predictions, ["model_name"]).where(
            "model_version != champion_version"
        ),
        [*MODEL_KEY, "champion_version"],
        request_count="count(*)",
        newly_flagged="count_if(predicted_class > champion_class)",
        newly_cleared="count_if(predicted_class < champion_class)",
        mean_abs_difference="avg(abs(probability - champion_probability))",
        max_abs_difference="max(abs(probability - champion_probability))",
    )


def with_delayed_labels(
    predictions: DataFrame, labels: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the first ``label`` received for a prediction's key strictly after ``requested_at``.

    ``labels`` has the key, ``received_at``, ``delivery_id`` and ``label``. Both sides are unioned
    into one timeline per key, because a join would pair every request for a hot key with every
    delivery that contains that key.
    """
    request_events = predictions.selectExpr("*", "requested_at AS _time")
    label_events = labels.selectExpr(
        *map(quoted, key),
        "received_at AS _time",
        f"struct({column_list(ARRIVAL_ORDER)}, label) AS _told",
    )
    # Labels have a null request_id, so in descending order they follow requests of the same time.
    timeline = with_running_aggregates(
        materialize(union_all([request_events, label_events])),
        key,
        ["_time", "request_id", "_told"],
        descending=True,
        _next=min_before("_told"),
    )
    return timeline.where("_told IS NULL").select(*predictions.columns, "_next.label")


def metrics_by_segment(
    labelled: DataFrame, scorer: Scorer, segments: Sequence[str]
) -> DataFrame:
    """Compute each model's metrics per combination of segment values, including ``all`` rollups.

    ROC-AUC is not additive, so every rollup is computed from its underlying rows.
    """
    segment_exprs = [(quoted(name), literal(ALL_SEGMENTS)) for name in segments]
    grouping_sets = [
        dict(zip(segments, exprs, strict=True)) for exprs in product(*segment_exprs)
    ]
    id_columns = [*MODEL_KEY, "label", "probability", "predicted_class"]
    predictions = melt(
        scorer.score_with_each(spread(labelled)), id_columns, grouping_sets
    )
    return evaluate(predictions, [*MODEL_KEY, *segments])
