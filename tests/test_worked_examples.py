"""Small test cases with hand-computed expected results. All models and requests are synthetic."""

import math
from datetime import date, timedelta

import pytest

from tablegate import DriftPolicy, Field, Kind
from tablegate.errors import ConfigurationError
from tablegate.operators.drift import column_verdicts
from tablegate.operators.share_distances import share_measures
from tablegate.plans import evaluation, registry, rehearsal, scoring, validation
from tablegate.session import create_local_df
from tablegate.sources.tables import SCHEMAS
from tests.awkward import body
from tests.builders import (
    NEW_YEAR,
    Delivery,
    make_customer,
    customers,
    make_records_with_override,
)
from tests.support import assert_same_rows, index_rows_by_key

# Both models in a promotion gate use only the support ticket count: 25 churned customers have
# 3, 3, 3, 3, 1 and 25 retained customers have 0, 0, 0, 0, 2. Predicting churn at two or more tickets
# gives precision and recall of 0.8. Only 25 of the 625 pairs are misranked, so ROC-AUC is 0.96.
TICKETS_BY_LABEL = {1: [3, 3, 3, 3, 1] * 5, 0: [0, 0, 0, 0, 2] * 5}


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def make_ticket_model_row(name, version, intercept, ticket_weight):
    return (
        name,
        version,
        NEW_YEAR,
        f"data-{version}",
        None,
        intercept,
        [0, 0, 0, ticket_weight, *[0] * 9],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    shared_features = {
        "plan_type": "basic",
        "monthly_spend": 400.125,
        "usage_hours_monthly": 80.5,
    }
    holdout = [
        make_customer(
            25 * label + i,
            churned=label,
            support_tickets_90d=tickets,
            **shared_features,
        )
        | {"region": "south" if tickets in (1, 2) else "north"}
        for label in TICKETS_BY_LABEL
        for i, tickets in enumerate(TICKETS_BY_LABEL[label])
    ]
    deliveries = [
        Delivery(1, "a.csv", make_records_with_override(age=5), day=1),
        Delivery(2, "a.csv", customers(churned=0), day=40),
        Delivery(3, "b.csv", customers(churned=1), day=50),
    ]
    tables = {
        "holdout_customers": [record.values() for record in holdout],
        "baseline_customers": [
            holdout[0].values(),
            make_customer(9, support_tickets_90d=19).values(),
        ],
        "deliveries": map(Delivery.announcement, deliveries),
        "delivery_rows": [row for delivery in deliveries for row in delivery.rows()],
        "model_versions": [
            make_ticket_model_row("main", 1, 0.0, 0.0),
            make_ticket_model_row("main", 2, -1.5, 1.0),
            make_ticket_model_row("other", 1, 0.0, math.nan),
            make_ticket_model_row("other", 2, -1.5, 1.0),
        ],
        "alias_events": [
            (1, "main", "champion", 2, day(10)),
            (2, "main", "champion", 1, day(40)),
            (3, "other", "champion", 1, day(0)),
        ],
        "promotion_requests": [
            (4, "main", 2, None, day(60)),
            (3, "main", 2, True, day(61)),
            (2, "main", 2, True, day(62)),
            (1, "other", 2, True, day(63)),
        ],
        "scoring_requests": [
            (offset, day(offset), "main", "C-0001", body(support_tickets_90d=3))
            for offset in (9, 39, 40, 50)
        ],
        "validation_scores": [
            (1, "a", 1, 0, 0.5),
            (1, "b", 0, 0, 0.3),
            (1, "c", 1, 0, 0.9),
        ],
    }
    path = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_aliases_resolve_to_latest_assignment(spark, folder):
    assert_same_rows(
        registry.champion_lookup(spark, folder).collect(),
        [
            ("main", "champion", 1, 2, 2, "data-1", None, True),
            ("other", "champion", 1, None, 1, "data-1", None, False),
        ],
    )


def test_scoring_uses_champion_promoted_at_or_before_request_time(spark, folder):
    assert_same_rows(
        scoring.score_as_of_request_time(spark, folder).collect(),
        [
            (9, "main", None, None, None),
            (39, "main", 2, 1 / (1 + math.exp(-1.5)), 1),
            (40, "main", 1, 0.5, 0),
            (50, "main", 1, 0.5, 0),
        ],
    )


def test_shadow_comparison_reports_score_difference_from_champion(spark, folder):
    score_diff = 1 / (1 + math.exp(-1.5)) - 0.5
    actual = scoring.shadow_score_comparison(spark, folder).collect()
    assert_same_rows(actual, [("main", 2, 1, 4, 4, 0, score_diff, score_diff)])


def test_late_label_metrics_exclude_labels_received_at_request_time(spark, folder):
    metrics_df = scoring.late_label_metrics(spark, folder)
    counts_df = metrics_df.select("month", "scored_count", "labelled_count", "tn", "fn")
    expected = [(date(2025, 1, 1), 1, 1, 1, 0), (date(2025, 2, 1), 3, 2, 1, 1)]
    assert_same_rows(counts_df.collect(), expected)


def test_champion_metrics_are_computed_per_segment(spark, folder):
    counts_by_region = {"north": (40, 20), "south": (10, 5), "all": (50, 25)}
    assert_same_rows(
        scoring.champion_metrics_by_segment(spark, folder).collect(),
        [
            ("main", plan, region, *counts, 0.5, 0.0, 0.0)
            for plan in ("basic", "all")
            for region, counts in counts_by_region.items()
        ],
    )


def test_score_equal_to_cutoff_is_classified_negative(spark, folder):
    metrics_by_cutoff = index_rows_by_key(
        evaluation.cutoff_sweep(spark, folder), "cutoff_percent"
    )
    assert_same_rows(
        [metrics_by_cutoff[percent][1:] for percent in (25, 30, 35, 50, 90)],
        [
            (25, 2, 1, 0, 2 / 3, 1.0, 0.8, False),
            (30, 2, 0, 0, 1.0, 1.0, 1.0, True),
            (35, 2, 0, 0, 1.0, 1.0, 1.0, False),
            (50, 1, 0, 1, 1.0, 0.5, 2 / 3, False),
            (90, 0, 0, 2, 0.0, 0.0, 0.0, False),
        ],
    )


def test_monthly_quality_trend_counts_rejections_and_repairs(spark, folder):
    assert_same_rows(
        validation.monthly_quality_trend(spark, folder).collect(),
        [
            (date(2025, 1, 1), 1, 1, 1.0, 0, 0, 50, 1, 49),
            (date(2025, 2, 1), 2, 0, 0.0, 1, 1, 100, 0, 0),
        ],
    )


def test_injected_drift_is_clamped_to_bounds(spark, folder):
    drifted_df = rehearsal.inject_drift(spark, folder)
    features_df = drifted_df.select(
        "monthly_spend", "support_tickets_90d", "usage_hours_monthly"
    )
    assert_same_rows(features_df.collect(), [(500.0, 7, 5.5), (192.25, 20, 28.5)])


def test_drift_statistics_for_fair_vs_biased_coin(spark):
    schema = "column_name string, number double, category string, count bigint"
    fair_df, biased_df = (
        create_local_df(
            spark, [("coin", None, "0", tails), ("coin", None, "1", heads)], schema
        )
        for tails, heads in [(30, 30), (10, 30)]
    )
    stats = share_measures(fair_df, biased_df, []).first()
    z = 0.25 / math.sqrt(0.6 * 0.4 * (1 / 60 + 1 / 40))
    assert (stats.chi_square, stats.z, z) == pytest.approx((10, 2.5, 2.5))
    assert stats.chi_square_p_value == pytest.approx(0.0015654, abs=1e-7)
    assert stats.z_p_value == pytest.approx(0.0124193, abs=1e-7)
    assert stats.jensen_shannon == pytest.approx(0.183908, abs=1e-6)
    drift_df = column_verdicts(
        fair_df, biased_df, policy=DriftPolicy(methods={"coin": "jensen_shannon"})
    )
    assert_same_rows(
        drift_df.collect(),
        [("coin", "jensen_shannon", stats.jensen_shannon, 0.1, True)],
    )


@pytest.mark.parametrize("name", ["row_no", "Probability", "_zone", "label"])
def test_field_rejects_reserved_name(name):
    with pytest.raises(ConfigurationError, match="reserved"):
        Field(name, Kind.INTEGER)
