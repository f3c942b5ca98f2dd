"""Test streaming jobs across restarts with late, duplicate and replayed input."""

from datetime import date, timedelta

import pytest

from tablegate import CUSTOMERS
from tablegate.models.artifacts import load_model, with_probability
from tablegate.models.catalog import LOGISTIC_REGRESSION, Candidate
from tablegate.models.scoring import LoadedModel, Scorer
from tablegate.models.training import ModelTrainer
from tablegate.session import create_local_df
from tablegate.sources.store import Store
from tablegate.sources.tables import SCHEMAS
from tablegate.streaming import requests, uploads
from tablegate.streaming.runner import read_inbox_stream, replay, start
from tablegate.workspace.predictions import PREDICTIONS, QUARANTINE
from tests.awkward import body
from tests.builders import (
    NEW_YEAR,
    Delivery,
    make_customer,
    customers,
    make_customers_df,
)
from tests.support import assert_same_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per input batch, each time simulating a crash before its last checkpoint commit."""

    def run_batches(table_name, batches, job):
        inbox = str(tmp_path / "inbox")
        workspace = tmp_path / "workspace"
        for batch in batches:
            create_local_df(spark, batch, SCHEMAS[table_name]).coalesce(
                1
            ).write.parquet(inbox, "append")
            store = Store(spark, str(workspace))
            job(
                read_inbox_stream(spark, inbox, SCHEMAS[table_name]), store
            ).awaitTermination()
            last_commit = max(workspace.glob("_progress/*/commits/[0-9]"))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
        return store

    return run_batches


@pytest.fixture
def champions(spark):
    return Scorer(spark, [LoadedModel("main", 3, 40.0, [0.0] * 13)], CUSTOMERS)


FIRST_REQUEST = (1, NEW_YEAR, "main", "C-1", body())
LOG_MICRO_BATCHES = [
    [
        FIRST_REQUEST,
        FIRST_REQUEST,
        (2, NEW_YEAR + timedelta(days=300), "main", None, body(age=17)),
    ],
    [
        FIRST_REQUEST,
        (3, NEW_YEAR, "main", None, body()),
        (4, NEW_YEAR, None, None, body()),
    ],
]


def test_requests_are_processed_exactly_once(feed, champions):
    store = feed(
        "scoring_requests",
        LOG_MICRO_BATCHES,
        lambda df, store: requests.score(df, champions, store),
    )
    predictions_df = store.read(PREDICTIONS).select(
        "request_id", "model_version", "model_alias"
    )
    assert_same_rows(predictions_df.collect(), [(1, 3, "champion"), (3, 3, "champion")])
    quarantine_df = store.read(QUARANTINE).select("request_id", "status", "errors.code")
    expected = [(2, "refused", ["out_of_range"]), (4, "unavailable", [])]
    assert_same_rows(quarantine_df.collect(), expected)


def test_stream_scores_requests_with_saved_pipeline(spark, feed, tmp_path):
    trainer = ModelTrainer(make_customers_df(spark, customers()), CUSTOMERS, seed=1)
    model = trainer.fit(Candidate(LOGISTIC_REGRESSION))
    model.save(str(tmp_path / "model"))
    loaded_model = LoadedModel("main", 1, pipeline=load_model(str(tmp_path / "model")))
    scorer = Scorer(spark, [loaded_model], CUSTOMERS)
    store = feed(
        "scoring_requests",
        [[FIRST_REQUEST]],
        lambda df, sink: requests.score(df, scorer, sink),
    )
    expected = with_probability(
        make_customers_df(spark, [make_customer(0)]), model, "probability"
    ).first()
    assert store.read(PREDICTIONS).first().probability == pytest.approx(
        expected.probability
    )


def test_late_request_updates_metrics_for_its_event_date(feed, champions):
    store = feed(
        "scoring_requests",
        LOG_MICRO_BATCHES,
        lambda df, store: requests.monitor(df, champions, store),
    )
    assert_same_rows(
        requests.daily_figures(store).collect(),
        [
            (date(2025, 1, 1), "main", 2, 0, 2, 2, 1.0),
            (date(2025, 1, 1), None, 1, 0, 0, 0, None),
            (date(2025, 10, 28), "main", 1, 1, 0, 0, None),
        ],
    )


def test_detects_duplicate_keys_across_micro_batches(feed):
    duplicates = [
        make_customer(0),
        make_customer(1, customer_id="NA"),
        make_customer(2, customer_id="NA"),
    ]
    invalid_upload = Delivery(
        1, "a.csv", [*customers(), make_customer(0), *duplicates]
    ).rows()
    valid_upload = Delivery(2, "b.csv", customers()).rows()
    batches = [invalid_upload[:51] + valid_upload, invalid_upload[51:]]
    store = feed(
        "delivery_rows",
        batches,
        lambda df, store: uploads.validate_rows(df, store, CUSTOMERS),
    )
    validation_results = uploads.get_upload_validation_results(
        store, CUSTOMERS
    ).collect()
    assert_same_rows(validation_results, [(1, 54, 2, 3, False), (2, 50, 0, 0, True)])


def test_replay_is_idempotent(spark, store):
    def start_copy_query(stream_df):
        return start(
            stream_df, store, "copy", lambda batch_df: store.append("numbers", batch_df)
        )

    for _ in range(2):
        replay(spark.range(5), "nullif(id, 4) < 2", store, start_copy_query)
    assert sorted(row.id for row in store.read("numbers").collect()) == [0, 1, 2, 3, 4]
