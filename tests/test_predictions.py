"""Test persisting predictions for logged requests."""

import json

from tablegate import CUSTOMERS
from tablegate.models.scoring import LoadedModel, Scorer, weight_count
from tablegate.sources.store import Store
from tablegate.workspace import predictions
from tests.builders import make_customer, materialize_rows

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_request_scoring_sets_and_restores_codegen_method_limit(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_publish = predictions.publish_answers
    limits = []

    def spy_publish(store, responses_df):
        limits.append(int(session.conf.get(HUGE_METHOD_LIMIT_KEY)))
        original_publish(store, responses_df)

    monkeypatch.setattr(predictions, "publish_answers", spy_publish)
    body = json.dumps({name: make_customer(0)[name] for name in CUSTOMERS.features})
    rows = [(1, "main", body), (2, "main", "{}")]
    requests_df = materialize_rows(
        session, rows, "request_id bigint, model_name string, body string"
    )
    model = LoadedModel("main", 1, 0.0, [0.0] * weight_count(CUSTOMERS))
    store = Store(session, str(tmp_path))
    original_conf = session.conf.getAll
    responses_df = predictions.score_new_requests(
        store, requests_df, Scorer(session, [model], CUSTOMERS)
    )
    assert dict(responses_df.select("request_id", "probability").collect()) == {
        1: 0.5,
        2: None,
    }
    assert limits == [8000] and session.conf.getAll == original_conf
