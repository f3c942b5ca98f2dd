"""Test curated table rebuilds, incremental merges and replay against a reference implementation."""

from dataclasses import replace
from random import Random

import pytest

from tablegate import CUSTOMERS
from tablegate.operators.validation import require_valid_table, validate_deliveries
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store
from tablegate.workspace.row_history import STATES, publish_row_history, restore_state
from tests.builders import (
    Delivery,
    compute_expected_curated_rows,
    customers,
    make_delivery_tables,
    make_customers_df,
)
from tests.support import assert_same_rows, stop

BASELINE = customers()


@pytest.fixture(scope="module")
def baseline(spark):
    return require_valid_table(
        make_customers_df(spark, BASELINE), CUSTOMERS, "baseline"
    )


def test_restores_every_state_from_row_history(spark, store, baseline):
    first_delivery = Delivery(9, "b.csv", customers(25, age=70))
    deliveries = [
        first_delivery,
        Delivery(2, "a.csv", customers(40, age=80), day=1),
        replace(first_delivery, delivery_id=3, day=2),
        replace(first_delivery, delivery_id=4, day=3, records=[]),
    ]
    deliveries_df, rows_df = make_delivery_tables(spark, *deliveries)
    validation_df = materialize(validate_deliveries(deliveries_df, rows_df, CUSTOMERS))
    history_df = publish_row_history(
        store, baseline.table, validation_df, rows_df, CUSTOMERS
    )
    customer_history = [
        row[-3:] for row in history_df.where("customer_id = 'C-0045'").collect()
    ]
    assert_same_rows(
        customer_history, [(None, 0, 1), (9, 1, 3), (3, 3, 4), (2, 4, None)]
    )
    assert [row.delivery_id for row in sorted(store.read(STATES).collect())] == [
        9,
        2,
        3,
        4,
    ]
    for state in range(len(deliveries) + 1):
        restored = restore_state(Store(spark, store.root), state).collect()
        expected = compute_expected_curated_rows(BASELINE, deliveries[:state]).values()
        assert_same_rows(restored, [row[:-1] for row in expected])
