"""Builders for small test tables of synthetic customers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tablegate import CUSTOMERS
from tablegate.session import create_local_df
from tablegate.sources.scratch import materialize
from tablegate.sources.tables import SCHEMAS

HEADER = ",".join(CUSTOMERS.names)
NEW_YEAR = datetime(2025, 1, 1)


def make_customer(number: int, **overrides: object) -> dict:
    """Build a valid record whose label is a noisy function of its tickets and late payments."""
    rng = Random(number)
    tickets = number % 10
    late_payments = number // 3 % 7
    record = {
        "customer_id": f"C-{number:04d}",
        "age": 30 + number * 7 % 50,
        "tenure_months": number * 11 % 100,
        "monthly_spend": 50 + number * 13 % 50 + 0.25,
        "support_tickets_90d": tickets,
        "late_payments_12m": late_payments,
        "usage_hours_monthly": 100 + number * 17 % 50 + 0.5,
        "plan_type": CUSTOMERS["plan_type"].allowed[number % 3],
        "region": CUSTOMERS["region"].allowed[number % 4],
        "churned": int(tickets + late_payments + rng.gauss(0, 1.5) > 9),
    }
    return record | overrides


def customers(start: int = 0, count: int = 50, **overrides: object) -> list[dict]:
    return [
        make_customer(number, **overrides) for number in range(start, start + count)
    ]


def drifted(start: int, count: int = 50) -> list[dict]:
    return customers(start, count, monthly_spend=400.0, usage_hours_monthly=5.0)


def make_records_with_override(start: int = 0, **overrides: object) -> list[dict]:
    """Build 50 records, applying ``overrides`` to the first only."""
    return [make_customer(start, **overrides), *customers(start + 1, 49)]


def materialize_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return materialize(create_local_df(spark, rows, schema).coalesce(2))


def make_customers_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return materialize_rows(
        spark, (record.values() for record in records), CUSTOMERS.schema
    )


@dataclass(frozen=True)
class Delivery:
    delivery_id: int
    batch_name: str
    records: Sequence[dict]
    day: int = 0
    header: str = HEADER
    force_retrain: bool | None = None

    def announcement(self) -> tuple:
        received_at = NEW_YEAR + timedelta(days=self.day)
        return (
            self.delivery_id,
            self.batch_name,
            received_at,
            self.header,
            self.force_retrain,
        )

    def rows(self) -> list[tuple]:
        columns = self.header.split(",")
        return [
            (
                self.delivery_id,
                row_no,
                *(
                    None if x is None or name not in columns else str(x)
                    for name, x in record.items()
                ),
            )
            for row_no, record in enumerate(self.records)
        ]


def make_delivery_tables(
    spark: SparkSession, *deliveries: Delivery
) -> tuple[DataFrame, DataFrame]:
    rows = [row for delivery in deliveries for row in delivery.rows()]
    return (
        materialize_rows(
            spark, map(Delivery.announcement, deliveries), SCHEMAS["deliveries"]
        ),
        materialize_rows(spark, rows, SCHEMAS["delivery_rows"]),
    )


def compute_expected_curated_rows(
    baseline: Sequence[dict], deliveries: Iterable[Delivery]
) -> dict[str, tuple]:
    """Return the curated rows by customer ID, assuming only deliveries under 50 rows are invalid."""
    sorted_deliveries = sorted(
        deliveries, key=lambda delivery: (delivery.day, delivery.delivery_id)
    )
    latest_batches = {
        delivery.batch_name: delivery.records for delivery in sorted_deliveries
    }
    sources = [
        (None, baseline),
        *(entry for entry in sorted(latest_batches.items()) if entry[1][49:]),
    ]
    return {
        record["customer_id"]: (*record.values(), name)
        for name, records in sources
        for record in records
    }
