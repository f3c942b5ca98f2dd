"""Input tables, each stored as a ``<name>.parquet`` file or folder in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.customers import CUSTOMERS

_RAW_COLUMNS_SCHEMA = ", ".join(f"{name} string" for name in CUSTOMERS.names)

SCHEMAS = {
    "baseline_customers": CUSTOMERS.schema,
    "holdout_customers": CUSTOMERS.schema,
    "deliveries": """
        delivery_id bigint, batch_name string, received_at timestamp_ntz, header string,
        force_retrain boolean""",
    "delivery_rows": f"delivery_id bigint, row_no bigint, {_RAW_COLUMNS_SCHEMA}",
    "csv_files": "file_id bigint, path string, content string",
    "candidate_runs": """
        run_id bigint, training_id bigint, model_name string, algorithm string,
        parameters string, started_at timestamp_ntz, failure string, data_version string,
        git_commit string""",
    "validation_scores": """
        run_id bigint, customer_id string, churned bigint, predicted_class bigint,
        probability double""",
    "model_versions": """
        model_name string, version bigint, registered_at timestamp_ntz, data_version string,
        git_commit string, intercept double, weights array<double>""",
    "alias_events": """
        event_id bigint, model_name string, alias string, version bigint,
        set_at timestamp_ntz""",
    "promotion_requests": """
        promotion_id bigint, model_name string, version bigint, promote boolean,
        requested_at timestamp_ntz""",
    "scoring_requests": """
        request_id bigint, requested_at timestamp_ntz, model_name string, customer_id string,
        body string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
