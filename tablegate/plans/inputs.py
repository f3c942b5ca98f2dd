"""Input tables for a data directory and the derived views shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.customers import CUSTOMERS
from tablegate.models.registry import Registry
from tablegate.operators.curation import curate, union_sources
from tablegate.operators.deliveries import current
from tablegate.operators.metrics import filter_valid_predictions
from tablegate.operators.records import parse_records
from tablegate.operators.requests import good_requests
from tablegate.operators.validation import (
    ValidatedTable,
    require_valid_table,
    validate_deliveries,
    validate_and_fingerprint,
)
from tablegate.sources.files import is_file_name
from tablegate.sources.scratch import materialize
from tablegate.sources.tables import read_table

PER_DELIVERY = ["delivery_id"]

INCOMING = "incoming"


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return F.trunc(timestamp_col, "month").alias("month")


def is_incoming_csv() -> Column:
    """Check whether an upload's ``path`` is a CSV file directly under the incoming directory."""
    return F.col("path").rlike(rf"\A{INCOMING}/[^/]*\.csv\z")


def incoming_file_name() -> Column:
    """Return the upload's file name, hashed if too long for a file system or containing a NUL."""
    name = F.substring_index("path", "/", -1)
    return F.when(is_file_name(name), name).otherwise(
        F.concat(F.sha1(name), F.lit(".csv"))
    )


class Inputs:
    """Job inputs. Properties read source tables; methods derive views and may run Spark jobs."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._data_dir, name)

    @property
    def baseline(self) -> DataFrame:
        return self.table("baseline_customers")

    @property
    def holdout(self) -> DataFrame:
        return self.table("holdout_customers")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def rows(self) -> DataFrame:
        return self.table("delivery_rows")

    @property
    def requests(self) -> DataFrame:
        return self.table("scoring_requests")

    @property
    def predictions(self) -> DataFrame:
        return self.table("validation_scores").withColumnRenamed(
            CUSTOMERS.target, "label"
        )

    def values(self) -> DataFrame:
        """Parse all delivered rows, valid or not. Missing or unparseable values become null."""
        return parse_records(self.rows, CUSTOMERS)

    def verdicts(self) -> DataFrame:
        """Return every delivery with its validation result."""
        return materialize(validate_deliveries(self.deliveries, self.rows, CUSTOMERS))

    def fingerprinted_verdicts(self) -> DataFrame:
        """Return every delivery with its validation result and content-based data version."""
        return materialize(
            validate_and_fingerprint(self.deliveries, self.rows, CUSTOMERS)
        )

    def certified_baseline(self) -> ValidatedTable:
        return require_valid_table(self.baseline, CUSTOMERS, "baseline")

    def accepted(self) -> DataFrame:
        """Return the latest delivery for each batch name, if it passes validation."""
        return materialize(
            validate_deliveries(current(self.deliveries), self.rows, CUSTOMERS).where(
                "is_valid"
            )
        )

    def sources(self) -> DataFrame:
        """Union the baseline and accepted delivery rows, tagged with ``source_batch``."""
        return union_sources(self.baseline, self.accepted(), self.rows, CUSTOMERS)

    def curated(self) -> DataFrame:
        """Deduplicate the source rows, keeping the highest-priority row for each customer."""
        return curate(self.sources(), CUSTOMERS)

    def registry(self) -> Registry:
        return Registry(
            self.table("model_versions"), self.table("alias_events"), CUSTOMERS
        )

    def usable_predictions(self) -> DataFrame:
        return filter_valid_predictions(self.predictions)

    def good_requests(self, *columns: str) -> DataFrame:
        """Return deduplicated valid requests with their typed features and the given columns."""
        return good_requests(self.requests, CUSTOMERS, *columns)
