"""Jobs for CSV ingestion, CSV export and data versioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.customers import CUSTOMERS
from tablegate.functions.csv_text import split_fields
from tablegate.functions.sql import NULL_DOUBLE, struct
from tablegate.operators.curation import order_sources
from tablegate.operators.deliveries import (
    ARRIVAL_ORDER,
    with_fingerprints,
    with_first_occurrence_id,
)
from tablegate.operators.file_profiles import profile_statistics_expr
from tablegate.operators.records import parse_records
from tablegate.operators.relational import aggregate, keep_last
from tablegate.operators.validation import require_valid_table
from tablegate.plans.inputs import INCOMING, Inputs, incoming_file_name, is_incoming_csv
from tablegate.sources.csv_deliveries import CsvDeliveries
from tablegate.sources.csv_reader import CsvFolder
from tablegate.sources.csv_writer import write_csv
from tablegate.sources.landing import land_under_own_paths, land_uploads
from tablegate.sources.scratch import materialize, create_scratch_folder
from tablegate.sources.store import Store
from tablegate.workspace.file_profiles import (
    FILE_PROFILES,
    profile_files,
    with_written_profiles,
)
from tablegate.workspace.file_reports import (
    ingest_files,
    list_unparsable,
    validate_files,
    with_written_reports,
)
from tablegate.workspace.intake import Intake
from tablegate.workspace.training_set import CURATED, CURATED_CSV, publish_csv

CUSTOMERS_EXPORT = "customers_csv"

_FIRST_FIELD = f"{split_fields('text')}[0]"


def validate_csv_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate every uploaded file and write its reports.

    An unreadable file is reported as an error rather than a rejection, because it points to a
    transfer problem rather than a data quality problem.
    """
    files = _read_uploads(Inputs(spark, data_dir).table("csv_files"))
    validation_results = validate_files(Store(spark, workspace), files, CUSTOMERS)
    return validation_results.withColumnRenamed("delivery_id", "file_id").drop(
        "batch_name"
    )


def ingest_folder_with_reports(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Ingest the ``incoming`` CSV uploads into the zones, with JSON and Markdown reports for each.

    Unparsable files are not assigned a zone, get no reports and do not block other files. Results
    for the remaining files are read back from the written reports.
    """
    uploads = Inputs(spark, data_dir).table("csv_files").where(is_incoming_csv())
    incoming_dir = f"{create_scratch_folder(spark)}/{INCOMING}"
    landed = land_uploads(
        keep_last(uploads, ["path"], ["file_id"]), incoming_dir, incoming_file_name()
    )

    intake = Intake(Store(spark, workspace), CUSTOMERS)
    ingest_results = ingest_files(
        intake, intake.read_files(CsvFolder(spark, incoming_dir, "*.csv"))
    )
    results_with_ids = ingest_results.join(
        landed.selectExpr("file_id", "name AS batch_name"), "batch_name"
    )
    return with_written_reports(materialize(results_with_ids), intake.store).select(
        *("file_id", "status", "json_report", "markdown_report"),
        *("row_count", "issue_list", "markdown"),
    )


def profile_csv_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate the latest upload of every path, and publish a named profile of each valid one.

    Returns one row per statistic, read back from the profile files. A rejected or unparsable
    upload yields a single row with a null value, and the reason is recorded in the workspace.
    """
    uploads = keep_last(
        Inputs(spark, data_dir).table("csv_files"), ["path"], ["file_id"]
    )
    store = Store(spark, workspace)
    landing_dir = create_scratch_folder(spark)
    files = CsvDeliveries.from_landed(
        land_under_own_paths(uploads, landing_dir), landing_dir, CUSTOMERS
    )
    profile_results = profile_files(store, files, CUSTOMERS)
    null_statistic = struct(
        {"column_name": "'*'", "statistic": "'row_count'", "value": NULL_DOUBLE}
    )
    return with_written_profiles(
        profile_results, store.folders(FILE_PROFILES)[0]
    ).selectExpr(
        "delivery_id AS file_id",
        "substring_index(batch_name, '/', -1) AS dataset_name",
        *("status", "profile.data_version", "report_name"),
        f"inline(coalesce({profile_statistics_expr('profile')}, array({null_statistic})))",
    )


def read_csv_records(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Read uploads with differing headers into one typed table, keyed by file and row number.

    Unparsable files produce no rows and are recorded in the workspace with the reason.
    """
    files = _read_uploads(Inputs(spark, data_dir).table("csv_files"))
    list_unparsable(Store(spark, workspace), files)
    records = parse_records(files.rows, CUSTOMERS)
    return records.selectExpr("delivery_id AS file_id", "row_no", *CUSTOMERS.names)


def scan_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the baseline followed by the CSV files directly under ``incoming``, sorted by name.

    Returns each source's starting row offset. Unparsable files contribute no rows.
    """
    inputs = Inputs(spark, data_dir)
    landing_dir = create_scratch_folder(spark)
    landed = land_under_own_paths(inputs.table("csv_files"), landing_dir)
    listed_files = CsvFolder(spark, f"{landing_dir}/{INCOMING}", "*.csv").files
    matched_files = landed.join(
        listed_files.selectExpr(f"'{INCOMING}/' || name AS name"), "name", "left_semi"
    )
    renamed_files = landed.where(is_incoming_csv()).where("name <> path")
    sources = matched_files.unionByName(renamed_files).withColumn(
        "path", F.substring_index("path", "/", -1)
    )
    files = CsvDeliveries.from_landed(
        materialize(sources), landing_dir, CUSTOMERS
    ).files
    row_counts = files.selectExpr(
        "delivery_id", "batch_name", "record_count AS row_count"
    )
    return order_sources(inputs.baseline, row_counts).selectExpr(
        "source_order", "batch_name AS file_name", "row_count", "first_row"
    )


def export_customers_csv(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Publish the baseline as reproducible CSV, and return each record as it was written."""
    with Store(spark, workspace).folder(CUSTOMERS_EXPORT) as folder:
        write_csv(Inputs(spark, data_dir).baseline, CUSTOMERS, folder)
    records = CsvFolder(spark, folder, "*.csv").records().where("record_no > 0")
    return records.selectExpr(f"{_FIRST_FIELD} AS customer_id", "text AS line")


def publish_curated_csv(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    records_per_file: int = 10_000,
) -> DataFrame:
    """Publish the training table as CSV files whose names and bytes depend only on its values.

    Returns the row count, minimum and maximum customer ID, size and hash of each file as stored.
    """
    store = Store(spark, workspace)
    curated = materialize(Inputs(spark, data_dir).curated().select(CUSTOMERS.names))
    manifest = publish_csv(
        store,
        require_valid_table(curated, CUSTOMERS, CURATED),
        CUSTOMERS,
        records_per_file,
    )
    records = CsvFolder(spark, store.folders(CURATED_CSV)[0], listed=manifest).records()
    file_stats = aggregate(
        records.where("record_no > 0").selectExpr(
            "file AS name", f"{_FIRST_FIELD} AS id"
        ),
        ["name"],
        row_count="count(*)",
        first_customer_id="min(id)",
        last_customer_id="max(id)",
    )
    return file_stats.join(manifest, "name").withColumnRenamed("name", "file_name")


def file_data_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's SHA-256 content hash and link duplicates to their first occurrence."""
    versions = (
        Inputs(spark, data_dir)
        .table("csv_files")
        .selectExpr(
            "file_id",
            "sha2(content, 256) AS data_version",
            "BIGINT(octet_length(content)) AS size_bytes",
        )
    )
    return with_first_occurrence_id(
        materialize(versions), "data_version", ["file_id"], "first_file_id"
    )


def delivery_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint deliveries, ignoring row order, and link duplicates to their first occurrence."""
    inputs = Inputs(spark, data_dir)
    fingerprints = materialize(
        with_fingerprints(inputs.deliveries, inputs.rows, CUSTOMERS)
    )
    linked = with_first_occurrence_id(
        fingerprints, "fingerprint", ARRIVAL_ORDER, "first_delivery_id"
    )
    return linked.select("delivery_id", "row_count", "first_delivery_id", "fingerprint")


def _read_uploads(uploads: DataFrame) -> CsvDeliveries:
    landing_dir = create_scratch_folder(uploads.sparkSession)
    return CsvDeliveries.from_landed(
        land_uploads(uploads, landing_dir), landing_dir, CUSTOMERS
    )
