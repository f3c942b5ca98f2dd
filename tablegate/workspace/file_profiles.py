"""Profile CSV files: write ``STEM.profile.json`` for valid files and record why the rest failed."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.contract import Contract
from tablegate.errors import ExitCode
from tablegate.functions.sql import first_matching_label, literal
from tablegate.operators import violations
from tablegate.operators.deliveries import get_delivery_rows
from tablegate.operators.file_profiles import file_profiles
from tablegate.operators.profile import NUMERIC_STATISTICS
from tablegate.operators.relational import aggregate, union_all, with_columns
from tablegate.operators.validation import validate_deliveries
from tablegate.operators.validation_reports import as_json
from tablegate.session import run_concurrently
from tablegate.sources.csv_deliveries import CsvDeliveries
from tablegate.sources.files import is_file_name, safe_name, with_contents, write_files
from tablegate.sources.scratch import materialize
from tablegate.sources.store import Store

FILE_PROFILES = "file_profiles"
PROFILED_FILES = "profiled_files"

PROFILED = "profiled"
REFUSED = "refused"
ERROR = "error"

_SUFFIX = ".profile.json"
_NUMERIC_SUMMARY_FIELDS = ", ".join(f"{name}: double" for name in NUMERIC_STATISTICS)
_PROFILE_STATS_SCHEMA = f"""
    data_version string, row_count bigint, feature_count bigint, duplicate_row_count bigint,
    missing_counts map<string, bigint>, value_counts map<string, map<string, bigint>>,
    numeric_summaries map<string, struct<{_NUMERIC_SUMMARY_FIELDS}>>"""


def profile_files(
    store: Store,
    files: CsvDeliveries,
    contract: Contract,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate the files, write profiles for the valid ones, and publish each file's status.

    A ``profiled`` file has a ``report_name`` and a ``report_path`` relative to ``output_dir``,
    which defaults to a new directory in the store. The path is derived from the source file's path
    and contents, so files with the same name never overwrite each other's profiles. A ``refused``
    file has sorted ``issue_codes``, and an unparsable file has an ``error``.
    """
    rows = materialize(files.rows)
    validation_results = materialize(
        validate_deliveries(files.deliveries, rows, contract)
    )
    valid = validation_results.where("is_valid")
    invalid = validation_results.where("NOT is_valid")

    def get_rejected_files() -> DataFrame:
        issues = violations.issues(invalid, get_delivery_rows(invalid, rows), contract)
        codes = aggregate(
            issues, ["delivery_id"], issue_codes="sort_array(collect_set(code))"
        )
        return materialize(
            invalid.select("delivery_id", "batch_name").join(codes, "delivery_id")
        )

    destination = nullcontext(output_dir) if output_dir else store.folder(FILE_PROFILES)
    with store.transaction(), destination as report_dir:
        profiled, rejected = run_concurrently(
            store.spark,
            lambda: write_files(
                _to_profile_files(file_profiles(valid, rows, contract)), report_dir
            ),
            get_rejected_files,
        )
        status_exprs = {
            "status": first_matching_label(
                {PROFILED: "name IS NOT NULL", REFUSED: "error IS NULL"}, ERROR
            ),
            "exit_code": f"IF(name IS NULL, {ExitCode.ERROR}, {ExitCode.OK})",
            "report_folder": f"IF(name IS NULL, NULL, {literal(report_dir)})",
        }
        all_files = union_all(
            [profiled, rejected, files.unparsable.drop("file_sha256")]
        )
        results = with_columns(all_files, status_exprs).withColumnRenamed(
            "name", "report_path"
        )
        return store.replace(PROFILED_FILES, results, "json")


def with_written_profiles(results: DataFrame, report_dir: str) -> DataFrame:
    """Add each file's ``profile`` (data version and statistics), read from ``report_dir``."""
    raw_profiles = with_contents(results, report_dir, profile="report_path")
    return raw_profiles.withColumn(
        "profile", F.from_json("profile", _PROFILE_STATS_SCHEMA)
    )


def _to_profile_files(profiles: DataFrame) -> DataFrame:
    stem = F.regexp_replace("profile.dataset_name", r"\.[^.]*\z", "")
    report_name = F.concat(stem, F.lit(_SUFFIX))
    encoded_name = F.concat(safe_name(stem), F.lit(_SUFFIX))
    file_name = F.when(is_file_name(report_name), report_name).otherwise(encoded_name)
    hash_dir = F.left(F.sha2(F.concat("file_sha256", "batch_name"), 256), F.lit(32))
    return profiles.select(
        *("delivery_id", "batch_name", report_name.alias("report_name")),
        F.concat_ws("/", hash_dir, file_name).alias("name"),
        F.expr(as_json("profile")).alias("content"),
    )
