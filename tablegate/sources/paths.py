"""Read CSV files or Parquet tables from an input path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegate.contract import Contract
from tablegate.errors import InvalidDataError, UnreadableInputError
from tablegate.functions.headers import is_valid_header
from tablegate.operators.records import parse_records
from tablegate.sources.csv_deliveries import CsvDeliveries
from tablegate.sources.csv_reader import CsvFolder
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize
from tablegate.sources.tables import read_table


def csv_files_at(spark: SparkSession, path: str) -> CsvFolder:
    """Resolve a path to one file with any extension, or the ``.csv`` files directly in a folder."""
    csv_folder = CsvFolder(
        spark, path, "*" if Location(spark, path).is_file() else "*.csv"
    )
    if csv_folder.files.isEmpty():
        raise UnreadableInputError(f"there is no CSV file at {path}")
    return csv_folder


def has_delivery_tables(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/deliveries.parquet").exists()


def read_delivery_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read deliveries and their raw rows from a data folder that contains both tables."""
    rows_df = spark.read.parquet(f"{path}/delivery_rows.parquet")
    return read_table(spark, path, "deliveries"), rows_df


def read_typed(spark: SparkSession, path: str, contract: Contract) -> DataFrame:
    """Read a typed table from Parquet or CSV files. The result still needs to be validated."""
    csv_folder = CsvFolder(spark, path, "*.csv")
    if csv_folder.files.isEmpty():
        return spark.read.parquet(path)
    csv_deliveries = CsvDeliveries.from_folder(csv_folder, contract)
    if unparsable_file := csv_deliveries.unparsable.first():
        raise UnreadableInputError(
            f"{unparsable_file.batch_name} cannot be parsed: {unparsable_file.error}"
        )
    if invalid_delivery := csv_deliveries.deliveries.where(
        f"NOT {is_valid_header('header', contract)}"
    ).first():
        raise InvalidDataError(
            f"the header of {invalid_delivery.batch_name} breaks the contract"
        )
    return materialize(
        parse_records(csv_deliveries.rows, contract).select(contract.names)
    )
