"""Read directories of raw CSV files as numbered records.

Spark's CSV source applies one header to all files, provides no row numbers and repairs malformed
quotes, hiding details that validation needs. Files are therefore read as text and split into
records here. Small files are parsed whole. Large files are read line by line in splits and their
quoted multiline records are reassembled, so no task has to hold the entire file. Files are read
in place, regardless of their names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.functions import csv_text
from tablegate.functions.sql import column_list
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.running import (
    group_sum,
    max_before,
    with_running_aggregates,
    sum_before,
)
from tablegate.operators.skew import join_salted
from tablegate.sources.files import list_files, read_files, read_lines
from tablegate.sources.filesystem import Location
from tablegate.sources.scratch import materialize

WHOLE_FILE_BYTES_SETTING = "spark.tablegate.csv.wholeFileBytes"
DEFAULT_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_LINE_ORDER = ["split", "line"]


class CsvFolder:
    """Reader for one CSV file, or a directory's files matching ``pattern`` or given in ``listed``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pattern: str = "*",
        listed: DataFrame | None = None,
    ) -> None:
        self._place = Location(spark, path)
        self._pattern = pattern
        self._listed = listed

    @cached_property
    def files(self) -> DataFrame:
        """A materialized DataFrame with the ``name`` and ``size_bytes`` of every file."""
        return (
            list_files(self._place, self._pattern)
            if self._listed is None
            else self._listed
        )

    def records(self) -> DataFrame:
        """Return each record's ``text``, keyed by ``file`` and ``record_no`` (0 is the header).

        Each file also has one metadata-only row with its ``sha256`` and any ``read_error``.
        """
        conf = self._place.spark.conf
        max_bytes = int(
            conf.get(WHOLE_FILE_BYTES_SETTING, str(DEFAULT_WHOLE_FILE_BYTES))
        )
        is_large = F.col("size_bytes") > max_bytes
        records_df = _records_from_contents(
            read_files(self.files.where(~is_large), self._place, max_bytes)
        )
        if self.files.where(is_large).isEmpty():
            return records_df
        large_files_df = materialize(
            read_files(self.files.where(is_large), self._place, max_bytes)
        )
        lines_df = read_lines(large_files_df.where("read_error IS NULL"), self._place)
        return union_all(
            [
                records_df,
                _records_from_contents(large_files_df),
                _records_from_lines(lines_df),
            ]
        )


def _records_from_contents(files_df: DataFrame) -> DataFrame:
    records_expr = f"array_prepend({csv_text.split_records("coalesce(content, '')")}, string(NULL))"
    return files_df.selectExpr(
        "*", f"posexplode({records_expr}) AS (place, text)"
    ).selectExpr(
        "name AS file",
        "nullif(place - 1L, -1L) AS record_no",
        "text",
        *(
            f"IF(place = 0, {column}, NULL) AS {column}"
            for column in ("sha256", "read_error")
        ),
    )


def _records_from_lines(lines_df: DataFrame) -> DataFrame:
    """Build records from lines, merging lines only in files that have multiline records."""
    # The reader strips LFs and the BOM, so infer a trailing LF from the byte counts.
    lacks_trailing_lf = "max(file_size) - sum(octet_length(text) + 1) IN (-1, 2)"
    numbered_df = lines_df.withColumn("line", F.monotonically_increasing_id())
    file_stats_df = materialize(
        aggregate(
            numbered_df,
            ["file"],
            size="count(*)",
            has_breaks=f"any({csv_text.ends_inside_quotes('text')})",
            last_line=f"IF({lacks_trailing_lf}, max_by(text, struct(split, line)), NULL)",
        )
    )
    indexed_df = _index_records_in_split(lines_df)
    multiline_files_df = file_stats_df.where("has_breaks").select("file", "has_breaks")
    if not multiline_files_df.isEmpty():
        flagged_df = join_salted(
            indexed_df,
            multiline_files_df,
            ["file"],
            file_stats_df,
            "left",
            salt="place",
        )
        merged_df = _merge_multiline_records(
            join_salted(
                numbered_df, multiline_files_df, ["file"], file_stats_df, salt="line"
            )
        )
        indexed_df = (
            flagged_df.where("has_breaks IS NULL")
            .select(indexed_df.columns)
            .union(_index_records_in_split(merged_df))
        )
    return _assign_record_numbers(
        materialize(indexed_df), file_stats_df.where(r"endswith(last_line, '\r')")
    )


def _index_records_in_split(records_df: DataFrame) -> DataFrame:
    """Strip line endings, drop empty lines and index the records of each split in order."""
    text_expr = f"{csv_text.strip_carriage_return('text')} AS text"
    non_empty_df = records_df.selectExpr("file", "split", text_expr).where("text != ''")
    return non_empty_df.withColumn("place", F.monotonically_increasing_id())


def _assign_record_numbers(
    indexed_df: DataFrame, trailing_cr_df: DataFrame
) -> DataFrame:
    """Number the records of each file without sorting them.

    A trailing CR at the end of a file is restored: with no LF after it, it counts as data.
    """
    splits_df = aggregate(
        indexed_df, ["file", "split"], first_place="min(place)", size="count(*)"
    )
    count_aggs = {"earlier": sum_before("size"), "total": group_sum("size")}
    offsets_df = with_running_aggregates(
        materialize(splits_df), ["file"], ["split"], **count_aggs
    )
    cr_flags_df = trailing_cr_df.selectExpr(
        "file", r"last_line = '\r' AS is_own_record"
    )
    offsets_df = offsets_df.join(cr_flags_df, "file", "full")
    record_no_expr = "earlier + place - first_place"
    text_expr = rf"IF({record_no_expr} = total - 1 AND NOT is_own_record, text || '\r', text) AS text"
    records_df = indexed_df.join(offsets_df, ["file", "split"])
    cr_records_df = offsets_df.where("is_own_record").selectExpr(
        "file", "coalesce(total, 0)", r"'\r'"
    )
    return records_df.selectExpr(
        "file", f"{record_no_expr} AS record_no", text_expr
    ).union(cr_records_df.distinct())


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate each record's lines and assign the record to the split where it starts."""
    position_expr = f"struct({column_list(_LINE_ORDER)})"
    start_expr = f"IF(starts_inside, NULL, {position_expr})"
    quote_state_df = _with_quote_state(lines_df)
    last_record_ends_df = aggregate(
        quote_state_df,
        ["file"],
        last_end=f"max(IF(ends_inside, NULL, {position_expr}))",
    )
    fragments_df = (
        with_running_aggregates(
            quote_state_df, ["file"], _LINE_ORDER, earlier_start=max_before(start_expr)
        )
        .join(last_record_ends_df, "file")
        # An unterminated quote makes the file malformed. The record's first line is enough to
        # detect that, so avoid collecting the rest of the file into the record.
        .where(f"NOT starts_inside OR {position_expr} <= last_end")
        .selectExpr("*", f"coalesce({start_expr}, earlier_start) AS start")
    )
    sorted_lines_expr = f"sort_array(collect_list(struct({position_expr}, text))).text"
    return (
        aggregate(
            fragments_df,
            ["file", "start"],
            text=rf"array_join({sorted_lines_expr}, '\n')",
        )
        .select("file", "start.*", "text")
        .repartition("file", "split")
        .sortWithinPartitions("file", *_LINE_ORDER)
        .drop("line")
    )


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add flags for whether each line starts and ends inside a quoted field.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. The state at
    the start of a line is therefore the last reset value with all subsequent toggles applied.
    """
    transitions_df = lines_df.selectExpr(
        "*",
        f"{csv_text.ends_inside_quotes('text')} AS opens",
        f"{csv_text.stays_inside_quotes('text')} AS stays",
    )
    toggle_count = sum_before("int(opens AND NOT stays)")
    toggle_counts_df = with_running_aggregates(
        materialize(transitions_df), ["file"], _LINE_ORDER, flips=toggle_count
    )
    last_reset = max_before(
        "IF(opens = stays, struct(split, line, flips + int(opens) AS parity), NULL)"
    )
    return materialize(
        with_running_aggregates(
            materialize(toggle_counts_df), ["file"], _LINE_ORDER, fixed=last_reset
        )
        .selectExpr("*", "(flips + coalesce(fixed.parity, 0)) % 2 = 1 AS starts_inside")
        .selectExpr("*", "IF(starts_inside, stays, opens) AS ends_inside")
        .select("file", *_LINE_ORDER, "text", "starts_inside", "ends_inside")
    )
