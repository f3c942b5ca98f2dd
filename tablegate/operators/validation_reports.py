"""Build a nested validation report per delivery and render it as JSON, text or Markdown."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablegate.contract import Contract
from tablegate.functions import cells
from tablegate.functions.sql import literal, sorted_struct
from tablegate.operators import violations
from tablegate.operators.relational import aggregate

# Fields are in alphabetical order so that the JSON output is deterministic.
REPORT_SCHEMA = """
    delivery_id bigint,
    batch_name string,
    report struct<
        column_count: bigint,
        dataset_name: string,
        is_valid: boolean,
        issue_count: bigint,
        issues: array<struct<
            check: string, code: string, column: string, examples: array<string>,
            failure_count: bigint, message: string>>,
        row_count: bigint,
        schema_version: string,
        status: string>"""


def dataset_name(path: str) -> str:
    """Build a SQL expression for a path's basename, so reports do not expose directories."""
    return rf"substring_index(substring_index({path}, '/', -1), '\\', -1)"


def build_validation_reports(
    validation_results: DataFrame, rows: DataFrame, contract: Contract
) -> DataFrame:
    """Build a ``REPORT_SCHEMA`` report for each validated delivery, whether accepted or rejected.

    A report has at most one entry per check and column name, regardless of how many rows fail.
    """
    issue = sorted_struct(
        {
            "code": "code",
            "column": "column_name",
            "check": "replace(wording[0], '{}', coalesce(column_name, ''))",
            "message": "wording[1]",
            "failure_count": "failure_count",
            "examples": "coalesce(examples, array())",
        }
    )
    issues_df = violations.issues(validation_results, rows, contract)
    issues_by_delivery = aggregate(
        issues_df.selectExpr("*", f"{_issue_message_map(contract)}[code] AS wording"),
        ["delivery_id"],
        issues=f"sort_array(collect_list(struct(code, column_name, {issue} AS issue))).issue",
    )
    report = sorted_struct(
        {
            "schema_version": literal(contract.schema_version),
            "dataset_name": dataset_name("batch_name"),
            "is_valid": "is_valid",
            "status": "IF(is_valid, 'accepted', 'rejected')",
            "row_count": "row_count",
            "column_count": "column_count",
            "issue_count": "coalesce(array_size(issues), 0L)",
            "issues": "coalesce(issues, array())",
        }
    )
    joined_df = validation_results.join(issues_by_delivery, "delivery_id", "left")
    return joined_df.selectExpr("delivery_id", "batch_name", f"{report} AS report")


def as_json(report: str) -> str:
    """Build a SQL expression that serializes a report to JSON, preserving null fields."""
    return f"to_json({report}, map('ignoreNullFields', 'false'))"


def issue_list(report: str) -> str:
    """Build a SQL expression listing issues on one line, each as ``code:column:failure_count``."""
    issue_summary = (
        "concat_ws(':', issue.code, coalesce(issue.column, ''), issue.failure_count)"
    )
    return f"array_join(transform({report}.issues, issue -> {issue_summary}), ';')"


def as_markdown(report: str) -> str:
    """Build a SQL expression that renders a report as a short Markdown page for the sender."""
    heading = rf"""format_string(
        '# %s: %s\n\n%d rows in %d columns, checked against schema version %s. Issues: %d.\n',
        {_escape_markdown(f"{report}.dataset_name")}, {report}.status, {report}.row_count,
        {report}.column_count, {report}.schema_version, {report}.issue_count)"""
    section = rf"""format_string(
        '\n## %s\n\n%s Check: %s. Failures: %d.\n%s\n',
        concat_ws(' in ', issue.code, {_escape_markdown("issue.column")}),
        issue.message, issue.check, issue.failure_count,
        concat_ws('', transform(issue.examples, example -> '\n- ' || {_escape_markdown("example")})))"""
    return f"concat_ws('', {heading}, transform({report}.issues, issue -> {section}))"


def _escape_markdown(text: str) -> str:
    """Escape untrusted text so that it cannot inject line breaks, links or markup."""
    markup_pattern = literal(r"([\\`*\[\]<>|])")
    replacement = literal(r"\\$1")
    return rf"regexp_replace(translate({text}, '\r\n', '  '), {markup_pattern}, {replacement})"


def _issue_message_map(contract: Contract) -> str:
    """Build a SQL map from issue code to check name and message; ``{}`` is the column placeholder."""
    templates_by_code = {
        violations.MISSING_COLUMN: ("{}_present", "The header lacks this column."),
        violations.UNEXPECTED_COLUMN: (
            "known_columns",
            "This name is foreign or repeated.",
        ),
        violations.INCORRECT_COLUMN_ORDER: (
            "column_order",
            "The header is in another order.",
        ),
        violations.MINIMUM_BATCH_SIZE: (
            "batch_size",
            f"A batch needs at least {contract.minimum_rows} rows.",
        ),
        violations.DUPLICATE_ROWS: (
            "distinct_rows",
            "Whole records occur more than once.",
        ),
        violations.duplicate_key_code(contract): (
            "unique_{}",
            "Keys occur more than once.",
        ),
        cells.NULL_VALUE: ("{}_filled", "Cells are missing."),
        cells.INVALID_DTYPE: ("{}_type", "Cells cannot be read as the column's type."),
        cells.OUT_OF_RANGE: ("{}_range", "Values lie outside the column's bounds."),
        cells.INVALID_CATEGORY: ("allowed_{}", "Cells hold unknown categories."),
        cells.INVALID_TARGET: ("allowed_{}", "Cells hold unknown labels."),
        **{
            cells.blank_key_code(contract[name]): (
                "non_empty_{}",
                "Keys are only white space.",
            )
            for name in contract.key
        },
        **{rule.code: (f"no_{rule.code}", rule.message) for rule in contract.row_rules},
    }
    entries = (
        f"{literal(code)}, {literal(templates)}"
        for code, templates in templates_by_code.items()
    )
    return f"map({', '.join(entries)})"
