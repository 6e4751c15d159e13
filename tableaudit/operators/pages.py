"""Renders reports as HTML pages, one row per dataset."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tableaudit.functions.sql import literal
from tableaudit.operators.frames import with_sql_columns, aggregate_by

_TOTAL_LABELS = {
    "total_checks": "Checks",
    "passed_checks": "Passed",
    "failed_checks": "Failed",
    "rows_scanned": "Rows scanned",
    "rows_passed": "Rows passed",
    "rows_failed": "Rows failed",
}
_FAILURE_LABELS = {
    "rule_type": "Rule type",
    "column_name": "Column",
    "constraint_status": "Status",
    "constraint_message": "Message",
    "metric_name": "Metric",
    "metric_value": "Value",
}
_PAGE_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<head>
<meta charset="utf-8"/>
<title>Data quality of %1$s</title>
<style>
body { font-family: sans-serif; margin: 2em }
table { border-collapse: collapse }
th, td { border: 1px solid #ccc; padding: 0.3em 0.8em; text-align: left }
</style>
</head>
<body>
<h1>Data quality of %1$s</h1>
<p>Run %2$s, started at %3$s UTC</p>
<table>%4$s</table>
<h2>Failed constraints</h2>
%5$s
</body>
</html>"""


def render_report_pages(
    overviews_df: DataFrame, failures_df: DataFrame, deduplicate: bool = True
) -> DataFrame:
    """Return the dataset_name, run_id and rendered HTML `page` of each report.

    With `deduplicate`, identical failures are shown once with a count, so page length is bounded by the ruleset size.
    Otherwise each failure gets its own table row.
    """
    labels = _FAILURE_LABELS | ({"verdicts": "Verdicts"} if deduplicate else {})
    rows_sql = (
        _html_row_sql(labels)
        if deduplicate
        else f"repeat({_html_row_sql(labels)}, int(verdicts))"
    )
    failure_counts_df = aggregate_by(
        failures_df, failures_df.columns, verdicts="count(1)"
    )
    failure_html_df = aggregate_by(
        failure_counts_df,
        ["run_id"],
        lines=f"array_join(sort_array(collect_list({rows_sql})), '')",
    )
    table_sql = (
        f"concat('<table>', {_html_header_sql(labels.values())}, lines, '</table>')"
    )
    template_args = [
        *map(_html_escape_sql, ["dataset_name", "run_id", "started_at"]),
        f"concat({_html_header_sql(_TOTAL_LABELS.values())}, {_html_row_sql(_TOTAL_LABELS)})",
        f"coalesce({table_sql}, '<p>No failed constraints</p>')",
    ]
    pages_df = with_sql_columns(
        overviews_df.join(failure_html_df, "run_id", "left"),
        page=f"format_string({literal(_PAGE_TEMPLATE)}, {', '.join(template_args)})",
    )
    return pages_df.select("dataset_name", "run_id", "page")


def listed_failures(page: str) -> str:
    """Return SQL that counts the failures listed on a page: all data rows except the totals row."""
    return f"regexp_count({page}, '<tr><td>') - 1L"


def _html_header_sql(titles: Iterable[str]) -> str:
    return literal(f"<tr>{''.join(f'<th>{title}</th>' for title in titles)}</tr>")


def _html_row_sql(columns: Iterable[str]) -> str:
    return f"concat('<tr><td>', concat_ws('</td><td>', {', '.join(map(_html_escape_sql, columns))}), '</td></tr>')"


def _html_escape_sql(column: str) -> str:
    return f"replace(replace(replace(coalesce(string({column}), ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
