"""Select daily batches from a table."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tableaudit.functions.fields import require_field
from tableaudit.functions.sql import is_in, literal, quote
from tableaudit.functions.times import to_utc_date, date_range, within_days
from tableaudit.operators.frames import with_sql_columns


def filter_batch(df: DataFrame, column: str | None, day: date) -> DataFrame:
    """Return rows whose `column` falls on the given UTC day, or all rows if there is no batch column."""
    return (
        df.filter(within_days(require_field(df.schema, column), day, day))
        if column
        else df
    )


def with_day(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the UTC date of `column` as `output_column`."""
    return with_sql_columns(
        df, **{output_column: to_utc_date(require_field(df.schema, column))}
    )


def filter_batches(
    df: DataFrame, column: str | None, days: Collection[date], output_column: str
) -> DataFrame:
    """Filter to `days` and add each row's date as `output_column`. The date range is pushed down to the scan."""
    start, end = min(days), max(days)
    if start == end:
        return with_sql_columns(
            filter_batch(df, column, start), **{output_column: literal(start)}
        )
    in_range_df = with_day(
        df.filter(within_days(require_field(df.schema, column), start, end)),
        column,
        output_column,
    )
    excluded_days = sorted(set(date_range(start, end)) - set(days))
    return in_range_df.filter(f"NOT {is_in(quote(output_column), excluded_days)}")
