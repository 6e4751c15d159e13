"""As-of (point-in-time) join: match each row to the version in effect at its timestamp.

To avoid joining each row to every earlier version, the distinct timestamps of both sides are sorted together and a
running maximum forward-fills the latest version timestamp. This runs in equal-sized buckets, so a skewed key is spread
across the cluster regardless of its time distribution. Two many-to-one joins then attach the version to each row.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tableaudit.functions.fields import comparable, require_field
from tableaudit.functions.sql import quote
from tableaudit.functions.times import to_epoch_micros
from tableaudit.operators.frames import with_sql_columns
from tableaudit.operators.lookup import Lookup, get_rows_per_salt
from tableaudit.operators.ordering import (
    first_per_group,
    with_row_number,
    over_earlier_rows,
)
from tableaudit.session import materialize


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    by: Sequence[str],
    time_column: str,
    version_time_column: str,
    output_column: str = "version",
    tolerance: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each row of `df` to the latest of `versions` at or before its `time_column`, using the join keys `by`.

    Each row is returned once, with its match in the struct `output_column`, which replaces any column of that name.
    With `forward`, the earliest version at or after that time is used. The struct is null if there is no match within
    `tolerance`. Timestamp ties are broken by taking the greatest version row. Null timestamps and null or NaN keys
    never match. The two time columns may have different types, as long as `to_epoch_micros` supports them.
    """
    series_keys = [f"key{i}" for i in range(len(by) + 1)]
    event_keys = [*series_keys, "time"]

    def project_join_keys(
        source_df: DataFrame, source_time_column: str, *extra_exprs: str
    ) -> DataFrame:
        keys = (quote(require_field(source_df.schema, key).name) for key in by)
        micros = f"{-1 if forward else 1} * {to_epoch_micros(require_field(source_df.schema, source_time_column))}"
        return source_df.selectExpr("0", *keys, micros, "struct(*)", *extra_exprs)

    left_df = project_join_keys(df, time_column).toDF(*event_keys, "row")
    tiebreaker = f"struct({', '.join(map(comparable, versions.schema))})"
    right_df = (
        project_join_keys(versions, version_time_column, tiebreaker)
        .toDF(*event_keys, "version", "content")
        .dropna(subset=event_keys)
    )
    deduplicated_df = first_per_group(right_df, event_keys, "content DESC").drop(
        "content"
    )
    version_lookup = Lookup(
        deduplicated_df.withColumnRenamed("time", "since"), [*series_keys, "since"]
    )

    left_times_df = with_sql_columns(
        left_df.select(event_keys).dropna().distinct(), is_asked="true"
    )
    events_df = materialize(
        left_times_df.union(
            version_lookup.table.selectExpr(*series_keys, "since", "false")
        )
    )
    numbered_df = with_row_number(events_df, [*event_keys, "is_asked"], "place")
    bucket_sql = f"place DIV {get_rows_per_salt(df.sparkSession)}"
    filled_df = over_earlier_rows(
        numbered_df,
        series_keys,
        ["place"],
        "max",
        "IF(is_asked, NULL, time)",
        "since",
        bucket_sql,
    )
    matches_df = filled_df.filter("is_asked AND since IS NOT NULL").select(
        *event_keys, "since"
    )
    if tolerance is not None:
        matches_df = matches_df.filter(
            f"time - since <= {tolerance // timedelta(microseconds=1)}"
        )

    joined_df = Lookup(
        version_lookup.join(materialize(matches_df)).drop("since"), event_keys
    ).join(left_df, "left")
    left_columns = [
        column for column in df.columns if column.lower() != output_column.lower()
    ]
    return joined_df.selectExpr(
        *(f"row.{quote(column)}" for column in left_columns), "version"
    ).toDF(*left_columns, output_column)
