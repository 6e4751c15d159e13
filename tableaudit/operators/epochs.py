"""Convert numeric epoch columns to UTC timestamps."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tableaudit.functions.fields import find_field, is_integer, is_numeric
from tableaudit.functions.sql import literal, quote, record
from tableaudit.functions.times import from_epoch_micros, from_epoch_millis
from tableaudit.operators.frames import with_sql_columns, aggregate_by

# Inclusive value range used to detect each epoch unit.
EPOCH_RANGES = {"milliseconds": (1e11, 2e12), "seconds": (1e9, 2e9)}

_MICROS_PER_UNIT = {"milliseconds": 1_000, "seconds": 1_000_000}
_REPORT_SCHEMA = """
    column_name string, unit string, converted_values bigint, earliest timestamp_ntz, latest timestamp_ntz"""


def convert_epoch_millis(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert `columns` from epoch milliseconds to timestamps, skipping missing and non-integer columns."""
    fields = filter(None, (find_field(df.schema, name) for name in columns))
    return with_sql_columns(
        df,
        **{
            field.name: from_epoch_millis(quote(field.name))
            for field in fields
            if is_integer(field)
        },
    )


def detect_epoch_units(df: DataFrame) -> dict[str, str | None]:
    """Map each numeric column to the epoch unit whose range covers all its values, or None. Ignores null and NaN."""
    unit_exprs = {}
    for field in filter(is_numeric, df.schema):
        value = f"nanvl(double({quote(field.name)}), NULL)"
        cases = " ".join(
            f"WHEN min({value}) >= {literal(low)} AND max({value}) <= {literal(high)} THEN {literal(unit)}"
            for unit, (low, high) in EPOCH_RANGES.items()
        )
        unit_exprs[field.name] = f"CASE {cases} END"
    return aggregate_by(df, **unit_exprs).first().asDict() if unit_exprs else {}


def convert_epochs(
    df: DataFrame, units: Mapping[str, str | None] | None = None
) -> DataFrame:
    """Convert epoch columns to timestamps, leaving other columns unchanged. Units are detected unless provided."""
    timestamp_exprs = {}
    for name, unit in (detect_epoch_units(df) if units is None else units).items():
        if unit:
            timestamp_exprs[name] = from_epoch_micros(
                f"bigint(rint(nanvl(double({quote(name)}), NULL) * {_MICROS_PER_UNIT[unit]}))"
            )
    return with_sql_columns(df, **timestamp_exprs)


def conversion_report(df: DataFrame) -> DataFrame:
    """Report each numeric column's detected `unit` (or 'none') and the count and range of its converted timestamps."""
    units = detect_epoch_units(df)
    row_exprs = []
    for name, unit in units.items():
        timestamp_expr = quote(name) if unit else "CAST(NULL AS timestamp_ntz)"
        row_exprs.append(
            record(
                column_name=literal(name),
                unit=literal(unit or "none"),
                converted_values=f"count({timestamp_expr})",
                earliest=f"min({timestamp_expr})",
                latest=f"max({timestamp_expr})",
            )
        )
    report_expr = (
        f"CAST(array({', '.join(row_exprs)}) AS array<struct<{_REPORT_SCHEMA}>>)"
    )
    return aggregate_by(convert_epochs(df, units), report=report_expr).selectExpr(
        "inline(report)"
    )
