"""Validates rules against their tables' current columns and types. Requires no profile and reads no table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableaudit.functions.fields import is_numeric, is_text
from tableaudit.functions.rule_fields import canonical_type, is_supported
from tableaudit.functions.sql import is_in
from tableaudit.operators.checks import NUMERIC_TYPES, TEXT_TYPES
from tableaudit.operators.column_matching import ColumnIndex
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.schemas import DATASETS
from tableaudit.session import materialize
from tableaudit.sources.registry import Dataset, Registry

_DATASET_COLUMNS_SCHEMA = "dataset_name string, all_columns array<string>, numeric_columns array<string>, text_columns array<string>"


class LiveSchemas:
    """Current schemas of the given `datasets`, or of all active datasets on the registry's connections."""

    def __init__(self, registry: Registry, datasets: Sequence[Dataset] = ()) -> None:
        schema_rows = [
            _describe(name, df.schema)
            for name, df in registry.available(datasets or registry.active()).items()
        ]
        schemas = create_local_dataframe(
            registry.spark, schema_rows, _DATASET_COLUMNS_SCHEMA
        )
        registered = registry.catalog.read(DATASETS).filter(
            is_in("connection_name", list(registry.connections))
        )
        if datasets:
            registered = registered.filter(
                is_in("dataset_name", [dataset.name for dataset in datasets])
            )
        self._datasets = registered.select("dataset_name", "is_active").join(
            schemas, "dataset_name", "left"
        )
        columns_df = schemas.selectExpr("*", "explode(all_columns) AS name")
        is_text_expr = "array_contains(text_columns, name) AS is_text"
        self.types = columns_df.selectExpr(
            "dataset_name", "name AS column_name", is_text_expr
        )
        keyed_df = with_sql_columns(columns_df, column_key="lower(name)")
        self.columns = ColumnIndex(
            aggregate_by(
                keyed_df, ["dataset_name", "column_key"], known_column="min(name)"
            )
        )

    def vet(self, rules: DataFrame, heal: bool = True) -> DataFrame:
        """Those `rules` (dataset_name, rule_type, column_name) whose dataset is on a known connection, with findings.

        `finding` is the first of inactive, no_table, unsupported_type, unknown_column and wrong_type that applies, or
        ok. With `heal`, an unknown column gets the closest real one as `healed_column`, and `healed_finding` is what
        would be found with it. Its `message` names that match, or else the columns there are.
        """
        normalized_df = with_sql_columns(
            rules, dataset_name="upper(dataset_name)", kind=canonical_type("rule_type")
        )
        joined_df = materialize(
            Lookup(self._datasets, ["dataset_name"]).join(normalized_df)
        )
        findings_df = with_sql_columns(
            self.columns.resolve(joined_df, heal),
            finding=_finding_expr("IF(is_misspelled, NULL, resolved_column)"),
            healed_finding=_finding_expr("resolved_column"),
        )
        message = """IF(resolved_column IS NULL,
            format_string('Column %s does not exist. There are: %s.', column_name, array_join(all_columns, ', ')),
            format_string('Column %s was read as %s.', column_name, resolved_column))"""
        return with_sql_columns(
            findings_df,
            healed_column="IF(finding = 'unknown_column', resolved_column, NULL)",
            message=f"IF(finding = 'unknown_column', {message}, NULL)",
        ).select(
            *rules.columns, "finding", "healed_column", "healed_finding", "message"
        )


def _describe(dataset_name: str, schema: StructType) -> dict:
    return {
        "dataset_name": dataset_name,
        "all_columns": schema.names,
        "numeric_columns": [field.name for field in schema if is_numeric(field)],
        "text_columns": [field.name for field in schema if is_text(field)],
    }


def _finding_expr(column: str) -> str:
    return f"""CASE
        WHEN is_active IS NOT TRUE THEN 'inactive'
        WHEN all_columns IS NULL THEN 'no_table'
        WHEN NOT {is_supported('kind')} THEN 'unsupported_type'
        WHEN kind = 'SIZE_GREATER_THAN' THEN 'ok'
        WHEN {column} IS NULL THEN 'unknown_column'
        WHEN {is_in('kind', NUMERIC_TYPES)} AND NOT array_contains(numeric_columns, {column}) THEN 'wrong_type'
        WHEN {is_in('kind', TEXT_TYPES)} AND NOT array_contains(text_columns, {column}) THEN 'wrong_type'
        ELSE 'ok' END"""
