"""Evaluate all uniqueness and foreign key checks on a table in a single scan."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tableaudit.functions.fields import type_to_sql
from tableaudit.functions.sql import is_in, quote, record
from tableaudit.operators.checks import (
    Check,
    group_by_subject,
    evaluate_checks,
    build_ratio_constraint,
    evaluate_constraints,
)
from tableaudit.operators.frames import (
    with_sql_columns,
    aggregate_by,
    union_all,
    unique_column_name,
)
from tableaudit.operators.lookup import get_rows_per_salt
from tableaudit.operators.pieces import BucketedRows, piece_count
from tableaudit.session import materialize

# Sentinel subject index that counts every row once, giving the total row count.
_ALL_ROWS = -1
# Approximate memory use of a key struct and its grouping columns, as a multiple of a scalar value.
_CELL_WEIGHT = 3


class KeyCounts:
    """Row counts of `df` per `by` group and key for all key-based `checks`, plus each group's total row count.

    Each row is exploded into one struct per key column, with the value stored in the field for its type. All columns
    therefore share one aggregation, in which each task emits a single row per hot key. Only violating, null and hot
    keys are retained. Check results, violating keys and join salting all use these counts instead of rescanning the
    table. Large tables are counted with `BucketedRows`, so the number of keys per task stays bounded.
    """

    def __init__(
        self, df: DataFrame, checks: Iterable[Check], by: Sequence[str] = ()
    ) -> None:
        self._df = df
        self.checks = list(checks)
        self._by = list(by)
        self._subjects = [
            subject_checks[0]
            for subject_checks in group_by_subject(self.checks).values()
        ]
        self._types = [self._key_type(check) for check in self._subjects]
        prefix = unique_column_name("_census", df)
        self._cell, self._rows, self._offends = (
            f"{prefix}_{name}" for name in ("cell", "rows", "offends")
        )
        self._table = materialize(self._count())

    def sizes(self) -> DataFrame:
        """Return the `total_rows` of each group."""
        return aggregate_by(self._table, self._by, total_rows=self._total(_ALL_ROWS))

    def verdicts(self) -> DataFrame:
        """Return results for all checks in the `evaluate_checks` format. Only non-key checks need another scan."""
        constraints = []
        for check in (check for check in self.checks if check.is_keyed):
            index = self._number(check)
            total_rows = self._total(_ALL_ROWS)
            if check.rule.rule_type == "UNIQUENESS":
                metric = (
                    "Uniqueness",
                    f"({total_rows} - {self._total(index, f'{self._value(index)} IS NULL')})",
                )
            else:
                metric = "Compliance", total_rows
            constraints.append(
                build_ratio_constraint(
                    check, *metric, self._total(index, self._offends)
                )
            )
        row_checks_df = evaluate_checks(
            self._df, [check for check in self.checks if not check.is_keyed], self._by
        )
        if not constraints:
            return row_checks_df
        return row_checks_df.unionByName(
            evaluate_constraints(
                self._table, self._by, self._total(_ALL_ROWS), constraints
            )
        )

    def offending_keys(self, check: Check) -> DataFrame:
        """Return duplicate keys with their group for a uniqueness check, or orphan keys for a foreign key check."""
        index = self._number(check)
        keys_df = self._table.filter(
            f"{self._cell}.subject = {index} AND {self._offends}"
        )
        keys_df = keys_df.filter(f"{self._value(index)} IS NOT NULL").selectExpr(
            *self._key_columns(check)
        )
        return keys_df.distinct() if self._by and check.parent_keys else keys_df

    def key_sizes(self, check: Check) -> DataFrame:
        """Return the `offending_keys` columns followed by a row count, covering at least all hot keys of `check`."""
        keys_df = self._table.filter(f"{self._cell}.subject = {self._number(check)}")
        return keys_df.selectExpr(*self._key_columns(check), self._rows)

    def _count(self) -> DataFrame:
        cell_column = self._cell
        count_column = self._rows
        violation_column = self._offends
        cell_exprs = [
            self._as_cell(index) for index in range(_ALL_ROWS, len(self._subjects))
        ]
        keys_df = self._df.select(
            *map(
                quote,
                dict.fromkeys([*self._by, *(check.column for check in self._subjects)]),
            )
        )
        parent_dfs = {
            index: check.parent_keys.selectExpr(
                f"{self._as_cell(index)} AS {cell_column}",
                f"false AS {violation_column}",
            )
            for index, check in enumerate(self._subjects)
            if check.parent_keys
        }
        is_foreign_key = is_in(f"{cell_column}.subject", list(parent_dfs))
        buckets = BucketedRows(
            keys_df,
            _CELL_WEIGHT * max(map(piece_count, [keys_df, *parent_dfs.values()])),
        )
        group_columns = map(quote, [buckets.column, *self._by])
        exploded_df = buckets.rows.selectExpr(
            *group_columns, f"explode(array({', '.join(cell_exprs)})) AS {cell_column}"
        )
        counts_df = buckets.add_up(
            exploded_df,
            [*self._by, cell_column],
            [cell_column],
            **{count_column: "count(1)"},
        )
        counts_df = counts_df.filter(
            f"{count_column} > 1 OR {cell_column}.is_null OR {is_foreign_key}"
        )
        condition = f"NOT {cell_column}.is_null"
        if parent_dfs:
            parent_keys_df = union_all(parent_dfs.values()).filter(condition)
            if buckets.count == 1:
                parent_keys_df = parent_keys_df.distinct()
            else:
                # Co-partition the parent keys with the counts to avoid another shuffle in the join.
                parent_keys_df = (
                    parent_keys_df.repartition(buckets.count, cell_column)
                    .distinct()
                    .hint("merge")
                )
            counts_df = counts_df.join(parent_keys_df, cell_column, "left")
            condition = f"IF({is_foreign_key}, {violation_column} IS NULL, {condition})"
        is_hot_key = f"{count_column} > {get_rows_per_salt(self._df.sparkSession)}"
        return with_sql_columns(counts_df, **{violation_column: condition}).filter(
            f"{violation_column} OR {cell_column}.is_null OR {is_hot_key}"
        )

    def _as_cell(self, index: int) -> str:
        value_fields = {
            self._slot(type_index): f"CAST(NULL AS {sql_type})"
            for type_index, sql_type in enumerate(self._types)
        }
        if index == _ALL_ROWS:
            return record(subject=str(index), is_null="true", **value_fields)
        column = quote(self._subjects[index].column)
        value_fields[self._slot(index)] = f"CAST({column} AS {self._types[index]})"
        return record(subject=str(index), is_null=f"{column} IS NULL", **value_fields)

    def _key_type(self, check: Check) -> str:
        keys_df = self._df.select(quote(check.column))
        return type_to_sql(
            (keys_df.union(check.parent_keys) if check.parent_keys else keys_df)
            .schema[0]
            .dataType
        )

    def _key_columns(self, check: Check) -> list[str]:
        group_columns = (
            []
            if check.parent_keys
            else [quote(name) for name in self._by if name != check.column]
        )
        return [
            *group_columns,
            f"{self._value(self._number(check))} AS {quote(check.column)}",
        ]

    def _number(self, check: Check) -> int:
        return [subject_check.subject for subject_check in self._subjects].index(
            check.subject
        )

    def _slot(self, index: int) -> str:
        return f"slot{self._types.index(self._types[index])}"

    def _value(self, index: int) -> str:
        return f"{self._cell}.{self._slot(index)}"

    def _total(self, index: int, condition: str = "true") -> str:
        return f"coalesce(sum({self._rows}) FILTER (WHERE {self._cell}.subject = {index} AND {condition}), 0)"
