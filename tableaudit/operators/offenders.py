"""Flags rows that violate rules, or samples them per rule."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.fields import require_field
from tableaudit.functions.json_text import to_lossless_json
from tableaudit.functions.sql import (
    any_of,
    matching_labels,
    literal,
    quote,
    count_where,
)
from tableaudit.operators.checks import Check, group_by_subject
from tableaudit.operators.frames import aggregate_by, unique_column_name
from tableaudit.operators.key_census import KeyCounts
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import top_per_group
from tableaudit.operators.pieces import BucketedRows, piece_count
from tableaudit.session import map_concurrently, materialize
from tableaudit.sources.scratch import Scratch

# A validation run samples violations of these rule types, and counts only those as failed rows.
CAPTURED_TYPES = ("COMPLETENESS", "RANGE", "UNIQUENESS")
SAMPLE_SIZE = 100


def filter_captured_checks(checks: Iterable[Check]) -> list[Check]:
    return [check for check in checks if check.rule.rule_type in CAPTURED_TYPES]


class _KeyList(NamedTuple):
    """The lookup for a keyed check: violating keys if exact `sizes` are set, otherwise the parent table's keys."""

    lookup: Lookup
    sizes: DataFrame | None


class ViolationFinder:
    """Finds the rows of `df` that violate `checks`. Uniqueness is evaluated within each `by` group.

    A keyed rule is evaluated on its key column alone, using `key_counts` that may be shared with check evaluation.
    This produces a key lookup, and rows are only shuffled if it is too large to broadcast. Invalid rules are skipped.
    Rules are identified by index, so their ids need not be unique. The columns of `df` may have any names.
    """

    def __init__(
        self,
        df: DataFrame,
        checks: Iterable[Check],
        by: Sequence[str] = (),
        key_counts: KeyCounts | None = None,
    ) -> None:
        self._df = df
        self._by = list(by)
        self._stem = unique_column_name("_offence", df)
        self.checks = sorted(
            (check for check in checks if not check.defect),
            key=lambda check: check.rule.rule_id,
        )
        checks_by_subject = group_by_subject(self.checks)
        key_lists = self._list_keys(
            [group[0] for group in checks_by_subject.values()], key_counts
        )
        self._key_lists = {
            f"{self._stem}_listed{index}": key_list
            for index, key_list in enumerate(key_lists)
        }
        self._shuffles_rows = not all(
            key_list.lookup.fits_broadcast for key_list in key_lists
        )
        flag_by_subject = dict(zip(checks_by_subject, self._key_lists))
        self._conditions = [
            (
                self._keyed_condition(check, flag_by_subject[check.subject])
                if check.is_keyed
                else check.offence
            )
            for check in self.checks
        ]
        self._offends = any_of(self._conditions)

    def marked(self, output_col: str = "rule_ids", where: str = "true") -> DataFrame:
        """Return the rows matching `where`, with the sorted ids of the rules they violate in `output_col`."""
        return self._with_rule_ids(self._flagged.filter(where), output_col)

    def split(self, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Split `df` into valid rows and invalid rows with their `rule_ids`. Each row is in exactly one output.

        If the checks only need a scan, they are re-evaluated for each output. If they need a shuffle, they are
        evaluated once and written to a `scratch` table with one partition per output.
        """
        if self._shuffles_rows:
            invalid_df, valid_df = scratch.split(self._flagged, self._offends)
        else:
            invalid_df = self._flagged.filter(self._offends)
            valid_df = self._flagged.filter(f"{self._offends} IS NOT TRUE")
        return valid_df.selectExpr(*map(quote, self._df.columns)), self._with_rule_ids(
            invalid_df, "rule_ids"
        )

    def counts(self) -> DataFrame:
        """Count `failed_rows` per group. A row that violates several rules is counted once."""
        return aggregate_by(
            self._flagged, self._by, failed_rows=count_where(self._offends)
        )

    def tally(self, group_exprs: Mapping[str, str]) -> DataFrame:
        """Group by the SQL `group_exprs` and return the total `rows`, followed by a violation count per check."""
        flags = {
            f"offending{index}": condition
            for index, condition in enumerate(self._conditions)
        }
        evaluated_df = self._flagged.selectExpr(
            *(f"{sql} AS {name}" for name, sql in {**group_exprs, **flags}.items())
        )
        buckets = BucketedRows(evaluated_df, piece_count(self._df))
        return buckets.add_up(
            buckets.rows,
            list(group_exprs),
            rows="count(1)",
            **{name: count_where(name) for name in flags},
        )

    def sample(
        self, key: str, limit: int = SAMPLE_SIZE, hiding: Sequence[str] = ()
    ) -> DataFrame:
        """Return the first `limit` violations per rule and group, ordered by the `key` column.

        Columns: rule_id, `by`, sample_no, primary_key, row_json (all columns except `hiding`) and violation_msg.
        """
        return self.capture(key, limit, hiding)[0]

    def capture(
        self, key: str, limit: int = SAMPLE_SIZE, hiding: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return both `sample` and `counts`. Groups without violations may be missing from the counts.

        If the key lookups need a shuffle join, it runs once on a narrow projection. Its violating rows provide the
        counts and the sampled keys, and full rows are then fetched for those keys only.
        """
        key = require_field(self._df.schema, key).name
        if not self._shuffles_rows:
            return (
                self._describe(self._first(self._flagged, key, limit), key, hiding),
                self.counts(),
            )
        join_keys = list(
            dict.fromkeys(
                [
                    *self._by,
                    key,
                    *(check.column for check in self.checks if check.is_keyed),
                ]
            )
        )
        flags = {
            f"{self._stem}_{index}": condition
            for index, condition in enumerate(self._conditions)
        }
        projected_cols = list(map(quote, [*join_keys, *self._key_lists]))
        evaluated_df = self._flagged.selectExpr(
            *projected_cols, *(f"{sql} AS {name}" for name, sql in flags.items())
        )
        invalid_df = materialize(evaluated_df.filter(any_of(flags)))
        sampled_keys_df = (
            self._first(invalid_df, key, limit, list(flags))
            .select(projected_cols)
            .distinct()
        )
        full_rows_df = Lookup(sampled_keys_df, join_keys).join(self._df, null_safe=True)
        counts_df = aggregate_by(invalid_df, self._by, failed_rows="count(1)")
        return (
            self._describe(self._first(full_rows_df, key, limit), key, hiding),
            counts_df,
        )

    def listing(self, key: str) -> DataFrame:
        """Return all violations of each rule, with the same columns as `sample` except `sample_no`."""
        violations_df = self._offences(self._flagged, self._conditions)
        return self._describe(violations_df, require_field(self._df.schema, key).name)

    def _list_keys(
        self, checks: Sequence[Check], key_counts: KeyCounts | None
    ) -> list[_KeyList]:
        """Build a lookup per check: the parent keys if they can be broadcast, otherwise the violating keys.

        There are usually few orphan keys even when the parent table is large, so they can still be broadcast.
        """

        def can_broadcast_parent(check: Check) -> bool:
            return check.parent_keys is not None and check.parent_lookup.fits_broadcast

        def build_key_list(check: Check) -> _KeyList:
            if can_broadcast_parent(check):
                return _KeyList(check.parent_lookup, None)
            keys_df = key_counts.offending_keys(check)
            return _KeyList(
                Lookup(keys_df, keys_df.columns), key_counts.key_sizes(check)
            )

        spark = self._df.sparkSession
        broadcast_flags = map_concurrently(spark, can_broadcast_parent, checks)
        checks_to_count = [
            check
            for check, can_broadcast in zip(checks, broadcast_flags)
            if not can_broadcast
        ]
        if checks_to_count and not key_counts:
            key_counts = KeyCounts(self._df, checks_to_count, self._by)
        return map_concurrently(spark, build_key_list, checks)

    @cached_property
    def _flagged(self) -> DataFrame:
        """The input rows with one flag column per key lookup, which is null where the row's key has no match."""
        df = self._df
        tasks = piece_count(self._df) if self._shuffles_rows else 1
        for flag, (lookup, key_sizes) in self._key_lists.items():
            df = lookup.join(
                df,
                "left",
                null_safe=len(lookup.keys) > 1,
                key_sizes=key_sizes,
                flag=flag,
                tasks=tasks,
            )
        return df

    def _keyed_condition(self, check: Check, flag: str) -> str:
        condition = f"{flag} IS {'NOT NULL' if self._key_lists[flag].sizes else 'NULL'}"
        return (
            f"({condition} OR {quote(check.column)} IS NULL)"
            if check.rule.rule_type == "FOREIGN_KEY"
            else condition
        )

    def _with_rule_ids(self, df: DataFrame, output_col: str) -> DataFrame:
        conditions_by_id = defaultdict(list)
        for check, condition in zip(self.checks, self._conditions):
            conditions_by_id[check.rule.rule_id].append(condition)
        rule_ids_sql = matching_labels(
            {
                rule_id: any_of(conditions)
                for rule_id, conditions in conditions_by_id.items()
            }
        )
        return df.selectExpr(
            *map(quote, self._df.columns), f"{rule_ids_sql} AS {quote(output_col)}"
        )

    def _offences(self, df: DataFrame, conditions: Sequence[str]) -> DataFrame:
        """Return one row per input row and violated rule. Rules are identified by index, which sorts faster than an id."""
        cases = [
            f"IF({condition}, {index}, NULL)"
            for index, condition in enumerate(conditions)
        ] or ["int(NULL)"]
        rule_col = f"{self._stem}_rule"
        violations_df = df.filter(any_of(conditions)).selectExpr(
            "*", f"stack({len(cases)}, {', '.join(cases)}) AS {rule_col}"
        )
        return violations_df.filter(f"{rule_col} IS NOT NULL")

    def _first(
        self, df: DataFrame, key: str, limit: int, conditions: Sequence[str] = ()
    ) -> DataFrame:
        violations_df = self._offences(df, conditions or self._conditions)
        group_cols = [*self._by, f"{self._stem}_rule"]
        return top_per_group(
            violations_df,
            group_cols,
            f"{quote(key)} NULLS LAST",
            limit,
            f"{self._stem}_rank",
        )

    def _describe(
        self, violations_df: DataFrame, key: str, hiding: Sequence[str] = ()
    ) -> DataFrame:
        rule_col = f"{self._stem}_rule"
        rank_col = f"{self._stem}_rank"
        fields_sql = ", ".join(
            f"{literal(name)}, {quote(name)}"
            for name in self._df.columns
            if name not in hiding
        )
        return violations_df.selectExpr(
            f"string({literal([check.rule.rule_id for check in self.checks])}[{rule_col}]) AS rule_id",
            *map(quote, self._by),
            *(
                [f"{rank_col} AS sample_no"]
                if rank_col in violations_df.columns
                else []
            ),
            f"string({quote(key)}) AS primary_key",
            f"{to_lossless_json(f'named_struct({fields_sql})')} AS row_json",
            f"string({literal(list(map(_violation_message, self.checks)))}[{rule_col}]) AS violation_msg",
        )


def _violation_message(check: Check) -> str:
    rule = check.rule
    if rule.rule_type == "COMPLETENESS":
        return f"{rule.column} is NULL (COMPLETENESS breach)"
    if rule.rule_type == "RANGE":
        low, high = check.bounds
        return f"{rule.column} out of range [{'-inf' if low is None else low}, {'inf' if high is None else high}]"
    return f"{rule.column} violates {rule.rule_type}"
