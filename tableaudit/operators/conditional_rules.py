"""Discovers dependencies that only hold for certain values, such as 'a run that is RUNNING has no row count'.

These are constant conditional functional dependencies (Fan, Geerts, Li and Xiong, 2011). The first scan counts values
by hash bucket, since no value in an infrequent bucket can be frequent (Park, Chen and Yu, 1995). The second scan can
then mask ids and free text, and shuffles little more than the distinct combinations of frequent values. Itemsets are
counted level by level. A column set has only about 1 / support frequent itemsets, so the data collected to the driver
doesn't grow with the table.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField

from tableaudit.functions.fields import is_integer, is_text, require_field
from tableaudit.functions.sql import is_in, matching_labels, literal, quote, record
from tableaudit.operators.dependencies import MAX_VIOLATION_SHARE, violation_share
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from tableaudit.sources.scratch import Scratch

MIN_SUPPORT = 0.01
MAX_CONDITIONS = 2
# Rules supported by fewer rows than this often hold by chance.
MIN_ROWS = 30

_BUCKETS_PER_FREQUENT_VALUE = 64
_RESULT_SCHEMA = (
    "rule string, conditions array<struct<column_name: string, value: string>>, column_name string, value string, "
    "matching_rows bigint, violations bigint"
)


class _Item(NamedTuple):
    column_name: str
    value: str | None

    def __str__(self) -> str:
        if self.value is None:
            return f"{self.column_name} is null"
        return f"{self.column_name} = '{self.value.replace("'", "''")}'"


type _Mix = tuple[_Item, ...]


def discover_conditional_rules(
    df: DataFrame,
    min_support: float = MIN_SUPPORT,
    max_violation_share: float = MAX_VIOLATION_SHARE,
    max_conditions: int = MAX_CONDITIONS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Find each minimal `rule` whose `conditions`, at most `max_conditions`, determine the `value` of another column.

    String, integer and boolean columns are compared as strings, with null treated as a value. Rows are not
    deduplicated. `matching_rows` counts the rows that meet a rule's conditions, and must be at least `min_rows` and
    `min_support` of all rows. `violations` counts the matching rows with a different value, and may be at most
    `max_violation_share` of them. A rule is omitted if it also holds with fewer of its conditions, or with none. An
    empty table yields no rules.
    """
    if not 0 < min_support <= 1:
        raise ValueError("The support must be above 0 and at most 1.")
    tolerance = violation_share(max_violation_share)
    support = Fraction(str(min_support))
    columns = sorted(field.name for field in df.schema if _is_discrete(field))
    itemset_counts: dict[_Mix, int] = {(): df.count()}
    min_matching = max(math.ceil(support * itemset_counts[()]), min_rows, 1)
    min_compliant = math.ceil((1 - tolerance) * min_matching)
    if len(columns) > 1 and min_matching <= itemset_counts[()]:
        with Scratch() as scratch:
            buckets = math.ceil(_BUCKETS_PER_FREQUENT_VALUE / support)
            masked_df = scratch.store(
                _mask_rare_values(df, columns, buckets, min_compliant)
            )
            itemset_counts |= _find_frequent_itemsets(
                masked_df, columns, max_conditions + 1, min_compliant
            )

    def rule_holds(conditions: _Mix, consequent: _Item) -> bool:
        matching_rows = itemset_counts[conditions]
        return (
            matching_rows >= min_matching
            and itemset_counts[tuple(sorted([*conditions, consequent]))]
            >= (1 - tolerance) * matching_rows
        )

    def generate_rules() -> Iterator[dict]:
        for itemset, compliant_rows in itemset_counts.items():
            for consequent in itemset:
                conditions = tuple(item for item in itemset if item != consequent)
                subsets = (
                    subset
                    for size in range(len(conditions))
                    for subset in combinations(conditions, size)
                )
                if (
                    conditions
                    and rule_holds(conditions, consequent)
                    and not any(rule_holds(subset, consequent) for subset in subsets)
                ):
                    yield consequent._asdict() | {
                        "rule": f"if {' and '.join(map(str, conditions))} then {consequent}",
                        "conditions": [item._asdict() for item in conditions],
                        "matching_rows": itemset_counts[conditions],
                        "violations": itemset_counts[conditions] - compliant_rows,
                    }

    return create_local_dataframe(df.sparkSession, generate_rules(), _RESULT_SCHEMA)


def exceptions(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows of `df` that violate any of the discovered `rules`, listed in sorted order in `broken_rules`.

    The rules may come from earlier loads. Runs in one scan with no shuffle. An existing `broken_rules` column is
    replaced.
    """

    def build_predicate(column_name: str, value: str | None) -> str:
        return f"string({quote(require_field(df.schema, column_name).name)}) <=> {literal(value)}"

    violation_predicates = {
        rule: " AND ".join(
            [
                *(build_predicate(*item) for item in conditions),
                f"NOT {build_predicate(*consequent)}",
            ]
        )
        for rule, conditions, *consequent in rules.select(
            "rule", "conditions", "column_name", "value"
        ).collect()
    }
    return with_sql_columns(
        df, broken_rules=matching_labels(dict(sorted(violation_predicates.items())))
    ).filter("size(broken_rules) > 0")


def _is_discrete(field: StructField) -> bool:
    return (
        is_text(field) or is_integer(field) or isinstance(field.dataType, BooleanType)
    )


def _mask_rare_values(
    df: DataFrame, columns: Sequence[str], buckets: int, least: int
) -> DataFrame:
    """Null out values in hash buckets with fewer than `least` rows, and count each distinct `cells` array as `size`."""
    value_exprs = [f"string({quote(name)})" for name in columns]
    bucket_exprs = [
        f"pmod(xxhash64({value_expr}), {buckets})" for value_expr in value_exprs
    ]
    bucketed_df = df.selectExpr(
        f"posexplode(array({', '.join(bucket_exprs)})) AS (place, bucket)"
    )
    frequent_df = aggregate_by(
        bucketed_df, bucketed_df.columns, size="count(1)"
    ).filter(f"size >= {least}")
    frequent_buckets = dict(
        aggregate_by(frequent_df, ["place"], buckets="collect_list(bucket)").collect()
    )
    item_exprs = (
        f"IF({is_in(bucket_expr, frequent_buckets.get(index, []))}, {record(column_name=literal(name), value=value_expr)}, NULL)"
        for index, (name, value_expr, bucket_expr) in enumerate(
            zip(columns, value_exprs, bucket_exprs)
        )
    )
    return aggregate_by(
        df.selectExpr(f"array({', '.join(item_exprs)}) AS cells"),
        ["cells"],
        size="count(1)",
    )


def _find_frequent_itemsets(
    rows: DataFrame, columns: Sequence[str], max_items: int, least: int
) -> dict[_Mix, int]:
    """Count the itemsets found in at least `least` rows. A column set is pruned if any subset has no frequent itemset."""
    itemset_counts, frequent_column_sets = {}, {()}
    for size in range(1, max_items + 1):
        candidates = [
            cols
            for cols in combinations(columns, size)
            if frequent_column_sets.issuperset(combinations(cols, size - 1))
        ]
        if not candidates:
            break
        item_exprs = [f"cells[places[{index}]]" for index in range(size)]
        itemsets_df = with_sql_columns(
            rows,
            places=f"explode({literal([list(map(columns.index, cols)) for cols in candidates])})",
        )
        itemsets_df = itemsets_df.filter(
            " AND ".join(f"{item_expr} IS NOT NULL" for item_expr in item_exprs)
        )
        counts_df = aggregate_by(
            with_sql_columns(itemsets_df, mix=f"array({', '.join(item_exprs)})"),
            ["mix"],
            size="sum(size)",
        )
        level_counts = {
            tuple(_Item(*item) for item in itemset): count
            for itemset, count in counts_df.filter(f"size >= {least}").collect()
        }
        itemset_counts, frequent_column_sets = itemset_counts | level_counts, {
            tuple(item.column_name for item in itemset) for itemset in level_counts
        }
    return itemset_counts
