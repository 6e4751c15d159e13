"""Discover foreign keys from data alone, using an inverted index from each value to the columns containing it.

This avoids pairwise column joins (Kruse, Papenbrock and Naumann, 2015). Each table is scanned once, and its values
are pre-aggregated before the shuffle. Values found in the same set of columns are aggregated before columns are paired.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tableaudit.functions.fields import is_integer, is_text
from tableaudit.functions.sql import any_of, literal, quote
from tableaudit.operators.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
    union_all,
)
from tableaudit.rules import Rule
from tableaudit.session import materialize

MIN_INCLUSION_RATIO = 0.9
MAX_KEY_COLUMNS = 3

_CELLS_SCHEMA = "column int, number bigint, text string"
# Strings of at least this many bytes are shuffled as their SHA-256 digest, which can't collide with a shorter string.
_DIGEST_LENGTH = 64
_COMPOSITES_SCHEMA = (
    "table_name string, columns array<string>, referenced_table string, referenced_columns array<string>, "
    "shared_values bigint, orphan_rows bigint, containment double, coverage double, distinctness double, "
    "proposed boolean"
)


class _InclusionCandidate(NamedTuple):
    """A candidate inclusion dependency. `pairs` holds sorted (child column, referenced parent column) tuples."""

    child: str
    parent: str
    pairs: tuple[tuple[str, str], ...]


def find_inclusions(
    tables: Mapping[str, DataFrame], min_share: float = MIN_INCLUSION_RATIO
) -> DataFrame:
    """Return one row per ordered pair of integer or string columns in different tables that have `shared_values`.

    Nulls are ignored, strings are compared exactly, and integers never match strings. `containment` is the fraction
    of the column's rows whose value exists in the referenced column, and `orphan_rows` counts the rest. `coverage` is
    the fraction of the referenced column's distinct values that are used, and `distinctness` is its ratio of distinct
    values to rows. A pair is `proposed` as a foreign key if all three ratios are at least `min_share`. Column names
    are not considered.
    """
    if not tables:
        raise ValueError("There are no tables to compare.")
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    fields = [
        (name, field) for name, field in fields if is_integer(field) or is_text(field)
    ]
    counts_df = aggregate_by(
        _unpivot_values(tables, fields), ["number", "text", "column"], rows="count(1)"
    )
    index_df = aggregate_by(
        counts_df,
        ["number", "text"],
        holders="sort_array(collect_list(struct(column, rows)))",
    )
    column_sets_df = aggregate_by(
        index_df.selectExpr("holders.column AS holders", "inline(holders)"),
        ["holders", "column"],
        shared_values="count(1)",
        rows="sum(rows)",
    )
    pairs_df = aggregate_by(
        with_sql_columns(column_sets_df, other="explode(holders)"),
        ["column", "other"],
        shared_values="sum(shared_values)",
        rows="sum(rows)",
    )

    def total_sql(metric: str, partition_column: str) -> str:
        """Return SQL for a column's total `metric`, read from its self-pair, which covers all its values."""
        return f"max(IF(column = other, {metric}, NULL)) OVER (PARTITION BY {partition_column})"

    table_names = literal([name for name, _ in fields])
    column_names = literal([field.name for _, field in fields])
    metrics_df = pairs_df.selectExpr(
        f"string({table_names}[column]) AS table_name",
        f"string({column_names}[column]) AS column_name",
        f"string({table_names}[other]) AS referenced_table",
        f"string({column_names}[other]) AS referenced_column",
        "shared_values",
        f"{total_sql('rows', 'column')} - rows AS orphan_rows",
        f"rows / {total_sql('rows', 'column')} AS containment",
        f"shared_values / {total_sql('shared_values', 'other')} AS coverage",
        f"{total_sql('shared_values', 'other')} / {total_sql('rows', 'other')} AS distinctness",
    )
    is_proposed = (
        f"least(containment, coverage, distinctness) >= {literal(float(min_share))}"
    )
    return materialize(
        with_sql_columns(
            metrics_df.filter("table_name != referenced_table"), proposed=is_proposed
        )
    )


def find_composite_inclusions(
    tables: Mapping[str, DataFrame],
    min_share: float = MIN_INCLUSION_RATIO,
    max_columns: int = MAX_KEY_COLUMNS,
) -> DataFrame:
    """Find sets of two to `max_columns` `columns` whose value tuples occur in another table's `referenced_columns`.

    Columns can match a parent individually even when their combination does not. Metrics are the same as in
    `find_inclusions`, computed over rows with no nulls in those columns. A candidate is returned if it and all its
    subsets have a `containment` of at least `min_share`. Candidates are therefore generated level-wise (De Marchi,
    Lopes and Petit, 2002), with one scan of each table per level. Only per-candidate metrics are collected to the driver.
    """
    unary_df = find_inclusions(tables, min_share).filter(
        f"containment >= {literal(float(min_share))}"
    )
    satisfied = {
        _InclusionCandidate(child, parent, ((column, key),))
        for child, column, parent, key, *_ in unary_df.collect()
    }
    results = []
    for _ in range(1, max_columns):
        candidate_metrics = _measure_composite_candidates(
            tables, _extend_candidates(satisfied), min_share
        )
        satisfied = {
            candidate
            for candidate, metrics in candidate_metrics.items()
            if metrics["containment"] >= min_share
        }
        results += (candidate_metrics[candidate] for candidate in sorted(satisfied))
    return create_local_dataframe(unary_df.sparkSession, results, _COMPOSITES_SCHEMA)


def build_foreign_key_rules(inclusions_df: DataFrame) -> dict[str, list[Rule]]:
    """Convert the proposed column pairs to foreign key rules, grouped by child table."""
    rulesets = defaultdict(list)
    for table, column, parent, key, *_ in sorted(
        inclusions_df.filter("proposed").collect()
    ):
        rule_id = f"{table}.{column}/{parent}.{key}"
        rulesets[table].append(
            Rule(
                rule_id,
                "FOREIGN_KEY",
                column,
                referenced_table=parent,
                referenced_column=key,
            )
        )
    return dict(rulesets)


def _extend_candidates(satisfied: set[_InclusionCandidate]) -> set[_InclusionCandidate]:
    """Return candidates with one more column pair, no repeated column on either side, and all subsets in `satisfied`."""
    suffixes_by_prefix = defaultdict(list)
    for candidate in sorted(satisfied):
        suffixes_by_prefix[candidate._replace(pairs=candidate.pairs[:-1])].append(
            candidate.pairs[-1]
        )
    extended = (
        prefix._replace(pairs=(*prefix.pairs, first, second))
        for prefix, suffixes in suffixes_by_prefix.items()
        for first, second in combinations(suffixes, 2)
        if first[0] != second[0] and first[1] != second[1]
    )

    def get_subsets(composite: _InclusionCandidate) -> Iterable[_InclusionCandidate]:
        return (
            composite._replace(pairs=subset)
            for subset in combinations(composite.pairs, len(composite.pairs) - 1)
        )

    return {
        candidate
        for candidate in extended
        if satisfied.issuperset(get_subsets(candidate))
    }


def _measure_composite_candidates(
    tables: Mapping[str, DataFrame],
    candidates: set[_InclusionCandidate],
    min_share: float,
) -> dict[_InclusionCandidate, dict]:
    """Return a `_COMPOSITES_SCHEMA` record for each candidate with at least one shared value.

    Each composite key is serialized to a single string column named after its index.
    """
    if not candidates:
        return {}
    composite_keys = sorted(
        {
            key
            for candidate in candidates
            for key in zip((candidate.child, candidate.parent), zip(*candidate.pairs))
        }
    )
    projections = defaultdict(list)
    for index, (name, columns) in enumerate(composite_keys):
        has_null = any_of(f"{quote(column)} IS NULL" for column in columns)
        key_expr = f"to_json(array({', '.join(f'string({quote(column)})' for column in columns)}))"
        projections[name].append(f"IF({has_null}, NULL, {key_expr}) AS `{index}`")
    key_dfs = {
        name: tables[name].selectExpr(*exprs) for name, exprs in projections.items()
    }
    candidate_metrics = {}
    for row in find_inclusions(key_dfs, min_share).collect():
        (child, columns), (parent, keys) = (
            composite_keys[int(row.column_name)],
            composite_keys[int(row.referenced_column)],
        )
        if (
            inclusion := _InclusionCandidate(child, parent, tuple(zip(columns, keys)))
        ) in candidates:
            candidate_metrics[inclusion] = row.asDict() | {
                "columns": columns,
                "referenced_columns": keys,
            }
    return candidate_metrics


def _unpivot_values(
    tables: Mapping[str, DataFrame], fields: list[tuple[str, StructField]]
) -> DataFrame:
    """Unpivot the tables to one row per non-null value, tagged with its column's index in `fields`."""
    exprs_by_table = defaultdict(list)
    for index, (name, field) in enumerate(fields):
        value = quote(field.name)
        text_expr = (
            f"IF(octet_length({value}) < {_DIGEST_LENGTH}, {value}, sha2({value}, 256))"
        )
        typed_values = (
            f"bigint({value}), string(NULL)"
            if is_integer(field)
            else f"bigint(NULL), {text_expr}"
        )
        exprs_by_table[name].append(f"{index}, {typed_values}")
    unpivoted_dfs = (
        tables[name].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (column, number, text)"
        )
        for name, exprs in exprs_by_table.items()
    )
    empty_df = create_local_dataframe(
        next(iter(tables.values())).sparkSession, [], _CELLS_SCHEMA
    )
    return union_all([empty_df, *unpivoted_dfs]).filter(
        "number IS NOT NULL OR text IS NOT NULL"
    )
