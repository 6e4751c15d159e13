"""Reconcile two copies of a table using a hash tree over key ranges (Merkle, 1987).

A range's checksum is the sum of its row hashes, so it can be computed without shuffling rows. Ranges with mismatched
checksums are subdivided, and only rows in mismatched leaves are shuffled and compared exactly. A difference is
missed only if two 64-bit checksums collide.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.fields import comparable, is_integer, require_field
from tableaudit.functions.sql import literal, quote, record
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.session import materialize

LEAF_ROWS = 32

# A range is split into at most 2 ** _FAN_OUT_BITS subranges. The fan-out is high because each level costs a scan.
_FAN_OUT_BITS = 16
_ROW_COUNT_AGGREGATES = {
    "source_rows": "sum(source_rows)",
    "replica_rows": "sum(replica_rows)",
}


class Reconciliation(NamedTuple):
    """Differences between a source table and its replica.

    `keys` lists each mismatched key with its `source_rows` and `replica_rows` counts. Its `difference` is 'added' if
    missing from the source, 'lost' if missing from the replica, 'recounted' if only duplicate counts differ, and
    'changed' otherwise. For changed keys, `changed_columns` lists the columns whose sets of values differ.
    `rows` lists each full `row` whose count differs between the tables, with both counts.
    """

    keys: DataFrame
    rows: DataFrame


def reconcile(
    source: DataFrame, replica: DataFrame, keys: Sequence[str]
) -> Reconciliation:
    """Compare all columns of two tables with the same schema.

    Null equals null and NaN equals NaN, including in `keys`. Keys need not be unique, and row and column order are
    ignored. Maps and variants are compared as JSON.
    """
    if sorted(source.dtypes) != sorted(replica.dtypes) or not keys:
        raise ValueError(
            "The copies must have the same columns and types, and at least one key column."
        )
    aliases = {field.name: f"c{index}" for index, field in enumerate(source.schema)}
    key_names = [require_field(source.schema, key).name for key in keys]
    key_aliases = [aliases[key] for key in key_names]
    value_exprs = [comparable(field) for field in source.schema]
    combined_df = source.selectExpr(*value_exprs, "1L", "0L").union(
        replica.selectExpr(*value_exprs, "0L", "1L")
    )
    candidates_df = filter_mismatched_ranges(
        combined_df.toDF(*aliases.values(), *_ROW_COUNT_AGGREGATES), key_aliases
    )
    row_counts_df = materialize(
        aggregate_by(candidates_df, list(aliases.values()), **_ROW_COUNT_AGGREGATES)
    )

    difference_sql = """CASE
        WHEN sum(source_rows) = 0 THEN 'added' WHEN sum(replica_rows) = 0 THEN 'lost'
        WHEN min(least(source_rows, replica_rows)) = 0 THEN 'changed'
        WHEN bool_or(source_rows != replica_rows) THEN 'recounted' END"""
    mismatched_keys = Lookup(
        aggregate_by(
            row_counts_df,
            key_aliases,
            difference=difference_sql,
            **_ROW_COUNT_AGGREGATES,
        ).filter("difference IS NOT NULL"),
        key_aliases,
    )
    changed_rows_df = Lookup(
        mismatched_keys.table.filter("difference = 'changed'").select(key_aliases),
        key_aliases,
    ).join(row_counts_df, "left_semi", null_safe=True)
    changed_columns_df = _find_changed_columns(
        changed_rows_df,
        key_aliases,
        {alias: name for name, alias in aliases.items() if alias not in key_aliases},
    )
    report_df = aggregate_by(
        mismatched_keys.table.unionByName(changed_columns_df, allowMissingColumns=True),
        key_aliases,
        difference="max(difference)",
        **_ROW_COUNT_AGGREGATES,
        changed_columns="sort_array(collect_set(column_name))",
    )
    return Reconciliation(
        report_df.selectExpr(
            *(f"{aliases[key]} AS {quote(key)}" for key in key_names),
            *report_df.drop(*key_aliases).columns,
        ),
        row_counts_df.filter("source_rows != replica_rows").selectExpr(
            f"{record(**aliases)} AS row", *_ROW_COUNT_AGGREGATES
        ),
    )


def filter_mismatched_ranges(combined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in leaf ranges where the source and replica differ.

    The `source_rows` and `replica_rows` counts identify each input row's side. A single integer key is used directly
    as the tree position, so a missing batch of sequential IDs affects few leaves. Other keys are hashed.
    """
    columns = combined_df.drop(*_ROW_COUNT_AGGREGATES).columns
    is_integer_key = len(keys) == 1 and is_integer(combined_df.schema[keys[0]])
    position_sql = (
        f"coalesce(bigint({keys[0]}), 0)"
        if is_integer_key
        else f"xxhash64({', '.join(keys)})"
    )
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
    row_hash_sql = (
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    )
    hashed_df = with_sql_columns(
        combined_df,
        place=position_sql,
        digest=row_hash_sql,
        sign="source_rows - replica_rows",
    )
    # try_sum returns null on overflow, in which case the range is treated as mismatched.
    checksum_terms = (
        "1",
        "shiftright(digest, 32)",
        "shiftright(shiftleft(digest, 32), 32)",
    )
    checksums_match = " AND ".join(
        f"try_sum(sign * {term}) <=> 0" for term in checksum_terms
    )
    half_width_sql = "shiftright(max(place), 1) - shiftright(min(place), 1)"

    range_size, half_width = aggregate_by(
        hashed_df, size="count(1)", spread=half_width_sql
    ).first()
    while range_size:
        split_bits = min(
            max(math.ceil(math.log2(range_size / LEAF_ROWS)), 4), _FAN_OUT_BITS
        )
        hashed_df = with_sql_columns(
            hashed_df,
            range=f"shiftright(place, {max(half_width.bit_length() - split_bits, 0)})",
        )
        ranges_df = aggregate_by(
            hashed_df,
            ["range"],
            agrees=checksums_match,
            size="count(1)",
            spread=half_width_sql,
        ).filter("NOT agrees")
        mismatched_ranges = Lookup(
            ranges_df,
            ["range"],
            size="avg(IF(spread > 0, size, 0))",
            spread="max(spread)",
        )
        hashed_df = mismatched_ranges.join(
            hashed_df,
            "left_semi",
            key_sizes=mismatched_ranges.table.select("range", "size"),
        )
        range_size = mismatched_ranges.measured["size"]
        half_width = mismatched_ranges.measured["spread"]
        if not range_size or range_size <= 2 * LEAF_ROWS:
            break
    return hashed_df.select(combined_df.columns)


def _find_changed_columns(
    rows: DataFrame, by: Sequence[str], names_by_alias: dict[str, str]
) -> DataFrame:
    """Return the `by` keys and `column_name` for each value present on only one side.

    Grouping by value as well as key avoids collecting all of a key's values in one task.
    """
    exploded_df = with_sql_columns(
        rows,
        column_name=f"explode(CAST({literal(list(names_by_alias.values()))} AS array<string>))",
    )
    masked_df = with_sql_columns(
        exploded_df,
        **{
            alias: f"IF(column_name = {literal(name)}, {alias}, NULL)"
            for alias, name in names_by_alias.items()
        },
    )
    value_counts_df = aggregate_by(
        masked_df, [*by, "column_name", *names_by_alias], **_ROW_COUNT_AGGREGATES
    )
    return value_counts_df.filter("source_rows = 0 OR replica_rows = 0").select(
        *by, "column_name"
    )
