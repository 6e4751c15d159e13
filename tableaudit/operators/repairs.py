"""Repair functional dependency violations by majority vote within each group."""

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.fields import require_field
from tableaudit.functions.sql import any_of, quote, record
from tableaudit.operators.frames import aggregate_by
from tableaudit.operators.lookup import Lookup

MAJORITY_THRESHOLD = 0.5


class RepairResult(NamedTuple):
    """All `rows` after repair, with their original columns, and the `changes` that were applied.

    Each change has the original `row` as a struct, the `expected` value, and that value's `votes` out of all `voters`.
    """

    rows: DataFrame
    changes: DataFrame


def repair_by_majority(
    df: DataFrame,
    determinant: Sequence[str],
    dependent: str,
    majority: float = MAJORITY_THRESHOLD,
) -> RepairResult:
    """Set `dependent` in each `determinant` group to the value whose share of the votes exceeds `majority`.

    Every row with a non-null value votes, including duplicates, and nulls are filled with the majority value. Groups
    without such a majority, including ties, are left unchanged. So are rows with a null in the determinant, as their
    group is unknown. Votes are pre-aggregated before the shuffle, and only groups that need repair are joined back.
    """
    if not 0.5 <= majority < 1:
        raise ValueError("A majority must be at least a half and below 1.")
    numerator, denominator = (
        Fraction(majority).limit_denominator(10**4).as_integer_ratio()
    )
    keys = [quote(require_field(df.schema, name).name) for name in determinant]
    target_column = require_field(df.schema, dependent).name
    key_struct = record(
        **{f"key{index}": key for index, key in enumerate(["0", *keys])}
    )
    group_key = f"IF({any_of(f'{key} IS NULL' for key in keys)}, NULL, {key_struct})"
    keyed_df = df.selectExpr("struct(*)", group_key, quote(target_column)).toDF(
        "row", "given", "value"
    )

    value_counts_df = aggregate_by(
        keyed_df.filter("given IS NOT NULL"), ["given", "value"], size="count(value)"
    )
    votes_df = aggregate_by(
        value_counts_df,
        ["given"],
        expected="max_by(value, size)",
        votes="max(size)",
        voters="sum(size)",
        options="count(1)",
    )
    majority_values = Lookup(
        votes_df.filter(
            f"options > 1 AND {denominator} * votes > {numerator} * voters"
        ).drop("options"),
        ["given"],
    )
    repaired_exprs = (
        "coalesce(expected, value)" if name == target_column else f"row.{quote(name)}"
        for name in df.columns
    )
    return RepairResult(
        majority_values.join(keyed_df, "left")
        .selectExpr(*repaired_exprs)
        .toDF(*df.columns),
        majority_values.join(keyed_df)
        .filter("NOT value <=> expected")
        .select("row", "expected", "votes", "voters"),
    )
