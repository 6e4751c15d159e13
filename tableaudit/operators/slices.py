"""Explains rule failures by finding the table slices where violations are concentrated.

A slice is the set of rows with given values for some attributes. Its excess is its violation count minus the count
expected at the table-wide rate. At best, a child slice keeps all of its parent's violations and no other rows, which
gives an upper bound on the excess of every descendant (Wrobel, 1997). The lattice is searched breadth-first, and a
slice is pruned unless that bound exceeds the lowest score among some rule's top slices. The result is therefore
exact, although most of the cube is never computed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructField

from tableaudit.functions.fields import is_temporal, require_field
from tableaudit.functions.sql import any_of, literal, quote, record
from tableaudit.functions.times import to_utc_date
from tableaudit.operators.checks import Check
from tableaudit.operators.frames import with_sql_columns, create_local_dataframe
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.offenders import ViolationFinder
from tableaudit.operators.ordering import top_per_group
from tableaudit.operators.pieces import BucketedRows
from tableaudit.session import materialize, materialize_measuring

TOP_SLICES = 10

# Cube cells are wide (one string per attribute and one count per rule) and are exploded once per attribute.
_CELLS_PER_PIECE = 100_000
_RESULT_SCHEMA = "rule_id string, rank int, conditions array<string>, slice_rows bigint, offending_rows bigint, excess double"


@dataclass
class _RuleSearchState:
    """Search state for one rule: `counter` names its violation count column and `best` holds its top slices so far.

    A score is the excess multiplied by the table's row count, which makes it an integer.
    """

    rule_id: str
    counter: str
    own_attributes: list[str]
    offending_rows: int
    total_rows: int
    best: list[Row] = field(default_factory=list)

    def score(self, rows: str = "rows") -> str:
        """Build SQL for a slice's score. Slices on the rule's own column score 0, since they only restate the rule."""
        expected = f"CAST({rows} AS decimal(19)) * {self.offending_rows}"
        uses_rule_column = any_of(f"{name} IS NOT NULL" for name in self.own_attributes)
        return f"IF({uses_rule_column}, 0, CAST({self.counter} AS decimal(19)) * {self.total_rows} - {expected})"

    def score_to_beat(self, limit: int) -> int:
        return int(self.best[-1].score) if len(self.best) == limit else 0


def explain_failures(
    df: DataFrame,
    checks: Sequence[Check],
    attributes: Sequence[str] | Mapping[str, str],
    limit: int = TOP_SLICES,
) -> DataFrame:
    """For each valid check, return the `limit` slices of `df` with the highest positive `excess`, numbered by `rank`.

    `attributes` lists columns or maps display names to columns. Temporal values are grouped by UTC date, and null is
    treated as a value. A slice's `conditions` are formatted as 'attribute=value' or 'attribute is null', in attribute
    order. Ties are broken by fewest conditions, then lexicographically. Rules violated by no rows or by all rows
    produce no slices.
    """
    columns_by_name = (
        attributes
        if isinstance(attributes, Mapping)
        else dict(zip(attributes, attributes))
    )
    if not columns_by_name or limit < 1:
        raise ValueError(
            "Slices need at least one attribute, and a limit of at least one."
        )
    fields = {
        f"attribute{index}": require_field(df.schema, column)
        for index, column in enumerate(columns_by_name.values())
    }
    violation_finder = ViolationFinder(df, checks)
    cells = violation_finder.tally(
        {
            key: _condition_label_sql(name, fields[key])
            for key, name in zip(fields, columns_by_name)
        }
    )
    count_cols = cells.drop(*fields).columns
    cardinality_exprs = {key: f"approx_count_distinct({key})" for key in fields}
    cells, totals = materialize_measuring(
        cells, cells="count(1)", **_sums(count_cols), **cardinality_exprs
    )

    failures = []
    for check, count_col in zip(violation_finder.checks, count_cols[1:]):
        if totals[count_col] and totals[count_col] < totals["rows"]:
            own_attributes = [key for key in fields if fields[key].name == check.column]
            failures.append(
                _RuleSearchState(
                    check.rule.rule_id,
                    count_col,
                    own_attributes,
                    totals[count_col],
                    totals["rows"],
                )
            )
    if failures:
        _search_slices(
            cells,
            totals["cells"],
            list(fields),
            sorted(fields, key=totals.get, reverse=True),
            failures,
            limit,
        )
    ranked_slices = (
        {
            **row.asDict(),
            "rule_id": failure.rule_id,
            "rank": rank,
            "excess": int(row.score) / failure.total_rows,
        }
        for failure in failures
        for rank, row in enumerate(failure.best, 1)
    )
    return create_local_dataframe(df.sparkSession, ranked_slices, _RESULT_SCHEMA)


def _search_slices(
    cells: DataFrame,
    size: int,
    attributes: list[str],
    order: list[str],
    failures: list[_RuleSearchState],
    limit: int,
) -> None:
    """Run a branch-and-bound search over `size` cells, updating each rule's `best` slices in place.

    Conditions are added in `order`, so each slice has exactly one parent. A slice's cells hold the slice's values up
    to attribute index `last`, with nulls for skipped attributes, and their own values after that. High-cardinality
    attributes come first, so that skipping them merges the most cells.
    """
    sum_exprs = _sums(["rows", *(failure.counter for failure in failures)])
    mask_exprs = {
        name: f"IF({index} > last AND {index} < next, NULL, {name})"
        for index, name in enumerate(order)
    }
    slice_key = record(
        **{
            name: f"IF({index} <= last, {name}, NULL)"
            for index, name in enumerate(order)
        }
    )
    cells = with_sql_columns(cells, last="-1")
    while True:
        buckets = BucketedRows(
            cells.select(*order, "last", *sum_exprs), size / _CELLS_PER_PIECE
        )
        expanded = with_sql_columns(
            buckets.rows, next=f"explode(sequence(last + 1, {len(order) - 1}))"
        )
        expanded = with_sql_columns(
            with_sql_columns(expanded, **mask_exprs, last="next"), slice=slice_key
        )
        slices = buckets.add_up(expanded, ["slice"], **sum_exprs).select("*", "slice.*")
        slices = materialize(slices.filter(_may_improve_sql(failures, limit)))
        _update_top_slices(slices, attributes, failures, limit)
        frontier = slices.filter(
            f"{order[-1]} IS NULL AND {_may_improve_sql(failures, limit)}"
        )
        parents = Lookup(frontier.select("slice"), ["slice"])
        if not parents.row_count:
            return
        frontier_cells = parents.join(expanded, "left_semi", tasks=buckets.count)
        if not parents.fits_broadcast:
            # Rebucket the cells, since the shuffle join changed their partitioning.
            buckets = BucketedRows(
                frontier_cells.drop(buckets.column, "slice"), buckets.count
            )
            frontier_cells = buckets.rows
        cells, metrics = materialize_measuring(
            buckets.add_up(frontier_cells, [*order, "last"], **sum_exprs),
            cells="count(1)",
        )
        size = metrics["cells"]


def _may_improve_sql(failures: list[_RuleSearchState], limit: int) -> str:
    """Build a predicate for whether a slice's upper-bound score would place it among any rule's top slices.

    The comparison is strict, because ties favour slices with fewer conditions.
    """
    return any_of(
        f"{failure.score(rows=failure.counter)} > {failure.score_to_beat(limit)}"
        for failure in failures
    )


def _update_top_slices(
    slices: DataFrame,
    attributes: list[str],
    failures: list[_RuleSearchState],
    limit: int,
) -> None:
    stack_args = ", ".join(
        f"{index}, {failure.counter}, {failure.score()}"
        for index, failure in enumerate(failures)
    )
    scored = slices.selectExpr(
        f"array_compact(array({', '.join(attributes)})) AS conditions",
        "rows AS slice_rows",
        f"stack({len(failures)}, {stack_args}) AS (failure, offending_rows, score)",
    ).filter("score > 0")
    for top_slice in top_per_group(
        scored, ["failure"], "score DESC, conditions", limit, "rank"
    ).collect():
        failures[top_slice.failure].best.append(top_slice)
    for failure in failures:
        failure.best = sorted(
            failure.best,
            key=lambda row: (-int(row.score), len(row.conditions), row.conditions),
        )
        del failure.best[limit:]


def _condition_label_sql(name: str, column: StructField) -> str:
    value = to_utc_date(column) if is_temporal(column) else quote(column.name)
    return f"coalesce(concat({literal(f'{name}=')}, string({value})), {literal(f'{name} is null')})"


def _sums(count_cols: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in count_cols}
